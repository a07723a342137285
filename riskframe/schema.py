"""Column definitions, schemas and schema validation helpers for loan tables."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NUMERIC_COLUMNS = (
    "age",
    "income",
    "loan_amount",
    "credit_score",
    "months_employed",
    "num_credit_lines",
    "interest_rate",
    "loan_term",
    "dti_ratio",
)
CATEGORY_COLUMNS = (
    "education",
    "employment_type",
    "marital_status",
    "has_mortgage",
    "has_dependents",
    "loan_purpose",
    "has_cosigner",
)
FLAG_COLUMNS = ("has_mortgage", "has_dependents", "has_cosigner")
SEGMENT_COLUMNS = tuple(name for name in CATEGORY_COLUMNS if name not in FLAG_COLUMNS)
ATTRIBUTES = NUMERIC_COLUMNS + CATEGORY_COLUMNS
KEY_COLUMNS = ("id", "loan_id")
LOAN_COLUMNS = (*KEY_COLUMNS, *ATTRIBUTES, "defaulted")


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_RAW_TYPES = {
    "id": LongType(),
    "loan_id": StringType(),
    **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()),
    **dict.fromkeys(CATEGORY_COLUMNS, StringType()),
    "defaulted": IntegerType(),
}
RAW_LOAN_SCHEMA = _build_schema(_RAW_TYPES)
CLEAN_LOAN_SCHEMA = _build_schema(
    _RAW_TYPES | dict.fromkeys(FLAG_COLUMNS, IntegerType())
)
FEED_SCHEMA = _build_schema(
    _RAW_TYPES
    | {
        "submitted_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
        "remarks": StringType(),
    }
)
SCORE_LOG_SCHEMA = _build_schema(
    {
        "id": LongType(),
        "model": StringType(),
        "label": IntegerType(),
        "score": DoubleType(),
        "scored_at": TimestampNTZType(),
    }
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"required columns are missing: {', '.join(missing_columns)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is one of ``data_types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename headers such as ``LoanID``, ``DTI Ratio`` or ``Default`` to the standard loan column names.

    Other columns keep their names, with characters that would need quoting replaced by underscores.
    """
    name_map = {name.replace("_", ""): name for name in LOAN_COLUMNS} | {
        "default": "defaulted"
    }
    return df.toDF(
        *(
            name_map.get(re.sub(r"[\W_]", "", name).lower(), re.sub(r"\W", "_", name))
            for name in df.columns
        )
    )
