"""Wide-to-long reshaping, so that a single aggregation can cover many columns."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.numeric import nan_to_null


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_columns, column_name, value)`` rows, including nulls."""
    return df.unpivot(list(id_columns), list(columns), "column_name", value)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`unpivot_columns`, casting values to double and replacing NaN with null."""
    return unpivot_columns(df, columns, id_columns).withColumn(
        "value", nan_to_null("value")
    )


def unpivot_by_index(df: DataFrame, values: Sequence[Column | str]) -> DataFrame:
    """Unpivot ``values`` into ``(column_no, value)`` rows. Spark groups by index much faster than by name."""
    return df.select(F.posexplode(F.array(*values)).alias("column_no", "value"))


def unpivot_records(
    df: DataFrame,
    records: Mapping[str, Sequence[Any]],
    schema: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named records of columns or literals into ``(*id_columns, column_no, column_name, *schema)`` rows."""
    fields = StructType.fromDDL(schema)
    index = F.col("column_no")
    arrays = (
        F.array(*(F.lit(value).cast(field.dataType) for value in values)).alias(
            field.name
        )
        for field, values in zip(
            fields, zip(*records.values(), strict=True), strict=True
        )
    )
    names = F.posexplode(F.lit(list(records))).alias("column_no", "column_name")
    exploded = df.select(*id_columns, *arrays).select(*id_columns, names, *fields.names)
    return exploded.withColumns({name: F.col(name)[index] for name in fields.names})


def _to_struct_array(records: Iterable[Mapping[str, Any]]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per record.

    Every record must map the same column names to columns or literals.
    """
    return F.inline(_to_struct_array(records))


def aggregate_to_rows(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute records of global aggregates in a single scan and return one row per record, even for empty input."""
    return df.agg(_to_struct_array(records).alias("records")).select(
        F.inline("records")
    )
