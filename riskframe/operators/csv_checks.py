"""Data quality reports for CSV files archived as ``(file_name, line_no, line)`` rows, with the header on line 1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.csv_fields import (
    fits_schema,
    has_fields,
    is_decimal_number,
    is_whole_number,
    split_fields,
    unquote,
)

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
INFERRED_TYPES = ("whole", "decimal", "text")


def summarize_file_quality(
    lines_df: DataFrame, schema: StructType, required: Mapping[str, str]
) -> DataFrame:
    """Report each file's header validity, counts of valid, blank and malformed lines, and first malformed line."""
    line, status = F.col("line"), F.col("verdict")
    classified_df = lines_df.withColumn(
        "verdict",
        F.when(
            F.col("line_no") == 1,
            F.when(line == ",".join(schema.names), "header").otherwise("wrong_header"),
        )
        .when(line == "", "blank")
        .when(fits_schema(line, schema, required), "sound")
        .when(has_fields(line, len(schema)), "bad_value")
        .otherwise("bad_shape"),
    )
    return (
        classified_df.groupBy("file_name")
        .agg(
            F.bool_or(status == "header").alias("header_ok"),
            *(
                F.count_if(status == name).alias(f"n_{name}")
                for name in ("sound", "blank", "bad_shape", "bad_value")
            ),
            F.min(
                F.when(status.isin("bad_shape", "bad_value"), F.col("line_no"))
            ).alias("first_bad_line"),
        )
        .withColumn("readable", F.col("header_ok") & F.isnull("first_bad_line"))
    )


def infer_column_types(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type per file and column from the non-empty fields of lines with the expected field count."""
    line, text = F.col("line"), F.col("text")
    # Treat all other lines as empty fields so that header-only files still appear in the report.
    is_data_row = (F.col("line_no") > 1) & has_fields(line, len(columns))
    fields = F.when(is_data_row, split_fields(line)).otherwise(
        F.array_repeat(F.lit(""), len(columns))
    )
    type_rank = (
        F.when(text == "", None)
        .when(is_whole_number(text), 0)
        .when(is_decimal_number(text), 1)
        .otherwise(2)
    )
    return (
        lines_df.select("file_name", F.posexplode(fields).alias("position", "field"))
        .withColumn("text", unquote(F.col("field")))
        .withColumn("width", type_rank)
        .groupBy("file_name", "position")
        .agg(
            F.count("width").alias("n_filled"),
            F.coalesce(F.max("width"), F.lit(2)).alias("width"),
        )
        .select(
            "file_name",
            F.lit(list(columns))[F.col("position")].alias("column_name"),
            "n_filled",
            F.lit(list(INFERRED_TYPES))[F.col("width")].alias("inferred_type"),
        )
    )
