"""Readers for Parquet tables stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum input size per micro-batch. Also bounds how much data duplicates of one row can send to a single task.
BYTES_PER_BATCH = 4 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame. The table may be a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame that reads each Parquet file in a directory once."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
