"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.files import OwnedFolder

Store = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = OwnedFolder(
            spark, f"file://{tempfile.gettempdir()}/riskframe-{uuid.uuid4().hex}"
        )
        temp_dir.remove_at_exit()
        root = str(temp_dir)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    scratch_dir = _new_folder(spark, purpose)
    scratch_dir.remove_at_exit()
    return str(scratch_dir)


def _new_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{shared_root(spark)}/riskframe-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their order."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files last until application exit, so results can rely on them."""
    return _write_table(scratch_folder(df.sparkSession, "table"), df)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits."""
    work_dir = _new_folder(spark, "work")
    try:
        yield partial(_write_table, str(work_dir))
    finally:
        work_dir.remove()


def _write_table(folder: str, df: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the block exits. Lineage is preserved, so partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
