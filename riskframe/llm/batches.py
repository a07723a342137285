"""Helpers for applying vectorised functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.session import broadcast_model

SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session sets a limit. By default, text batches are ten times larger."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def release_free_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Workers would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices totalling at most ``target_size`` plus one row. Empty input returns one empty slice."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    split_indices = np.flatnonzero(np.diff(offsets // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(sizes)])
    ]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, and each text's start offset followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array whose rows are delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF. It takes non-null texts and any extra columns, and returns one value per row."""
    configure_arrow_batch_size(spark)
    broadcast_func = broadcast_model(spark, func)

    @F.arrow_udf(return_type)
    def text_udf(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(columns[0]).to_numpy(), SLICE_BYTES)
        values = pa.concat_arrays(
            [
                broadcast_func.value(*(column[chunk] for column in columns))
                for chunk in chunks
            ]
        )
        release_free_memory()
        return values

    return text_udf


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, list]],
    added_columns_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Expand each row into zero or more rows, replacing the non-null ``text`` column and preserving the others.

    ``func`` takes an array of texts and returns the source index of each output row, plus the new columns declared in
    ``added_columns_ddl``.
    """
    configure_arrow_batch_size(df.sparkSession)
    broadcast_func = broadcast_model(df.sparkSession, func)
    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(added_columns_ddl)]
    )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                row_indices, added_cols = broadcast_func.value(batch["text"][chunk])
                passthrough_cols = [
                    column[chunk].take(row_indices)
                    for column in batch.drop_columns("text").columns
                ]
                yield pa.record_batch([*passthrough_cols, *added_cols], schema.names)
            release_free_memory()

    return df.mapInArrow(expand_batches, schema)
