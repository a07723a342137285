"""Start the streaming queries that write to warehouse tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.sources.warehouse import Batch, Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_stream_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    The query triggers every ``interval``. If no interval is given, it processes all available input and stops.
    The checkpoint is stored in the warehouse under the table name, so a later run resumes where this one stopped.
    Data can arrive arbitrarily late, so state never expires. State is stored off-heap in RocksDB unless the session
    configures a state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts but changes with a new checkpoint, where batch IDs restart from 0.
        write_batch(
            batch_df,
            Batch(
                warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                batch_id,
            ),
        )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table}")
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _rocksdb_by_default(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _rocksdb_by_default(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store provider to RocksDB if none is configured.

    A query copies the session config on startup, so the setting is only needed while it starts.
    """
    with _stream_start_lock:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)
