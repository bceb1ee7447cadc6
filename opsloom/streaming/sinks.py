"""Exactly-once streaming writes, using either the file sink or ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsloom.sources.warehouse import Warehouse

COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def _create_stream_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", warehouse.checkpoint(name))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_to_folder(
    stream: DataFrame, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Append to the Parquet folder ``name`` with Spark's file sink, which must be its only writer."""
    return (
        _create_stream_writer(stream, warehouse, name, every)
        .format("parquet")
        .start(warehouse.path(name))
    )


def process_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch.

    After a restart, the last micro-batch may be replayed with the same rows and the same ``batch_id``.
    Passing that id to ``Table.append`` makes the write idempotent.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Without this, a cached batch keeps every shuffle partition and writes one small file for each.
        # The stream runs in a cloned session, so the caller's session is unaffected.
        batch_df.sparkSession.conf.set(COALESCE_CACHED_SETTING, "true")
        # A new checkpoint resets the epoch id but also gets a new query id, so the pair stays unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        batch_handler(batch_df, f"{query_id}-{epoch_id}")

    return (
        _create_stream_writer(stream, warehouse, name, every)
        .foreachBatch(process_batch)
        .start()
    )
