"""Exactly-once micro-batch sinks.

On restart, Spark replays any uncommitted batch with the same batch ID. The batch ID is used as the
table version, which makes writes idempotent: a replayed batch is either skipped or reapplied to
the same previous version. Each job directory holds both the checkpoint and the tables, and they
must be kept together.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from starlane.session import using_settings
from starlane.sources.keyed_table import KeyedTable

BatchWriter = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    store_dir: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if None.

    The number of state partitions cannot change after the first start. It defaults to the
    session's number of shuffle partitions.
    """
    conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with using_settings(stream.sparkSession, conf):
        return writer.option("checkpointLocation", f"{store_dir}/checkpoint").start()


def is_batch_pending(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the batch is still unwritten. Raise if the table is ahead (lost checkpoint)."""
    version = table.version
    if version > batch_id:
        raise RuntimeError(
            f"{table.path} is at version {version}, ahead of batch {batch_id}"
        )
    return version < batch_id


def make_upsert_writer(
    table: KeyedTable, remove_when: Column | None = None
) -> BatchWriter:
    """Return a batch writer that upserts a streaming aggregation's updated rows into `table`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            table.upsert(batch_df, remove_when, version=batch_id)
        else:
            # The batch is already written, but it must still run to update the aggregation state.
            batch_df.write.format("noop").mode("append").save()

    return write_batch
