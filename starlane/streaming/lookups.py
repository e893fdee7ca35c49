"""Static lookup tables, materialized once at stream startup instead of once per micro-batch."""

from contextlib import ExitStack, suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlane.plans.joins import can_broadcast
from starlane.plans.scratch import workspace


class StaticLookups:
    """Lookup tables for one streaming query, snapshotted from their sources at startup."""

    def __init__(self, spark: SparkSession):
        self._held = ExitStack()
        self._store = self._held.enter_context(workspace(spark))
        self._partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def prepare(self, df: DataFrame, join_key: str) -> DataFrame:
        """Materialize `df` once so that joins on `join_key` do not need to shuffle it.

        A table too large to broadcast is persisted on the executors, partitioned and sorted by the
        join key. If an executor is lost, its partitions are recomputed from the materialized copy.
        """
        materialized = self._store(df)
        if can_broadcast(materialized):
            return materialized
        partitioned = materialized.repartition(
            self._partitions, join_key
        ).sortWithinPartitions(join_key)
        self._held.callback(partitioned.unpersist)
        return partitioned.persist(StorageLevel.DISK_ONLY)

    def release_after(self, query: StreamingQuery) -> StreamingQuery:
        """Release the lookup tables when `query` terminates, whether normally or with an error."""

        def release_on_termination() -> None:
            with suppress(Py4JError, StreamingQueryException), self._held:
                query.awaitTermination()

        Thread(target=release_on_termination, daemon=True).start()
        return query
