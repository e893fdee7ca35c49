"""Streaming jobs that maintain per-order statuses and payment balances.

Neither job uses a watermark, because updates can arrive arbitrarily late and no row may be
dropped. Their state therefore grows with the number of orders.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlane.operators.changes import VERSION_ORDER, order_statuses
from starlane.operators.reconciliation import order_balances
from starlane.plans.scratch import workspace
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, TOTAL, build_schema
from starlane.streaming import sinks

STATUS_SCHEMA = build_schema(
    order_id=STRING,
    order_status=STRING,
    customer_id=STRING,
    updated_at=TIMESTAMP_NTZ,
    update_count=LONG,
    first_delivered_at=TIMESTAMP_NTZ,
    update_id=LONG,
)
BALANCE_SCHEMA = build_schema(
    order_id=STRING,
    line_count=LONG,
    payment_count=LONG,
    amount_due=TOTAL,
    amount_paid=TOTAL,
    difference=TOTAL,
)


@dataclass(frozen=True)
class OrderStatusTracker:
    """Tracks each order's latest status from a feed with duplicate and late-arriving records.

    The query itself is stateless. One table stores statuses and another the distinct update IDs.
    """

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The order status table, including the ID of the update that set each status."""
        return KeyedTable(
            self.spark, f"{self.store_dir}/order_status", STATUS_SCHEMA, ["order_id"]
        )

    @property
    def seen(self) -> KeyedTable:
        """The table of already applied update IDs, used for deduplication."""
        path = f"{self.store_dir}/seen_updates"
        return KeyedTable(self.spark, path, build_schema(update_id=LONG), ["update_id"])

    def read(self) -> DataFrame:
        """Read the current order statuses."""
        return self.table.read().drop("update_id")

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of order updates."""
        status_updates = updates.select(
            "order_id", "order_status", "customer_id", *VERSION_ORDER
        )
        return sinks.start(status_updates, self.write_batch, self.store_dir, every)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's new updates, then record their IDs as processed.

        Map-side deduplication reduces duplicate updates to one row per task before the shuffle.
        """
        if not sinks.is_batch_pending(self.seen, batch_id):
            return
        with workspace(self.spark) as materialize:
            deduplicated = batch.distinct()
            new_updates = materialize(
                deduplicated.join(
                    self.seen.read(keys=deduplicated), "update_id", "anti"
                )
            )
            if sinks.is_batch_pending(self.table, batch_id):
                previous_statuses = self.table.read(
                    keys=new_updates.select("order_id").distinct()
                )
                self.table.upsert(
                    order_statuses(new_updates, previous_statuses), version=batch_id
                )
            self.seen.upsert(new_updates, version=batch_id)


@dataclass(frozen=True)
class PaymentMatcher:
    """Maintains a table of orders whose payments differ from their price plus freight.

    Use the RocksDB state store, as configured by `starlane.session.get_session`, and set
    `state_partitions` based on the eventual state size.
    """

    spark: SparkSession
    store_dir: str
    state_partitions: int | None = None

    @property
    def table(self) -> KeyedTable:
        """The open orders table. Balanced orders are removed, but later rows can reopen them."""
        return KeyedTable(
            self.spark, f"{self.store_dir}/open_orders", BALANCE_SCHEMA, ["order_id"]
        )

    def start(
        self, order_items: DataFrame, payments: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on streams of order lines and payments."""
        write_batch = sinks.make_upsert_writer(
            self.table, remove_when=F.col("difference") == 0
        )
        balances = order_balances(order_items, payments)
        return sinks.start(
            balances, write_batch, self.store_dir, every, self.state_partitions
        )
