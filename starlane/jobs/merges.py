"""Merge change data capture (CDC) feeds into stored tables.

A merge applies only updates that are newer than the stored version, so late-arriving rows never
overwrite newer ones and replaying a batch is a no-op. Initialization is also idempotent, so an
interrupted job can safely be rerun.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.dates import month_label
from starlane.operators.changes import (
    VERSION_ORDER,
    latest_versions,
    monthly_deltas,
    filter_newer_versions,
)
from starlane.operators.measures import roll_up
from starlane.operators.star import (
    FACT_SCHEMA,
    STAR_SCHEMAS,
    select_customer_attributes,
    customer_dimension,
    build_sales_fact,
)
from starlane.plans.joins import KeySample
from starlane.plans.narrowing import prefilter_key_sample, prefilter_by_keys
from starlane.plans.parallel import run_concurrently
from starlane.plans.scratch import materialize, staged
from starlane.sources.frames import union_by_name
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.schemas import (
    LONG,
    ORDER_VERSION_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL,
    build_schema,
)

# `origin` is 'kept' for rows unchanged since the initial load, otherwise 'updated' or 'inserted'.
_VERSION_SCHEMA = build_schema(updated_at=TIMESTAMP_NTZ, update_id=LONG, origin=STRING)


def _with_initial_version(df: DataFrame) -> DataFrame:
    null_version_columns = {name: F.lit(None) for name in VERSION_ORDER}
    return df.withColumns(null_version_columns | {"origin": F.lit("kept")})


def _select_applicable_updates(table: KeyedTable, updates: DataFrame) -> DataFrame:
    (key,) = table.keys
    existing = table.read(keys=updates.select(key).distinct(), exact=False)
    return filter_newer_versions(latest_versions(updates, key), existing, key)


@dataclass(frozen=True)
class CurrentOrders:
    """Maintains the latest version of each order in the `orders` table under `store_dir`."""

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The orders table."""
        schema = build_schema(ORDER_VERSION_SCHEMA, _VERSION_SCHEMA)
        return KeyedTable(self.spark, f"{self.store_dir}/orders", schema, ["order_id"])

    def initialize(self, orders: DataFrame) -> None:
        """Create the table from the initial orders export."""
        self.table.create(_with_initial_version(orders))

    def merge(self, updates: DataFrame) -> None:
        """Upsert one batch from the order change feed."""
        self.table.upsert(_select_applicable_updates(self.table, updates))


@dataclass(frozen=True)
class CurrentCustomers:
    """Maintains the customer dimension in `store_dir` with each customer's latest address."""

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The customer dimension table."""
        schema = build_schema(STAR_SCHEMAS["dim_customer"], _VERSION_SCHEMA)
        return KeyedTable(
            self.spark, f"{self.store_dir}/dim_customer", schema, ["customer_id"]
        )

    def initialize(self, customers: DataFrame) -> None:
        """Create the dimension from the initial customers export."""
        self.table.create(_with_initial_version(customer_dimension(customers)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert one batch from the customer change feed."""
        versions = select_customer_attributes(updates, *VERSION_ORDER)
        self.table.upsert(_select_applicable_updates(self.table, versions))


@dataclass(frozen=True)
class CurrentFact:
    """Syncs the fact table in `store_dir` with order updates. Line items and payments are static."""

    order_items: DataFrame
    payments: DataFrame
    store_dir: str

    @property
    def orders(self) -> CurrentOrders:
        """The order versions applied to the fact table, including orders that are not sales."""
        return CurrentOrders(
            self.order_items.sparkSession, f"{self.store_dir}/fact_sales_state"
        )

    @property
    def table(self) -> KeyedTable:
        """The sales fact table."""
        return KeyedTable(
            self.orders.spark,
            f"{self.store_dir}/fact_sales",
            FACT_SCHEMA,
            ["order_id"],
            unique=False,
            key_sample=self._order_sample,
        )

    @cached_property
    def _order_sample(self) -> KeySample:
        """A join key sample shared by all joins, since updates never change an order's item count."""
        return KeySample.of(self.order_items, "order_id")

    def initialize(self, orders: DataFrame) -> None:
        """Create the fact table from the initial orders export."""
        fact = build_sales_fact(
            self.order_items, orders, self.payments, order_sample=self._order_sample
        )
        run_concurrently(
            orders.sparkSession,
            lambda: self.table.create(fact),
            lambda: self.orders.initialize(orders),
        )

    def merge(self, updates: DataFrame) -> None:
        """Insert, replace or delete the fact rows of the orders changed by one batch.

        Order versions are committed last. If the job fails between the two commits, a retry detects
        the same changed orders and idempotently rewrites their fact rows.
        """
        with staged(
            _select_applicable_updates(self.orders.table, updates)
        ) as changed_orders:
            order_ids = changed_orders.select("order_id")
            items, payments = (
                prefilter_by_keys(df, order_ids)
                for df in (self.order_items, self.payments)
            )
            sample = prefilter_key_sample(self._order_sample, order_ids)
            self.table.replace_keys(
                order_ids,
                build_sales_fact(items, changed_orders, payments, order_sample=sample),
            )
            self.orders.table.upsert(changed_orders)


@dataclass(frozen=True)
class MonthlyTrend:
    """Maintains the published monthly trend in the `monthly_trend` table under `store_dir`."""

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The trend table. Version 0 is the originally published trend."""
        schema = build_schema(purchase_month=STRING, item_count=LONG, revenue=TOTAL)
        path = f"{self.store_dir}/monthly_trend"
        return KeyedTable(self.spark, path, schema, ["purchase_month"], max_buckets=1)

    @property
    def changed_orders(self) -> CurrentOrders:
        """The latest version of each order that has changed since publication."""
        return CurrentOrders(self.spark, f"{self.store_dir}/monthly_trend_state")

    def publish(self, sales: DataFrame) -> None:
        """Create the initial version of the trend table."""
        monthly_totals = roll_up(
            sales, [month_label("purchased_at").alias("purchase_month")]
        )
        self.table.create(monthly_totals.fillna(0, "revenue"))

    def restate(
        self, orders: DataFrame, updates: DataFrame, order_items: DataFrame
    ) -> DataFrame:
        """Apply one batch of `updates` and return each month's original and restated totals.

        Updates accumulate across calls, so several batches are equivalent to one combined batch.
        Only changed orders are shuffled, and only months whose totals changed are written.
        """
        self.changed_orders.merge(updates)
        deltas = monthly_deltas(orders, self.changed_orders.table.read(), order_items)
        before_renames = {"item_count": "items_before", "revenue": "revenue_before"}
        published = self.table.read(as_of=0).withColumnsRenamed(before_renames)
        combined = union_by_name([published, deltas]).fillna(0)
        items_after = (
            F.col("items_before") + F.col("items_added") - F.col("items_removed")
        )
        report = materialize(
            combined.groupBy("purchase_month").agg(
                F.sum("items_before").alias("items_before"),
                F.sum(items_after).alias("items_after"),
                F.sum("items_added").alias("items_added"),
                F.sum("items_removed").alias("items_removed"),
                F.sum("revenue_before").alias("revenue_before"),
                F.sum(F.col("revenue_before") + F.col("revenue_change")).alias(
                    "revenue_after"
                ),
            )
        )
        after_renames = {"items_after": "item_count", "revenue_after": "revenue"}
        self.table.update_to(
            report.withColumnsRenamed(after_renames).where(F.col("item_count") > 0)
        )
        return report
