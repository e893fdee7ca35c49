"""Streaming jobs for the sales fact, daily sales, category ranking and customer segments.

Each micro-batch is joined as a batch DataFrame. A stream-static join would shuffle the entire
static table for every batch and send a very large order to a single task. Instead, the static
table is prepared once per query start, only the batch is shuffled, and rows with hot keys stay in
their partitions. The stored totals are the only state, so there is no watermark and late data is
always counted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlane.functions.dates import date_of
from starlane.functions.money import per_unit
from starlane.operators.customers import PROFILE_FEATURES
from starlane.operators.measures import (
    MEASURES,
    category_sales,
    order_sales,
    order_totals,
    roll_up,
    with_average,
)
from starlane.operators.sales import rank_categories
from starlane.operators.star import (
    FACT_SCHEMA,
    build_fact_rows,
    join_sale_lines,
    filter_sold_orders,
    with_payment_totals,
)
from starlane.plans.scratch import staged
from starlane.segmentation.model import SegmentModel
from starlane.sources.frames import union_by_name
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.parquet_files import append_batch, read_committed_batches
from starlane.sources.schemas import DATE, INT, LONG, STRING, TOTAL, build_schema
from starlane.streaming import sinks
from starlane.streaming.lookups import StaticLookups


@dataclass(frozen=True)
class FactLoader:
    """Appends incoming order items to the sales fact table exactly once."""

    spark: SparkSession
    store_dir: str

    def read(self) -> DataFrame:
        """Return the committed rows of the sales fact table."""
        return read_committed_batches(
            self.spark, FACT_SCHEMA, f"{self.store_dir}/fact_sales"
        )

    def start(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on a stream of order items."""
        lookups = StaticLookups(self.spark)
        paid_orders = lookups.prepare(
            with_payment_totals(filter_sold_orders(orders), payments), "order_id"
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_batch(
                build_fact_rows(batch_df, paid_orders),
                f"{self.store_dir}/fact_sales",
                batch_id,
            )

        return lookups.release_after(
            sinks.start(order_items, write_batch, self.store_dir, every)
        )


@dataclass(frozen=True)
class DailySalesTracker:
    """Maintains sales totals per purchase date from a stream of orders."""

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The table of running totals, keyed by purchase date."""
        schema = build_schema(
            build_schema(purchase_date=DATE, order_count=LONG), MEASURES
        )
        return KeyedTable(
            self.spark, f"{self.store_dir}/daily_sales", schema, ["purchase_date"]
        )

    def read(self) -> DataFrame:
        """Return the stored daily totals with their averages."""
        return with_average(self.table.read())

    def start(
        self, orders: DataFrame, order_items: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of orders, upserting only the affected dates."""
        table = self.table
        purchase_date = date_of("purchased_at").alias("purchase_date")
        extra_aggs = F.sum("order_count").alias("order_count"), F.bool_or(
            "moved"
        ).alias("moved")
        lookups = StaticLookups(self.spark)
        totals_by_order = lookups.prepare(order_totals(order_items), "order_id")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if sinks.is_batch_pending(table, batch_id):
                batch_sales = batch_df.join(totals_by_order, "order_id").select(
                    purchase_date,
                    *MEASURES.names,
                    F.lit(1).alias("order_count"),
                    F.lit(True).alias("moved"),
                )
                daily_totals = roll_up(
                    union_by_name([batch_sales, table.read()]), table.keys, *extra_aggs
                )
                table.upsert(daily_totals.where("moved"), version=batch_id)

        query = sinks.start(
            filter_sold_orders(orders), write_batch, self.store_dir, every
        )
        return lookups.release_after(query)


@dataclass(frozen=True)
class CategoryRanking:
    """Maintains each year's top `n` categories by revenue from a stream of order items."""

    spark: SparkSession
    store_dir: str
    n: int = 10

    @property
    def table(self) -> KeyedTable:
        """The running totals and ranks of all categories, since any may later enter the top `n`."""
        schema = build_schema(
            build_schema(year=INT, revenue_rank=INT, category=STRING), MEASURES
        )
        path = f"{self.store_dir}/category_ranking"
        return KeyedTable(self.spark, path, schema, ["year", "category"], max_buckets=1)

    def read(self) -> DataFrame:
        """Return the top `n` categories for each year."""
        return with_average(self.table.read().where(F.col("revenue_rank") <= self.n))

    def start(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        dim_product: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on a stream of order items."""
        lookups = StaticLookups(self.spark)
        table = self.table
        year = F.year("purchased_at").alias("year")
        sold_orders = lookups.prepare(
            filter_sold_orders(orders).select("order_id", year), "order_id"
        )
        products = lookups.prepare(
            dim_product.select("product_id", "category"), "product_id"
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if sinks.is_batch_pending(table, batch_id):
                batch_sales = category_sales(
                    join_sale_lines(batch_df, sold_orders), products, "year"
                )
                totals = roll_up(union_by_name([batch_sales, table.read()]), table.keys)
                table.replace(rank_categories(totals, ["year"]), version=batch_id)

        projected_items = order_items.select("order_id", "product_id", "price")
        return lookups.release_after(
            sinks.start(projected_items, write_batch, self.store_dir, every)
        )


@dataclass(frozen=True)
class SegmentScorer:
    """Maintains customer profiles from streamed order items and scores them with a frozen model."""

    spark: SparkSession
    store_dir: str

    @property
    def table(self) -> KeyedTable:
        """The table of running totals and segments, keyed by customer."""
        schema = build_schema(
            build_schema(customer_id=STRING),
            MEASURES,
            avg_item_price=TOTAL,
            segment=INT,
        )
        path = f"{self.store_dir}/customer_segments"
        return KeyedTable(self.spark, path, schema, ["customer_id"])

    def read(self) -> DataFrame:
        """Return each customer's profile and segment."""
        profiles = self.table.read().drop("priced_count")
        return profiles.toDF("customer_id", *PROFILE_FEATURES, "segment")

    def start(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        model: SegmentModel,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on a stream of order items, upserting only affected customers."""
        lookups = StaticLookups(self.spark)
        table = self.table
        sold_orders = lookups.prepare(
            filter_sold_orders(orders).select("order_id", "customer_id"), "order_id"
        )
        features = {
            "frequency": F.col("item_count"),
            "total_value": F.col("revenue"),
            "avg_item_price": per_unit("revenue", "priced_count"),
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if sinks.is_batch_pending(table, batch_id):
                with staged(
                    roll_up(order_sales(batch_df, sold_orders), table.keys)
                ) as batch_sales:
                    totals = roll_up(
                        union_by_name([batch_sales, table.read(keys=batch_sales)]),
                        table.keys,
                    )
                    table.upsert(
                        model.assign(totals.withColumns(features)), version=batch_id
                    )

        projected_items = order_items.select("order_id", "price")
        return lookups.release_after(
            sinks.start(projected_items, write_batch, self.store_dir, every)
        )
