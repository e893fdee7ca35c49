"""Streaming queries that replay stored sources in micro-batches until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starlane.plans.scratch import create_session_temp_dir
from starlane.queries import sql
from starlane.queries.shop import Shop, report
from starlane.queries.star import FACT_SALES_SQL
from starlane.segmentation.model import PRETRAINED_MODEL
from starlane.streaming.feeds import replay_source, estimate_state_partitions
from starlane.streaming.item_files import ItemFileLoader
from starlane.streaming.orders import OrderStatusTracker, PaymentMatcher
from starlane.streaming.sales import (
    CategoryRanking,
    DailySalesTracker,
    FactLoader,
    SegmentScorer,
)

STREAM_ITEM_FILE_LOAD_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}, {sql.ITEM_RECORDS_CTE}
SELECT file_name, count(*) FILTER (outcome = 'loaded') AS loaded_count,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape_count,
       count(*) FILTER (outcome = 'bad_value') AS bad_value_count,
       coalesce(sum(price) FILTER (outcome = 'loaded'), 0)::DOUBLE AS price_total
FROM item_records GROUP BY file_name
"""


@report
def stream_item_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw order item files as they arrive and return the per-file load report."""
    loader = ItemFileLoader(spark, create_session_temp_dir(spark))
    loader.start(replay_source(spark, data_dir, "csv_records")).awaitTermination()
    return loader.report()


STREAM_ORDER_STATUS_SQL = """
SELECT order_id, first(order_status ORDER BY updated_at DESC, update_id DESC) AS order_status,
       first(customer_id ORDER BY updated_at DESC, update_id DESC) AS customer_id,
       max(updated_at) AS updated_at, count(DISTINCT update_id) AS update_count,
       min(updated_at) FILTER (order_status = 'delivered') AS first_delivered_at
FROM order_updates GROUP BY order_id
"""


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order change feed and return the latest status of each order."""
    tracker = OrderStatusTracker(spark, create_session_temp_dir(spark))
    tracker.start(replay_source(spark, data_dir, "order_updates")).awaitTermination()
    return tracker.read()


STREAM_FACT_LOAD_SQL = FACT_SALES_SQL


@report
def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed order items to the sales fact table and return the table."""
    shop = Shop(spark, data_dir)
    loader = FactLoader(spark, create_session_temp_dir(spark))
    items = replay_source(spark, data_dir, "order_items")
    loader.start(items, shop["shop_orders"], shop["order_payments"]).awaitTermination()
    return loader.read()


STREAM_DAILY_SALES_SQL = f"""
WITH {sql.SALES_CTE}
SELECT ts::DATE AS purchase_date, count(DISTINCT order_id) AS order_count, {sql.SALES_MEASURES}
FROM sales GROUP BY 1
"""


@report
def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed orders and return the daily sales totals."""
    shop = Shop(spark, data_dir)
    tracker = DailySalesTracker(spark, create_session_temp_dir(spark))
    tracker.start(
        replay_source(spark, data_dir, "shop_orders"), shop["order_items"]
    ).awaitTermination()
    return tracker.read()


STREAM_TOP_CATEGORIES_SQL = f"""
WITH {sql.CATEGORIZED_CTE}
SELECT year(ts)::INT AS year,
       row_number() OVER (
           PARTITION BY year ORDER BY sum(price) DESC NULLS LAST, category NULLS LAST)::INT
           AS revenue_rank,
       category, {sql.SALES_MEASURES}
FROM categorized GROUP BY year, category QUALIFY revenue_rank <= 10
"""


@report
def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category rankings from streamed order items and return the top ten per year."""
    shop = Shop(spark, data_dir)
    tracker = CategoryRanking(spark, create_session_temp_dir(spark))
    items = replay_source(spark, data_dir, "order_items")
    tracker.start(items, shop["shop_orders"], shop.dim_product).awaitTermination()
    return tracker.read()


STREAM_SEGMENT_SCORING_SQL = f"""
WITH {sql.PROFILES_CTE}, scaled AS (
    SELECT *, (frequency - 3.6) / 6.4 AS x, (total_value - 270) / 390 AS y,
           (avg_item_price - 100) / 180 AS z
    FROM profiles
), {sql.SEGMENTED_CTE}
SELECT customer_id, {sql.PROFILE_COLUMNS}, CASE WHEN y IS NOT NULL THEN segment END AS segment
FROM segmented
"""


@report
def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer profiles from streamed order items and return them with their segments."""
    shop = Shop(spark, data_dir)
    scorer = SegmentScorer(spark, create_session_temp_dir(spark))
    items = replay_source(spark, data_dir, "order_items")
    scorer.start(items, shop["shop_orders"], PRETRAINED_MODEL).awaitTermination()
    return scorer.read()


STREAM_PAYMENT_MATCH_SQL = """
WITH due AS (
    SELECT order_id, count(*) AS lines,
           coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS due
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS paid
    FROM order_payments GROUP BY order_id
)
SELECT order_id, coalesce(lines, 0) AS line_count, coalesce(payments, 0) AS payment_count,
       coalesce(due, 0)::DOUBLE AS amount_due, coalesce(paid, 0)::DOUBLE AS amount_paid,
       (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference
FROM due FULL JOIN paid USING (order_id) WHERE coalesce(paid, 0) <> coalesce(due, 0)
"""


@report
def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payment and order item streams and return the orders that don't balance."""
    shop = Shop(spark, data_dir)
    num_partitions = estimate_state_partitions(
        shop["order_items"], shop["order_payments"]
    )
    reconciler = PaymentMatcher(spark, create_session_temp_dir(spark), num_partitions)
    items = replay_source(spark, data_dir, "order_items")
    reconciler.start(
        items, replay_source(spark, data_dir, "order_payments")
    ).awaitTermination()
    return reconciler.table.read()
