"""Incremental table updates from change feeds and new files."""

from pyspark.sql import DataFrame, SparkSession

from starlane.jobs.incremental import IncrementalStar
from starlane.jobs.merges import (
    CurrentCustomers,
    CurrentFact,
    CurrentOrders,
    MonthlyTrend,
)
from starlane.operators.changes import split_by_arrival, customer_history
from starlane.plans.scratch import create_session_temp_dir
from starlane.queries import sql
from starlane.queries.shop import Shop, report
from starlane.sources.parquet_files import materialize_table

ORDERS_UPSERT_SQL = f"""
WITH {sql.CURRENT_ORDERS_CTE}
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchased_at, updated_at,
       CASE WHEN updated_at IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM current_orders
"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the orders table, upsert its change feed in arrival order and return the result."""
    shop = Shop(spark, data_dir)
    orders = CurrentOrders(spark, create_session_temp_dir(spark))
    orders.initialize(shop["shop_orders"])
    for batch in split_by_arrival(shop["order_updates"]):
        orders.merge(batch)
    merged_df = orders.table.read().drop("update_id")
    return merged_df.withColumnRenamed("order_purchase_timestamp", "purchased_at")


DIM_CUSTOMER_UPSERT_SQL = f"""
WITH {sql.ACCOUNT_VERSIONS_CTE}
SELECT * EXCLUDE (update_id),
       CASE WHEN updated_at IS NULL THEN 'kept'
            WHEN customer_id IN (SELECT customer_id FROM accounts) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM account_versions
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer dimension, upsert account changes and return the result."""
    shop = Shop(spark, data_dir)
    customers = CurrentCustomers(spark, create_session_temp_dir(spark))
    customers.initialize(shop["shop_customers"])
    for batch in split_by_arrival(shop["customer_updates"]):
        customers.merge(batch)
    return customers.table.read().drop("update_id")


DIM_CUSTOMER_HISTORY_SQL = f"""
WITH {sql.ACCOUNT_VERSIONS_CTE}, moments AS (
    SELECT *, [customer_unique_id, city, state, postal_code] AS content FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), changed AS (
    SELECT * FROM moments QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER life::INT AS version_no, customer_unique_id, city, state,
       postal_code, updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
       lead(updated_at) OVER life IS NULL AS is_current
FROM changed WINDOW life AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
"""


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each account with its validity period (SCD Type 2)."""
    shop = Shop(spark, data_dir)
    history_df = customer_history(shop["shop_customers"], shop["customer_updates"])
    return materialize_table(
        history_df, create_session_temp_dir(spark), "dim_customer_history"
    )


FACT_MERGE_UPDATES_SQL = f"WITH {sql.PAYMENT_TOTALS_CTE}, {sql.CURRENT_ORDERS_CTE} {sql.build_fact_sql('current_orders')}"


@report
def fact_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the fact table, merge order changes batch by batch and return the result."""
    shop = Shop(spark, data_dir)
    fact = CurrentFact(
        shop["order_items"], shop["order_payments"], create_session_temp_dir(spark)
    )
    fact.initialize(shop["shop_orders"])
    for batch in split_by_arrival(shop["order_updates"]):
        fact.merge(batch)
    return fact.table.read()


MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH {sql.CURRENT_ORDERS_CTE}, sides AS (
    SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
           bool_or(side = 'before') AS was, bool_or(side = 'after') AS stays
    FROM (SELECT *, 'before' AS side FROM shop_orders
          UNION ALL BY NAME SELECT *, 'after' AS side FROM current_orders)
    WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT purchase_month, count(*) FILTER (was) AS items_before,
       count(*) FILTER (stays) AS items_after, count(*) FILTER (NOT was) AS items_added,
       count(*) FILTER (NOT stays) AS items_removed,
       coalesce(sum(price) FILTER (was), 0)::DOUBLE AS revenue_before,
       coalesce(sum(price) FILTER (stays), 0)::DOUBLE AS revenue_after
FROM sides JOIN order_items USING (order_id) GROUP BY purchase_month
"""


@report
def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales, restate them for late updates and return before and after totals."""
    shop = Shop(spark, data_dir)
    trend = MonthlyTrend(spark, create_session_temp_dir(spark))
    trend.publish(shop.order_sales)
    return trend.restate(
        shop["shop_orders"], shop["order_updates"], shop["order_items"]
    )


STAR_INCREMENTAL_LOAD_SQL = f"""
WITH {sql.SALES_CTE}, {sql.CSV_RECORDS_CTE}, {sql.ORDER_RECORDS_CTE}, {sql.ITEM_RECORDS_CTE}, all_orders AS (
    SELECT * FROM (
        FROM shop_orders UNION ALL BY NAME FROM order_records WHERE outcome = 'loaded')
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY file_name DESC NULLS LAST, record_no DESC) = 1
), all_lines AS (
    FROM order_items UNION ALL BY NAME FROM item_records WHERE outcome = 'loaded'
), all_accounts AS (
    SELECT customer_id FROM shop_customers UNION ALL
    SELECT {sql.csv_field("customer_id")} FROM csv_body
    WHERE source_name = 'shop_customers' AND well_shaped
)
SELECT 'dim_customer' AS table_name,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS rows_before,
       count(DISTINCT customer_id) AS rows_after, NULL::DOUBLE AS revenue_after
FROM all_accounts
UNION ALL
SELECT 'dim_time', (SELECT count(DISTINCT order_purchase_timestamp) FROM shop_orders),
       count(DISTINCT order_purchase_timestamp), NULL
FROM all_orders
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM sales), count(*), sum(price)::DOUBLE
FROM all_lines JOIN all_orders USING (order_id) WHERE order_status = 'delivered'
"""


@report
def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the star schema, load new raw files and return before and after row counts."""
    shop = Shop(spark, data_dir)
    sources = shop.tables(
        ("shop_orders", "order_items", "order_payments", "shop_customers")
    )
    star_schema = IncrementalStar(spark, sources, create_session_temp_dir(spark))
    star_schema.initialize()
    return star_schema.load(shop["csv_records"])
