"""End-to-end runs of the refresh phases and dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from starlane.jobs import dashboard
from starlane.jobs.mining import extract_overview, mine
from starlane.jobs.refresh import RefreshJob
from starlane.jobs.source_audit import audit_sources
from starlane.jobs.star_build import build_stored_star, star_summary, write_star
from starlane.operators.customers import customer_profiles
from starlane.operators.star import build_star
from starlane.plans.scratch import create_session_temp_dir, temporary_folder
from starlane.queries import sql
from starlane.queries.audit import SOURCE_INVENTORY_SQL
from starlane.queries.customers import CUSTOMER_PROFILES_SQL
from starlane.queries.shop import Shop, report
from starlane.queries.star import STAR_INVENTORY_SQL
from starlane.sources.csv_files import export_csv, export_sources, read_export
from starlane.sources.schemas import STAR_SOURCES

SOURCE_AUDIT_JOB_SQL = f"""
WITH inventory AS ({SOURCE_INVENTORY_SQL}), loaded AS (
    SELECT nullif(COLUMNS(*)::TEXT, '') FROM shop_orders
)
SELECT 'rows' AS section, table_name AS item, row_count AS total FROM inventory
UNION ALL SELECT 'columns', table_name, column_count FROM inventory
UNION ALL SELECT 'status', order_status, count(*) FROM loaded GROUP BY order_status
UNION ALL SELECT 'nulls', *
          FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loaded) ON COLUMNS(*))
"""


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all nine sources to CSV and audit table sizes, order statuses and null counts."""
    source_dir = create_session_temp_dir(spark)
    export_sources(spark, Shop(spark, data_dir).tables(), source_dir)
    return audit_sources(spark, source_dir)


STAR_BUILD_JOB_SQL = f"""
WITH {sql.SALES_CTE}
SELECT *, CASE table_name WHEN 'fact_sales' THEN (SELECT sum(price)::DOUBLE FROM sales) END
              AS revenue
FROM ({STAR_INVENTORY_SQL})
"""


@report
def star_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export seven sources to CSV, build and write the star schema, and return control totals."""
    with temporary_folder(spark) as source_dir:
        export_sources(spark, Shop(spark, data_dir).tables(STAR_SOURCES), source_dir)
        return star_summary(
            build_stored_star(
                spark, source_dir, create_session_temp_dir(spark)
            ).tables()
        )


@report
def mining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, run the mining job and read back its three CSV extracts."""
    extract_dir = create_session_temp_dir(spark)
    with temporary_folder(spark) as model_dir:
        write_star(build_star(Shop(spark, data_dir).tables(STAR_SOURCES)), model_dir)
        mine(spark, model_dir, extract_dir)
    return extract_overview(spark, extract_dir)


FULL_REFRESH_JOB_SQL = f"""
WITH {sql.CATEGORIZED_CTE}
SELECT 'audit' AS phase, table_name AS output_name, row_count FROM ({SOURCE_INVENTORY_SQL})
UNION ALL SELECT 'star', table_name, row_count FROM ({STAR_INVENTORY_SQL})
UNION ALL SELECT 'mining', 'top_categories', least(10, count(*))
          FROM (SELECT DISTINCT coalesce(nullif(category, ''), 'sin_categoria'), category IS NULL
                FROM categorized)
UNION ALL SELECT 'mining', 'monthly_sales', count(*)
          FROM (SELECT DISTINCT year(ts), month(ts) FROM sales)
UNION ALL SELECT 'mining', 'customer_segments', count(DISTINCT customer_id) FROM sales
"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from CSV, stop after the star phase, resume, and return the output row counts."""
    out = create_session_temp_dir(spark)
    with temporary_folder(spark) as source_dir:
        export_sources(spark, Shop(spark, data_dir).tables(), source_dir)
        job = RefreshJob(
            spark, source_dir, f"{out}/model", f"{out}/extracts", f"{out}/run"
        )
        job.run(stop_after="star")
        job.run()
    return job.row_counts()


DASHBOARD_SALES_FEED_SQL = f"""
WITH {sql.CATEGORIZED_CTE}
SELECT ['month_category', 'month', 'category', 'total'][grouping(purchase_month, category) + 1]
           AS grain,
       purchase_month, category, {sql.SALES_MEASURES}, count(DISTINCT order_id) AS order_count
FROM (SELECT *, strftime(ts, '%Y-%m') AS purchase_month FROM categorized)
GROUP BY CUBE (purchase_month, category) HAVING count(*) > 0
"""


@report
def dashboard_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a month-by-category cube of revenue, order count and average item price."""
    sales = Shop(spark, data_dir).order_categories
    return dashboard.publish_sales_feed(sales, create_session_temp_dir(spark))


@report
def dashboard_segment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and export three named customer segments, and return their shares and feature means."""
    return dashboard.publish_segment_feed(
        Shop(spark, data_dir).profiles, create_session_temp_dir(spark)
    )


WIDE_SALES_EXPORT_SQL = f"""
WITH {sql.CATEGORIZED_CTE}, {sql.ACCOUNTS_CTE}
SELECT nullif(order_id, '') AS order_id, order_item_no, ts AS purchased_at,
       price::DOUBLE AS unit_price, freight_value::DOUBLE AS freight,
       nullif(category, '') AS category, nullif(city, '') AS customer_city,
       nullif(state, '') AS customer_state, nullif(seller_city, '') AS seller_city,
       nullif(seller_state, '') AS seller_state
FROM categorized LEFT JOIN accounts USING (customer_id) LEFT JOIN sellers USING (seller_id)
"""


@report
def wide_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales denormalized with product, customer and seller columns, and read them back."""
    shop = Shop(spark, data_dir)
    dimensions = shop.dim_customer, shop.dim_product, shop.dim_seller
    return dashboard.export_wide_sales(
        shop["order_items"], shop.sold, *dimensions, create_session_temp_dir(spark)
    )


CSV_EXPORT_SQL = CUSTOMER_PROFILES_SQL


@report
def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all customer profiles to CSV, one part file per task, and read them back."""
    profiles = customer_profiles(Shop(spark, data_dir).order_sales)
    export_dir = create_session_temp_dir(spark)
    export_csv(profiles, export_dir, "customer_profiles")
    return read_export(
        spark, export_dir, "customer_profiles", profiles.schema, keep_empty_text=True
    )
