"""Queries for the star schema's dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from starlane.jobs.monthly_store import UNDATED, MonthlyFactStore
from starlane.jobs.star_build import read_star, write_star
from starlane.operators import star
from starlane.operators.audit import table_inventory
from starlane.operators.geography import postal_area_dimension
from starlane.plans.scratch import create_session_temp_dir
from starlane.queries import sql
from starlane.queries.shop import Shop, report
from starlane.sources.schemas import STAR_SOURCES

DIM_CUSTOMER_SQL = f"WITH {sql.ACCOUNTS_CTE} SELECT * FROM accounts"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, deterministically deduplicated to one row per account."""
    return Shop(spark, data_dir).dim_customer


DIM_PRODUCT_SQL = f"""
WITH {sql.CATALOGUE_CTE}
SELECT product_id, category, product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm
FROM catalogue
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with English category names."""
    return Shop(spark, data_dir).dim_product


DIM_SELLER_SQL = """
SELECT seller_id, seller_city, seller_state, seller_zip_code_prefix AS seller_postal_code
FROM sellers
"""


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension."""
    return Shop(spark, data_dir).dim_seller


DIM_TIME_SQL = """
SELECT ts, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
       quarter(ts)::INT AS quarter, (dayofweek(ts) + 1)::INT AS day_of_week,
       CASE WHEN isodow(ts) > 5 THEN 'Fin de semana' ELSE 'Día hábil' END AS day_type
FROM (SELECT DISTINCT order_purchase_timestamp AS ts FROM shop_orders) WHERE ts IS NOT NULL
"""


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension: each distinct purchase timestamp with its calendar attributes."""
    return star.build_time_dimension(Shop(spark, data_dir)["shop_orders"])


DIM_POSTAL_AREA_SQL = """
WITH readings AS (
    SELECT * FROM geolocation AS g(postal_code, lat, lng, city, state) WHERE postal_code IS NOT NULL
), points AS (
    SELECT postal_code, count(*) AS point_count, median(lat) AS latitude, median(lng) AS longitude
    FROM (SELECT DISTINCT postal_code, lat, lng FROM readings
          WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
    GROUP BY postal_code
), places AS (
    SELECT postal_code, city, state FROM readings WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY postal_code, city, state
    QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY count(*) DESC, city, state) = 1
)
SELECT postal_code, reading_count, coalesce(point_count, 0) AS point_count, latitude, longitude,
       city, state
FROM (SELECT postal_code, count(*) AS reading_count FROM readings GROUP BY postal_code)
LEFT JOIN points USING (postal_code) LEFT JOIN places USING (postal_code)
"""


def dim_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location per postal code prefix, for geocoding customers and sellers."""
    return postal_area_dimension(Shop(spark, data_dir)["geolocation"])


PAYMENTS_BY_ORDER_SQL = f"""
WITH {sql.PAYMENT_TOTALS_CTE} SELECT * REPLACE (order_paid_total::DOUBLE AS order_paid_total) FROM paid
"""


@report
def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total and maximum installment count per order."""
    return star.payments_by_order(Shop(spark, data_dir)["order_payments"])


FACT_SALES_SQL = f"WITH {sql.PAYMENT_TOTALS_CTE} {sql.build_fact_sql('shop_orders')}"


@report
def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: delivered line items with customer, time and payment columns."""
    shop = Shop(spark, data_dir)
    return star.build_sales_fact(
        shop["order_items"], shop["shop_orders"], shop["order_payments"]
    )


STAR_INVENTORY_SQL = f"""
WITH {sql.SALES_CTE}
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count, 5 AS column_count
FROM shop_customers
UNION ALL SELECT 'dim_product', count(*), 6 FROM products
UNION ALL SELECT 'dim_seller', count(*), 4 FROM sellers
UNION ALL SELECT 'dim_time', count(DISTINCT order_purchase_timestamp), 7 FROM shop_orders
UNION ALL SELECT 'fact_sales', count(*), 11 FROM sales
"""


def star_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the star schema tables without writing them."""
    return table_inventory(
        star.build_star(Shop(spark, data_dir).tables(STAR_SOURCES)).tables()
    )


STAR_ROUNDTRIP_SQL = STAR_INVENTORY_SQL


def star_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema from typed sources, read it back and return row and column counts."""
    model_dir = create_session_temp_dir(spark)
    write_star(star.build_star(Shop(spark, data_dir).tables(STAR_SOURCES)), model_dir)
    return table_inventory(read_star(spark, model_dir).tables())


FACT_MONTHLY_STORE_SQL = f"""
WITH {sql.SALES_CTE}
SELECT coalesce(strftime(ts, '%Y-%m'), 'unknown') AS purchase_month, count(*) AS item_count,
       sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
       sum(price::DECIMAL(28, 2) + freight_value)::DOUBLE AS gross_total
FROM sales GROUP BY 1
"""


@report
def fact_monthly_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly fact partitions, overwrite the latest and return control totals per month."""
    shop = Shop(spark, data_dir)
    sources = shop["order_items"], shop["shop_orders"], shop["order_payments"]
    store = MonthlyFactStore(spark, create_session_temp_dir(spark))
    store.write(star.build_sales_fact(*sources))
    if dated_months := [month for month in store.months() if month != UNDATED]:
        store.rewrite_month(dated_months[-1], *sources)
    return store.control_totals()
