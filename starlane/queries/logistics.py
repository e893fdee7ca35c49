"""Geography, freight, payment, delivery and customer satisfaction reports."""

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import fulfilment, geography
from starlane.operators.changes import customer_history
from starlane.operators.star import join_sale_lines
from starlane.plans.scratch import materialize
from starlane.queries import sql
from starlane.queries.changes import DIM_CUSTOMER_HISTORY_SQL
from starlane.queries.shop import Shop, report
from starlane.queries.star import DIM_POSTAL_AREA_SQL


def _get_lines_with_location(shop: Shop) -> DataFrame:
    orders = geography.with_customer_place(shop.sold, shop.dim_customer)
    return join_sale_lines(shop["order_items"], orders)


GEOGRAPHY_DRILLDOWN_SQL = f"""
WITH {sql.SALES_CTE}, {sql.ACCOUNTS_CTE}
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS grain,
       state, city, {sql.SALES_MEASURES}, count(DISTINCT customer_id) AS customer_count
FROM sales LEFT JOIN accounts USING (customer_id)
GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""


@report
def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customer counts by city, state and grand total."""
    shop = Shop(spark, data_dir)
    return geography.geography_drilldown(shop.order_sales, shop.dim_customer)


SALES_BY_STATE_AT_PURCHASE_SQL = f"""
WITH {sql.SALES_CTE}
SELECT state, year(ts)::INT AS year, {sql.SALES_MEASURES}
FROM sales LEFT JOIN ({DIM_CUSTOMER_HISTORY_SQL}) history
    ON sales.customer_id = history.customer_id
    AND ts >= coalesce(valid_from, '-infinity') AND ts < coalesce(valid_to, 'infinity')
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


@report
def sales_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by customer state at purchase time, ignoring later address changes."""
    shop = Shop(spark, data_dir)
    history = materialize(
        customer_history(shop["shop_customers"], shop["customer_updates"])
    )
    return geography.sales_by_state_at_purchase(shop.order_sales, history)


TOP_CATEGORIES_BY_STATE_SQL = f"""
WITH {sql.CATEGORIZED_CTE}, {sql.ACCOUNTS_CTE}
SELECT state,
       row_number() OVER (
           PARTITION BY state ORDER BY sum(price) DESC NULLS LAST, category NULLS LAST)::INT
           AS revenue_rank,
       category, count(*) AS item_count, sum(price)::DOUBLE AS revenue,
       (count(*) / sum(count(*)) OVER (PARTITION BY state))
           / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS affinity
FROM categorized LEFT JOIN accounts USING (customer_id) GROUP BY state, category
QUALIFY revenue_rank <= 3
"""


@report
def top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top three categories by revenue, with their affinity (lift)."""
    shop = Shop(spark, data_dir)
    return geography.top_categories_by_state(
        _get_lines_with_location(shop), shop.dim_product
    )


STATE_TRADE_FLOWS_SQL = f"""
WITH {sql.SALES_CTE}, {sql.ACCOUNTS_CTE}
SELECT seller_state, state AS customer_state, count(*) AS item_count,
       sum(price)::DOUBLE AS revenue, sum(freight_value)::DOUBLE AS freight,
       {sql.safe_divide("sum(freight_value)", "sum(price)")} AS freight_ratio
FROM sales LEFT JOIN accounts USING (customer_id) LEFT JOIN sellers USING (seller_id) GROUP BY 1, 2
"""


@report
def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and freight by seller state and customer state."""
    shop = Shop(spark, data_dir)
    return geography.state_trade_flows(_get_lines_with_location(shop), shop.dim_seller)


FREIGHT_BY_WEIGHT_SQL = f"""
WITH {sql.SALES_CTE}
SELECT floor(product_weight_g / 1000)::INT AS weight_kg, count(*) AS item_count,
       avg(freight_value) AS avg_freight, median(freight_value::DOUBLE) AS median_freight,
       avg(product_length_cm::DOUBLE * product_height_cm * product_width_cm) AS avg_volume_cm3
FROM sales LEFT JOIN products USING (product_id) GROUP BY 1
"""


@report
def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight charges and product volume by weight, in 1 kg buckets."""
    shop = Shop(spark, data_dir)
    return fulfilment.freight_by_weight(shop.lines(product_id=shop.dim_product))


FREIGHT_BY_DISTANCE_SQL = f"""
WITH {sql.SALES_CTE}, {sql.ACCOUNTS_CTE}, areas AS (
    SELECT postal_code, radians(latitude) AS lat, radians(longitude) AS lng,
           cos(lat) * cos(lng) AS x, cos(lat) * sin(lng) AS y, sin(lat) AS z
    FROM ({DIM_POSTAL_AREA_SQL})
), shipments AS (
    SELECT price, freight_value,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS chord
    FROM sales LEFT JOIN accounts USING (customer_id) LEFT JOIN sellers USING (seller_id)
    LEFT JOIN areas a ON a.postal_code = accounts.postal_code
    LEFT JOIN areas b ON b.postal_code = seller_zip_code_prefix
)
SELECT (floor(2 * 6371 * asin(chord / 2) / 250) * 250)::INT AS from_km, count(*) AS item_count,
       {sql.divide_to_cents("sum(freight_value)", "count(freight_value)")}::DOUBLE AS avg_freight,
       {sql.safe_divide("sum(freight_value)", "sum(price)")} AS freight_ratio
FROM shipments GROUP BY 1
"""


@report
def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight charges by seller-to-customer distance, in 250 km buckets."""
    shop = Shop(spark, data_dir)
    postal_areas = materialize(geography.postal_area_dimension(shop["geolocation"]))
    return fulfilment.freight_by_distance(
        shop["order_items"], shop.sold, shop.dim_customer, shop.dim_seller, postal_areas
    )


INSTALLMENT_MIX_SQL = f"""
WITH {sql.SALES_CTE}, {sql.PAYMENT_TOTALS_CTE}
SELECT max_installments, count(*) AS order_count, sum(lines)::BIGINT AS item_count,
       sum(order_paid_total)::DOUBLE AS paid_total,
       {sql.divide_to_cents("sum(order_paid_total)", "count(order_paid_total)")}::DOUBLE AS avg_paid
FROM (SELECT order_id, count(*) AS lines FROM sales GROUP BY order_id)
LEFT JOIN paid USING (order_id) GROUP BY max_installments
"""


@report
def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders and payment totals by installment count."""
    shop = Shop(spark, data_dir)
    return fulfilment.installment_mix(shop.order_sales, shop["order_payments"])


DELIVERY_PERFORMANCE_SQL = f"""
WITH {sql.ACCOUNTS_CTE}, timed AS (
    SELECT state, year(order_purchase_timestamp)::INT AS year,
           (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM shop_orders LEFT JOIN accounts USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp
)
SELECT state, year, count(*) AS order_count, avg(days) AS avg_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) AS late_count
FROM timed GROUP BY state, year
"""


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery times and late delivery counts by customer state and year."""
    shop = Shop(spark, data_dir)
    return fulfilment.delivery_performance(shop["shop_orders"], shop.dim_customer)


_SCORES = """scores AS (
    SELECT order_id, first(
        review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC) AS score
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id
)"""
_SATISFACTION = """count(*) AS order_count, count(score) AS reviewed_count,
       count(*) FILTER (score <= 2) AS poor_count, avg(score) AS avg_score"""

REVIEW_SCORES_BY_CATEGORY_SQL = f"""
WITH {sql.CATEGORIZED_CTE}, {_SCORES}
SELECT category, {_SATISFACTION}
FROM (SELECT DISTINCT order_id, category FROM categorized) LEFT JOIN scores USING (order_id)
GROUP BY category
"""


def review_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review coverage, mean score and poor review count per category."""
    shop = Shop(spark, data_dir)
    return fulfilment.review_scores_by_category(
        shop.order_categories, shop["order_reviews"]
    )


REVIEW_SCORES_BY_DELAY_SQL = f"""
WITH {_SCORES}
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days > 7 THEN 'over_a_week'
            WHEN days > 0 THEN 'within_a_week' ELSE 'on_time' END AS delay, {_SATISFACTION}
FROM (SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days
      FROM shop_orders WHERE order_status = 'delivered')
LEFT JOIN scores USING (order_id) GROUP BY 1
"""


def review_scores_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay bucket."""
    shop = Shop(spark, data_dir)
    return fulfilment.review_scores_by_delay(shop["shop_orders"], shop["order_reviews"])
