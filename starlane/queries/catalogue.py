"""Reports on products, sellers and baskets."""

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import baskets, catalogue
from starlane.queries import sql
from starlane.queries.shop import Shop, report

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {sql.CATEGORIZED_CTE}
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY sum(price) DESC NULLS LAST, product_id)::INT
           AS revenue_rank,
       product_id, count(*) AS item_count, sum(price)::DOUBLE AS revenue,
       {sql.safe_divide("sum(price)", "sum(sum(price)) OVER (PARTITION BY category)")} AS category_share
FROM categorized WHERE product_id IS NOT NULL GROUP BY category, product_id
QUALIFY revenue_rank <= 5
"""


@report
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products by revenue and their share of category revenue."""
    shop = Shop(spark, data_dir)
    return catalogue.top_products_per_category(shop.lines(), shop.dim_product)


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {sql.SALES_CTE}, ranked AS (
    SELECT product_id, sum(price) AS own, row_number() OVER falling AS revenue_rank,
           sum(own) OVER falling AS so_far, sum(own) OVER () AS whole
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING own > 0
    WINDOW falling AS (ORDER BY sum(price) DESC, product_id)
)
SELECT product_id, own::DOUBLE AS revenue, revenue_rank,
       {sql.safe_divide("so_far", "whole")} AS cumulative_share,
       CASE WHEN (so_far - own) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - own) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


@report
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) or C (the rest)."""
    return catalogue.product_abc_classes(Shop(spark, data_dir).lines())


SELLER_SCORECARD_SQL = f"""
WITH {sql.SALES_CTE}
SELECT seller_id, seller_state, count(order_id) AS item_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(price), 0)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY seller_state ORDER BY coalesce(sum(price), 0) DESC)::INT
           AS state_rank
FROM sellers LEFT JOIN sales USING (seller_id) GROUP BY seller_id, seller_state
"""


@report
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales volume, customer and product counts, revenue and in-state rank."""
    shop = Shop(spark, data_dir)
    return catalogue.seller_scorecard(shop.lines(), shop.dim_seller)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {sql.SALES_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.products_bought_together(Shop(spark, data_dir).lines())


CATEGORY_BASKET_RULES_SQL = f"""
WITH RECURSIVE {sql.CATEGORIZED_CTE}, members AS (
    SELECT DISTINCT order_id, category FROM categorized WHERE category IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) FROM members
), occurrences(order_id, items) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT order_id, list_append(items, category)
    FROM occurrences JOIN members USING (order_id) WHERE category > items[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY items, category) >= greatest(1000, (FROM baskets))
), sets AS (
    SELECT items, count(*) AS n FROM occurrences GROUP BY items
)
SELECT array_to_string(rest.items, '|') AS antecedent, consequent, whole.n AS basket_count,
       whole.n / rest.n AS confidence, confidence / (single.n / (FROM baskets)) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM sets) whole
JOIN sets rest ON rest.items = [item FOR item IN whole.items IF item <> consequent]
JOIN sets single ON single.items = [consequent]
WHERE 4 * whole.n >= rest.n
"""


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories in the same order, for cross-selling."""
    return baskets.category_basket_rules(Shop(spark, data_dir).order_categories)
