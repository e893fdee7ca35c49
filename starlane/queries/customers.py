"""Customer reports by account (`customer_id`) and by person (`customer_unique_id`)."""

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import customers
from starlane.queries import sql
from starlane.queries.shop import Shop, report

CUSTOMER_PROFILES_SQL = f"""
WITH {sql.PROFILES_CTE} SELECT customer_id, {sql.PROFILE_COLUMNS} FROM profiles
"""


@report
def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segmentation features per account: frequency, total value and average ticket."""
    return customers.customer_profiles(Shop(spark, data_dir).order_sales)


PERSON_PROFILES_SQL = f"""
WITH {sql.SALES_CTE}, {sql.PERSONS_CTE}, profiles AS (
    SELECT customer_unique_id, count(DISTINCT customer_id) AS account_count,
           count(DISTINCT order_id) AS order_count, {sql.PROFILE_MEASURES}
    FROM sales JOIN persons USING (customer_id) GROUP BY customer_unique_id
)
SELECT customer_unique_id, account_count, order_count, {sql.PROFILE_COLUMNS} FROM profiles
"""


@report
def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's profile, aggregated across all their accounts."""
    shop = Shop(spark, data_dir)
    return customers.person_profiles(shop.order_sales, shop["shop_customers"])


RFM_SCORES_SQL = f"""
WITH {sql.SALES_CTE}, {sql.PERSONS_CTE}, profiles AS (
    SELECT customer_unique_id, (max(max(ts::DATE)) OVER () - max(ts::DATE))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0) AS spent,
           count(*) OVER () AS n
    FROM sales JOIN persons USING (customer_id) WHERE ts IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, order_count, spent::DOUBLE AS total_value,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM profiles
"""


@report
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person from 1 to 5 on recency, frequency and monetary value."""
    shop = Shop(spark, data_dir)
    return customers.rfm_scores(
        customers.rfm_profiles(shop.order_sales, shop["shop_customers"])
    )


COHORT_RETENTION_SQL = f"""
WITH {sql.SALES_CTE}, {sql.PERSONS_CTE}, cells AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month,
           datediff('month', joined, ts)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS active_persons, sum(price)::DOUBLE AS revenue
    FROM (SELECT *, min(ts) OVER (PARTITION BY customer_unique_id) AS joined
          FROM sales JOIN persons USING (customer_id) WHERE ts IS NOT NULL)
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_persons,
       max(active_persons) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_persons / cohort_size AS retention, revenue
FROM cells
"""


@report
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by month of first purchase."""
    shop = Shop(spark, data_dir)
    return customers.cohort_retention(shop.order_sales, shop["shop_customers"])


REPEAT_PURCHASE_GAPS_SQL = f"""
WITH {sql.PERSONS_CTE}, gaps AS (
    SELECT customer_unique_id, order_purchase_timestamp::DATE AS bought,
           (bought - lag(bought) OVER (PARTITION BY customer_unique_id ORDER BY bought))::INT AS gap
    FROM shop_orders JOIN persons USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT customer_unique_id, count(*) AS order_count, min(gap) AS min_gap_days,
       median(gap) AS median_gap_days, max(gap) AS max_gap_days, max(bought) AS last_purchase_date
FROM gaps GROUP BY customer_unique_id HAVING count(*) >= 2
"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum days between orders for each repeat buyer."""
    shop = Shop(spark, data_dir)
    return customers.repeat_purchase_gaps(shop.sold, shop["shop_customers"])
