"""Sales KPI and trend reports."""

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import sales, trends
from starlane.operators.star import build_time_dimension
from starlane.queries import sql
from starlane.queries.shop import Shop, report

TOP_CATEGORIES_SQL = f"""
WITH {sql.CATEGORIZED_CTE}
SELECT category,
       row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, category NULLS LAST)::INT
           AS revenue_rank,
       {sql.SALES_MEASURES}
FROM categorized GROUP BY category QUALIFY revenue_rank <= 10
"""


@report
def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by revenue from delivered orders."""
    shop = Shop(spark, data_dir)
    return sales.top_categories(shop.lines(), shop.dim_product)


MONTHLY_SALES_SQL = f"""
WITH {sql.SALES_CTE}
SELECT year(ts)::INT AS year, month(ts)::INT AS month, {sql.SALES_MEASURES} FROM sales GROUP BY 1, 2
"""


@report
def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month."""
    return sales.monthly_sales(Shop(spark, data_dir).order_sales)


MONTHLY_SALES_VIA_DIM_SQL = MONTHLY_SALES_SQL


@report
def monthly_sales_via_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month using the time dimension."""
    shop = Shop(spark, data_dir)
    return sales.monthly_sales(
        shop.order_sales, build_time_dimension(shop["shop_orders"])
    )


SALES_KPIS_SQL = f"""
WITH {sql.SALES_CTE}
SELECT {sql.SALES_MEASURES}, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       {sql.divide_to_cents("sum(price)", "count(DISTINCT order_id)")}::DOUBLE AS avg_order_value
FROM sales
"""


@report
def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order and customer counts, average item price and average order value."""
    return sales.sales_kpis(Shop(spark, data_dir).order_sales)


CALENDAR_DRILLDOWN_SQL = f"""
WITH {sql.SALES_CTE}
SELECT CASE grouping(year, quarter, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total' END AS grain,
       year, quarter, month, day, {sql.SALES_MEASURES}, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(ts)::INT AS year, quarter(ts)::INT AS quarter, month(ts)::INT AS month,
             day(ts)::INT AS day FROM sales WHERE ts IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month, day) HAVING count(*) > 0
"""


@report
def calendar_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and exact customer counts by day, month, quarter, year and grand total."""
    return trends.calendar_drilldown(Shop(spark, data_dir).order_sales)


WEEKDAY_SALES_SQL = f"""
WITH {sql.SALES_CTE}
SELECT year(ts)::INT AS year, (dayofweek(ts) + 1)::INT AS day_of_week,
       CASE WHEN isodow(ts) > 5 THEN 'Fin de semana' ELSE 'Día hábil' END AS day_type,
       {sql.SALES_MEASURES}, count(DISTINCT ts::DATE) AS selling_days,
       {sql.divide_to_cents("sum(price)", "count(DISTINCT ts::DATE)")}::DOUBLE AS revenue_per_day
FROM sales WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


@report
def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, day of week and day type (weekday or weekend)."""
    return trends.aggregate_weekday_sales(Shop(spark, data_dir).order_sales)


MONTHLY_GROWTH_SQL = f"""
WITH {sql.SALES_CTE}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS m
    FROM sales
), filled AS (
    SELECT m, count(order_id) AS item_count, coalesce(sum(price), 0) AS amount,
           lag(amount) OVER (ORDER BY m) AS month_base,
           lag(amount, 12) OVER (ORDER BY m) AS year_base
    FROM months LEFT JOIN sales ON date_trunc('month', ts) = m GROUP BY m
)
SELECT year(m)::INT AS year, month(m)::INT AS month, item_count, amount::DOUBLE AS revenue,
       {sql.safe_divide("amount - month_base", "month_base")} AS month_growth,
       {sql.safe_divide("amount - year_base", "year_base")} AS year_growth,
       sum(amount) OVER (PARTITION BY year(m) ORDER BY m)::DOUBLE AS ytd_revenue
FROM filled
"""


@report
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales with MoM growth, YoY growth and year-to-date revenue."""
    return trends.monthly_growth(Shop(spark, data_dir).order_sales)


ROLLING_DAILY_SALES_SQL = f"""
WITH {sql.CATEGORIZED_CTE}, days AS (
    SELECT category, ts::DATE AS purchase_date, count(*) AS item_count,
           coalesce(sum(price), 0) AS amount
    FROM categorized WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT category, purchase_date, item_count, amount::DOUBLE AS revenue,
       sum(amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
       sum(amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d
FROM days WINDOW by_day AS (PARTITION BY category ORDER BY purchase_date)
"""


@report
def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with trailing 7-day and 28-day totals."""
    shop = Shop(spark, data_dir)
    return trends.compute_rolling_daily_sales(shop.lines(), shop.dim_product)


CATEGORY_TREND_FORECAST_SQL = f"""
WITH {sql.CATEGORIZED_CTE}, numbered AS (
    SELECT category, price, datediff('month', min(ts) OVER (), ts) AS x
    FROM categorized WHERE ts IS NOT NULL
), series AS (
    SELECT category, x, coalesce(sum(price), 0) AS y FROM (
        FROM numbered UNION ALL BY NAME
        SELECT category, unnest(range((SELECT max(x) + 1 FROM numbered))) AS x
        FROM (SELECT DISTINCT category FROM numbered))
    GROUP BY category, x
)
SELECT category, count(*)::INT AS month_count,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
       intercept + slope * month_count AS next_month_revenue
FROM series GROUP BY category
"""


def category_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each category's monthly revenue and forecast the next month."""
    shop = Shop(spark, data_dir)
    return trends.forecast_category_trend(shop.lines(), shop.dim_product)
