"""Time-series sales reports.

Every window here runs over rows pre-aggregated by day or month, so its size is bounded by the
date range regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import DAY_TYPE_LABELS, date_of, day_type, month_number
from starlane.functions.labels import grain_name
from starlane.functions.money import per_unit, ratio, total_or_zero
from starlane.operators.measures import (
    REPORTED_MEASURES,
    category_sales,
    filter_dated_sales,
    measure_aggregates,
    roll_up,
    sales_by,
    with_average,
)

_DATE_PART_FUNCTIONS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.day,
}

# The grouping IDs of a rollup over the four calendar fields.
_GRAIN_BY_GROUPING_ID = {
    0b0000: "day",
    0b0001: "month",
    0b0011: "quarter",
    0b0111: "year",
    0b1111: "total",
}


def calendar_drilldown(sales: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct buyer counts overall and by year, quarter, month and day.

    Each buyer is counted on their first purchase date in each period. This makes the counts
    additive across days and avoids a distinct aggregation over five copies of the data.
    """
    customer_days = roll_up(
        filter_dated_sales(sales),
        ["customer_id", date_of("purchased_at").alias("date")],
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    customer_days = customer_days.withColumn("before", previous_date)

    is_first_purchase = F.col("before").isNull()
    first_in_period = {"day": F.lit(True), "total": is_first_purchase} | {
        period: is_first_purchase | (F.col("before") < F.trunc("date", period))
        for period in ("month", "quarter", "year")
    }
    buyer_counts = [
        F.count_if(is_first).alias(f"{grain}_buyers")
        for grain, is_first in first_in_period.items()
    ]
    daily_totals = roll_up(
        customer_days,
        [part("date").alias(name) for name, part in _DATE_PART_FUNCTIONS.items()],
        *buyer_counts,
    )

    grain_counts = [
        F.when(F.grouping_id() == i, F.sum(f"{g}_buyers"))
        for i, g in _GRAIN_BY_GROUPING_ID.items()
    ]
    period_totals = daily_totals.rollup(*_DATE_PART_FUNCTIONS).agg(
        grain_name(_GRAIN_BY_GROUPING_ID),
        *measure_aggregates(daily_totals),
        F.coalesce(*grain_counts).alias("customer_count"),
    )
    return with_average(period_totals).select(
        "grain", *_DATE_PART_FUNCTIONS, *REPORTED_MEASURES.names, "customer_count"
    )


def aggregate_weekday_sales(
    sales: DataFrame, labels: tuple[str, str] = DAY_TYPE_LABELS
) -> DataFrame:
    """Aggregate sales by year and day of week, with the average revenue per day that had sales."""
    daily_totals = roll_up(
        filter_dated_sales(sales), [date_of("purchased_at").alias("date")]
    )
    keys = [
        F.year("date").alias("year"),
        F.dayofweek("date").alias("day_of_week"),
        day_type(F.dayofweek("date"), labels).alias("day_type"),
    ]
    weekday_totals = sales_by(daily_totals, keys, F.count("*").alias("selling_days"))
    return weekday_totals.withColumn(
        "revenue_per_day", per_unit("revenue", "selling_days")
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales with MoM growth, YoY growth and year-to-date revenue."""
    month = F.col("month_no")
    month_window = Window.orderBy("month_no")
    monthly_totals = roll_up(
        filter_dated_sales(sales), [month_number("purchased_at").alias("month_no")]
    )
    months_to_next = F.coalesce(F.lead(month).over(month_window) - month, F.lit(1))
    month_offsets = F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    exploded = monthly_totals.withColumn("span", months_to_next).withColumn(
        "step", month_offsets
    )

    def zero_fill(name: str) -> Column:
        return F.coalesce(F.when(F.col("step") == 0, F.col(name)), F.lit(0)).alias(name)

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue", lag_months).over(month_window)
        return ratio(F.col("revenue") - prior_revenue, prior_revenue)

    gap_filled = exploded.select(
        (month + F.col("step")).alias("month_no"),
        zero_fill("item_count"),
        zero_fill("revenue"),
    )
    year = F.floor(month / 12).cast("int")
    return gap_filled.select(
        year.alias("year"),
        (F.pmod(month, 12) + 1).alias("month"),
        "item_count",
        "revenue",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum("revenue").over(month_window.partitionBy(year)).alias("ytd_revenue"),
    )


def compute_rolling_daily_sales(
    sales: DataFrame, dim_product: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily sales per category, with rolling revenue over `window_sizes` calendar days."""
    sales = filter_dated_sales(sales).withColumn(
        "purchase_date", date_of("purchased_at")
    )
    daily_totals = category_sales(sales, dim_product, "purchase_date").fillna(
        0, "revenue"
    )
    date_window = Window.partitionBy("category").orderBy(F.unix_date("purchase_date"))
    rolling_sums = {
        f"revenue_{days}d": F.sum("revenue").over(date_window.rangeBetween(1 - days, 0))
        for days in window_sizes
    }
    return daily_totals.drop("priced_count").withColumns(rolling_sums)


def forecast_category_trend(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fit a least-squares line to each category's monthly revenue and forecast the next month.

    A month without sales counts as 0 and adds nothing to the sums, so no gap filling is needed.
    The numerators use decimal arithmetic, so a flat trend has a slope of exactly zero.
    """
    sales = filter_dated_sales(sales).withColumn(
        "month_no", month_number("purchased_at")
    )
    category_stats = (
        category_sales(sales, dim_product, "month_no")
        .groupBy("category")
        .agg(
            total_or_zero("revenue").alias("level"),
            F.coalesce(F.sum(F.col("revenue") * F.col("month_no")), F.lit(0)).alias(
                "moment"
            ),
            F.min("month_no").alias("first"),
            F.max("month_no").alias("last"),
        )
    )
    global_window = Window.partitionBy()
    category_stats = category_stats.withColumns(
        {
            "first": F.min("first").over(global_window),
            "last": F.max("last").over(global_window),
        }
    )

    first_month = F.col("first")
    last_month = F.col("last")
    total_revenue = F.col("level")
    n = (last_month - first_month + 1).cast("long")
    scaled_covariance = 2 * F.col("moment") - (first_month + last_month) * total_revenue
    trend_columns = {
        "slope": ratio(6 * scaled_covariance, n * (n * n - 1)),
        "intercept": ratio(
            (n + 1) * total_revenue - 3 * scaled_covariance, n * (n + 1)
        ),
        "next_month_revenue": ratio(
            (n - 1) * total_revenue + 3 * scaled_covariance, n * (n - 1)
        ),
    }
    return category_stats.select(
        "category",
        n.cast("int").alias("month_count"),
        *[F.when(n > 1, value).alias(name) for name, value in trend_columns.items()],
    )
