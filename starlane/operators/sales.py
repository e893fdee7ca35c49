"""Core sales reports: top categories, the monthly trend and dashboard KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import month_label
from starlane.functions.labels import grain_name
from starlane.functions.money import per_unit
from starlane.operators.measures import (
    category_sales,
    measure_aggregates,
    per_order,
    roll_up,
    sales_by,
    with_average,
)
from starlane.plans.picks import get_top_n_rows


def rank_categories(
    totals: DataFrame, partition_by: Sequence[str], n: int | None = None
) -> DataFrame:
    """Add `revenue_rank` within each group, breaking ties by name. Keep the top `n` if given."""
    order_by = [F.desc_nulls_last("revenue"), F.asc_nulls_last("category")]
    return get_top_n_rows(totals, partition_by, order_by, n, "revenue_rank")


def top_categories(sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` categories by revenue."""
    ranked = with_average(rank_categories(category_sales(sales, dim_product), [], n))
    return ranked.select(
        "category", "revenue_rank", "item_count", "revenue", "avg_item_price"
    )


def monthly_sales(sales: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Aggregate sales by month. Undated sales get a null month; empty months are omitted.

    Year and month are derived from the purchase timestamp. Pass `dim_time` only if it defines a
    custom calendar, such as a fiscal one.
    """
    if dim_time is None:
        year = F.year("purchased_at")
        month = F.month("purchased_at")
        return sales_by(sales, [year.alias("year"), month.alias("month")])
    timestamp_totals = roll_up(sales, [F.col("purchased_at").alias("ts")])
    return sales_by(timestamp_totals.join(dim_time, "ts", "left"), ["year", "month"])


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Compute a single row of KPIs from line-level sales or `order_sales` output."""
    kpis = sales_by(
        per_order(sales),
        [],
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    kpis = kpis.fillna(0, "item_count")
    return kpis.withColumn("avg_order_value", per_unit("revenue", "order_count"))


def sales_cube(order_categories: DataFrame) -> DataFrame:
    """Aggregate sales and distinct order counts overall, by month, by category and by both.

    Takes `order_category_sales` output. An order belongs to one month but may span categories.
    Flagging one row per order makes the distinct counts additive, so the cube runs on a small
    pre-aggregated table.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    month_category_totals = roll_up(
        order_categories.withColumn("leads", is_first_row),
        [month_label("purchased_at").alias("purchase_month"), "category"],
        F.count("*").alias("orders"),
        F.count_if("leads").alias("leading_orders"),
    )
    order_count = F.when(F.grouping("category") == 0, F.sum("orders")).otherwise(
        F.sum("leading_orders")
    )
    cube = month_category_totals.cube("purchase_month", "category").agg(
        grain_name({0: "month_category", 1: "month", 2: "category", 3: "total"}),
        *measure_aggregates(month_category_totals),
        order_count.alias("order_count"),
    )
    return with_average(cube).select(
        "grain",
        "purchase_month",
        "category",
        "item_count",
        "revenue",
        "avg_item_price",
        "order_count",
    )
