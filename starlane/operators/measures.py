"""Additive sales measures and their aggregation to reporting grains.

Any operator that takes `sales` accepts line-level rows (the fact table, or `join_sale_lines`) or
any rollup of them that retains its grouping columns. A rollup has `item_count`, `priced_count`
and `revenue`. Starting from the coarsest usable rollup shrinks every shuffle and reduces skew
from very large orders, best-selling products and high-volume customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.money import per_unit, total
from starlane.plans.joins import can_broadcast, lookup_join
from starlane.sources.schemas import LONG, TOTAL, build_schema

MEASURES = build_schema(item_count=LONG, priced_count=LONG, revenue=TOTAL)
REPORTED_MEASURES = build_schema(item_count=LONG, revenue=TOTAL, avg_item_price=TOTAL)

Keys = Sequence[Column | str]


def is_roll_up(sales: DataFrame) -> bool:
    """Return whether `sales` is pre-aggregated rather than line-level."""
    return "priced_count" in sales.columns


def measure_aggregates(sales: DataFrame) -> list[Column]:
    """Return aggregate expressions for the additive measures of `sales` at any grain."""
    if is_roll_up(sales):
        aggs = [F.sum("item_count"), F.sum("priced_count"), total("revenue")]
    else:
        aggs = [F.count("*"), F.count("unit_price"), total("unit_price")]
    return [
        column.alias(name) for column, name in zip(aggs, MEASURES.names, strict=True)
    ]


def roll_up(sales: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    """Aggregate the additive measures and any `extra_aggs` by `keys`."""
    return sales.groupBy(*keys).agg(*measure_aggregates(sales), *extra_aggs)


def with_average(totals: DataFrame) -> DataFrame:
    """Add `avg_item_price` after `revenue` and drop `priced_count` from a rollup."""
    columns: list[Column | str] = [
        name for name in totals.columns if name != "priced_count"
    ]
    average = per_unit("revenue", "priced_count").alias("avg_item_price")
    columns.insert(columns.index("revenue") + 1, average)
    return totals.select(*columns)


def sales_by(sales: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    """Compute item count, revenue and average price by `keys`, ignoring freight and payments."""
    return with_average(roll_up(sales, keys, *extra_aggs))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null purchase timestamp."""
    return sales.where(F.col("purchased_at").isNotNull())


def order_totals(order_items: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the measures by order and any `extra_keys`, regardless of order status."""
    return roll_up(
        order_items.withColumnRenamed("price", "unit_price"), ["order_id", *extra_keys]
    )


def order_sales(order_items: DataFrame, sold_orders: DataFrame) -> DataFrame:
    """Return one row per sold order that has lines. Pre-aggregating makes the join one-to-one."""
    return order_totals(order_items).join(sold_orders, "order_id")


def order_category_sales(
    order_items: DataFrame, sold_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return one row per sold order and category, bounding rows per order by the category count."""
    lines = lookup_join(
        order_items, dim_product.select("product_id", "category"), "product_id"
    )
    return order_totals(lines, "category").join(sold_orders, "order_id")


def per_order(sales: DataFrame) -> DataFrame:
    """Aggregate line-level sales to one row per order; return `order_sales` output unchanged."""
    if is_roll_up(sales):
        return sales
    return roll_up(sales, ["order_id", "customer_id", "purchased_at"])


def category_sales(
    sales: DataFrame, dim_product: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate the measures by category. Products not in the dimension get a null category."""
    categories = dim_product.select("product_id", "category")
    if can_broadcast(categories):
        categories = F.broadcast(categories)
    else:
        sales = roll_up(sales, ["product_id", *extra_keys])
    return roll_up(
        sales.join(categories, "product_id", "left"), ["category", *extra_keys]
    )
