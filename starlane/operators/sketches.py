"""Approximate aggregates using fixed-size, mergeable sketches, for when exact ones cost too much."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import date_of, month_label
from starlane.operators.measures import filter_dated_sales, per_order
from starlane.sources.frames import union_by_name
from starlane.sources.schemas import STRING

# 2^14 registers: 16 kB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of `column` into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), REGISTER_BITS
    )


def text_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute non-null and approximate distinct counts of string columns in one scan per table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(field.name).alias("value_count"),
                F.hll_sketch_estimate(distinct_sketch(field.name)).alias(
                    "distinct_estimate"
                ),
            )
            for field in table.schema
            if field.dataType == STRING
        ]
        summary = table.agg(F.array(*column_stats).alias("columns"))
        return summary.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_by_name(
        profile_table(name, table)
        for name, table in tables.items()
        if any(field.dataType == STRING for field in table.schema)
    )


def daily_buyer_summaries(sales: DataFrame) -> DataFrame:
    """Build one fixed-size summary row per day from line-level sales or `order_sales` output.

    Buyers need a sketch because they can appear on multiple days. Each order belongs to a single
    day, so order counts are additive.
    """
    orders_by_day = per_order(filter_dated_sales(sales)).groupBy(
        date_of("purchased_at").alias("purchase_date")
    )
    return orders_by_day.agg(
        F.sum("item_count").alias("item_count"),
        F.count("*").alias("order_count"),
        distinct_sketch("customer_id").alias("buyers"),
    )


def buyer_rollup(summaries: DataFrame) -> DataFrame:
    """Merge `daily_buyer_summaries` into buyer and order counts by day, month, year and overall."""
    day = F.col("purchase_date").cast("string")
    periods = {
        "day": day,
        "month": month_label("purchase_date"),
        "year": F.substring_index(day, "-", 1),
        "total": F.lit("all"),
    }
    unpivoted = summaries.withColumns(periods).unpivot(
        ["item_count", "order_count", "buyers"], list(periods), "grain", "period"
    )
    return unpivoted.groupBy("grain", "period").agg(
        F.sum("item_count").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
        F.sum("order_count").alias("order_estimate"),
    )


def price_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per `category`. Each estimate is a price present in `lines`."""
    price = F.col("unit_price").cast("double")
    fractions = [percentile / 100 for percentile in percentiles]
    priced_lines = lines.where(F.col("unit_price").isNotNull())
    summaries = priced_lines.groupBy("category").agg(
        F.count("*").alias("price_count"),
        F.percentile_approx(price, fractions, QUANTILE_ACCURACY).alias("prices"),
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices"))
    exploded = summaries.select("*", estimates.alias("percentile", "price_estimate"))
    return exploded.select("category", "percentile", "price_count", "price_estimate")


def frequent_products(lines: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Find products that account for at least `1 / inverse_support` of a month's lines.

    A frequent-items sketch tracks a fixed number of products per month, with an error of at most
    a fifth of that support threshold. Filtering at three quarters of the threshold therefore
    includes every product above the threshold and none below half of it.
    """
    top_k = F.expr(
        f"approx_top_k(product_id, {2 * inverse_support}, {20 * inverse_support})"
    )
    valid_lines = filter_dated_sales(lines).where(F.col("product_id").isNotNull())
    monthly_top_k = valid_lines.groupBy(
        F.trunc(date_of("purchased_at"), "month").alias("month")
    ).agg(F.count("*").alias("month_items"), top_k.alias("best"))
    products = monthly_top_k.select("month", "month_items", F.inline("best"))
    return products.where(
        4 * inverse_support * F.col("count") >= 3 * F.col("month_items")
    ).select(
        month_label("month").alias("purchase_month"),
        F.col("item").alias("product_id"),
        "month_items",
        F.col("count").alias("item_estimate"),
    )
