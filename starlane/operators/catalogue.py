"""Rankings of products and sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.labels import first_matching_label
from starlane.functions.money import ratio, total
from starlane.operators.measures import roll_up
from starlane.plans.joins import key_join, lookup_join
from starlane.plans.ordered import OrderedGroups, group_sum, exclusive_running_sum
from starlane.plans.picks import get_top_n_rows
from starlane.plans.scratch import materialize


def _product_sales(sales: DataFrame) -> DataFrame:
    return roll_up(sales.where(F.col("product_id").isNotNull()), ["product_id"])


def top_products_per_category(
    sales: DataFrame, dim_product: DataFrame, n: int = 5
) -> DataFrame:
    """Return each category's top `n` products by revenue, with their share of category revenue."""
    categories = dim_product.select("product_id", "category")
    products = materialize(_product_sales(sales).join(categories, "product_id", "left"))
    order_by = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    top_products = get_top_n_rows(products, ["category"], order_by, n, "revenue_rank")
    totals = products.groupBy("category").agg(
        total("revenue").alias("category_revenue")
    )
    return key_join(top_products, totals, "category", "inner", nulls_match=True).select(
        "category",
        "revenue_rank",
        "product_id",
        "item_count",
        "revenue",
        ratio("revenue", "category_revenue").alias("category_share"),
    )


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign their ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue")
    products = _product_sales(sales).where(revenue > 0).select("product_id", "revenue")
    ranked = OrderedGroups.of(
        products, [], [revenue.desc(), "product_id"]
    ).with_columns(
        products_above=exclusive_running_sum(F.lit(1)),
        above=exclusive_running_sum(revenue),
        whole=group_sum(revenue),
    )
    prior_sum = F.col("above")
    grand_total = F.col("whole")
    classes = [
        ("A", prior_sum * 100 < grand_total * a_percent),
        ("B", prior_sum * 100 < grand_total * b_percent),
    ]
    return ranked.rows.select(
        "product_id",
        "revenue",
        (F.col("products_above") + 1).alias("revenue_rank"),
        ratio(prior_sum + revenue, grand_total).alias("cumulative_share"),
        first_matching_label(classes, "C").alias("abc_class"),
    )


def seller_scorecard(lines: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Return each seller's sales metrics and revenue rank within its state. Ties share a rank."""
    metrics = {
        "item_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "customer_count": F.count_distinct("customer_id"),
        "product_count": F.count_distinct("product_id"),
        "revenue": total("unit_price"),
    }
    totals = lines.groupBy("seller_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    sellers = dim_seller.select("seller_id", "seller_state").join(
        totals, "seller_id", "left"
    )
    sellers = materialize(sellers.fillna(0, list(metrics)))

    # Rank distinct revenues so that large ties, such as sellers with no sales, collapse to one row.
    rank_keys = ["seller_state", "revenue"]
    histogram = OrderedGroups.of(
        sellers.groupBy(*rank_keys).count(), rank_keys[:1], [F.desc("revenue")]
    )
    histogram = histogram.with_columns(above=exclusive_running_sum(F.col("count"))).rows
    ranks = histogram.select(
        *rank_keys, (F.col("above") + 1).cast("int").alias("state_rank")
    )
    return lookup_join(sellers, ranks, rank_keys, nulls_match=True)
