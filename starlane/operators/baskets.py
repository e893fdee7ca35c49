"""Market basket analysis: product co-occurrence and category association rules."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.plans.joins import lookup_join
from starlane.plans.scratch import materialize, workspace
from starlane.sources.frames import create_literal_df
from starlane.sources.schemas import DOUBLE, LONG, STRING, build_schema

# Larger baskets are split into blocks of about this many products to spread work across tasks.
BLOCK_PRODUCTS = 256

RULE_SCHEMA = build_schema(
    antecedent=STRING,
    consequent=STRING,
    basket_count=LONG,
    confidence=DOUBLE,
    lift=DOUBLE,
)


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Return each product pair that co-occurs in at least two orders, with its lift.

    Enumerating all pairs per basket would be quadratic in the largest basket size. This uses prefix
    filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) instead: each product's
    largest basket is excluded from candidate generation, since a pair that shares two baskets must
    still co-occur in another. One very large order therefore generates no candidates, and a second
    generates only pairs that belong in the result. Candidates are then checked against the
    excluded baskets, so the counts are exact.
    """
    basket_items, n_baskets = _numbered_baskets(lines)
    product_stats = materialize(
        basket_items.groupBy("product_id").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
    )
    eligible = lookup_join(
        basket_items.where(F.col("size") > 1), product_stats, "product_id", "inner"
    )
    cooccurrences = _pair_cooccurrences(
        eligible.where(F.col("basket") != F.col("largest.basket"))
    )

    basket_lookup = basket_items.select(
        "basket", "product_id", F.lit(1).alias("set_aside")
    )
    pairs = _candidate_pairs(cooccurrences).join(
        basket_lookup, ["basket", "product_id"], "left"
    )
    pair_count = F.col("meetings") + F.coalesce("set_aside", F.lit(0))
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.where(pair_count >= 2).select(
        "product_a",
        "product_b",
        pair_count.alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (pair_count * float(n_baskets) / lift_denominator).alias("lift"),
    )


def _numbered_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`basket`, `product_id`) rows with basket `size`, and the basket count.

    Baskets get a numeric surrogate key, which is far cheaper to shuffle and aggregate than the
    order ID.
    """
    valid_lines = lines.select("order_id", "product_id").where(
        F.col("product_id").isNotNull()
    )
    with workspace(lines.sparkSession) as store:
        order_products = store(valid_lines.distinct())
        sizes = order_products.groupBy("order_id").agg(F.count("*").alias("size"))
        baskets = store(sizes.withColumn("basket", F.monotonically_increasing_id()))
        basket_items = lookup_join(order_products, baskets, "order_id", "inner").drop(
            "order_id"
        )
        return materialize(basket_items), baskets.count()


def _pair_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Return product pairs (`a`, `b`) once per shared basket, using a blocked self-join."""
    n_blocks = F.ceil(F.col("size") / BLOCK_PRODUCTS)
    hashed_block = F.pmod(F.xxhash64("product_id"), n_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))

    def prepare_join_side(name: str, block_a: Column, block_b: Column) -> DataFrame:
        product = F.struct("product_id", "baskets", "largest").alias(name)
        return basket_items.select(
            "basket", block_a.alias("block_a"), block_b.alias("block_b"), product
        )

    pairs = prepare_join_side("a", hashed_block, all_blocks).join(
        prepare_join_side("b", all_blocks, hashed_block),
        ["basket", "block_a", "block_b"],
    )
    return pairs.where(F.col("a.product_id") < F.col("b.product_id")).select("a", "b")


def _candidate_pairs(cooccurrences: DataFrame) -> DataFrame:
    """Count co-occurrences per pair (`meetings`) and add the join key for its excluded basket.

    The join key is (`basket`, `product_id`). Of a pair's two excluded baskets, only the smaller
    can contain both products. If they are the same basket, the less frequent product is looked up
    so that a best seller does not become a hot key.
    """
    should_look_up_b = F.when(
        F.col("a.largest") == F.col("b.largest"),
        F.col("a.baskets") >= F.col("b.baskets"),
    ).otherwise(F.col("a.largest") < F.col("b.largest"))
    pairs = cooccurrences.groupBy(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
    ).agg(
        F.count("*").alias("meetings"),
        F.max("a.baskets").alias("baskets_a"),
        F.max("b.baskets").alias("baskets_b"),
        F.max(F.least("a.largest", "b.largest")["basket"]).alias("basket"),
        F.max(should_look_up_b).alias("seeks_b"),
    )
    lookup_product = F.when(F.col("seeks_b"), F.col("product_b")).otherwise(
        F.col("product_a")
    )
    return pairs.withColumn("product_id", lookup_product).drop("seeks_b")


def category_basket_rules(
    order_categories: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.005,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules between sets of categories from `order_category_sales`.

    A basket contains each category at most once, so the number of categories bounds its size.
    """
    categorized = order_categories.where(F.col("category").isNotNull())
    baskets = categorized.groupBy("order_id").agg(
        F.collect_set("category").alias("items")
    )
    baskets = materialize(baskets.select("items"))
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    if min_count > n_baskets:
        return create_literal_df(baskets.sparkSession, [], RULE_SCHEMA)

    # FP-growth rounds its minimum count up, so subtract 0.5 to allow for floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, minConfidence=min_confidence
    )
    return fp_growth.fit(baskets).associationRules.select(
        F.array_join(F.sort_array("antecedent"), "|").alias("antecedent"),
        F.get("consequent", 0).alias("consequent"),
        F.round(F.col("support") * n_baskets).cast("long").alias("basket_count"),
        "confidence",
        "lift",
    )
