"""Tests that market basket analysis stays exact and avoids pair explosion on very large baskets."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from starlane.operators import baskets
from tests.support import get_executed_plan, collect_sorted_rows


def make_order_lines(spark, order_baskets, item_column="product_id"):
    rows = [
        (f"o{i}", item) for i, basket in enumerate(order_baskets) for item in basket
    ]
    return spark.createDataFrame(rows, f"order_id string, {item_column} string")


def test_pairs_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 4)
    rng = random.Random(5)
    products = [f"p{i}" for i in range(60)]
    order_baskets = [
        rng.sample(products, size) for size in [50, 30, 30, 9, *[1, 2, 3, 3] * 20]
    ]
    item_counts = Counter(item for basket in order_baskets for item in basket)
    pair_counts = Counter(
        pair for basket in order_baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            pytest.approx(n * len(order_baskets) / (item_counts[a] * item_counts[b])),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]
    assert (
        sorted(
            collect_sorted_rows(
                baskets.products_bought_together(make_order_lines(spark, order_baskets))
            )
        )
        == expected
    )


def test_full_catalogue_order_does_not_cause_pair_explosion(spark):
    """Generating all 45 billion pairs for this order would never finish."""
    large_order_df = spark.range(300_000).selectExpr(
        "'all' AS order_id", "concat('p', id) AS product_id"
    )
    lines_df = large_order_df.union(
        make_order_lines(spark, [["p1", "p2"], ["p3", "other"]])
    )
    assert collect_sorted_rows(baskets.products_bought_together(lines_df)) == [
        ("p1", "p2", 2, 2, 2, 1.5)
    ]


def test_pairs_are_hash_aggregated_by_product_keys_without_order_id(spark, as_at_scale):
    plan = get_executed_plan(
        baskets.products_bought_together(make_order_lines(spark, [["p1", "p2"]] * 2))
    )
    assert re.search(r"HashAggregate\(keys=\[\w+#\d+, \w+#\d+\]", plan)
    assert "order_id" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(("others", "rules"), [(1393, 2), (1394, 0)])
def test_support_threshold_is_exact(spark, others, rules):
    lines_df = make_order_lines(
        spark, [["a", "b"]] * 7 + [["c"]] * others + [[None]], "category"
    )
    assert baskets.category_basket_rules(lines_df).count() == rules
