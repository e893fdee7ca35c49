"""Check that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlane.operators import sketches
from starlane.queries import estimates, sql
from starlane.queries.audit import COLUMN_PROFILE_SQL
from starlane.segmentation.model import REFERENCE_CENTROIDS
from starlane.segmentation.silhouette import estimate_euclidean_silhouette
from tests import clusters
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality_within_error_bounds(spark, shop):
    exact_sql = f"""SELECT table_name, column_name, row_count - null_count, distinct_count
                FROM ({COLUMN_PROFILE_SQL}) WHERE blank_count IS NOT NULL"""
    expected = [
        (*row[:3], approx_count(row[3]))
        for row in collect_sorted_rows(run_sql(shop, exact_sql))
    ]
    assert (
        collect_sorted_rows(estimates.approx_column_cardinality(spark, shop))
        == expected
    )


def test_cardinality_beyond_sketch_capacity(spark):
    ids = spark.range(900_000).select(
        (F.col("id") % 300_000).cast("string").alias("code")
    )
    assert collect_sorted_rows(sketches.text_cardinalities({"t": ids})) == [
        ("t", "code", 900_000, approx_count(3e5))
    ]


def test_buyer_rollup_within_error_bounds(spark, shop):
    exact_sql = f"""
        WITH {sql.SALES_CTE}
        SELECT grain, period, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['day', 'month', 'year', 'total']) AS grain,
                     unnest([(ts::TEXT)[:10], (ts::TEXT)[:7], (ts::TEXT)[:4], 'all']) AS period
              FROM sales WHERE ts IS NOT NULL)
        GROUP BY 1, 2"""
    expected = [
        (*r[:3], approx_count(r[3]), approx_count(r[4]))
        for r in collect_sorted_rows(run_sql(shop, exact_sql))
    ]
    assert collect_sorted_rows(estimates.approx_buyer_rollup(spark, shop)) == expected


def assert_quantiles_close(actual, prices_by_category):
    assert len(actual) == 5 * len(prices_by_category)
    for category, percentile, count, estimate in actual:
        sorted_prices = prices_by_category[category]
        min_rank = bisect_left(sorted_prices, estimate) + 1
        max_rank = bisect_right(sorted_prices, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_prices)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_price_quantiles_within_error_bounds(spark, shop):
    exact_sql = f"""WITH {sql.CATEGORIZED_CTE} SELECT category, list(price::DOUBLE ORDER BY price)
                FROM categorized WHERE price IS NOT NULL GROUP BY 1"""
    actual = collect_sorted_rows(estimates.approx_price_quantiles(spark, shop))
    assert_quantiles_close(actual, dict(collect_sorted_rows(run_sql(shop, exact_sql))))


def test_quantiles_beyond_sketch_capacity(spark):
    price = (F.col("id") * 7919 % 200_000).alias("unit_price")
    lines = spark.range(200_000, numPartitions=9).select(
        F.lit("a").alias("category"), price
    )
    assert_quantiles_close(
        collect_sorted_rows(sketches.price_quantiles(lines)), {"a": range(200_000)}
    )


def assert_frequent_counts_close(actual, exact_counts):
    monthly_totals = pd.Series(exact_counts).groupby(level=0).sum()
    required_keys = {
        key
        for key, count in exact_counts.items()
        if 100 * count >= monthly_totals[key[0]]
    }
    assert required_keys <= {row[:2] for row in actual}
    for month, product, total, estimate in actual:
        assert total == monthly_totals[month]
        assert 200 * exact_counts[month, product] >= total
        assert 200 * abs(estimate - exact_counts[month, product]) <= total


def test_frequent_products_within_error_bounds(spark, shop):
    exact_sql = f"""WITH {sql.SALES_CTE} SELECT strftime(ts, '%Y-%m'), product_id, count(*) FROM sales
                WHERE ts IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(shop, exact_sql))
    }
    assert_frequent_counts_close(
        collect_sorted_rows(estimates.approx_frequent_products(spark, shop)),
        exact_counts,
    )


def test_frequent_products_beyond_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 300 IN (1, 2, 4) THEN 'borderline'
                      WHEN id % 300 = 5 THEN 'minor' ELSE string(id) END AS product_id"""
    timestamp_expr = "timestamp_ntz'2024-05-01 00:00:00' AS purchased_at"
    lines = spark.range(150_000, numPartitions=5).selectExpr(
        product_expr, timestamp_expr
    )
    exact_counts = {
        ("2024-05", name): n
        for name, n in collect_sorted_rows(lines.groupBy("product_id").count())
    }
    actual = collect_sorted_rows(sketches.frequent_products(lines))
    assert_frequent_counts_close(actual, exact_counts)
    assert [row[1] for row in actual] == ["borderline", "hit"]


def assert_silhouettes_close(actual, points, labels):
    scores = clusters.silhouette_scores(points, labels, squared=False)
    assert collect_sorted_rows(actual) == [
        (j, (labels == j).sum(), pytest.approx(scores[labels == j].mean(), abs=0.03))
        for j in np.unique(labels)
    ]


def test_euclidean_silhouette_within_error_bounds(spark, shop):
    points = clusters.standardised(
        clusters.load_priced_profiles(shop)[clusters.FEATURES]
    )
    labels = clusters.squared_distances(points, REFERENCE_CENTROIDS).argmin(axis=1)
    assert_silhouettes_close(
        estimates.approx_plain_silhouette(spark, shop), points, labels
    )


def test_euclidean_silhouette_with_heavy_tails_duplicates_and_singleton_cluster(spark):
    rng = np.random.default_rng(3)
    cluster_points = [
        rng.pareto(0.9, (900, 3)),
        np.vstack([rng.normal(-2, 0.5, (900, 3)), [[-4000, 0, 0]]]),
        np.full((300, 3), -1.0),
        np.array([[0.0, 9.0, -9.0]]),
    ]
    points = np.vstack(cluster_points)
    labels = np.repeat(range(4), [len(cluster) for cluster in cluster_points])
    segmented = pd.DataFrame(points, columns=clusters.SCALED_FEATURES).assign(
        segment=labels
    )
    assert_silhouettes_close(
        estimate_euclidean_silhouette(spark.createDataFrame(segmented)), points, labels
    )


def test_euclidean_silhouette_is_null_for_single_segment(spark):
    single_segment = pd.DataFrame(np.eye(3), columns=clusters.SCALED_FEATURES).assign(
        segment=1
    )
    assert collect_sorted_rows(
        estimate_euclidean_silhouette(spark.createDataFrame(single_segment))
    ) == [(1, 3, None)]
