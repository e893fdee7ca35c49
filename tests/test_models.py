"""Test fitted segmentation models against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from starlane.operators.customers import RFM_FEATURES
from starlane.queries import models, refresh, segments, sql
from starlane.queries.customers import CUSTOMER_PROFILES_SQL, RFM_SCORES_SQL
from starlane.queries.directory import get_all_reports, get_equivalent_sql
from starlane.queries.sales import MONTHLY_SALES_SQL, TOP_CATEGORIES_SQL
from starlane.queries.shop import Shop
from starlane.segmentation import fitting
from starlane.segmentation.fitting import (
    assemble_features,
    fit_segments,
    refit_segments,
)
from starlane.segmentation.model import (
    REFERENCE_CENTROIDS,
    SegmentModel,
    assign_to_centroids,
)
from starlane.segmentation.per_group import fit_segments_per_group
from starlane.segmentation.reports import (
    with_segment_names,
    find_segment_outliers,
    segment_summary,
)
from starlane.segmentation.scaling import standardize
from starlane.segmentation.silhouette import silhouette
from tests import clusters
from tests.clusters import SCALED_FEATURES, FEATURES
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

PROFILE_SCHEMA = (
    "customer_id string, frequency long, total_value double, avg_item_price double"
)


@pytest.fixture(params=["sample_shop", "odd_shop", "tiny_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(shop):
    return clusters.standardised(clusters.load_priced_profiles(shop)[FEATURES])


def make_profiles(spark, rows):
    profile_rows = [
        (customer_id, count, count * float(price), float(price))
        for customer_id, count, price in rows
    ]
    return spark.createDataFrame(profile_rows, PROFILE_SCHEMA)


def test_centroids_converge_with_correct_counts_and_costs(spark, shop, points):
    actual = models.segment_centroids(spark, shop).orderBy("segment").toPandas()
    labels, min_sq_distances = clusters.assert_centroids_converged(
        points, actual[SCALED_FEATURES], 0.01
    )
    assert actual.segment.tolist() == [0, 1, 2]
    assert actual.customer_count.tolist() == np.bincount(labels).tolist()
    assert actual.cost.to_numpy() == pytest.approx(
        np.bincount(labels, min_sq_distances)
    )


def test_customer_segment_labels_converge(spark, shop):
    result = models.customer_segments(spark, shop).toArrow()
    assert_same_rows(result.drop(["segment"]), run_sql(shop, CUSTOMER_PROFILES_SQL))
    actual = result.to_pandas()
    assert (actual.segment.isna() == actual.total_value.isna()).all()
    clusters.assert_labels_converged(
        actual.dropna()[FEATURES], actual.dropna().segment, 0.01
    )


def test_warm_refit_matches_reference_lloyd_algorithm(spark, shop, points):
    centroids, iterations, shift = np.array(REFERENCE_CENTROIDS), 0, 1
    while iterations < 20 and shift > 1e-4:
        labels = clusters.squared_distances(points, centroids).argmin(axis=1)
        new_centroids = [
            points[labels == j].mean(axis=0) if j in labels else centroids[j]
            for j in range(3)
        ]
        shift = np.linalg.norm(new_centroids - centroids, axis=1).max()
        centroids, iterations = np.array(new_centroids), iterations + 1
    sizes = np.bincount(
        clusters.squared_distances(points, centroids).argmin(axis=1), minlength=3
    )
    expected = [(j, *centroids[j], sizes[j], iterations) for j in range(3)]
    actual = collect_sorted_rows(models.segment_warm_refit(spark, shop))
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9, abs=1e-9)


def test_k_sweep_reports_correct_costs_and_silhouettes(spark, shop, points):
    actual = models.segment_count_sweep(spark, shop).orderBy("k", "segment").toPandas()
    assert actual.k.unique().tolist() == list(
        range(2, min(8, len(np.unique(points, axis=0))) + 1)
    )
    for k, fit in actual.groupby("k"):
        labels, min_sq_distances = clusters.assert_centroids_converged(
            points, fit[SCALED_FEATURES], 0.05
        )
        assert fit.segment.tolist() == list(range(k))
        assert fit.customer_count.tolist() == np.bincount(labels).tolist()
        assert fit.cost.to_numpy() == pytest.approx(min_sq_distances.sum(), abs=1e-6)
        score = clusters.silhouette_scores(points, labels, squared=True).mean()
        assert fit.silhouette.to_numpy() == pytest.approx(score)
    assert (actual.is_best == (actual.k == actual.k[actual.silhouette.idxmax()])).all()


def test_saved_model_scores_with_training_statistics(spark, shop):
    training_sql = f"""WITH {sql.SALES_CTE} SELECT customer_id, {sql.PROFILE_MEASURES} FROM sales
               WHERE ts < '2025-01-01' GROUP BY 1 HAVING count(price) > 0"""
    training = run_sql(shop, training_sql).to_pandas()
    profiles = clusters.load_priced_profiles(shop)
    actual = (
        models.segment_model_scoring(spark, shop)
        .toPandas()
        .merge(profiles, how="outer")
    )
    assert len(actual) == len(profiles)
    assert (actual.in_training == actual.customer_id.isin(training.customer_id)).all()

    scaled = clusters.standardised(actual[FEATURES], like=training[FEATURES])
    assert actual[SCALED_FEATURES].to_numpy() == pytest.approx(scaled, abs=1e-9)
    centroids = actual.sort_values("segment")[
        [f"centre_{f}" for f in FEATURES]
    ].drop_duplicates()
    nearest = clusters.squared_distances(scaled, centroids).argmin(axis=1)
    assert (actual.segment == np.unique(actual.segment)[nearest]).all()
    clusters.assert_centroids_converged(
        clusters.standardised(training[FEATURES]), centroids, 0.01
    )


def test_persons_are_segmented_by_rfm_features(spark, shop):
    result = models.rfm_person_segments(spark, shop).toArrow()
    assert_same_rows(
        result.drop(["segment"]), run_sql(shop, RFM_SCORES_SQL).select(range(4))
    )
    actual = result.to_pandas()
    clusters.assert_labels_converged(actual[list(RFM_FEATURES)], actual.segment, 0.05)


def assert_state_segments_converged(spark, shop):
    state_profiles_sql = f"""WITH {sql.PROFILES_CTE}, {sql.ACCOUNTS_CTE}
                 SELECT customer_id, state, {sql.PROFILE_COLUMNS}
                 FROM profiles LEFT JOIN accounts USING (customer_id)
                 WHERE total_value IS NOT NULL"""
    result = models.segments_per_state(spark, shop).toArrow()
    assert_same_rows(result.drop(["segment"]), run_sql(shop, state_profiles_sql))
    for _, state_profiles in result.to_pandas().groupby("state", dropna=False):
        clusters.assert_labels_converged(
            state_profiles[FEATURES], state_profiles.segment, 0.05
        )


def test_segments_converge_per_state(spark, shop):
    assert_state_segments_converged(spark, shop)


def test_state_segments_converge_without_broadcast(spark, odd_shop, as_at_scale):
    assert_state_segments_converged(spark, odd_shop)


def test_stability_orders_labels_by_feature_means(spark, shop):
    profiles = clusters.load_priced_profiles(shop)
    actual = (
        models.segment_stability(spark, shop).toPandas().merge(profiles, how="outer")
    )
    assert len(actual) == len(profiles)
    for fit_index in range(5):
        labels = actual.segments.str[fit_index].astype(int)
        clusters.assert_labels_converged(actual[FEATURES], labels, 0.05)
        means = actual[FEATURES].groupby(labels).mean().to_numpy().tolist()
        assert means == sorted(means)
    expected_agreement = [
        max(map(digits.count, digits)) / 5 for digits in actual.segments
    ]
    assert actual.agreement.tolist() == expected_agreement


def test_segment_feed_summarizes_all_customers(spark, shop, points):
    raw_features = clusters.load_priced_profiles(shop)[FEATURES]
    actual = refresh.dashboard_segment_feed(spark, shop).orderBy("segment").toPandas()
    means = actual[["avg_frequency", "avg_total_value", "avg_item_price"]]
    assert actual.customer_count.sum() == len(raw_features)
    overall_means = np.average(means, axis=0, weights=actual.customer_count)
    assert overall_means == pytest.approx(raw_features.mean().to_numpy(), abs=0.01)
    labels = clusters.squared_distances(
        points, clusters.standardised(means, raw_features)
    ).argmin(axis=1)
    assert 100 * np.bincount(labels) / len(raw_features) == pytest.approx(
        actual.customer_pct, abs=3
    )
    assert sorted(actual.segment_name) == ["occasional", "premium", "recurring"]
    assert actual.segment_name[actual.avg_item_price.idxmax()] == "premium"


def test_mining_job_exports_three_reports(spark, shop):
    extracts_sql = f"""
        SELECT 'top_categories', category, item_count, revenue, avg_item_price
        FROM ({TOP_CATEGORIES_SQL})
        UNION ALL SELECT 'monthly_sales', printf('%04d-%02d', year, month), * EXCLUDE (year, month)
        FROM ({MONTHLY_SALES_SQL})
        UNION ALL SELECT 'customer_segments', * FROM ({CUSTOMER_PROFILES_SQL})"""
    result = refresh.mining_job(spark, shop).toArrow()
    assert_same_rows(result.drop(["segment"]), run_sql(shop, extracts_sql))

    actual = result.to_pandas()
    is_segmented = (actual.extract_name == "customer_segments") & actual.revenue.notna()
    assert (actual.segment.notna() == is_segmented).all()
    scaled = clusters.standardised(
        actual[is_segmented][["item_count", "revenue", "avg_item_price"]]
    )
    labels = actual.segment[is_segmented].to_numpy(int)
    means = [scaled[labels == j].mean(axis=0) for j in range(3)]
    assert (
        clusters.squared_distances(scaled, means).argmin(axis=1) == labels
    ).mean() >= 0.97


@pytest.mark.parametrize(
    "name", [n for n, q in get_all_reports().items() if not get_equivalent_sql(q)]
)
def test_fits_and_estimates_accept_empty_tables(spark, empty_shop, name):
    fixed_row_counts = {"segment_warm_refit": 3, "approx_column_cardinality": 28}
    assert len(
        get_all_reports()[name](spark, empty_shop).collect()
    ) == fixed_row_counts.get(name, 0)


def test_synthetic_clusters_are_recovered_and_named(spark):
    profiles = make_profiles(
        spark,
        [("occasional", 1, 50 + i % 5) for i in range(60)]
        + [("recurring", 10 + i % 2, 20 + i % 5) for i in range(20)]
        + [("premium", 1, 1000 + i % 5) for i in range(20)],
    )
    segmented = fit_segments(profiles).assign(profiles)
    named = segmented.join(with_segment_names(segment_summary(segmented)), "segment")
    assert named.where("customer_id = segment_name").count() == 100


def test_fit_does_not_depend_on_row_order_or_partitioning(spark, sample_shop):
    profiles = Shop(spark, sample_shop).profiles
    shuffled = profiles.orderBy(F.rand(1)).repartition(7)
    assert fit_segments(shuffled) == fit_segments(profiles.coalesce(1))


def test_fit_returns_k_segments_when_mllib_returns_fewer(spark, monkeypatch):
    original_kmeans = fitting.KMeans
    monkeypatch.setattr(
        fitting, "KMeans", lambda k, **options: original_kmeans(k=2, **options)
    )
    profiles = make_profiles(spark, [("c", 1 + i % 4, 10 * (i % 7)) for i in range(40)])
    actual = fit_segments(profiles, k=4).assign(profiles).toPandas()
    clusters.assert_labels_converged(actual[FEATURES], actual.segment, 0.01, k=4)


def test_identical_profiles_form_one_unnamed_segment_without_outliers(spark):
    profiles = make_profiles(spark, [("c", 3, 0.1)] * 50).repartition(7)
    segmented = fit_segments(profiles).assign(profiles)
    assert set(collect_sorted_rows(segmented.select(*SCALED_FEATURES, "segment"))) == {
        (0, 0, 0, 0)
    }
    assert collect_sorted_rows(silhouette(segmented)) == [(50, 1, None)]
    assert with_segment_names(segment_summary(segmented)).first().segment_name is None
    assert find_segment_outliers(assign_to_centroids(profiles)).isEmpty()


def test_refit_leaves_empty_cluster_centroid_unchanged(spark):
    profiles = make_profiles(spark, [("a", 1, 10), ("b", 2, 30)])
    model, _ = refit_segments(profiles, ((0.1, 0.1, 0.1), (50.0, 50.0, 50.0)))
    assert model.centres[1] == (50.0, 50.0, 50.0)


def test_small_groups_get_one_segment_per_distinct_profile(spark):
    rows = [(f"g{size}", 1 + i, 0.1) for size in (1, 2, 3) for i in range(size)]
    actual = fit_segments_per_group(
        make_profiles(spark, rows * 3), "customer_id"
    ).toPandas()
    segments_by_group = actual.groupby("customer_id").segment.agg(set).to_dict()
    assert segments_by_group == {"g1": {0}, "g2": {0, 1}, "g3": {0, 1, 2}}


def test_model_save_load_round_trip(spark, odd_shop, tmp_path):
    model = fit_segments(Shop(spark, odd_shop).profiles)
    model.save(spark, f"{tmp_path}/model.json")
    assert SegmentModel.load(spark, f"{tmp_path}/model.json") == model


def test_scaling_and_silhouette_match_mllib(spark, sample_shop):
    profiles = Shop(spark, sample_shop).profiles
    vectors = assemble_features(standardize(profiles), FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    for row in scaler.fit(vectors).transform(vectors).collect():
        assert [row[name] for name in SCALED_FEATURES] == pytest.approx(
            list(row.scaled)
        )

    segmented = assign_to_centroids(profiles)
    evaluator = ClusteringEvaluator(predictionCol="segment")
    expected = evaluator.evaluate(
        assemble_features(segmented.dropna(), SCALED_FEATURES)
    )
    assert silhouette(segmented).first().silhouette == pytest.approx(expected)


def test_silhouette_matches_pairwise_computation(spark, shop, points):
    labels = clusters.squared_distances(points, REFERENCE_CENTROIDS).argmin(axis=1)
    expected = clusters.silhouette_scores(points, labels, squared=True).mean()
    assert segments.segment_silhouette(spark, shop).first().silhouette == pytest.approx(
        expected
    )
