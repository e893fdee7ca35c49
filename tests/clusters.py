"""Brute-force NumPy reference implementations for the clustering tests."""

import numpy as np

from starlane.queries.customers import CUSTOMER_PROFILES_SQL
from tests.support import run_sql

FEATURES = ["frequency", "total_value", "avg_item_price"]
SCALED_FEATURES = [f"z_{feature}" for feature in FEATURES]


def load_priced_profiles(data_dir):
    return (
        run_sql(data_dir, CUSTOMER_PROFILES_SQL)
        .to_pandas()
        .dropna()
        .reset_index(drop=True)
    )


def standardised(values, like=None):
    values = np.asarray(values, float)
    like = values if like is None else np.asarray(like, float)
    has_variance = np.ptp(like, axis=0) > 0
    std = like.std(axis=0, ddof=1) if len(like) > 1 else 1
    return np.where(
        has_variance, (values - like.mean(axis=0)) / np.where(has_variance, std, 1), 0
    )


def squared_distances(points, other_points):
    return ((points[:, None] - np.asarray(other_points, float)[None]) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in np.unique(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def silhouette_scores(points, labels, squared):
    distances = squared_distances(points, points) ** (1 if squared else 0.5)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        in_cluster = labels == label
        if in_cluster.sum() > 1:
            a = distances[i, in_cluster].sum() / (in_cluster.sum() - 1)
            b = min(
                distances[i, labels == other].mean()
                for other in np.unique(labels[~in_cluster])
            )
            scores[i] = (b - a) / max(a, b)
    return scores


def assert_labels_converged(raw_features, labels, tolerance, k=3):
    """Assert that labels are complete, consistent and converged within a relative tolerance."""
    points, labels = standardised(raw_features), np.asarray(labels, int)
    n_distinct = len(np.unique(points, axis=0))
    assert sorted(set(labels)) == list(range(min(k, n_distinct)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    centroids = [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    reassigned_cost = squared_distances(points, centroids).min(axis=1).sum()
    assert (
        reassigned_cost
        >= (1 - tolerance) * within_cluster_sum_of_squares(points, labels) - 1e-12
    )


def assert_centroids_converged(points, centroids, tolerance):
    """Assert convergence and return each point's nearest centroid index and squared distance."""
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    assert (
        within_cluster_sum_of_squares(points, labels)
        >= (1 - tolerance) * min_distances.sum() - 1e-12
    )
    return labels, min_distances
