"""Per-group K-Means, with all models fitted in shared passes over the data.

MLlib fits one model at a time, and fitting each group in a single task fails for large groups.
Instead, centroids are stored in a table with one row per group, and each iteration is a lookup join
and one aggregation. This puts no limit on group size or the number of groups.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starlane.functions.geometry import nearest_centre, squared_distance
from starlane.operators.customers import PROFILE_FEATURES
from starlane.plans.joins import lookup_join
from starlane.plans.scratch import materialize, workspace
from starlane.segmentation.scaling import (
    feature_stddev,
    feature_mean,
    z_score_names,
    z_score,
)

# A group has converged when updating its centroids would reduce its cost by at most this fraction.
CONVERGENCE_TOLERANCE = 1e-4

# A squared distance below this is floating-point error: the point coincides with its centroid.
_EPSILON = 1e-24


def fit_segments_per_group(
    profiles: DataFrame,
    group_col: str,
    features: Sequence[str] = PROFILE_FEATURES,
    k: int = 3,
    seed: int = 42,
    max_iterations: int = 20,
) -> DataFrame:
    """Fit K-Means within each group and add `segment`, dropping profiles with null features.

    Features are standardised per group, and null keys form one group. Scans `profiles` three times.
    """
    profiles = profiles.dropna(subset=list(features))
    group_stats = materialize(
        profiles.groupBy(group_col).agg(
            *[feature_mean(feature).alias(f"mean_{feature}") for feature in features],
            *[
                feature_stddev(feature).alias(f"deviation_{feature}")
                for feature in features
            ],
        )
    )
    scaled_cols = z_score_names(features)
    z_scores = {
        col: z_score(feature, F.col(f"mean_{feature}"), F.col(f"deviation_{feature}"))
        for col, feature in zip(scaled_cols, features, strict=True)
    }

    weighted_df = profiles.groupBy(group_col, *features).agg(
        F.count("*").alias("weight")
    )
    points = lookup_join(
        weighted_df, group_stats, group_col, nulls_match=True, sample_from=profiles
    )
    points = points.withColumns(z_scores | {"point_id": F.xxhash64(*features)})
    points = materialize(points.select(group_col, *scaled_cols, "weight", "point_id"))
    centroids = fit_group_centroids(
        points, group_col, scaled_cols, k, seed, max_iterations
    )

    models = lookup_join(group_stats, centroids, group_col, nulls_match=True)
    scaled_df = lookup_join(profiles, models, group_col, nulls_match=True).withColumns(
        z_scores
    )
    segment, _ = nearest_centre(
        [F.col(col) for col in scaled_cols], centre_columns(scaled_cols, k)
    )
    return scaled_df.select(*profiles.columns, segment.alias("segment"))


def centre_columns(scaled_cols: Sequence[str], k: int) -> list[list[Column]]:
    """Return the coordinate columns of each centroid in the output of `fit_group_centroids`."""
    return [[F.col(f"centre_{j}_{col}") for col in scaled_cols] for j in range(k)]


def fit_group_centroids(
    points: DataFrame,
    group_col: str,
    scaled_cols: Sequence[str],
    k: int,
    seed: int,
    max_iterations: int,
) -> DataFrame:
    """Return one row of centroids per group, fitted on distinct points with `weight` and `point_id`.

    Empty clusters are reseeded by k-means++ sampling, which also initialises the centroids in the
    first `k` iterations. Surplus centroids stay null in groups with fewer than `k` points.
    """
    centroid_cols = [f"centre_{j}_{col}" for j in range(k) for col in scaled_cols]
    initial_state = {name: F.lit(None).cast("double") for name in centroid_cols} | {
        "step": F.lit(0)
    }
    centroids = points.select(group_col).distinct().withColumns(initial_state)

    segment, squared_dist = nearest_centre(
        [F.col(col) for col in scaled_cols], centre_columns(scaled_cols, k)
    )
    aggs = [
        F.first(name).alias(name) for name in initial_state
    ] + _build_iteration_aggregates(scaled_cols, k, seed)
    projections = _build_centroid_updates(scaled_cols, k, last_step=k + max_iterations)
    with workspace(points.sparkSession) as checkpoint:
        for _ in range(k + max_iterations + 1):
            assigned_df = lookup_join(points, centroids, group_col, nulls_match=True)
            assigned_df = assigned_df.withColumns(
                {"segment": segment, "squared": squared_dist}
            )
            updated_df = assigned_df.groupBy(group_col).agg(*aggs)
            for projection in projections:
                updated_df = updated_df.withColumns(projection)
            metrics = Observation()
            updated_df = updated_df.observe(
                metrics, F.count_if(F.col("action") != "stay").alias("busy")
            )
            centroids = checkpoint(updated_df.select(group_col, *initial_state))
            if not metrics.get["busy"]:
                break
        return materialize(centroids.drop("step"))


def _build_iteration_aggregates(
    scaled_cols: Sequence[str], k: int, seed: int
) -> list[Column]:
    """Build per-group aggregates for the cost, a sampled point, and each cluster's weight and mean.

    Taking the minimum exponential random key gives a weighted sample without sorting the rows.
    """
    weight = F.col("weight")
    squared_dist = F.coalesce("squared", F.lit(1.0))
    uniform = (F.pmod(F.xxhash64("point_id", "step", F.lit(seed)), 2**52) + 0.5) / 2**52
    sampling_key = F.when(
        squared_dist > _EPSILON, -F.log(uniform) / (weight * squared_dist)
    )
    aggs = [F.sum(weight * squared_dist).alias("cost")]
    aggs += [F.min_by(col, sampling_key).alias(f"drawn_{col}") for col in scaled_cols]
    for j in range(k):
        member_weight = F.when(F.col("segment") == j, weight)
        aggs.append(F.sum(member_weight).alias(f"weight_{j}"))
        aggs += [
            (F.sum(member_weight * F.col(c)) / F.sum(member_weight)).alias(
                f"mean_{j}_{c}"
            )
            for c in scaled_cols
        ]
    return aggs


def _build_centroid_updates(
    scaled_cols: Sequence[str], k: int, last_step: int
) -> list[dict[str, Column]]:
    """Build two projections: choose each group's action (reseed, update or keep), then apply it."""
    centroids = centre_columns(scaled_cols, k)
    means = [[F.col(f"mean_{j}_{col}") for col in scaled_cols] for j in range(k)]
    reductions = [
        F.col(f"weight_{j}") * squared_distance(centroids[j], means[j])
        for j in range(k)
    ]
    cost_reduction = reduce(
        operator.add, [F.coalesce(term, F.lit(0.0)) for term in reductions]
    )
    empty_cluster = F.coalesce(*[F.when(F.isnull(f"weight_{j}"), j) for j in range(k)])
    action = (
        F.when(
            empty_cluster.isNotNull() & F.isnotnull(f"drawn_{scaled_cols[0]}"), "draw"
        )
        .when(
            (cost_reduction > CONVERGENCE_TOLERANCE * F.col("cost"))
            & (F.col("step") < last_step),
            "move",
        )
        .otherwise("stay")
    )
    should_update = F.col("action") == "move"
    should_reseed = F.col("action") == "draw"
    new_centroids = {
        f"centre_{j}_{col}": F.when(should_update, means[j][i])
        .when(should_reseed & (F.col("vacancy") == j), F.col(f"drawn_{col}"))
        .otherwise(centroids[j][i])
        for j in range(k)
        for i, col in enumerate(scaled_cols)
    }
    return [
        {"action": action, "vacancy": empty_cluster},
        new_centroids | {"step": F.col("step") + 1},
    ]
