"""Model selection: compare fits across segment counts and random seeds."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starlane.operators.customers import PROFILE_FEATURES
from starlane.plans.parallel import parallel_map
from starlane.segmentation.fitting import TrainingSet, training_set
from starlane.segmentation.model import Centroids, SegmentModel
from starlane.segmentation.scaling import z_score_names
from starlane.segmentation.silhouette import mean_silhouette
from starlane.sources.frames import create_literal_df
from starlane.sources.schemas import DOUBLE, INT, LONG, build_schema


class _SweepResult(NamedTuple):
    k: int
    centres: Centroids
    sizes: list[int]
    cost: float
    silhouette: float | None


def _evaluate_k(training: TrainingSet, k: int, seed: int) -> _SweepResult:
    model = training.fit(k, seed)
    moments = training.moments(model)
    sizes = [moments[j].size if j in moments else 0 for j in range(len(model.centres))]
    cost = sum(
        m.size * (m.variance + math.dist(m.mean, model.centres[j]) ** 2)
        for j, m in moments.items()
    )
    score = mean_silhouette(moments, model.coordinates, F.col("weight"))
    return _SweepResult(
        k, model.centres, sizes, cost, training.assigned(model).agg(score).first()[0]
    )


def sweep_segment_counts(
    profiles: DataFrame,
    k_values: Iterable[int] = range(2, 9),
    features: Sequence[str] = PROFILE_FEATURES,
    seed: int = 42,
) -> DataFrame:
    """Fit a model for each feasible `k` and flag the one with the highest silhouette score."""
    spark = profiles.sparkSession
    with training_set(profiles, features) as training:
        feasible_k_values = [k for k in sorted(k_values) if k <= training.size]
        trials = parallel_map(
            spark, lambda k: _evaluate_k(training, k, seed), feasible_k_values
        )
    scored_trials = [trial for trial in trials if trial.silhouette is not None]
    best_trial = max(scored_trials, key=lambda trial: trial.silhouette, default=None)
    rows = [
        (
            trial.k,
            segment,
            *centroid,
            size,
            trial.cost,
            trial.silhouette,
            trial is best_trial,
        )
        for trial in trials
        for segment, (centroid, size) in enumerate(
            zip(trial.centres, trial.sizes, strict=True)
        )
    ]
    schema = build_schema(
        k=INT,
        segment=INT,
        **dict.fromkeys(z_score_names(features), DOUBLE),
        customer_count=LONG,
        cost=DOUBLE,
        silhouette=DOUBLE,
        is_best=BooleanType(),
    )
    return create_literal_df(spark, rows, schema)


def _renumber_by_feature_means(
    training: TrainingSet, model: SegmentModel
) -> SegmentModel:
    """Renumber the segments by their exact feature means, so IDs are comparable across fits."""
    weight = F.col("weight")
    sums = [F.sum(F.col(feature) * weight) for feature in model.scaler.features]
    totals = (
        training.assigned(model).groupBy("segment").agg(F.sum(weight), *sums).collect()
    )
    means = {
        j: [Fraction(value) / size for value in values] for j, size, *values in totals
    }
    return replace(
        model, centres=tuple(model.centres[j] for j in sorted(means, key=means.get))
    )


def compute_segment_stability(
    profiles: DataFrame,
    seeds: Sequence[int] = range(42, 47),
    features: Sequence[str] = PROFILE_FEATURES,
    k: int = 3,
) -> DataFrame:
    """Add `segments` (one digit per seed) and `agreement` (the most common segment's share)."""
    with training_set(profiles, features) as training:
        models = parallel_map(
            profiles.sparkSession,
            lambda seed: _renumber_by_feature_means(training, training.fit(k, seed)),
            seeds,
        )
    scaled_df = profiles.dropna(subset=list(features)).withColumns(
        training.scaler.columns()
    )
    labelled_df = scaled_df.withColumn(
        "labels", F.array(*[model.segment() for model in models])
    )
    mismatch_count = F.least(
        *[F.size(F.array_remove("labels", segment)) for segment in range(k)]
    )
    return labelled_df.select(
        *profiles.columns,
        F.array_join(F.col("labels").cast("array<string>"), "").alias("segments"),
        ((len(seeds) - mismatch_count) / len(seeds)).alias("agreement"),
    )
