"""Reproducible K-Means training for segment models."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.customers import PROFILE_FEATURES
from starlane.segmentation.model import Centroids, SegmentModel, to_centroids
from starlane.segmentation.per_group import centre_columns, fit_group_centroids
from starlane.segmentation.scaling import Scaler, z_score_names
from starlane.segmentation.silhouette import SegmentMoments, compute_segment_moments

MAX_ITERATIONS = 20

# The partition count depends only on the number of profiles, not on cluster size or file layout.
PROFILES_PER_PARTITION = 200_000
MIN_PARTITIONS, MAX_PARTITIONS = 4, 4_096


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns, in order, into the MLlib vector column `features`."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


@dataclass(frozen=True)
class TrainingSet:
    """Distinct profiles with raw and standardised features; `weight` is the customer count."""

    scaler: Scaler
    points: DataFrame

    @cached_property
    def size(self) -> int:
        """The number of distinct profiles."""
        return self.points.count()

    def fit(self, k: int = 3, seed: int = 42) -> SegmentModel:
        """Fit `k` segments (at most one per point), numbered in ascending centroid order."""
        if not self.scaler.sample_size:
            return SegmentModel(self.scaler, ())
        # Use a tight tolerance: one outlier can shrink all other scaled distances, so a small shift
        # does not imply convergence. The block solver fails with fewer than k initial centroids.
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
            weightCol="weight",
            solver="row",
        )
        model = kmeans.fit(
            assemble_features(self.points, z_score_names(self.scaler.features))
        )
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
        centroids = [centroid for centroid, size in clusters if size]
        if len(centroids) < k and len(centroids) < self.size:
            centroids = self._fit_without_vacancies(k, seed)
        return SegmentModel(self.scaler, tuple(sorted(to_centroids(centroids))))

    def assigned(self, model: SegmentModel) -> DataFrame:
        """Return the points with a `segment` column, using a model fitted on this training set."""
        return self.points.withColumn("segment", model.segment())

    def moments(self, model: SegmentModel) -> dict[int, SegmentMoments]:
        """Compute the size, mean and variance of each non-empty segment."""
        return compute_segment_moments(
            self.assigned(model), model.coordinates, F.col("weight")
        )

    def _fit_without_vacancies(self, k: int, seed: int) -> list[list[float]]:
        """Fit with per-group K-Means, which reseeds missing or empty clusters, unlike MLlib."""
        scaled_cols = z_score_names(self.scaler.features)
        key_exprs = {
            "everyone": F.lit(True),
            "point_id": F.xxhash64(*self.scaler.features),
        }
        centroids_df = fit_group_centroids(
            self.points.withColumns(key_exprs),
            "everyone",
            scaled_cols,
            k,
            seed,
            MAX_ITERATIONS,
        )
        centroids = centroids_df.select(
            *[F.array(*cols) for cols in centre_columns(scaled_cols, k)]
        ).first()
        return [centroid for centroid in centroids if None not in centroid]


@contextmanager
def training_set(
    profiles: DataFrame, features: Sequence[str] = PROFILE_FEATURES
) -> Iterator[TrainingSet]:
    """Yield a cached, reusable training set of the profiles with no null features.

    Most profiles are duplicates, so deduplicating and weighting them speeds up every iteration.
    Random initialisation depends on the partitioning as well as the seed, so the points are
    hash-partitioned and sorted to make it deterministic for a given dataset.
    """
    scaler = Scaler.fit(profiles, features).repeatable()
    num_partitions = math.ceil(scaler.sample_size / PROFILES_PER_PARTITION)
    points = (
        profiles.dropna(subset=list(features))
        .groupBy(*features)
        .agg(F.count("*").alias("weight"))
        .repartition(
            min(max(num_partitions, MIN_PARTITIONS), MAX_PARTITIONS),
            F.xxhash64(*features),
        )
        .sortWithinPartitions(*features)
        .withColumns(scaler.columns())
        .persist()
    )
    try:
        yield TrainingSet(scaler, points)
    finally:
        points.unpersist()


def fit_segments(
    profiles: DataFrame | TrainingSet,
    features: Sequence[str] = PROFILE_FEATURES,
    k: int = 3,
    seed: int = 42,
) -> SegmentModel:
    """Standardise the features and fit `k` segments.

    A DataFrame is scanned twice. A `TrainingSet` is used as is, and `features` is ignored.
    """
    if isinstance(profiles, TrainingSet):
        return profiles.fit(k, seed)
    with training_set(profiles, features) as training:
        return training.fit(k, seed)


def refit_segments(
    profiles: DataFrame,
    start: Centroids,
    features: Sequence[str] = PROFILE_FEATURES,
    tolerance: float = 1e-4,
) -> tuple[SegmentModel, int]:
    """Warm-start K-Means from existing centroids, so each segment keeps its ID and meaning.

    Returns the model and the iteration count. Centroids of empty segments are left unchanged.
    Implemented as a loop of aggregations because MLlib's DataFrame API takes no initial centroids.
    """
    with training_set(profiles, features) as training:
        model, iterations, max_shift = SegmentModel(training.scaler, start), 0, math.inf
        while iterations < MAX_ITERATIONS and max_shift > tolerance:
            moments = training.moments(model)
            new_centroids = tuple(
                moments[j].mean if j in moments else centroid
                for j, centroid in enumerate(model.centres)
            )
            max_shift = max(map(math.dist, model.centres, new_centroids))
            model, iterations = replace(model, centres=new_centroids), iterations + 1
        return model, iterations
