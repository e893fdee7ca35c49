"""Silhouette scores, computed without pairwise distances between customers.

For each customer, `a` is the mean distance to the rest of its segment and `b` is the smallest mean
distance to another segment. The silhouette is `(b - a) / max(a, b)`, or 0 in a singleton segment.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.geometry import squared_distance
from starlane.functions.money import ratio
from starlane.operators.customers import PROFILE_FEATURES
from starlane.plans.scratch import materialize
from starlane.segmentation.scaling import z_score_names

SCALED_FEATURES = tuple(z_score_names(PROFILE_FEATURES))

# Limits a grid cell's width to about one sixth of its distance from the segment mean.
GRID_RESOLUTION = 12


class SegmentMoments(NamedTuple):
    """A segment's customer count, mean vector and variance (mean squared distance to the mean)."""

    size: int
    mean: tuple[float, ...]
    variance: float


def compute_segment_moments(
    segmented_df: DataFrame, scaled_cols: Sequence[str], weight: Column
) -> dict[int, SegmentMoments]:
    """Compute the moments of each segment, where each row represents `weight` customers."""
    point = [F.col(name) for name in scaled_cols]
    sums = segmented_df.groupBy("segment").agg(
        F.sum(weight),
        F.sum(weight * squared_distance(point, [0.0] * len(point))),
        *[F.sum(weight * value) for value in point],
    )
    moments = {}
    for segment, size, sum_of_squares, *totals in sums.collect():
        if segment is not None:
            mean = tuple(total / size for total in totals)
            variance = max(
                sum_of_squares / size - sum(value * value for value in mean), 0.0
            )
            moments[segment] = SegmentMoments(size, mean, variance)
    return moments


def _score(own_mean: Column, own_size: Column, b: Column) -> Column:
    """Return the silhouette (null with no other segment). `own_mean` includes the self-distance."""
    a = own_mean * ratio(own_size, own_size - 1)
    return F.when(b.isNotNull(), F.coalesce(ratio(b - a, F.greatest(a, b)), F.lit(0.0)))


def mean_silhouette(
    moments: Mapping[int, SegmentMoments], scaled_cols: Sequence[str], weight: Column
) -> Column:
    """Return an aggregate for the exact mean silhouette using squared Euclidean distance.

    The mean squared distance to a segment equals the squared distance to its mean plus its
    variance. The result is null if there are fewer than two segments.
    """
    if len(moments) < 2:
        return F.lit(None).cast("double")
    point = [F.col(name) for name in scaled_cols]
    segment = F.col("segment")
    distances = {
        j: squared_distance(point, m.mean) + m.variance for j, m in moments.items()
    }
    score = _score(
        own_mean=F.coalesce(*[F.when(segment == j, d) for j, d in distances.items()]),
        own_size=F.coalesce(
            *[F.when(segment == j, m.size) for j, m in moments.items()]
        ),
        b=F.least(*[F.when(segment != j, d) for j, d in distances.items()]),
    )
    return F.sum(weight * score) / F.sum(weight)


def silhouette(
    segmented_df: DataFrame,
    scaled_cols: Sequence[str] = SCALED_FEATURES,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row with the customer count, segment count and mean squared-Euclidean silhouette.

    `weight` is the number of customers each row represents and defaults to one.
    """
    weight = F.lit(1) if weight is None else weight
    moments = compute_segment_moments(segmented_df, scaled_cols, weight)
    return segmented_df.dropna(subset=list(scaled_cols)).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("customer_count"),
        F.lit(len(moments)).alias("segment_count"),
        mean_silhouette(moments, scaled_cols, weight).alias("silhouette"),
    )


def estimate_euclidean_silhouette(
    segmented_df: DataFrame, scaled_cols: Sequence[str] = SCALED_FEATURES
) -> DataFrame:
    """Estimate each segment's mean silhouette using Euclidean distance.

    Mean Euclidean distance has no closed form, so customers are binned into grid cells and the
    cells are scored. Unlike sampling, binning retains the rare outliers that contribute most to
    a mean distance.
    """
    cells = materialize(
        _aggregate_grid_cells(
            segmented_df.dropna(subset=list(scaled_cols)), scaled_cols
        )
    )
    summaries = cells.groupBy(F.col("segment").alias("target")).agg(
        F.collect_list(F.struct("size", "variance", *scaled_cols)).alias("members"),
        F.sum("size").alias("target_size"),
    )
    targets = cells.agg(F.collect_set("segment")).scalar()
    repartitioned_df = cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *scaled_cols
    )
    # Safe to broadcast: the grid, not the row count, bounds `summaries` (see `_aggregate_grid_cells`).
    pairs_df = repartitioned_df.withColumn("targets", targets).withColumn(
        "target", F.explode("targets")
    )
    pairs_df = pairs_df.join(F.broadcast(summaries), "target")

    def add_distance(acc: Column, cell: Column) -> Column:
        # The true mean distance lies between the centroid distance and the RMS distance.
        squared_dist = squared_distance(
            [F.col(c) for c in scaled_cols], [cell[c] for c in scaled_cols]
        )
        return acc + cell["size"] * F.sqrt(
            squared_dist + (F.col("variance") + cell["variance"]) / 2
        )

    mean_distance = F.aggregate("members", F.lit(0.0), add_distance) / F.col(
        "target_size"
    )
    is_own_segment = F.col("target") == F.col("segment")
    distance = F.col("mean_distance")
    score = _score(
        own_mean=F.max(F.when(is_own_segment, distance)),
        own_size=F.max(F.when(is_own_segment, F.col("target_size"))),
        b=F.min(F.when(~is_own_segment, distance)),
    )
    grouped_by_cell = pairs_df.withColumn("mean_distance", mean_distance).groupBy(
        *cells.columns
    )
    return (
        grouped_by_cell.agg(score.alias("score"))
        .groupBy("segment")
        .agg(
            F.sum("size").alias("customer_count"),
            (F.sum(F.col("size") * F.col("score")) / F.sum("size")).alias(
                "silhouette_estimate"
            ),
        )
    )


def _aggregate_grid_cells(
    segmented_df: DataFrame, scaled_cols: Sequence[str]
) -> DataFrame:
    """Bin customers on a grid around each segment mean; return cell sizes, centroids and variances.

    Cell width doubles each time the distance from the mean doubles, in units of the mean radius.
    In a segment of n customers, none lies beyond n units, so there are at most log2(n) + 2 shells
    with a fixed number of cells each. The broadcast tables have one row per segment.
    """
    point = [F.col(name) for name in scaled_cols]
    mean = [F.col(f"mean_{name}") for name in scaled_cols]
    means = segmented_df.groupBy("segment").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in scaled_cols]
    )
    distance = F.sqrt(squared_distance(point, mean))
    distances_df = segmented_df.join(F.broadcast(means), "segment").withColumn(
        "reach", distance
    )
    radii = distances_df.groupBy("segment").agg(F.avg("reach").alias("radius"))

    shell = F.ceil(F.log2(F.greatest(ratio("reach", "radius"), F.lit(1.0))))
    cell_width = F.col("radius") * F.pow(2.0, shell) / GRID_RESOLUTION
    cell_index = [
        F.floor(ratio(x - mu, cell_width)) for x, mu in zip(point, mean, strict=True)
    ]
    cells = distances_df.join(F.broadcast(radii), "segment").groupBy(
        "segment", shell, *cell_index
    )
    return cells.agg(
        F.count("*").alias("size"),
        sum(F.var_pop(name) for name in scaled_cols).alias("variance"),
        *[F.avg(name).alias(name) for name in scaled_cols],
    ).select("segment", "size", "variance", *scaled_cols)
