"""Reports on segmented profiles. Windows and broadcast tables hold only a few rows per segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.labels import first_matching_label
from starlane.functions.money import per_unit, ratio
from starlane.operators.measures import roll_up
from starlane.segmentation.model import SegmentModel
from starlane.segmentation.scaling import feature_stddev
from starlane.sources.frames import create_literal_df
from starlane.sources.schemas import DOUBLE, INT, build_schema


def _filter_assigned_customers(segmented_df: DataFrame) -> DataFrame:
    return segmented_df.where(F.col("segment").isNotNull())


def summarize_centroids(profiles: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each centroid with its customer count and within-cluster sum of squares."""
    centroids = create_literal_df(
        profiles.sparkSession,
        [(segment, *centroid) for segment, centroid in enumerate(model.centres)],
        build_schema(segment=INT, **dict.fromkeys(model.coordinates, DOUBLE)),
    )
    stats = model.assign(profiles).groupBy("segment")
    stats = stats.agg(
        F.count("*").alias("customer_count"), F.sum(F.pow("distance", 2)).alias("cost")
    )
    return centroids.join(stats, "segment", "left").fillna(
        0, ["customer_count", "cost"]
    )


def segment_summary(segmented_df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return each segment's size and feature means (two decimals), weighting customers equally.

    `weight` is the number of customers each row represents and defaults to one.
    """
    size = F.count("*") if weight is None else F.sum(weight)

    def weighted_mean(feature: str) -> Column:
        return per_unit(
            F.sum(feature if weight is None else weight * F.col(feature)), size
        )

    return (
        _filter_assigned_customers(segmented_df)
        .groupBy("segment")
        .agg(
            size.alias("customer_count"),
            weighted_mean("frequency").alias("avg_frequency"),
            weighted_mean("total_value").alias("avg_total_value"),
            weighted_mean("avg_item_price").alias("avg_item_price"),
        )
    )


def with_segment_shares(summary: DataFrame) -> DataFrame:
    """Add `customer_pct`, each segment's percentage of all segmented customers."""
    total_count = F.sum("customer_count").over(Window.partitionBy())
    return summary.withColumn(
        "customer_pct", per_unit(100 * F.col("customer_count"), total_count)
    )


def with_segment_names(summary: DataFrame) -> DataFrame:
    """Add `segment_name`, which is null unless there are exactly three segments.

    The segment with the highest average item price is premium. Of the other two, the one with the
    higher frequency is recurring and the other is occasional. Ties go to the lower segment ID.
    """
    by_price = Window.orderBy(F.desc("avg_item_price"), "segment")
    by_frequency = Window.orderBy("is_premium", F.desc("avg_frequency"), "segment")
    rules = {
        "premium": F.col("is_premium"),
        "recurring": F.row_number().over(by_frequency) == 1,
    }
    has_three_segments = F.count("*").over(Window.partitionBy()) == 3
    segment_name = F.when(
        has_three_segments, first_matching_label(rules.items(), "occasional")
    )
    flagged_df = summary.withColumn("is_premium", F.row_number().over(by_price) == 1)
    return flagged_df.select(*summary.columns, segment_name.alias("segment_name"))


def compute_category_mix(
    customer_categories: DataFrame, segmented_df: DataFrame
) -> DataFrame:
    """Compute each segment's category mix from sales aggregated by customer and category."""
    segments = _filter_assigned_customers(segmented_df).select("customer_id", "segment")
    totals = roll_up(
        customer_categories.join(segments, "customer_id"), ["segment", "category"]
    )
    segment_items = F.sum("item_count").over(Window.partitionBy("segment"))
    return totals.drop("priced_count").withColumn(
        "item_share", ratio("item_count", segment_items)
    )


def compute_segment_migration(yearly_segments: DataFrame) -> DataFrame:
    """Count year-over-year segment transitions; a null `to_segment` means no segment next year."""
    by_year = Window.partitionBy("customer_id").orderBy("year")
    is_active_next_year = F.lead("year").over(by_year) == F.col("year") + 1
    transitions = _filter_assigned_customers(yearly_segments).select(
        "year",
        F.col("segment").alias("from_segment"),
        F.when(is_active_next_year, F.lead("segment").over(by_year)).alias(
            "to_segment"
        ),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customer_count")
    )


def find_segment_outliers(
    segmented_df: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Return customers whose distance to their centroid exceeds their segment's `threshold`."""
    stddev = feature_stddev("distance")
    threshold = F.when(stddev > 0, F.avg("distance") + num_stddevs * stddev)
    thresholds = segmented_df.groupBy("segment").agg(threshold.alias("threshold"))
    return segmented_df.join(F.broadcast(thresholds), "segment").where(
        "distance > threshold"
    )
