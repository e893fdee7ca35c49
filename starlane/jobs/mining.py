"""Phase three: mine the star schema and export the results for the dashboard."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlane.jobs.star_build import read_star
from starlane.operators.customers import PROFILE_FEATURES, customer_profiles
from starlane.operators.measures import REPORTED_MEASURES
from starlane.operators.sales import monthly_sales, top_categories
from starlane.plans.parallel import run_concurrently
from starlane.plans.scratch import staged
from starlane.segmentation.fitting import fit_segments, training_set
from starlane.segmentation.reports import segment_summary
from starlane.segmentation.silhouette import silhouette
from starlane.sources.csv_files import export_csv, read_export
from starlane.sources.frames import union_by_name
from starlane.sources.schemas import INT, LONG, STRING, TOTAL, build_schema

log = logging.getLogger(__name__)

EXTRACT_SCHEMAS = {
    "top_categories": build_schema(build_schema(category=STRING), REPORTED_MEASURES),
    "monthly_sales": build_schema(build_schema(year=INT, month=INT), REPORTED_MEASURES),
    "customer_segments": build_schema(
        customer_id=STRING,
        frequency=LONG,
        total_value=TOTAL,
        avg_item_price=TOTAL,
        segment=INT,
    ),
}


class SegmentationReport(NamedTuple):
    """The mean silhouette score (squared distances), and each segment's size and feature means."""

    silhouette: float | None
    segments: list[Row]


def mine(
    spark: SparkSession,
    model_dir: str,
    extract_dir: str,
    k: int = 3,
    seed: int = 42,
    model_path: str | None = None,
) -> SegmentationReport:
    """Write the top categories, the monthly trend and the customer segments as CSV extracts.

    If `model_path` is set, the fitted segment model is saved there for later scoring.
    """
    star = read_star(spark, model_dir)

    def write_extract(df: DataFrame, name: str, *order_by) -> None:
        export_csv(df.to(EXTRACT_SCHEMAS[name]), extract_dir, name, order_by)

    def segment_customers() -> SegmentationReport:
        with (
            staged(customer_profiles(star.fact_sales)) as profiles,
            training_set(profiles) as training,
        ):
            model = fit_segments(training, k=k, seed=seed)
            # Only the extract needs every customer; reports reuse the deduplicated training set.
            points = training.assigned(model)
            weight = F.col("weight")
            score, segments, _ = run_concurrently(
                spark,
                lambda: silhouette(points, weight=weight).first().silhouette,
                lambda: sorted(segment_summary(points, weight).collect()),
                lambda: write_extract(model.assign(profiles), "customer_segments"),
            )
        if model_path is not None:
            model.save(spark, model_path)
        return SegmentationReport(score, segments)

    categories = top_categories(star.fact_sales, star.dim_product)
    by_revenue = F.desc_nulls_last("revenue"), F.asc_nulls_last("category")
    report, *_ = run_concurrently(
        spark,
        segment_customers,
        lambda: write_extract(categories, "top_categories", *by_revenue),
        lambda: write_extract(
            monthly_sales(star.fact_sales), "monthly_sales", "year", "month"
        ),
    )
    log.info("Silhouette with squared distances: %s", report.silhouette)
    for segment in report.segments:
        log.info(
            "%s",
            ", ".join(f"{name} {value}" for name, value in segment.asDict().items()),
        )
    return report


def read_extracts(spark: SparkSession, extract_dir: str) -> dict[str, DataFrame]:
    """Read the three CSV extracts, keyed by name."""
    return {
        name: read_export(spark, extract_dir, name, schema, keep_empty_text=True)
        for name, schema in EXTRACT_SCHEMAS.items()
    }


def extract_overview(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Union the three extracts, with each row's category, month or customer ID as its `label`."""
    month = F.when(F.isnotnull("year"), F.format_string("%04d-%02d", "year", "month"))
    labels = {
        "top_categories": F.col("category"),
        "monthly_sales": month,
        "customer_segments": F.col("customer_id"),
    }
    feature_to_measure = dict(
        zip(PROFILE_FEATURES, REPORTED_MEASURES.names, strict=True)
    )
    combined = union_by_name(
        extract.withColumnsRenamed(feature_to_measure).withColumns(
            {"extract_name": F.lit(name), "label": labels[name]}
        )
        for name, extract in read_extracts(spark, extract_dir).items()
    )
    return combined.select("extract_name", "label", *REPORTED_MEASURES.names, "segment")
