"""K-Means customer segmentation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.jobs.scoring import score_customers, train_model
from starlane.operators.customers import (
    PROFILE_FEATURES,
    RFM_FEATURES,
    customer_profiles,
    rfm_profiles,
)
from starlane.plans.scratch import materialize, create_session_temp_dir
from starlane.queries.shop import Shop, report
from starlane.segmentation import selection
from starlane.segmentation.fitting import fit_segments, refit_segments
from starlane.segmentation.model import REFERENCE_CENTROIDS
from starlane.segmentation.per_group import fit_segments_per_group
from starlane.segmentation.reports import summarize_centroids

# The saved model is trained on sales before this date.
TRAINING_CUTOFF = "2025-01-01"


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments and return their centroids, sizes and within-cluster cost."""
    profiles = Shop(spark, data_dir).profiles
    return summarize_centroids(profiles, fit_segments(profiles))


@report
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments and label each customer; those without prices get a null segment."""
    profiles = Shop(spark, data_dir).profiles
    return fit_segments(profiles).assign(profiles).select(*profiles.columns, "segment")


def segment_warm_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start a refit from the reference centroids to keep segment IDs stable."""
    profiles = Shop(spark, data_dir).profiles
    model, iterations = refit_segments(profiles, REFERENCE_CENTROIDS)
    return (
        summarize_centroids(profiles, model)
        .drop("cost")
        .withColumn("rounds", F.lit(iterations))
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for k = 2 to 8 and return the cost and silhouette score of each."""
    return selection.sweep_segment_counts(Shop(spark, data_dir).profiles)


def segment_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical sales, then score all customers with the saved model."""
    sales = Shop(spark, data_dir).order_sales
    model_path = f"{create_session_temp_dir(spark)}/segments.json"
    train_model(sales, TRAINING_CUTOFF, model_path)
    return score_customers(sales, TRAINING_CUTOFF, model_path)


@report
def rfm_person_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment persons rather than accounts by recency, order count and total value (RFM)."""
    shop = Shop(spark, data_dir)
    profiles = rfm_profiles(shop.order_sales, shop["shop_customers"])
    return (
        fit_segments(profiles, RFM_FEATURES)
        .assign(profiles)
        .select(*profiles.columns, "segment")
    )


@report
def segments_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments per customer state, so segments are relative to the local market."""
    shop = Shop(spark, data_dir)
    enriched = customer_profiles(shop.order_sales).join(
        shop.dim_customer, "customer_id", "left"
    )
    profiles = materialize(enriched.select("customer_id", "state", *PROFILE_FEATURES))
    return fit_segments_per_group(profiles, "state")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's segment across five random seeds to find unstable assignments."""
    stability = selection.compute_segment_stability(Shop(spark, data_dir).profiles)
    return stability.select("customer_id", "segments", "agreement")
