"""Approximate reports, each with a documented error bound."""

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import sketches
from starlane.plans.scratch import create_session_temp_dir
from starlane.queries.shop import Shop
from starlane.segmentation.model import assign_to_centroids
from starlane.segmentation.silhouette import estimate_euclidean_silhouette
from starlane.sources.parquet_files import materialize_table


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every string column in the sources, within 5%."""
    return sketches.text_cardinalities(Shop(spark, data_dir).tables())


def approx_buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and roll them up into buyer and order counts per period, within 5%."""
    daily_df = sketches.daily_buyer_summaries(Shop(spark, data_dir).order_sales)
    return sketches.buyer_rollup(
        materialize_table(daily_df, create_session_temp_dir(spark), "daily_buyers")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category (0.5% rank error) to show the spread averages hide."""
    shop = Shop(spark, data_dir)
    return sketches.price_quantiles(shop.lines(product_id=shop.dim_product))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in at least 1% of a month's order lines, with counts within 0.5% of its total."""
    return sketches.frequent_products(Shop(spark, data_dir).lines())


def approx_plain_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each existing segment's Euclidean silhouette score, within 0.03.

    Euclidean distance gives less optimistic scores than squared Euclidean distance.
    """
    return estimate_euclidean_silhouette(
        assign_to_centroids(Shop(spark, data_dir).profiles)
    )
