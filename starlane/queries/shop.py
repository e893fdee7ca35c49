"""Access to the typed source tables in a data directory and the views shared by most reports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from starlane.functions.money import decimals_as_doubles
from starlane.operators import measures, star
from starlane.operators.customers import customer_profiles
from starlane.plans.scratch import materialize
from starlane.sources.parquet_files import read_source
from starlane.sources.schemas import SOURCES

Query = Callable[[SparkSession, str], DataFrame]


def report(query: Query) -> Query:
    """Decorate a query to cast its decimal columns to doubles as the final step."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return decimals_as_doubles(query(spark, data_dir))

    return wrapper


@dataclass
class Shop:
    """Source tables (`shop[name]`) and derived views. Properties are lazy unless noted."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def tables(self, names: tuple[str, ...] = SOURCES) -> dict[str, DataFrame]:
        """Return the requested source tables keyed by name, all nine by default."""
        return {name: self[name] for name in names}

    @cached_property
    def dim_customer(self) -> DataFrame:
        """Customer dimension, with one row per account."""
        return star.customer_dimension(self["shop_customers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        """Product dimension, with one row per product."""
        return star.build_product_dimension(self["products"], self["category_names"])

    @cached_property
    def dim_seller(self) -> DataFrame:
        """Seller dimension, with one row per seller."""
        return star.build_seller_dimension(self["sellers"])

    @cached_property
    def sold(self) -> DataFrame:
        """Delivered orders."""
        return star.filter_sold_orders(self["shop_orders"])

    def lines(self, **dimensions: DataFrame) -> DataFrame:
        """Return the line items of delivered orders, joined to any given dimensions."""
        return star.join_sale_lines(self["order_items"], self.sold, **dimensions)

    @cached_property
    def order_sales(self) -> DataFrame:
        """Sales aggregated by order."""
        return measures.order_sales(self["order_items"], self.sold)

    @cached_property
    def order_categories(self) -> DataFrame:
        """Sales aggregated by order and category."""
        return measures.order_category_sales(
            self["order_items"], self.sold, self.dim_product
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Customer profiles, materialized because segmentation reads them several times."""
        return materialize(customer_profiles(self.order_sales))
