"""Customer and seller locations, and sales by geography."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.labels import grain_name
from starlane.functions.money import ratio, total
from starlane.operators.measures import (
    REPORTED_MEASURES,
    category_sales,
    filter_dated_sales,
    measure_aggregates,
    roll_up,
    sales_by,
    with_average,
)
from starlane.operators.sales import rank_categories
from starlane.plans.joins import lookup_join
from starlane.plans.ordered import OrderedGroups, last_non_null, flag_median_rows
from starlane.plans.scratch import materialize
from starlane.sources.frames import union_by_name


def postal_area_dimension(geolocation: DataFrame) -> DataFrame:
    """Return each postal prefix with its median coordinates and most frequent city and state.

    The median is taken over distinct points. Unlike the mean, it is robust to outliers and swapped
    coordinates.
    """
    readings = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("postal_code"),
        *[
            F.col(f"geolocation_{name}").alias(name)
            for name in ("lat", "lng", "city", "state")
        ],
    ).where(F.col("postal_code").isNotNull())

    has_city_state = F.col("city").isNotNull() & F.col("state").isNotNull()
    places = readings.groupBy("postal_code", "city", "state").count()
    places = places.groupBy("postal_code").agg(
        F.sum("count").alias("reading_count"),
        F.min(F.when(has_city_state, F.struct(-F.col("count"), "city", "state"))).alias(
            "place"
        ),
    )
    areas = places.join(_median_points(readings), "postal_code", "left").fillna(
        0, "point_count"
    )
    return areas.select(
        "postal_code",
        "reading_count",
        "point_count",
        "latitude",
        "longitude",
        "place.city",
        "place.state",
    )


def _median_points(readings: DataFrame) -> DataFrame:
    is_valid_point = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    points = (
        readings.where(is_valid_point).select("postal_code", "lat", "lng").distinct()
    )
    coordinates = points.unpivot("postal_code", ["lat", "lng"], "axis", "degrees")
    counts = coordinates.groupBy("postal_code", "axis", "degrees").count()
    flagged = flag_median_rows(
        counts, ["postal_code", "axis"], ["degrees"], F.col("count")
    )

    def median(axis: str) -> Column:
        return F.avg(
            F.when(F.col("is_middle") & (F.col("axis") == axis), F.col("degrees"))
        )

    return flagged.groupBy("postal_code").agg(
        F.sum(F.when(F.col("axis") == "lat", F.col("count"))).alias("point_count"),
        median("lat").alias("latitude"),
        median("lng").alias("longitude"),
    )


def with_customer_place(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add `customer_city` and `customer_state`, null for an unknown customer."""
    places = dim_customer.select(
        "customer_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )
    return lookup_join(orders, places, "customer_id")


def geography_drilldown(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Roll up sales and customer counts by city, state and grand total.

    Each customer has one location, so the counts are additive.
    """
    customer_sales = roll_up(sales, ["customer_id"]).join(
        dim_customer, "customer_id", "left"
    )
    totals = customer_sales.rollup("state", "city").agg(
        grain_name({0b00: "city", 0b01: "state", 0b11: "total"}),
        *measure_aggregates(customer_sales),
        F.count("customer_id").alias("customer_count"),
    )
    return with_average(totals).select(
        "grain", "state", "city", *REPORTED_MEASURES.names, "customer_count"
    )


def sales_by_state_at_purchase(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return yearly sales by the customer's state as of purchase time, using `customer_history`.

    Versions and purchases are unioned into one timeline per account and the address is
    forward-filled. A range join on the validity period would compare every purchase of an account
    with every version of it.
    """
    address = F.struct("state").alias("address")
    versions = history.select(
        "customer_id", F.col("valid_from").alias("moment"), address
    )
    purchases = roll_up(
        filter_dated_sales(sales),
        ["customer_id", F.col("purchased_at").alias("moment")],
    )
    timeline = OrderedGroups.of(
        union_by_name([versions, purchases]),
        ["customer_id"],
        ["moment", F.isnull("address")],
    )
    filled = timeline.with_columns(home=last_non_null(F.col("address"))).rows
    keys = [F.col("home.state").alias("state"), F.year("moment").alias("year")]
    return sales_by(filled.where(F.isnull("address")), keys)


def top_categories_by_state(
    sales: DataFrame, dim_product: DataFrame, n: int = 3
) -> DataFrame:
    """Return each state's top `n` categories by revenue. `sales` must include `customer_state`.

    `affinity` is the category's share of the state's line items divided by its overall share.
    """
    state_sales = materialize(category_sales(sales, dim_product, "customer_state"))
    market = state_sales.groupBy("category").agg(F.sum("item_count").alias("items"))
    market_share = ratio("items", F.sum("items").over(Window.partitionBy()))
    state_items = F.sum("item_count").over(Window.partitionBy("customer_state"))

    shares = state_sales.withColumn("state_share", ratio("item_count", state_items))
    top_n = rank_categories(shares, ["customer_state"], n)
    market = market.withColumn("market_share", market_share)
    return lookup_join(
        top_n, market, "category", nulls_match=True, sample_from=state_sales
    ).select(
        F.col("customer_state").alias("state"),
        "revenue_rank",
        "category",
        "item_count",
        "revenue",
        ratio("state_share", "market_share").alias("affinity"),
    )


def state_trade_flows(lines: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Aggregate sales and freight by seller state and the `customer_state` column of `lines`."""
    total_freight = total("freight").alias("freight")
    shipments = roll_up(lines, ["seller_id", "customer_state"], total_freight)
    shipments = shipments.join(dim_seller, "seller_id", "left")
    routes = roll_up(shipments, ["seller_state", "customer_state"], total_freight).drop(
        "priced_count"
    )
    return routes.withColumn("freight_ratio", ratio("freight", "revenue"))
