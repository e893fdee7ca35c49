"""Order payment, shipping and review metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import date_of
from starlane.functions.geometry import great_circle_km
from starlane.functions.labels import first_matching_label
from starlane.functions.money import per_unit, ratio, total
from starlane.operators.geography import with_customer_place
from starlane.operators.measures import per_order
from starlane.operators.star import SALE_STATUSES, join_sale_lines, with_payment_totals
from starlane.plans.joins import lookup_join
from starlane.plans.ordered import flag_median_rows
from starlane.plans.picks import get_max_row_per_key


def freight_by_weight(lines: DataFrame) -> DataFrame:
    """Return the mean and exact median freight per 1 kg weight bucket.

    `lines` must include the product weight and size columns.
    """
    weight_kg = F.floor(F.col("weight_g") / 1000).cast("int").alias("weight_kg")
    volume = F.col("length_cm").cast("double") * F.col("height_cm") * F.col("width_cm")
    histogram = lines.groupBy(weight_kg, "freight").agg(
        F.count("*").alias("items"),
        F.count("freight").alias("charged"),
        F.count(volume).alias("measured"),
        F.sum(volume).alias("volume"),
    )
    freight = F.col("freight")
    freight_count = F.col("charged")
    flagged = flag_median_rows(histogram, ["weight_kg"], ["freight"], freight_count)
    return flagged.groupBy("weight_kg").agg(
        F.sum("items").alias("item_count"),
        ratio(F.sum(freight * freight_count), F.sum(freight_count)).alias(
            "avg_freight"
        ),
        F.avg(F.when(F.col("is_middle"), freight)).alias("median_freight"),
        ratio(F.sum("volume"), F.sum("measured")).alias("avg_volume_cm3"),
    )


def freight_by_distance(
    order_items: DataFrame,
    sold_orders: DataFrame,
    dim_customer: DataFrame,
    dim_seller: DataFrame,
    postal_areas: DataFrame,
    bucket_km: int = 250,
) -> DataFrame:
    """Aggregate freight by distance bucket between the seller's and customer's postal areas.

    The bucket is null when the distance is unknown.
    """

    def geocode(
        dimension: DataFrame, key: str, postal_code_column: str, alias: str
    ) -> DataFrame:
        addresses = dimension.select(
            key, F.col(postal_code_column).alias("postal_code")
        )
        geocoded = lookup_join(addresses, postal_areas, "postal_code", "inner")
        return geocoded.select(key, F.struct("latitude", "longitude").alias(alias))

    customers = geocode(dim_customer, "customer_id", "postal_code", "destination")
    sellers = geocode(dim_seller, "seller_id", "seller_postal_code", "origin")
    lines = join_sale_lines(
        order_items,
        lookup_join(sold_orders, customers, "customer_id"),
        seller_id=sellers,
    )
    distance = great_circle_km(F.col("origin"), F.col("destination"))
    total_freight = total("freight")
    return lines.groupBy(
        (F.floor(distance / bucket_km) * bucket_km).cast("int").alias("from_km")
    ).agg(
        F.count("*").alias("item_count"),
        per_unit(total_freight, F.count("freight")).alias("avg_freight"),
        ratio(total_freight, total("unit_price")).alias("freight_ratio"),
    )


def installment_mix(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order counts and payment totals by number of installments.

    Each payment is counted once, not once per line item.
    """
    orders = with_payment_totals(per_order(sales), payments)
    paid_total = total("order_paid_total")
    return orders.groupBy("max_installments").agg(
        F.count("*").alias("order_count"),
        F.sum("item_count").alias("item_count"),
        paid_total.alias("paid_total"),
        per_unit(paid_total, F.count("order_paid_total")).alias("avg_paid"),
    )


def delivery_performance(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return days to delivery and late delivery counts per customer state and purchase year.

    The exact 90th percentile is computed from a histogram with one row per number of days.
    """
    purchased_at = "order_purchase_timestamp"
    delivered_at = "order_delivered_customer_date"
    delivered = orders.where(
        F.col("order_status").isin(*SALE_STATUSES)
        & (F.col(delivered_at) >= F.col(purchased_at))
    )
    is_late = date_of(delivered_at) > date_of("order_estimated_delivery_date")
    histogram = (
        with_customer_place(delivered, dim_customer)
        .groupBy(
            F.col("customer_state").alias("state"),
            F.year(purchased_at).alias("year"),
            F.datediff(date_of(delivered_at), date_of(purchased_at)).alias("days"),
        )
        .agg(F.count("*").alias("orders"), F.count_if(is_late).alias("late"))
    )
    window = Window.partitionBy("state", "year")
    reaches_p90 = 10 * F.sum("orders").over(window.orderBy("days")) >= 9 * F.sum(
        "orders"
    ).over(window)
    histogram = histogram.withColumn("covers_nine_tenths", reaches_p90)
    return histogram.groupBy("state", "year").agg(
        F.sum("orders").alias("order_count"),
        ratio(F.sum(F.col("days") * F.col("orders")), F.sum("orders")).alias(
            "avg_days"
        ),
        F.min(F.when(F.col("covers_nine_tenths"), F.col("days"))).alias("p90_days"),
        F.sum("late").alias("late_count"),
    )


def order_scores(reviews: DataFrame) -> DataFrame:
    """Return the latest valid `review_score` per order, breaking ties by the higher score."""
    order_by = ["review_answer_timestamp", "review_score"]
    valid_reviews = reviews.where(F.col("review_score").between(1, 5)).select(
        "order_id", *order_by
    )
    return get_max_row_per_key(valid_reviews, ["order_id"], order_by).select(
        "order_id", "review_score"
    )


def review_scores_by_category(
    order_categories: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return review coverage and scores per category, from `order_category_sales`."""
    return _aggregate_review_scores(order_categories, reviews, "category")


def review_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review coverage and scores for delivered orders, bucketed by delivery delay."""
    delay = F.datediff(
        date_of("order_delivered_customer_date"),
        date_of("order_estimated_delivery_date"),
    )
    buckets = {
        "on_time": delay <= 0,
        "within_a_week": delay <= 7,
        "over_a_week": delay > 7,
    }
    delivered = orders.where(F.col("order_status").isin(*SALE_STATUSES))
    bucketed = delivered.withColumn(
        "delay", first_matching_label(buckets.items(), "unknown")
    )
    return _aggregate_review_scores(bucketed, reviews, "delay")


def _aggregate_review_scores(
    orders: DataFrame, reviews: DataFrame, key: str
) -> DataFrame:
    scored = orders.join(order_scores(reviews), "order_id", "left")
    return scored.groupBy(key).agg(
        F.count("*").alias("order_count"),
        F.count("review_score").alias("reviewed_count"),
        F.count_if(F.col("review_score") <= 2).alias("poor_count"),
        F.avg("review_score").alias("avg_score"),
    )
