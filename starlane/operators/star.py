"""The star schema: four dimensions and the sales fact table, joined on natural keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import DAY_TYPE_LABELS, day_type, parse_timestamp_ntz
from starlane.functions.money import MONEY_TOTAL, total
from starlane.plans.joins import KeySample, lookup_join
from starlane.plans.picks import get_min_row_per_key
from starlane.sources.schemas import (
    AMOUNT,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL,
    build_schema,
)

# Order statuses that count as a sale, and the default category for products with no translation.
SALE_STATUSES = ("delivered",)
DEFAULT_CATEGORY = "sin_categoria"

STAR_SCHEMAS = {
    "dim_customer": build_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        city=STRING,
        state=STRING,
        postal_code=STRING,
    ),
    "dim_product": build_schema(
        product_id=STRING,
        category=STRING,
        weight_g=INT,
        length_cm=INT,
        height_cm=INT,
        width_cm=INT,
    ),
    "dim_seller": build_schema(
        seller_id=STRING,
        seller_city=STRING,
        seller_state=STRING,
        seller_postal_code=STRING,
    ),
    "dim_time": build_schema(
        ts=TIMESTAMP_NTZ,
        year=INT,
        month=INT,
        day=INT,
        quarter=INT,
        day_of_week=INT,
        day_type=STRING,
    ),
    "fact_sales": build_schema(
        order_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        seller_id=STRING,
        purchased_at=TIMESTAMP_NTZ,
        unit_price=AMOUNT,
        freight=AMOUNT,
        order_paid_total=TOTAL,
        max_installments=INT,
        order_status=STRING,
        line_total=TOTAL,
    ),
}
FACT_SCHEMA = STAR_SCHEMAS["fact_sales"]


class StarSchema(NamedTuple):
    """The five tables of the star schema."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_time: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return self._asdict()


def build_star(sources: Mapping[str, DataFrame]) -> StarSchema:
    """Build the star schema DataFrames from the seven source tables."""
    return StarSchema(
        customer_dimension(sources["shop_customers"]),
        build_product_dimension(sources["products"], sources["category_names"]),
        build_seller_dimension(sources["sellers"]),
        build_time_dimension(sources["shop_orders"]),
        build_sales_fact(
            sources["order_items"], sources["shop_orders"], sources["order_payments"]
        ),
    )


def select_customer_attributes(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Map customer rows or change records to the dimension's column names."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_zip_code_prefix").alias("postal_code"),
        *extra_columns,
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Deduplicate by `customer_id`, keeping the minimum whole row for deterministic results."""
    return get_min_row_per_key(select_customer_attributes(customers), "customer_id")


def build_product_dimension(
    products: DataFrame, category_names: DataFrame, fallback: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return one row per product with its English category, or `fallback` if it has none."""
    translated = lookup_join(products, category_names, "product_category_name")
    measurements = ("weight_g", "length_cm", "height_cm", "width_cm")
    return translated.select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit(fallback)).alias("category"),
        *[F.col(f"product_{name}").alias(name) for name in measurements],
    )


def build_seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return one row per seller with its address."""
    postal_code = F.col("seller_zip_code_prefix").alias("seller_postal_code")
    return sellers.select("seller_id", "seller_city", "seller_state", postal_code)


def build_time_dimension(
    df: DataFrame,
    column: str = "order_purchase_timestamp",
    labels: tuple[str, str] = DAY_TYPE_LABELS,
    lenient: bool = False,
) -> DataFrame:
    """Return one row per distinct timestamp in `column`, with calendar fields and a day type."""
    timestamps = (
        df.select(parse_timestamp_ntz(column, lenient).alias("ts"))
        .where("ts IS NOT NULL")
        .distinct()
    )
    return timestamps.withColumns(
        {
            "year": F.year("ts"),
            "month": F.month("ts"),
            "day": F.day("ts"),
            "quarter": F.quarter("ts"),
            "day_of_week": F.dayofweek("ts"),
            "day_type": day_type(F.dayofweek("ts"), labels),
        }
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate split payments into a total and a maximum installment count per order."""
    return payments.groupBy("order_id").agg(
        total("payment_value").alias("order_paid_total"),
        F.max("payment_installments").alias("max_installments"),
    )


def filter_sold_orders(
    orders: DataFrame, statuses: Sequence[str] = SALE_STATUSES, lenient: bool = False
) -> DataFrame:
    """Keep the orders that count as sales, using an exact match on `statuses`."""
    purchased_at = parse_timestamp_ntz("order_purchase_timestamp", lenient).alias(
        "purchased_at"
    )
    sold_orders = orders.where(F.col("order_status").isin(*statuses))
    return sold_orders.select("order_id", "customer_id", purchased_at, "order_status")


def join_sale_lines(
    order_items: DataFrame,
    sold_orders: DataFrame,
    order_sample: KeySample | None = None,
    **dimensions: DataFrame,
) -> DataFrame:
    """Inner-join order lines to `sold_orders`, adding all order columns to each line.

    Pass each dimension under the name of its join key, such as `product_id=dim_product`.
    Dimensions are left-joined, so they never drop a line. Passing an `order_sample` of the lines'
    order IDs avoids the extra scan that detects skewed orders.
    """
    lines = order_items.withColumnsRenamed(
        {"price": "unit_price", "freight_value": "freight"}
    )
    sales = lookup_join(lines, sold_orders, "order_id", "inner", sample=order_sample)
    for join_key, dimension in dimensions.items():
        sales = lookup_join(sales, dimension, join_key, sample_from=order_items)
    return sales


def with_payment_totals(sold_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left-join aggregated payments to a DataFrame with one row per order."""
    return sold_orders.join(payments_by_order(payments), "order_id", "left")


def build_sales_fact(
    order_items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    statuses: Sequence[str] = SALE_STATUSES,
    lenient: bool = False,
    order_sample: KeySample | None = None,
) -> DataFrame:
    """Return one row per line of a sold order. For `order_sample`, see `join_sale_lines`.

    `order_paid_total` repeats on each line of an order; to avoid double counting, sum the output
    of `payments_by_order` instead.
    """
    orders_with_payments = with_payment_totals(
        filter_sold_orders(orders, statuses, lenient), payments
    )
    return build_fact_rows(order_items, orders_with_payments, order_sample)


def build_fact_rows(
    order_items: DataFrame,
    orders_with_payments: DataFrame,
    order_sample: KeySample | None = None,
) -> DataFrame:
    """Build fact rows from order lines and the sold orders returned by `with_payment_totals`."""
    line_total = (F.col("unit_price") + F.col("freight")).cast(MONEY_TOTAL)
    sales = join_sale_lines(order_items, orders_with_payments, order_sample).withColumn(
        "line_total", line_total
    )
    return sales.select(*FACT_SCHEMA.names)
