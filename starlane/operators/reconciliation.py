"""Reconciliation of orders against their lines, payments and customers."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.labels import all_matching_labels, first_matching_label
from starlane.functions.money import MONEY_TOTAL, ratio, total, total_or_zero
from starlane.operators.measures import order_totals
from starlane.operators.star import SALE_STATUSES
from starlane.plans.joins import lookup_join
from starlane.sources.frames import union_by_name

# Order lifecycle timestamps, in expected chronological order.
ORDER_MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def check_orders(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Validate orders and add a `broken_rules` array, which is empty for a valid order."""
    customer_keys = (
        customers.select("customer_id").distinct().withColumn("is_known", F.lit(True))
    )
    orders_with_lines = (
        order_items.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    )
    joined = lookup_join(orders, customer_keys, "customer_id").join(
        orders_with_lines, "order_id", "left"
    )

    status = F.col("order_status")
    sequence_violations = [
        F.col(later) < F.col(earlier)
        for earlier, later in combinations(ORDER_MILESTONES, 2)
    ]
    missing_delivery_date = F.isnull("order_delivered_customer_date")
    rules = {
        "missing_status": status.isNull(),
        "status_spelling": status.rlike("[A-Z]") | (status != F.trim(status)),
        "missing_purchase_time": F.isnull("order_purchase_timestamp"),
        "delivered_without_date": status.isin(*SALE_STATUSES) & missing_delivery_date,
        "times_out_of_order": F.greatest(*sequence_violations),
        "no_lines": F.isnull("has_lines"),
        "unknown_customer": F.isnull("is_known"),
    }
    return joined.select(
        *orders.columns, all_matching_labels(rules.items()).alias("broken_rules")
    )


def fact_exclusions(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize the lines and amounts included in the sales fact, and those excluded by reason."""
    statuses = orders.select("order_id", "order_status", F.lit(True).alias("is_known"))
    reasons = {
        "unknown_order": F.isnull("is_known"),
        "no_status": F.isnull("order_status"),
        "kept": F.col("order_status").isin(*SALE_STATUSES),
    }
    outcome = first_matching_label(reasons.items(), "other_status").alias("outcome")
    totals_with_status = order_totals(order_items).join(statuses, "order_id", "left")
    outcomes = totals_with_status.groupBy(outcome, "order_status").agg(
        F.sum("item_count").alias("line_count"),
        F.count("*").alias("order_count"),
        total("revenue").alias("price_total"),
    )
    total_line_count = order_items.select(F.count("*")).scalar()
    return outcomes.withColumn("line_share", ratio("line_count", total_line_count))


def order_balances(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the amount due and amount paid per order, treating null amounts as 0.

    This aggregates a union of the inputs instead of joining them, so it also works on two streams
    whose matching rows may arrive arbitrarily far apart.
    """
    charges = order_items.select(
        "order_id", "price", "freight_value", F.lit(True).alias("is_line")
    )
    credits = payments.select(
        "order_id", "payment_value", F.lit(False).alias("is_line")
    )
    is_line = F.col("is_line")
    line_amount = F.col("price") + F.col("freight_value")
    amount = F.when(is_line, line_amount).otherwise(F.col("payment_value"))
    amount_due = (total_or_zero("price") + total_or_zero("freight_value")).cast(
        MONEY_TOTAL
    )
    amount_paid = total_or_zero("payment_value")
    entries_by_order = union_by_name([charges, credits]).groupBy("order_id")
    return entries_by_order.agg(
        F.count_if(is_line).alias("line_count"),
        F.count_if(~is_line).alias("payment_count"),
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        (amount_paid - amount_due).cast(MONEY_TOTAL).alias("difference"),
        F.bool_or(amount.isNull()).alias("lacks_amounts"),
    )


def reconcile_payments(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order's balance and reconciliation outcome."""
    balances = order_balances(order_items, payments)
    balances = orders.select("order_id").join(balances, "order_id", "left").fillna(0)
    outcome_rules = {
        "no_lines": F.col("line_count") == 0,
        "no_payment": F.col("payment_count") == 0,
        "incomplete": F.col("lacks_amounts"),
        "matched": F.col("difference") == 0,
        "overpaid": F.col("difference") > 0,
    }
    outcome = first_matching_label(outcome_rules.items(), "underpaid").alias("outcome")
    return balances.select(
        "order_id", "amount_due", "amount_paid", "difference", outcome
    )
