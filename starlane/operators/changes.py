"""Change data capture (CDC) for full-row updates that may be late, duplicated or out of order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import month_label
from starlane.functions.money import total_or_zero
from starlane.operators.measures import order_totals
from starlane.operators.star import (
    SALE_STATUSES,
    select_customer_attributes,
    customer_dimension,
    filter_sold_orders,
)
from starlane.plans.narrowing import prefilter_by_keys, split_by_bloom_filter
from starlane.plans.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    exclusive_running_sum,
)
from starlane.plans.picks import get_max_row_per_key
from starlane.sources.frames import union_by_name

# Columns that order the versions of a row. Greater values mean a newer version.
VERSION_ORDER = ("updated_at", "update_id")


def latest_versions(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key."""
    return get_max_row_per_key(updates.drop("received_at"), [key], VERSION_ORDER)


def filter_newer_versions(updates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the updates that are new to `target` or newer than its row, with their new `origin`.

    Expects one update per key. A target row that was never updated has null version columns and
    is superseded by any update.
    """
    target_versions = target.select(
        key, F.struct(*VERSION_ORDER).alias("held"), "origin"
    )
    is_newer = F.isnull("held") | (F.struct(*VERSION_ORDER) > F.col("held"))
    origin = F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        updates.join(target_versions, key, "left")
        .where(is_newer)
        .withColumn("origin", origin)
        .drop("held")
    )


def split_by_arrival(updates: DataFrame, max_batches: int = 3) -> list[DataFrame]:
    """Split a feed into at most `max_batches` batches of similar size, ordered by `received_at`."""
    # Collect timestamps as strings, because a Python datetime would pick up the local time zone.
    fractions = [i / max_batches for i in range(max_batches)]
    starts = F.percentile_approx("received_at", fractions).cast("array<string>")
    starts = dict.fromkeys(updates.agg(starts).first()[0] or [])
    before_starts = [
        F.col("received_at") < F.lit(start).cast("timestamp_ntz") for start in starts
    ]
    bounds = [F.lit(False), *before_starts[1:], F.lit(True)]
    return [
        updates.where(~before_start & before_end)
        for before_start, before_end in pairwise(bounds)
    ]


def customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each distinct account version with its validity period.

    `valid_from` is null for the initial snapshot and `valid_to` is null for the current version.
    Accounts that the Bloom filter shows to have no updates skip the version sort.
    """
    splits = split_by_bloom_filter(customers, updates.select("customer_id"))
    initial, unchanged = map(customer_dimension, splits)
    changes = select_customer_attributes(updates, *VERSION_ORDER)
    changes = get_max_row_per_key(
        changes, ["customer_id", "updated_at"], ["update_id"]
    ).drop("update_id")
    versions = union_by_name([initial, changes]).withColumnRenamed(
        "updated_at", "valid_from"
    )

    attributes = F.struct(*initial.columns[1:])
    history = (
        OrderedGroups.of(versions, ["customer_id"], ["valid_from"])
        .with_columns(before=lag_value(attributes))
        .where(~attributes.eqNullSafe(F.col("before")))
        .with_columns(
            earlier=exclusive_running_sum(F.lit(1)),
            valid_to=lead_value(F.col("valid_from")),
        )
    )
    numbered = history.rows.select(
        "customer_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *initial.columns[1:],
        "valid_from",
        "valid_to",
    )
    all_versions = union_by_name(
        [numbered, unchanged.withColumn("version_no", F.lit(1))]
    )
    return all_versions.withColumn("is_current", F.isnull("valid_to"))


def order_statuses(updates: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return each order's latest status, update count and first delivery timestamp.

    Merges new, deduplicated `updates` into `previous_state`, an earlier result of this function.
    """
    delivered_at = F.when(
        F.col("order_status").isin(*SALE_STATUSES), F.col("updated_at")
    )
    increments = updates.withColumns(
        {"update_count": F.lit(1), "first_delivered_at": delivered_at}
    )
    latest_columns = (*VERSION_ORDER, "order_status", "customer_id")
    return (
        union_by_name([increments, previous_state])
        .groupBy("order_id")
        .agg(
            *[
                F.max(F.struct(*latest_columns))[name].alias(name)
                for name in latest_columns
            ],
            F.sum("update_count").alias("update_count"),
            F.min("first_delivered_at").alias("first_delivered_at"),
        )
    )


def monthly_deltas(
    orders: DataFrame, new_versions: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the monthly item and revenue deltas from applying `new_versions` to `orders`.

    Unchanged orders and their line items are filtered out before any shuffle.
    """
    changed_keys = new_versions.select("order_id")
    old_versions = prefilter_by_keys(orders, changed_keys).join(
        changed_keys, "order_id", "semi"
    )
    totals = order_totals(prefilter_by_keys(order_items, changed_keys))
    month = month_label("purchased_at").alias("purchase_month")
    signed_orders = union_by_name(
        filter_sold_orders(versions).select(
            "order_id", month, F.lit(sign).alias("sign")
        )
        for versions, sign in ((new_versions, 1), (old_versions, -1))
    )
    # An order that remains a sale in the same month nets to zero.
    sign = F.col("sign")
    net_changes = signed_orders.groupBy("order_id", "purchase_month").agg(
        F.sum(sign).alias("sign")
    )
    deltas = net_changes.where(sign != 0).join(totals, "order_id")
    return deltas.groupBy("purchase_month").agg(
        F.sum(F.when(sign > 0, F.col("item_count")).otherwise(0)).alias("items_added"),
        F.sum(F.when(sign < 0, F.col("item_count")).otherwise(0)).alias(
            "items_removed"
        ),
        total_or_zero(sign * F.col("revenue")).alias("revenue_change"),
    )
