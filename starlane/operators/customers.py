"""Customer profiles per account (`customer_id`) and per person (`customer_unique_id`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.dates import date_of, month_label, month_number
from starlane.functions.money import MONEY_TOTAL, ratio
from starlane.operators.measures import (
    filter_dated_sales,
    per_order,
    roll_up,
    with_average,
)
from starlane.plans.joins import lookup_join
from starlane.plans.ordered import OrderedGroups, group_sum, exclusive_running_sum
from starlane.plans.scratch import materialize

PERSON_KEY = "customer_unique_id"
PROFILE_FEATURES = ("frequency", "total_value", "avg_item_price")
RFM_FEATURES = ("recency_days", "order_count", "total_value")


def as_profiles(totals: DataFrame) -> DataFrame:
    """Add the average item price and rename the aggregated measures to profile feature names."""
    column_mapping = {"item_count": "frequency", "revenue": "total_value"}
    return with_average(totals).withColumnsRenamed(column_mapping)


def customer_profiles(
    sales: DataFrame, keys: Sequence[Column | str] = ("customer_id",)
) -> DataFrame:
    """Return the frequency, total value and average item price per account.

    Frequency counts line items, not orders.
    """
    return as_profiles(roll_up(sales, keys))


def account_holders(customers: DataFrame) -> DataFrame:
    """Map accounts to their non-null person ID, using the minimum ID when rows conflict."""
    identified = customers.where(F.col(PERSON_KEY).isNotNull())
    return identified.groupBy("customer_id").agg(F.min(PERSON_KEY).alias(PERSON_KEY))


def _person_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    accounts = roll_up(
        per_order(sales),
        ["customer_id"],
        F.count("*").alias("order_count"),
        F.max(date_of("purchased_at")).alias("last_date"),
    )
    return roll_up(
        accounts.join(account_holders(customers), "customer_id"),
        [PERSON_KEY],
        F.count("*").alias("account_count"),
        F.sum("order_count").alias("order_count"),
        F.max("last_date").alias("last_date"),
    )


def person_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build each person's profile across all their accounts, from line items or `order_sales`."""
    profiles = as_profiles(_person_totals(sales, customers))
    return profiles.select(
        PERSON_KEY, "account_count", "order_count", *PROFILE_FEATURES
    )


def rfm_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per person.

    Recency is relative to the latest sale in the data. Frequency counts orders, not line items.
    """
    totals = _person_totals(filter_dated_sales(sales), customers)
    persons = materialize(
        totals.select(PERSON_KEY, "last_date", "order_count", "revenue")
    )
    latest_day = persons.agg(F.max(F.unix_date("last_date"))).first()[0]
    return persons.select(
        PERSON_KEY,
        (F.lit(latest_day) - F.unix_date("last_date")).alias("recency_days"),
        "order_count",
        F.coalesce("revenue", F.lit(0)).alias("total_value"),
    )


def rfm_scores(profiles: DataFrame, levels: int = 5) -> DataFrame:
    """Score `rfm_profiles` from 1 to `levels` by the share of persons who rank strictly lower.

    Only distinct values are ranked, which gives the exact threshold for each score. Profiles are
    then compared against these thresholds without a shuffle.
    """
    metrics = {
        "r_score": (-F.col("recency_days")).cast(MONEY_TOTAL),
        "f_score": F.col("order_count").cast(MONEY_TOTAL),
        "m_score": F.col("total_value").cast(MONEY_TOTAL),
    }
    values = profiles.withColumns(metrics).unpivot([], list(metrics), "scale", "merit")
    ranked = OrderedGroups.of(
        values.groupBy("scale", "merit").count(), ["scale"], ["merit"]
    )
    ranked = ranked.with_columns(
        worse=exclusive_running_sum(F.col("count")), n=group_sum(F.col("count"))
    )
    level = F.expr(f"1 + ({levels} * worse) div n")
    thresholds = ranked.rows.groupBy("scale", level).agg(F.min("merit")).collect()

    def compute_score(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= threshold, score)
            for metric_name, score, threshold in thresholds
            if metric_name == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return profiles.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first purchase month.

    The join and window inputs are pre-aggregated to one row per month for each account, person
    or cohort.
    """
    month = F.trunc(date_of("purchased_at"), "month").alias("month")
    accounts = roll_up(filter_dated_sales(sales), ["customer_id", month])
    accounts = accounts.join(account_holders(customers), "customer_id")
    cohort = F.min("month").over(Window.partitionBy(PERSON_KEY))
    activity = roll_up(accounts, [PERSON_KEY, "month"]).withColumn("cohort", cohort)

    cohort_months = roll_up(
        activity, ["cohort", "month"], F.count("*").alias("active_persons")
    )
    cohort_size = F.first("active_persons").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_months.select(
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "active_persons",
        cohort_size.alias("cohort_size"),
        ratio("active_persons", cohort_size).alias("retention"),
        "revenue",
    )


def repeat_purchase_gaps(sold_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the min, median and max days between consecutive orders for each repeat buyer.

    Additional orders on the same date are zero-day gaps and are counted rather than collected.
    Only distinct purchase dates are collected per person, so the date range bounds the array size.
    """
    orders = lookup_join(
        filter_dated_sales(sold_orders),
        account_holders(customers),
        "customer_id",
        "inner",
    )
    persons = orders.groupBy(PERSON_KEY).agg(
        F.count("*").alias("order_count"),
        F.sort_array(F.collect_set(date_of("purchased_at"))).alias("dates"),
    )
    n_orders = F.col("order_count")
    n_dates = F.size("dates")
    gaps = F.zip_with(
        F.slice("dates", 2, n_dates - 1), F.slice("dates", 1, n_dates - 1), F.datediff
    )
    repeat_buyers = persons.where(n_orders >= 2).withColumn("waits", F.sort_array(gaps))

    def get_gap(index: Column) -> Column:
        nonzero_index = index - (n_orders - n_dates)
        return F.when(
            nonzero_index >= 0, F.get("waits", nonzero_index.cast("int"))
        ).otherwise(0)

    last_index = n_orders - 2
    return repeat_buyers.select(
        PERSON_KEY,
        "order_count",
        get_gap(F.lit(0)).alias("min_gap_days"),
        (
            (get_gap(F.floor(last_index / 2)) + get_gap(F.ceil(last_index / 2))) / 2
        ).alias("median_gap_days"),
        get_gap(last_index).alias("max_gap_days"),
        F.array_max("dates").alias("last_purchase_date"),
    )
