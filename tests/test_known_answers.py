"""Check results against hand-computed values on small datasets."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import DateTimeException

from starlane.functions.money import per_unit
from starlane.operators import audit, customers, fulfilment, sales, star, trends
from starlane.queries.directory import get_all_reports
from starlane.queries.shop import Shop
from starlane.sources.schemas import STAR_SOURCES
from tests.shops import CHANGING_TABLES
from tests.support import assert_same_rows, collect_sorted_rows, write_source_tables

EXPECTED_RESULTS = {
    "status_distribution": {("delivered", 4), ("canceled", 1), (None, 1)},
    "null_profile": {(0, 0, 1, 1, 6, 6, 6, 6)},
    "dim_customer": {
        ("c1", "u1", "alpha", "ZZ", "01310"),
        ("c2", "u1", "alpha", "AA", "01310"),
        ("c3", "u2", "são gama", "BB", "20000"),
    },
    "dim_product": {
        ("p1", "toys", 100, None, None, None),
        ("p2", "sin_categoria", 2000, None, None, None),
        ("p3", "sin_categoria", None, None, None, None),
    },
    "dim_seller": {("s1", "delta", "CC", "00420")},
    "dim_time": {
        (datetime(2017, 1, 1, 10), 2017, 1, 1, 1, 1, "Fin de semana"),
        (datetime(2017, 1, 2, 9, 30), 2017, 1, 2, 1, 2, "Día hábil"),
        (datetime(2017, 1, 7, 12), 2017, 1, 7, 1, 7, "Fin de semana"),
        (datetime(2017, 3, 15, 8), 2017, 3, 15, 1, 4, "Día hábil"),
    },
    "payments_by_order": {("o1", 22.0, 3), ("o2", 22.01, 2)},
    "top_categories": {
        ("sin_categoria", 1, 2, 50.01, 25.01),
        ("toys", 2, 2, 20.0, 10.0),
        (None, 3, 1, 5.0, 5.0),
    },
    "monthly_sales": {
        (None, None, 1, 5.0, 5.0),
        (2017, 1, 3, 40.01, 13.34),
        (2017, 3, 1, 30.0, 30.0),
    },
    "monthly_growth": {
        (2017, 1, 3, 40.01, None, None, 40.01),
        (2017, 2, 0, 0.0, -1.0, None, 40.01),
        (2017, 3, 1, 30.0, None, None, 70.01),
    },
    "customer_profiles": {
        ("c1", 3, 50.0, 16.67),
        ("c2", 1, 20.01, 20.01),
        ("c3", 1, 5.0, 5.0),
    },
    "person_profiles": {("u1", 2, 3, 4, 70.01, 17.5), ("u2", 1, 1, 1, 5.0, 5.0)},
    "sales_kpis": {(5, 75.01, 15.0, 4, 3, 18.75)},
}

EXPECTED_CHANGING_RESULTS = {
    "dim_customer_history": {
        ("c1", 1, "u1", None, "AA", "10000", None, datetime(2024, 2, 1), False),
        ("c1", 2, "u1", None, "BB", None, datetime(2024, 2, 1), None, True),
        ("c2", 1, "u2", None, "BB", "20000", None, None, True),
        ("c3", 1, "u3", None, "BB", "99999", None, None, True),
        ("c4", 1, "u4", None, "CC", None, datetime(2024, 3, 1), None, True),
    },
    "rfm_scores": {
        ("u1", 0, 2, 150.0, 4, 4, 4),
        ("u2", 45, 1, 20.0, 1, 1, 1),
        ("u3", 5, 1, 40.0, 2, 1, 2),
    },
    "cohort_retention": {
        ("2024-01", 0, 2, 2, 1.0, 120.0),
        ("2024-01", 2, 1, 2, 0.5, 50.0),
        ("2024-02", 0, 1, 1, 1.0, 40.0),
    },
    "sales_by_state_at_purchase": {
        ("AA", 2024, 1, 100.0, 100.0),
        ("BB", 2024, 3, 110.0, 36.67),
    },
    "freight_by_distance": {(0, 2, 7.5, 0.1), (250, 1, 6.0, 0.3), (None, 1, 2.0, 0.05)},
    "review_scores_by_delay": {
        ("on_time", 1, 1, 0, 5.0),
        ("within_a_week", 1, 1, 0, 3.0),
        ("over_a_week", 1, 1, 1, 1.0),
        ("unknown", 1, 0, 0, None),
    },
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, tiny_shop, name):
    assert Counter(
        collect_sorted_rows(get_all_reports()[name](spark, tiny_shop))
    ) == Counter(EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_CHANGING_RESULTS)
def test_report_handles_address_changes_and_repeat_customers(spark, tmp_path, name):
    actual = collect_sorted_rows(
        get_all_reports()[name](spark, write_source_tables(tmp_path, **CHANGING_TABLES))
    )
    assert Counter(actual) == Counter(EXPECTED_CHANGING_RESULTS[name])


def test_sales_fact_keeps_duplicates_and_drops_unsold_and_orphan_items(
    spark, tiny_shop
):
    timestamps = (
        datetime(2017, 1, 1, 10),
        datetime(2017, 1, 2, 9, 30),
        datetime(2017, 3, 15, 8),
    )
    assert collect_sorted_rows(get_all_reports()["fact_sales"](spark, tiny_shop)) == [
        ("o1", "c1", "p1", "s1", timestamps[0], 10.0, 1.0, 22.0, 3, "delivered", 11.0),
        ("o1", "c1", "p1", "s1", timestamps[0], 10.0, 1.0, 22.0, 3, "delivered", 11.0),
        (
            "o2",
            "c2",
            "p2",
            "s1",
            timestamps[1],
            20.01,
            2.0,
            22.01,
            2,
            "delivered",
            22.01,
        ),
        (
            "o4",
            "c1",
            "p3",
            "s1",
            timestamps[2],
            30.0,
            None,
            None,
            None,
            "delivered",
            None,
        ),
        ("o5", "c3", "p9", "s1", None, 5.0, 0.5, None, None, "delivered", 5.5),
    ]


@pytest.mark.parametrize(
    ("amount", "units", "expected"),
    [
        ("0.05", 2, "0.03"),
        ("-0.05", 2, "-0.03"),
        ("49999.99", 10_000_000, "0.00"),
        ("19999999999999999.97", 2, "9999999999999999.99"),
        ("1.00", 0, None),
    ],
)
def test_averages_round_half_away_from_zero_without_double_rounding(
    spark, amount, units, expected
):
    df = spark.sql(
        f"SELECT cast('{amount}' AS decimal(38,2)) AS amount, {units}L AS units"
    )
    assert df.select(per_unit("amount", "units")).first()[0] == (
        expected and Decimal(expected)
    )


def test_operator_results_match_on_sales_fact_and_order_rollup(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    fact = star.build_star(shop.tables(STAR_SOURCES)).fact_sales
    for operator in (
        sales.monthly_sales,
        sales.sales_kpis,
        trends.calendar_drilldown,
        customers.customer_profiles,
        lambda df: customers.person_profiles(df, shop["shop_customers"]),
        lambda df: fulfilment.installment_mix(df, shop["order_payments"]),
    ):
        assert_same_rows(operator(fact), operator(shop.order_sales))


def test_statuses_and_labels_are_configurable(spark, tiny_shop):
    shop = Shop(spark, tiny_shop)
    sources = shop["order_items"], shop["shop_orders"], shop["order_payments"]
    assert collect_sorted_rows(
        star.build_sales_fact(*sources, statuses=["canceled"]).select("order_id")
    ) == [("o3",)]
    products = star.build_product_dimension(
        shop["products"], shop["category_names"], fallback="other"
    )
    assert {row.category for row in products.collect()} == {"toys", "other"}
    dim_time = star.build_time_dimension(
        shop["shop_orders"], labels=("weekend", "weekday")
    )
    assert {row.day_type for row in dim_time.collect()} == {"weekend", "weekday"}


def test_malformed_timestamp_raises_unless_lenient(spark):
    raw_timestamps = spark.createDataFrame(
        [("2024-01-06 10:00:00",), ("soon",)], "moment string"
    )
    assert (
        star.build_time_dimension(raw_timestamps, "moment", lenient=True).count() == 1
    )
    with pytest.raises(DateTimeException):
        star.build_time_dimension(raw_timestamps, "moment").collect()


def test_null_counts_exclude_nan_and_empty_strings(spark):
    df = spark.createDataFrame(
        [(float("nan"), ""), (None, "x")], "`no.` double, text string"
    )
    assert collect_sorted_rows(audit.null_counts(df)) == [(1, 0)]
