"""Check that merges are independent of batch order and recover from failed commits."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starlane.functions.money import decimals_as_doubles
from starlane.jobs.incremental import IncrementalStar
from starlane.jobs.merges import (
    CurrentCustomers,
    CurrentFact,
    CurrentOrders,
    MonthlyTrend,
)
from starlane.operators.changes import split_by_arrival
from starlane.queries import changes
from starlane.queries.shop import Shop
from tests.shops import table
from tests.support import (
    assert_same_rows,
    failing_commit,
    collect_sorted_rows,
    run_sql,
    source,
)

UPDATE_COLUMNS = (
    "update_id order_id customer_id order_status order_purchase_timestamp updated_at"
)


def read_latest_changes(spark, keyed_table):
    return spark.read.parquet(f"{keyed_table.path}/{keyed_table.version:09d}-changes")


def test_batches_cover_feed_in_arrival_order(spark, odd_shop):
    feed = Shop(spark, odd_shop)["order_updates"]
    arrival_times = [batch.toPandas().received_at for batch in split_by_arrival(feed)]
    assert len(arrival_times) == 3
    assert sum(map(len, arrival_times)) == feed.count()
    assert (
        arrival_times[0].max()
        < arrival_times[1].min()
        <= arrival_times[1].max()
        < arrival_times[2].min()
    )


@pytest.mark.parametrize(
    ("job", "first", "feed", "expected"),
    [
        (CurrentOrders, "shop_orders", "order_updates", changes.ORDERS_UPSERT_SQL),
        (
            CurrentCustomers,
            "shop_customers",
            "customer_updates",
            changes.DIM_CUSTOMER_UPSERT_SQL,
        ),
    ],
    ids=["orders", "customers"],
)
def test_merge_ignores_stale_and_replayed_updates(
    spark, odd_shop, tmp_path, job, first, feed, expected
):
    shop = Shop(spark, odd_shop)
    merge_job = job(spark, str(tmp_path))
    merge_job.initialize(shop[first])
    early_batch, late_batch = split_by_arrival(shop[feed], 2)
    for batch in (late_batch, early_batch, late_batch):
        merge_job.merge(batch)
    assert read_latest_changes(spark, merge_job.table).isEmpty()
    assert_same_rows(
        merge_job.table.read().drop("update_id"), run_sql(odd_shop, expected)
    )


@pytest.mark.parametrize("dies_at", ["fact_sales", "orders"])
def test_fact_merge_recovers_from_failure_at_either_commit(
    spark, odd_shop, tmp_path, dies_at
):
    shop = Shop(spark, odd_shop)
    fact = CurrentFact(shop["order_items"], shop["order_payments"], str(tmp_path))
    fact.initialize(shop["shop_orders"])
    early_batch, late_batch = split_by_arrival(shop["order_updates"], 2)
    fact.merge(late_batch)
    with failing_commit(dies_at):
        fact.merge(early_batch)
    fact.merge(early_batch)
    assert (
        read_latest_changes(spark, fact.table)
        .join(early_batch, "order_id", "anti")
        .isEmpty()
    )
    expected = run_sql(odd_shop, changes.FACT_MERGE_UPDATES_SQL)
    assert_same_rows(decimals_as_doubles(fact.table.read()), expected)


@pytest.mark.parametrize("tables", ["odd_shop", "empty_shop"])
def test_fact_merges_sample_order_items_once(
    spark, request, tmp_path, as_at_scale, tables
):
    data_dir = request.getfixturevalue(tables)
    shop = Shop(spark, data_dir)
    dataframe_cls = type(spark.range(0))
    fact = CurrentFact(shop["order_items"], shop["order_payments"], str(tmp_path))
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        fact.initialize(shop["shop_orders"])
        for batch in [
            *split_by_arrival(shop["order_updates"], 2),
            shop["order_updates"],
        ]:
            fact.merge(batch)
        merged = decimals_as_doubles(fact.table.read())
    assert sample_spy.call_count == 1
    assert_same_rows(merged, run_sql(data_dir, changes.FACT_MERGE_UPDATES_SQL))


def test_restatement_writes_only_changed_months_and_is_reversible(
    spark, tiny_shop, tmp_path
):
    shop = Shop(spark, tiny_shop)
    trend = MonthlyTrend(spark, str(tmp_path))
    trend.publish(shop.order_sales)
    published = collect_sorted_rows(trend.table.read())
    updates = table(
        UPDATE_COLUMNS,
        (1, "o4", "c1", "delivered", "2017-04-01 00:00:00", "2017-05-01 00:00:00"),
        (2, "o2", "c9", "delivered", "2017-01-20 00:00:00", "2017-05-01 00:00:00"),
        (3, "o4", "c1", "delivered", "2017-03-02 00:00:00", "2017-05-02 00:00:00"),
    )

    def restate(rows):
        feed = source(spark, "order_updates", rows)
        trend.restate(shop["shop_orders"], feed, shop["order_items"])
        return collect_sorted_rows(trend.table.read())

    assert [row[:2] for row in restate(updates[:2])] == [
        ("2017-01", 3),
        ("2017-04", 1),
        (None, 1),
    ]
    changed_months = {
        row.purchase_month for row in read_latest_changes(spark, trend.table).collect()
    }
    assert changed_months == {"2017-03", "2017-04"}
    assert restate(updates) == published


def test_incremental_load_handles_partial_failed_and_replayed_batches(
    spark, odd_shop, tmp_path
):
    shop = Shop(spark, odd_shop)
    star = IncrementalStar(spark, shop.tables(), str(tmp_path))
    records = shop["csv_records"]
    star.initialize()
    star.load(records.where(F.col("file_name").rlike("order_items|quoted|usual")))
    with failing_commit("dim_time"):
        star.load(records)
    star.load(records)
    rows_before_replay = {
        name: collect_sorted_rows(df) for name, df in star.tables().items()
    }
    rejected = collect_sorted_rows(star.quarantine())

    replay_report = decimals_as_doubles(star.load(records))
    expected = collect_sorted_rows(run_sql(odd_shop, changes.STAR_INCREMENTAL_LOAD_SQL))
    assert collect_sorted_rows(replay_report) == [
        (name, after, after, total) for name, _, after, total in expected
    ]
    assert {
        name: collect_sorted_rows(df) for name, df in star.tables().items()
    } == rows_before_replay
    assert collect_sorted_rows(star.quarantine()) == rejected
    assert len({row[:2] for row in rejected}) == len(rejected) > 0
    assert {row[:4] for row in rejected} <= set(collect_sorted_rows(records))


def test_restatement_in_two_batches_matches_single_batch(spark, odd_shop, tmp_path):
    shop = Shop(spark, odd_shop)
    trend = MonthlyTrend(spark, str(tmp_path))
    trend.publish(shop.order_sales)
    early_batch, late_batch = split_by_arrival(shop["order_updates"], 2)
    with failing_commit("monthly_trend"):
        trend.restate(shop["shop_orders"], late_batch, shop["order_items"])
    report = trend.restate(shop["shop_orders"], early_batch, shop["order_items"])
    expected = run_sql(odd_shop, changes.MONTHLY_SALES_RESTATEMENT_SQL)
    assert_same_rows(decimals_as_doubles(report), expected)
    restated = report.select("purchase_month", "items_after", "revenue_after")
    non_empty_months = restated.where("items_after > 0")
    assert_same_rows(trend.table.read(), non_empty_months)


def test_reloading_file_adds_new_records_once_and_quarantines_changed_records(
    spark, tiny_shop, tmp_path
):
    star = IncrementalStar(spark, Shop(spark, tiny_shop).tables(), str(tmp_path))
    star.initialize()

    def load_batch(*lines):
        csv_lines = ["order_id,price", *lines]
        records = [
            ("items.csv", record_no, "order_items", text)
            for record_no, text in enumerate(csv_lines)
        ]
        columns = "file_name record_no source_name record_text"
        star.load(source(spark, "csv_records", table(columns, *records)))
        inserted = star.fact_sales.read().where("unit_price < 5")
        return sorted(row.unit_price for row in inserted.collect())

    assert load_batch("o1,1.00") == [1]
    assert (
        load_batch("o1,3.00", "o2,2.00") == load_batch("o1,3.00", "o2,2.00") == [1, 2]
    )
    changed_record = ("items.csv", 1, "order_items", "o1,3.00", "changed_record")
    assert collect_sorted_rows(star.quarantine()) == [changed_record]
