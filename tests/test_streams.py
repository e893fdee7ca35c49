"""Test that streaming jobs restart without losing or duplicating rows."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starlane.functions.money import decimals_as_doubles
from starlane.operators.ingest import (
    ITEM_FILES,
    QUARANTINE_SCHEMA,
    is_loaded,
    parse_records,
)
from starlane.operators.star import (
    build_fact_rows,
    filter_sold_orders,
    with_payment_totals,
)
from starlane.queries import streams
from starlane.queries.shop import Shop
from starlane.segmentation.model import PRETRAINED_MODEL
from starlane.session import using_settings
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.parquet_files import append_batch
from starlane.streaming import sinks
from starlane.streaming.feeds import read_landing_stream, replay_source
from starlane.streaming.item_files import ItemFileLoader
from starlane.streaming.lookups import StaticLookups
from starlane.streaming.orders import OrderStatusTracker, PaymentMatcher
from starlane.streaming.sales import (
    CategoryRanking,
    DailySalesTracker,
    FactLoader,
    SegmentScorer,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    failing_commit,
    count_shuffled_rows,
    run_sql,
)


class StreamCase(NamedTuple):
    job: type
    feeds: list[str]
    expected: str
    at_rest: Callable = lambda shop: []
    result: Callable = lambda job: job.table.read()


STREAM_CASES = [
    StreamCase(
        OrderStatusTracker,
        ["order_updates"],
        streams.STREAM_ORDER_STATUS_SQL,
        result=OrderStatusTracker.read,
    ),
    StreamCase(
        PaymentMatcher,
        ["order_items", "order_payments"],
        streams.STREAM_PAYMENT_MATCH_SQL,
    ),
    StreamCase(
        DailySalesTracker,
        ["shop_orders"],
        streams.STREAM_DAILY_SALES_SQL,
        lambda shop: [shop["order_items"]],
        DailySalesTracker.read,
    ),
    StreamCase(
        FactLoader,
        ["order_items"],
        streams.STREAM_FACT_LOAD_SQL,
        lambda shop: [shop["shop_orders"], shop["order_payments"]],
        FactLoader.read,
    ),
    StreamCase(
        CategoryRanking,
        ["order_items"],
        streams.STREAM_TOP_CATEGORIES_SQL,
        lambda shop: [shop["shop_orders"], shop.dim_product],
        CategoryRanking.read,
    ),
    StreamCase(
        SegmentScorer,
        ["order_items"],
        streams.STREAM_SEGMENT_SCORING_SQL,
        lambda shop: [shop["shop_orders"], PRETRAINED_MODEL],
        SegmentScorer.read,
    ),
    StreamCase(
        ItemFileLoader,
        ["csv_records"],
        streams.STREAM_ITEM_FILE_LOAD_SQL,
        result=ItemFileLoader.report,
    ),
]


def write_landing_files(data_dir, source_name, landing_dir, *chunk_ids):
    """Atomically write the selected thirds of a source as landing files, in reverse row order."""
    table = pq.read_table(f"{data_dir}/{source_name}.parquet")
    Path(landing_dir, source_name).mkdir(exist_ok=True)
    for chunk_id in chunk_ids:
        row_indices = list(range(len(table) - 1 - chunk_id, -1, -3))
        pq.write_table(table.take(row_indices), Path(landing_dir, "in_transit"))
        Path(landing_dir, "in_transit").rename(
            Path(landing_dir, source_name, f"{chunk_id}.parquet")
        )


def fail_after_batch(failing_batch_id):
    """Fail a stream after the given batch is written but before its checkpoint commit."""
    original_start = sinks.start

    def start_with_failure(stream, write_batch, *args):
        def write_then_fail(batch, batch_id):
            write_batch(batch, batch_id)
            if batch_id == failing_batch_id:
                raise OSError("machine lost")

        return original_start(stream, write_then_fail, *args)

    return patch.object(sinks, "start", start_with_failure)


@pytest.mark.parametrize("case", STREAM_CASES, ids=lambda case: case.job.__name__)
def test_batch_replay_is_idempotent(spark, odd_shop, tmp_path, case):
    def run_job(*chunk_ids):
        for name in case.feeds:
            write_landing_files(odd_shop, name, tmp_path, *chunk_ids)
        input_streams = [
            read_landing_stream(spark, f"{tmp_path}/{name}", name, 1)
            for name in case.feeds
        ]
        job = case.job(spark, f"{tmp_path}/store")
        job.start(
            *input_streams, *case.at_rest(Shop(spark, odd_shop))
        ).awaitTermination()
        return case.result(job)

    with fail_after_batch(1), pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        run_job(0, 1)
    assert_same_rows(decimals_as_doubles(run_job(2)), run_sql(odd_shop, case.expected))


@pytest.mark.parametrize("dies_at", ["quarantine", "waiting", "load_report"])
def test_file_load_recovers_from_partially_committed_batch(
    spark, odd_shop, tmp_path, dies_at
):
    write_landing_files(odd_shop, "csv_records", tmp_path, 0, 1, 2)
    records = read_landing_stream(spark, f"{tmp_path}/csv_records", "csv_records", 1)
    loader = ItemFileLoader(spark, f"{tmp_path}/store")
    with failing_commit(dies_at, skip=1):
        loader.start(records).awaitTermination()
    with patch.object(
        KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
    ) as read_spy:
        loader.start(records).awaitTermination()
    assert read_spy.called and loader.quarantine not in [
        call.args[0] for call in read_spy.call_args_list
    ]

    parsed = parse_records(Shop(spark, odd_shop)["csv_records"], ITEM_FILES)
    assert_same_rows(loader.lines(), parsed.where(is_loaded()).to(ITEM_FILES.schema))
    assert_same_rows(
        loader.quarantine.read(), parsed.where(~is_loaded()).to(QUARANTINE_SCHEMA)
    )
    expected = run_sql(odd_shop, streams.STREAM_ITEM_FILE_LOAD_SQL)
    assert_same_rows(decimals_as_doubles(loader.report()), expected)


def test_checkpoint_loss_raises_instead_of_skipping_batches(spark, tmp_path):
    df = spark.range(1)
    upsert = sinks.make_upsert_writer(
        KeyedTable(spark, f"{tmp_path}/keyed", df.schema, ["id"])
    )
    for write_batch in (
        upsert,
        lambda batch, n: append_batch(batch, f"{tmp_path}/appended", n),
    ):
        for batch_id in (0, 1, 1):
            write_batch(df, batch_id)
        with pytest.raises(RuntimeError, match="ahead of batch 0"):
            write_batch(df, 0)


def test_running_job_processes_each_new_file(spark, odd_shop, tmp_path):
    tracker = OrderStatusTracker(spark, f"{tmp_path}/store")
    landing_dir = tmp_path / "order_updates"
    landing_dir.mkdir()
    query = tracker.start(
        read_landing_stream(spark, str(landing_dir), "order_updates"),
        "100 milliseconds",
    )
    try:
        for chunk_id in range(2):
            write_landing_files(odd_shop, "order_updates", tmp_path, chunk_id)
            query.processAllAvailable()
            expected_ids = set(pq.read_table(landing_dir)["order_id"].to_pylist())
            assert {
                row.order_id for row in tracker.table.read().collect()
            } == expected_ids
    finally:
        query.stop()


def test_update_ids_are_deduplicated_after_failure_between_commits(
    spark, odd_shop, tmp_path
):
    tracker = OrderStatusTracker(spark, str(tmp_path))
    updates = replay_source(spark, odd_shop, "order_updates")
    with failing_commit("seen_updates", skip=1):
        tracker.start(updates).awaitTermination()
    (query := tracker.start(updates)).awaitTermination()
    assert not query.lastProgress.stateOperators
    expected_ids = Shop(spark, odd_shop)["order_updates"].select("update_id").distinct()
    assert_same_rows(tracker.seen.read(), expected_ids)
    assert_same_rows(tracker.read(), run_sql(odd_shop, streams.STREAM_ORDER_STATUS_SQL))


def test_stateful_job_sets_partitions_without_changing_session_config(
    spark, tiny_shop, tmp_path
):
    input_streams = [
        replay_source(spark, tiny_shop, name, 2)
        for name in ("order_items", "order_payments")
    ]
    query = PaymentMatcher(spark, str(tmp_path), state_partitions=2).start(
        *input_streams
    )
    query.awaitTermination()
    assert {
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    } == {2}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_in_three_batches(spark, odd_shop, tmp_path, files):
    order_items = Shop(spark, odd_shop)["order_items"]
    order_items.repartition(files).write.parquet(f"{tmp_path}/order_items.parquet")
    batch_sizes = []
    stream = replay_source(spark, str(tmp_path), "order_items")
    query = sinks.start(
        stream, lambda batch, _: batch_sizes.append(batch.count()), str(tmp_path), None
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, order_items.count())


def test_payments_are_read_once_across_three_batches(spark, odd_shop, tmp_path):
    shop = Shop(spark, odd_shop)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_col = F.udf(lambda value: rows_read.add(1) or value, "int")(
        "payment_installments"
    )
    payments = shop["order_payments"].withColumn(
        "payment_installments", instrumented_col
    )
    order_items = replay_source(spark, odd_shop, "order_items")
    query = FactLoader(spark, str(tmp_path)).start(
        order_items, shop["shop_orders"], payments
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, rows_read.value) == (
        2,
        shop["order_payments"].count(),
    )


def test_static_lookup_join_shuffles_only_batch_rows(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    lookups = StaticLookups(spark)
    batch = shop["order_items"].where("order_item_no = 1")
    with using_settings(spark, NO_BROADCAST_CONFIG):
        orders_with_payments = with_payment_totals(
            filter_sold_orders(shop["shop_orders"]), shop["order_payments"]
        )
        fact = build_fact_rows(batch, lookups.prepare(orders_with_payments, "order_id"))
        assert 0 < count_shuffled_rows(fact) <= batch.count()
