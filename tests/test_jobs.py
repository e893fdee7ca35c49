"""Tests for batch job outputs and rerun behaviour."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starlane.jobs import dashboard
from starlane.jobs.mining import mine
from starlane.jobs.monthly_store import MonthlyFactStore
from starlane.jobs.refresh import RefreshJob
from starlane.jobs.screening import validate_orders
from starlane.jobs.star_build import IncompleteStarError, build_stored_star, write_star
from starlane.operators.audit import source_report
from starlane.operators.customers import customer_profiles
from starlane.operators.star import build_star, build_sales_fact
from starlane.queries.refresh import FULL_REFRESH_JOB_SQL
from starlane.queries.shop import Shop
from starlane.segmentation.model import SegmentModel
from starlane.segmentation.reports import segment_summary
from starlane.segmentation.silhouette import silhouette
from starlane.session import using_settings
from starlane.sources.csv_files import export_sources
from starlane.sources.csv_splitting import splittable_form
from starlane.sources.schemas import SOURCES, STAR_SOURCES
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    get_data_file_mtimes,
    get_executed_plan,
    read_extract,
    collect_sorted_rows,
    run_sql,
    write_source_tables,
)


def simulate_failed_star_write(spark, data_dir, model_dir):
    star = build_star(Shop(spark, data_dir).tables())
    failing_fact = star.fact_sales.withColumn(
        "order_id", F.raise_error("executor lost")
    )
    with pytest.raises(Exception, match="executor lost"):
        write_star(star._replace(fact_sales=failing_fact), model_dir)


def test_star_build_from_csv_overwrites_previous_tables(
    spark, sample_shop, tiny_shop, source_dir, tmp_path
):
    write_star(build_star(Shop(spark, tiny_shop).tables()), str(tmp_path))
    (tmp_path / "notes.txt").write_text("not ours")
    stored_star = build_stored_star(spark, source_dir, str(tmp_path))
    for actual, expected in zip(
        stored_star, build_star(Shop(spark, sample_shop).tables()), strict=True
    ):
        assert_same_rows(actual, expected)
    assert (tmp_path / "notes.txt").exists()


def test_mining_writes_sorted_extracts_and_reports_clustering_metrics(
    spark, sample_shop, tmp_path
):
    write_star(build_star(Shop(spark, sample_shop).tables()), f"{tmp_path}/model")
    report = mine(spark, f"{tmp_path}/model", str(tmp_path))
    assert mine(spark, f"{tmp_path}/model", str(tmp_path)).segments == report.segments

    revenues = [
        float(row["revenue"]) for row in read_extract(tmp_path / "top_categories")
    ]
    assert (len(revenues), revenues) == (10, sorted(revenues, reverse=True))
    trend = read_extract(tmp_path / "monthly_sales")
    months = [(int(row["year"]), int(row["month"])) for row in trend if row["year"]]
    assert months == sorted(set(months))
    labels = [row["segment"] for row in read_extract(tmp_path / "customer_segments")]
    assert [row.customer_count for row in report.segments] == [
        labels.count(j) for j in "012"
    ]
    assert 0 < report.silhouette <= 1


@pytest.mark.parametrize(
    "prices", [["1.00", "1.01", "7.00", "9.50", "40.00", None], [None]]
)
def test_mining_metrics_from_deduplicated_profiles_match_full_dataset(
    spark, tmp_path, prices
):
    ids = [
        {"order_id": f"o{n}", "customer_id": f"c{n}" if n else None} for n in range(50)
    ]
    data_dir = write_source_tables(
        tmp_path / "data",
        shop_orders=[row | {"order_status": "delivered"} for row in ids],
        order_items=[
            row | {"price": prices[n % len(prices)]} for n, row in enumerate(ids)
        ]
        * 2,
    )
    star = build_star(Shop(spark, data_dir).tables())
    scored_row_counts = []
    write_star(star, f"{tmp_path}/model")

    def silhouette_spy(points, **kwargs):
        scored_row_counts.append(points.count())
        return silhouette(points, **kwargs)

    with patch("starlane.jobs.mining.silhouette", silhouette_spy):
        report = mine(
            spark, f"{tmp_path}/model", str(tmp_path), model_path=f"{tmp_path}/fit.json"
        )
    assert scored_row_counts == [len(prices) - 1]
    model = SegmentModel.load(spark, f"{tmp_path}/fit.json")
    segmented_customers = model.assign(customer_profiles(star.fact_sales))
    assert report.segments == sorted(segment_summary(segmented_customers).collect())
    score = silhouette(segmented_customers).first().silhouette
    assert report.silhouette == (
        None if score is None else pytest.approx(score, rel=1e-12)
    )
    assert len(read_extract(tmp_path / "customer_segments")) == 50


def test_mining_rejects_partially_written_star_schema(spark, tiny_shop, tmp_path):
    write_star(build_star(Shop(spark, tiny_shop).tables()), str(tmp_path))
    simulate_failed_star_write(spark, tiny_shop, str(tmp_path))
    with pytest.raises(IncompleteStarError):
        mine(spark, str(tmp_path), f"{tmp_path}/extracts")


def test_refresh_skips_completed_phases_on_resume(
    spark, sample_shop, source_dir, tmp_path
):
    refresh = RefreshJob(
        spark, source_dir, *[f"{tmp_path}/{name}" for name in ("m", "e", "r")]
    )
    assert refresh.run(stop_after="star") == ["audit", "star"]
    simulate_failed_star_write(spark, sample_shop, refresh.model_dir)
    assert refresh.run(stop_after="star") == ["star"]
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert refresh.run() == ["mining"]
    assert refresh.run() == []
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert_same_rows(refresh.row_counts(), run_sql(sample_shop, FULL_REFRESH_JOB_SQL))


def test_refresh_checks_source_splittability_once_per_run(spark, tiny_shop, tmp_path):
    refresh = RefreshJob(
        spark, *[f"{tmp_path}/{name}" for name in ("s", "m", "e", "r")]
    )
    export_sources(spark, Shop(spark, tiny_shop).tables(), refresh.source_dir)
    with patch(
        "starlane.sources.csv_files.splittable_form", wraps=splittable_form
    ) as splittable_spy:
        assert refresh.run(stop_after="star") == ["audit", "star"]
        assert splittable_spy.call_count == len(SOURCES)
        simulate_failed_star_write(spark, tiny_shop, refresh.model_dir)
        assert refresh.run(stop_after="star") == ["star"]
        assert splittable_spy.call_count == len(SOURCES) + len(STAR_SOURCES)


@pytest.mark.parametrize("copies", [0, 2])
@pytest.mark.parametrize("others", [(), ("sellers",)])
def test_audit_counts_all_orders_in_single_scan(spark, tmp_path, copies, others):
    orders = [{"order_id": "o1", "order_status": "shop_orders"}, {}] * copies
    tables = Shop(spark, write_source_tables(tmp_path, shop_orders=orders)).tables(
        ("shop_orders", *others)
    )
    tables["shop_orders"] = tables["shop_orders"].select("order_id", "order_status")
    report = source_report(tables)
    assert get_executed_plan(report).count("FileScan") == len(tables)
    assert Counter(collect_sorted_rows(report)) == Counter(
        [
            ("rows", "shop_orders", 2 * copies),
            *[("rows", name, 0) for name in others],
            *[("columns", name, len(table.columns)) for name, table in tables.items()],
            *[("nulls", name, copies) for name in ("order_id", "order_status")],
            *[("status", status, copies) for status in ("shop_orders", None) if copies],
        ]
    )


def test_month_rewrite_and_read_touch_only_target_partition(spark, tiny_shop, tmp_path):
    shop = Shop(spark, tiny_shop)
    store = MonthlyFactStore(spark, str(tmp_path))
    lines = shop["order_items"]
    orders = shop["shop_orders"]
    payments = shop["order_payments"]
    store.write(build_sales_fact(lines, orders, payments))
    assert store.months() == ["2017-01", "2017-03", "unknown"]
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "2017-01" not in str(path)
    }

    store.rewrite_month("2017-01", lines, orders.where("order_id > 'o2'"), payments)
    assert store.read("2017-01").isEmpty()
    store.rewrite_month("2017-01", lines, orders.where("order_id <> 'o1'"), payments)
    assert other_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    for path in other_mtimes:
        path.write_text("unreadable on purpose")
    assert collect_sorted_rows(store.read("2017-01").select("order_id")) == [("o2",)]


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, tmp_path):
    timestamp_expr = (
        "make_timestamp_ntz(2024, int(if(id % 99 = 0, id % 10 + 1, 11)), 1, 0, 0, 0)"
    )
    fact = spark.range(80_000, numPartitions=8).selectExpr(
        "id", f"{timestamp_expr} AS purchased_at"
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k"}
    ):
        MonthlyFactStore(spark, str(tmp_path)).write(fact)
    files_per_month = Counter(
        path.parent for path in get_data_file_mtimes(tmp_path)
    ).values()
    assert min(files_per_month) == 1 < max(files_per_month)


def test_each_order_is_accepted_or_quarantined_exactly_once(
    spark, sample_shop, tmp_path
):
    shop = Shop(spark, sample_shop)
    orders = shop["shop_orders"]
    result = validate_orders(
        orders, shop["order_items"], shop["shop_customers"], str(tmp_path)
    )
    assert_same_rows(
        result.accepted.union(result.quarantine.drop("broken_rules")), orders
    )
    assert result.quarantine.agg(F.min(F.size("broken_rules"))).first()[0] == 1


def test_segment_feed_includes_segment_name_for_every_member(
    spark, sample_shop, tmp_path
):
    profiles = Shop(spark, sample_shop).profiles
    dashboard.publish_segment_feed(profiles, str(tmp_path))
    member_rows = read_extract(tmp_path / "segment_members")
    members = [(row["segment"], row["segment_name"]) for row in member_rows]
    assert len(members) == profiles.count()
    for row in read_extract(tmp_path / "segment_summary"):
        assert members.count((row["segment"], row["segment_name"])) == int(
            row["customer_count"]
        )


def test_large_star_build_parses_each_fact_source_once(
    spark, sample_shop, source_dir, tmp_path
):
    settings = NO_BROADCAST_CONFIG | {"spark.sql.files.maxPartitionBytes": "256k"}
    build_patch = patch("starlane.jobs.star_build.build_star", side_effect=build_star)
    with using_settings(spark, settings), build_patch as build_spy:
        star = build_stored_star(spark, source_dir, str(tmp_path))
    staged_files = build_spy.call_args.args[0]["order_items"].inputFiles()
    assert all(path.endswith(".parquet") for path in staged_files)
    assert len(staged_files) > 3
    assert_same_rows(
        star.fact_sales, build_star(Shop(spark, sample_shop).tables()).fact_sales
    )
