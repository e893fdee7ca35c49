"""Tests for the command-line interface."""

import json
import shutil

from starlane import cli
from starlane.jobs.merges import CurrentOrders
from starlane.segmentation.model import SegmentModel
from starlane.streaming.sales import SegmentScorer
from tests.shops import table
from tests.support import read_extract, collect_sorted_rows, write_source_tables


def test_runs_pipeline_end_to_end(spark, source_dir, tmp_path, capsys):
    (tmp_path / "manifest.json").write_text(json.dumps({"shops": "sellers.csv"}))
    cli.main(
        ["audit", "--source-dir", source_dir, "--manifest", f"{tmp_path}/manifest.json"]
    )
    cli.main(
        ["build-star", "--source-dir", source_dir, "--model-dir", f"{tmp_path}/model"]
    )
    dir_args = ["--model-dir", f"{tmp_path}/model", "--extract-dir", str(tmp_path)]
    cli.main(["mine", *dir_args, "--model", f"{tmp_path}/segments.json"])
    assert len(SegmentModel.load(spark, f"{tmp_path}/segments.json").centres) == 3
    stdout = capsys.readouterr().out
    assert "shops" in stdout
    assert "fact_sales" in stdout
    assert len(read_extract(tmp_path / "top_categories")) == 10


def test_long_audit_is_printed_and_written_without_truncation(
    spark, source_dir, tmp_path, capsys
):
    source_copy = shutil.copytree(source_dir, tmp_path / "sources")
    statuses = {f"stray{i}" for i in range(200)}
    (source_copy / "strays.csv").write_text("\n".join(["order_status", *statuses]))
    (tmp_path / "manifest.json").write_text(json.dumps({"shop_orders": "strays.csv"}))
    audit_args = [
        "audit",
        "--source-dir",
        str(source_copy),
        "--manifest",
        f"{tmp_path}/manifest.json",
    ]
    cli.main(audit_args)
    assert statuses <= set(capsys.readouterr().out.split())
    cli.main([*audit_args, "--out-dir", str(tmp_path), "--format", "csv"])
    assert statuses <= {row["item"] for row in read_extract(tmp_path / "audit")}


def test_lists_and_writes_reports(spark, tiny_shop, tmp_path, capsys):
    cli.main(["list"])
    assert "sales_kpis" in capsys.readouterr().out
    dir_args = ["--data-dir", tiny_shop, "--out-dir", str(tmp_path)]
    cli.main(["report", "sales_kpis", *dir_args, "--format", "csv"])
    assert read_extract(tmp_path / "sales_kpis")[0]["revenue"] == "75.01"


def test_merges_apply_incrementally(spark, tiny_shop, tmp_path):
    for update_id, order_id in enumerate(["o1", "o2"]):
        update = (update_id, order_id, "returned", "2018-01-01 00:00:00")
        updates = table("update_id order_id order_status updated_at", update)
        delivery_dir = write_source_tables(tmp_path / order_id, order_updates=updates)
        dir_args = [
            "--data-dir",
            tiny_shop,
            "--delivery-dir",
            delivery_dir,
            "--store-dir",
            str(tmp_path),
        ]
        cli.main(["merge", "orders", *dir_args])
    returned_df = (
        CurrentOrders(spark, str(tmp_path))
        .table.read()
        .where("order_status = 'returned'")
    )
    assert collect_sorted_rows(returned_df.select("order_id")) == [("o1",), ("o2",)]


def test_stream_processes_available_landing_files(spark, tiny_shop, tmp_path):
    (tmp_path / "order_items").mkdir()
    shutil.copy(f"{tiny_shop}/order_items.parquet", tmp_path / "order_items")
    dir_args = [
        "--data-dir",
        tiny_shop,
        "--landing-dir",
        str(tmp_path),
        "--store-dir",
        str(tmp_path),
    ]
    cli.main(["stream", "segments", *dir_args])
    assert SegmentScorer(spark, f"{tmp_path}/segments").read().count() == 3
