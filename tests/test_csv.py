"""Tests for CSV parsing and I/O. All records are synthetic, and many are deliberately malformed."""

import csv
import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from starlane.functions import csv_text
from starlane.jobs.screening import MalformedValueError, load_files
from starlane.jobs.source_audit import audit_sources
from starlane.operators.ingest import ORDER_FILES
from starlane.session import using_settings
from starlane.sources import csv_splitting, files
from starlane.sources.csv_files import export_csv, load_sources, read_csv, read_export
from starlane.sources.schemas import SCHEMAS
from tests.shops import EDGE_CASE_STRINGS, table
from tests.support import get_data_file_mtimes, collect_sorted_rows, source


def reference_split_record(record):
    """Split a record into fields with an RFC 4180 state machine; return None on invalid quoting."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_short_and_very_long_records(spark):
    records = [
        "".join(chars) for size in range(8) for chars in product('a,"\n', repeat=size)
    ]
    records += ['x,"' + 'say ""hi"",\r\n' * 50_000 + '"', '"a",' * 50_000]
    fields = F.transform(csv_text.split_fields(F.col("value")), csv_text.unquote)
    actual = spark.createDataFrame(records, "string").select("value", fields).collect()
    assert dict(actual) == {
        record: reference_split_record(record) for record in records
    }


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    texts = [*EDGE_CASE_STRINGS, None, "\N{BYTE ORDER MARK}x", "y" * 100_000]
    texts += [
        "".join(rng.choices('a ,"\\\r\n\t#\0é', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        zip(texts, reversed(texts), strict=True), "a string, b string"
    )
    export_csv(df, str(tmp_path), "texts")
    reloaded_df = read_export(
        spark, str(tmp_path), "texts", df.schema, keep_empty_text=True
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(df)


def test_decimals_and_timestamps_export_losslessly_in_plain_format(spark, tmp_path):
    values = [
        ["0001-01-01 00:00:00", "-0.01"],
        ["2024-03-10 02:30:00", "10.00"],
        ["9999-12-31 23:59:59.999999", "9999999999999999.99"],
    ]
    columns = ["shipping_limit_date", "price"]
    df = source(spark, "order_items", table(" ".join(columns), *values)).select(
        *columns
    )
    export_csv(df, str(tmp_path), "lines", order_by=["price"])
    (part_file,) = get_data_file_mtimes(tmp_path)
    assert list(csv.reader(part_file.read_text().splitlines())) == [columns, *values]
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), "lines", df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("name", ["sellers.csv", "photos", "", "..", "photos/.."])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    unrelated_files = [
        tmp_path / "raw" / "sellers.csv",
        tmp_path / "raw" / "photos" / "cat.jpg",
    ]
    for path in unrelated_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("not ours")
    with pytest.raises((FileExistsError, ValueError)):
        export_csv(spark.range(1), f"{tmp_path}/raw", name)
    assert all(path.is_file() for path in unrelated_files)


def test_schema_types_are_applied_by_header_name(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "\N{BYTE ORDER MARK}price,note,order_id\n1.50,007,0042\n"
    )
    items_df = load_sources(spark, str(tmp_path), {"order_items": "lines.csv"})[
        "order_items"
    ]
    assert items_df.first().asDict() == {
        "price": Decimal("1.50"),
        "note": "007",
        "order_id": "0042",
    }


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text('n,text\n1,"two\nlines"\n')
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/any.csv")) == [
        (1, "two\nlines")
    ]


@pytest.mark.parametrize(
    "texts", [["price\nfree\n"], ["order_id,price\n1,2\n", "price,order_id\n1,2\n"]]
)
def test_read_fails_on_malformed_value_or_inconsistent_column_order(
    spark, tmp_path, texts
):
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMAS["order_items"]).collect()


@pytest.fixture
def order_records(spark):
    texts = [
        "order_purchase_timestamp,order_id",
        "2024-02-29 10:00:00,o1",
        "2023-02-29 10:00:00,o2",
        "never,",
        '2024-02-29 10:00:00,"o4',
    ]
    rows = [
        ("f.csv", record_no, "shop_orders", text)
        for record_no, text in enumerate(texts)
    ]
    return source(
        spark,
        "csv_records",
        table("file_name record_no source_name record_text", *rows),
    )


def test_quarantined_records_keep_raw_text_and_first_rejection_reason(
    order_records, tmp_path
):
    result = load_files(order_records, ORDER_FILES, str(tmp_path))
    assert result.accepted.schema == ORDER_FILES.schema
    accepted_df = result.accepted.select("order_id", "order_purchase_timestamp")
    assert collect_sorted_rows(accepted_df) == [("o1", datetime(2024, 2, 29, 10))]
    assert collect_sorted_rows(
        result.quarantine.select("record_no", "outcome", "record_text")
    ) == [
        (2, "bad_timestamp", "2023-02-29 10:00:00,o2"),
        (3, "missing_id", "never,"),
        (4, "bad_shape", '2024-02-29 10:00:00,"o4'),
    ]


def test_strict_load_fails_on_invalid_timestamp_and_preserves_previous_output(
    order_records, tmp_path
):
    load_files(
        order_records.where("record_no <> 2"), ORDER_FILES, str(tmp_path), strict=True
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(MalformedValueError, match="record 2 of f.csv"):
        load_files(order_records, ORDER_FILES, str(tmp_path), strict=True)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("name", ["a note.txt", "notes.txt", "zebra.jpg"])
def test_export_detects_unrelated_file_among_many_part_files(spark, tmp_path, name):
    (tmp_path / "out").mkdir()
    for file_name in [*(f"part-{part_no:05d}.csv" for part_no in range(1000)), name]:
        (tmp_path / "out" / file_name).touch()
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path), "out")


@pytest.mark.parametrize(
    "name", ["year=2025/notes.txt", "year=2025/day=1/notes.txt", "e=mc2.txt"]
)
def test_export_detects_unrelated_file_at_any_partition_depth(spark, tmp_path, name):
    unrelated_file = tmp_path / "out" / name
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path), "out")
    assert unrelated_file.is_file()


def test_files_below_split_size_are_not_prescanned(spark, tmp_path, monkeypatch):
    for file_no in range(12):
        records = (f'{file_no}-{n},"a\nb"' for n in range(300))
        (tmp_path / f"{file_no}.csv").write_text(
            "\n".join(["seller_id,seller_city", *records])
        )
    monkeypatch.setattr(
        csv_splitting, "is_whole_record", lambda _: pytest.fail("Scanned")
    )
    rows, num_partitions = read_in_small_splits(spark, tmp_path)
    assert len(rows) == 3600 and num_partitions > 5


def read_in_small_splits(spark, path):
    """Read CSV in small splits and return the sorted rows and the partition count.

    Also assert that the result matches an unsplit `multiLine` read.
    """
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        split_df = read_csv(spark, str(path), SCHEMAS["sellers"])
        unsplit_df = read_csv(spark, str(path), SCHEMAS["sellers"], multiLine=True)
        assert (split_df.columns, collect_sorted_rows(split_df)) == (
            unsplit_df.columns,
            collect_sorted_rows(unsplit_df),
        )
        return collect_sorted_rows(split_df), split_df.rdd.getNumPartitions()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("signs", ['a ,"é', 'a ,"é\n\r'])
def test_large_file_is_split_across_partitions(
    spark, tmp_path, as_at_scale, signs, ending
):
    rng = random.Random(1)
    sizes = [*rng.choices(range(1, 9), k=3000), 30_000, 3]
    records = [
        (str(n), "".join(rng.choices(signs, k=size))) for n, size in enumerate(sizes)
    ]
    with open(tmp_path / "large.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("seller_id", "seller_city"), *records]
        )
    rows, num_partitions = read_in_small_splits(spark, tmp_path / "large.csv")
    assert dict(rows) == {
        seller_id: text.replace(ending, "\n") for seller_id, text in records
    }
    assert num_partitions > 5


def test_iter_file_sizes_expands_globs_and_directories(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    for name, size in {"a.csv": 1, "b.csv": 0, "day=1/c.csv": 3}.items():
        (tmp_path / name).write_text("x" * size)
    assert sorted(files.iter_file_sizes(spark, str(tmp_path))) == [0, 1, 3]
    assert sorted(files.iter_file_sizes(spark, f"{tmp_path}/*.csv")) == [0, 1]
    assert list(files.iter_file_sizes(spark, f"{tmp_path}/a.csv")) == [1]


def test_large_file_with_unescaped_quote_is_read_correctly(spark, tmp_path):
    lines = [
        "seller_id,seller_city",
        '0,5" disk',
        *(f'{n},"a\nb"' for n in range(1, 3000)),
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    assert len(read_in_small_splits(spark, tmp_path / "large.csv")[0]) == 3000


def test_audit_distinguishes_unparsable_values_from_nulls(spark, tmp_path):
    lines = [
        "order_id,order_status,order_purchase_timestamp",
        "o1,new,soon",
        "o2,new,",
        "o3,,soon",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    report = audit_sources(
        spark, str(tmp_path), {"shop_orders": "orders.csv"}, check_types=True
    )
    assert collect_sorted_rows(report.where(F.col("item").endswith("timestamp"))) == [
        ("nulls", "order_purchase_timestamp", 1),
        ("unparsable", "shop_orders.order_purchase_timestamp", 2),
    ]
