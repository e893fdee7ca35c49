"""Tests for upserts on Parquet-backed keyed tables."""

import pytest
from pyspark.sql import functions as F

from starlane.plans import narrowing
from starlane.session import using_settings
from starlane.sources import files, keyed_table
from starlane.sources.frames import create_literal_df
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.schemas import INT, STRING, build_schema
from tests.support import (
    NO_BROADCAST_CONFIG,
    get_data_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
)

SCHEMA = build_schema(key=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)


def test_upsert_updates_deletes_and_reinserts_keys(table, rows):
    assert (table.version, table.read().count()) == (-1, 0)
    table.replace(rows(("a", 1), ("b", 1), (None, 1)))
    mtimes_before = get_data_file_mtimes(table.path)
    table.upsert(rows(("b", 0), ("c", 2), (None, 2)), remove_when=F.col("value") == 0)
    table.upsert(rows(("b", 3)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 3),
        ("c", 2),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read(as_of=1)) == [("a", 1), ("c", 2), (None, 2)]
    assert collect_sorted_rows(
        table.read(keys=rows(("b", 0), (None, 0), ("z", 0)))
    ) == [("b", 3), (None, 2)]
    assert mtimes_before.items() <= get_data_file_mtimes(table.path).items()


@pytest.mark.parametrize(("words", "others"), [(2**22, []), (1, [("other", 2)])])
def test_inexact_read_scans_once_and_returns_only_current_rows(
    spark, table, rows, monkeypatch, words, others
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", words)
    keys = ["twice", "gone", "back", None, *map(str, range(900))]
    lookup_keys = rows(*[(key, 0) for key in keys])
    assert table.read(lookup_keys, exact=False).isEmpty()
    table.replace(
        rows(*[(key, 1) for key in ("twice", "twice", "gone", "back", None, "other")])
    )
    table.replace_keys(
        rows(("gone", 0), ("back", 0), (None, 0)), rows((None, 2), ("other", 2))
    )
    table.upsert(rows(("back", 3)))
    with using_settings(spark, NO_BROADCAST_CONFIG):
        for version, reinserted in [(1, []), (2, [("back", 3)])]:
            actual = table.read(lookup_keys, as_of=version, exact=False)
            assert get_executed_plan(actual).count(
                "FileScan"
            ) == 1 and "SortMergeJoin" not in get_executed_plan(actual)
            assert collect_sorted_rows(actual) == [
                *reinserted,
                *others,
                ("twice", 1),
                ("twice", 1),
                (None, 2),
            ]


def test_accumulated_changes_are_compacted_into_snapshot(table, rows):
    for value in range(5):
        table.upsert(rows(("same", value), (f"k{value}", value)))
    assert collect_sorted_rows(table.read()) == [
        *[(f"k{value}", value) for value in range(5)],
        ("same", 4),
    ]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(table.read().withColumn("value", F.raise_error("executor lost")))
    assert (table.version, collect_sorted_rows(table.read())) == (0, [("a", 1)])
    table.upsert(rows(("a", 3)))
    assert (table.version, collect_sorted_rows(table.read())) == (1, [("a", 3)])


def test_committed_version_cannot_be_overwritten(table, rows):
    table.replace(rows(("a", 1)), version=4)
    with pytest.raises(ValueError, match="version 4"):
        table.upsert(rows(("a", 2)), version=4)


def test_replace_keys_replaces_all_rows_for_non_unique_key(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], unique=False)
    table.replace(rows(("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 1)))
    table.replace_keys(rows(("b", 0), ("c", 0)), rows(("c", 5), ("c", 5)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1), ("c", 5), ("c", 5)]


def test_update_to_writes_only_changed_keys(spark, table, rows):
    table.replace(rows(("same", 1), ("changed", 1), ("gone", 1)))
    table.update_to(rows(("same", 1), ("changed", 2), ("new", 1)))
    assert collect_sorted_rows(table.read()) == [
        ("changed", 2),
        ("new", 1),
        ("same", 1),
    ]
    changes = spark.read.parquet(f"{table.path}/000000001-changes")
    assert {row.key for row in changes.collect()} == {"changed", "gone", "new"}


def make_large_snapshot(spark):
    return spark.range(200_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")


def test_many_small_batches_do_not_rewrite_large_snapshot(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    snapshot = make_large_snapshot(spark)
    table.replace(snapshot)
    table.replace_keys(snapshot.where("value = 7"), rows())
    for value in range(40):
        table.upsert(rows(("same", -value), (f"k{value}", -1)))
    assert [path.name for path in tmp_path.glob("*-snapshot")] == ["000000000-snapshot"]
    assert (
        len({path.split("/")[-2] for path in table.read().inputFiles()})
        <= table.max_changes
    )
    assert collect_sorted_rows(table.read().where("key = 'same' OR value = 7")) == [
        ("same", -39)
    ]
    assert table.read().count() == 200_000 - 1 + 41


def test_selective_key_lookup_prunes_most_files(spark, table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 100_000)
    table.replace(make_large_snapshot(spark).union(rows((None, -1))))
    table.upsert(rows(("new", -2)))
    lookup_keys = (
        make_large_snapshot(spark).where("value = 5").union(rows((None, 0), ("new", 0)))
    )
    actual = table.read(keys=lookup_keys)
    assert sorted(row.value for row in actual.collect()) == [-2, -1, 5]
    assert sum("snapshot" in path for path in actual.inputFiles()) <= 3
    assert len(table.read().inputFiles()) > 16
    assert table.read().count() == 200_002


def test_versions_are_listed_only_if_latest_pointer_is_corrupt(
    spark, table, rows, monkeypatch
):
    table.replace(rows(("a", 1)))
    table.upsert(rows(("a", 2)))
    files.write_text(spark, f"{table.path}/_versions/latest", "")
    table.upsert(rows(("b", 3)))
    monkeypatch.delattr(files, "list_names")
    assert (table.version, collect_sorted_rows(table.read())) == (
        2,
        [("a", 2), ("b", 3)],
    )


def test_expiry_removes_only_superseded_directories_written_by_this_application(
    spark, tmp_path, table, rows, monkeypatch
):
    table.replace(rows(("a", 0)))
    monkeypatch.setattr(keyed_table, "_own_folders", set())
    with using_settings(spark, {keyed_table.EXPIRY_SETTING: "true"}):
        for value in range(1, 5):
            table.replace(rows(("a", value)))
    assert sorted(int(path.name[:9]) for path in tmp_path.glob("*-snapshot")) == [
        0,
        3,
        4,
    ]
    assert collect_sorted_rows(table.read(as_of=3)) == [("a", 3)]


def test_create_rejects_existing_table_with_missing_commit_log(tmp_path, table, rows):
    (tmp_path / "000000001-changes").mkdir()
    with pytest.raises(RuntimeError, match="no log"):
        table.create(rows(("a", 1)))
