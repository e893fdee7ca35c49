"""Helpers for building small test inputs and comparing results."""

import csv
import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from starlane.sources.keyed_table import KeyedTable
from starlane.sources.schemas import SCHEMAS

# Disable auto-broadcast and AQE so plans match those for large tables and are final before
# execution. Raise the metadata length limit so they print without truncation.
NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


def make_arrow_table(name, rows):
    """Build an Arrow table from dict rows using the named source's schema.

    Missing columns are null. Decimals and timestamps may be given as strings.
    """
    schema = to_arrow_schema(SCHEMAS[name])
    columns = [
        pa.array([row.get(field.name) for row in rows]).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def source(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_source_tables(data_dir, **tables):
    """Write every source table as Parquet; tables not provided are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples, sorted ignoring floating-point noise."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row):
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def get_data_file_mtimes(directory):
    """Map each part file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def read_extract(directory):
    texts = [
        path.read_text(encoding="utf-8")
        for path in sorted(get_data_file_mtimes(directory))
    ]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute `df` and return the total shuffle records written. Requires a plan without AQE."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    records_written = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
    return records_written


@contextmanager
def failing_commit(table_name, skip=0):
    """Fail a keyed table's commit after `skip` commits to it, and assert that the block raises."""
    original_commit = KeyedTable._commit
    attempts = itertools.count()

    def flaky_commit(table, *args):
        if table.path.endswith(f"/{table_name}") and next(attempts) == skip:
            raise OSError("storage lost")
        original_commit(table, *args)

    with patch.object(KeyedTable, "_commit", flaky_commit), pytest.raises(
        Exception, match="storage lost"
    ):
        yield
