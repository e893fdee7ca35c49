"""Streaming ingestion of raw order-line files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlane.functions.money import total_or_zero
from starlane.operators.ingest import (
    ITEM_FILES,
    QUARANTINE_SCHEMA,
    RECORD_KEY,
    is_header,
    is_loaded,
    parse_records,
)
from starlane.plans.joins import lookup_join
from starlane.plans.parallel import run_concurrently
from starlane.plans.scratch import workspace
from starlane.sources.frames import union_by_name
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.parquet_files import append_batch, read_committed_batches
from starlane.sources.schemas import LONG, STRING, TOTAL, build_schema
from starlane.streaming import sinks

_OUTCOMES = ("loaded", "bad_shape", "bad_value")
_FILE_REPORT_SCHEMA = build_schema(
    file_name=STRING,
    **{f"{outcome}_count": LONG for outcome in _OUTCOMES},
    price_total=TOTAL,
    header=STRING,
)


class ItemFileLoader:
    """Appends valid order lines, quarantines invalid ones and maintains a per-file load report.

    A file's records may arrive across batches in any order. Headers are stored for later batches,
    and records that arrive before their header are quarantined until it is available. They are
    also tracked in a small separate table, so no batch has to scan the quarantine.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store_dir = spark, store_dir
        self.quarantine = KeyedTable(
            spark, f"{store_dir}/quarantine", QUARANTINE_SCHEMA, RECORD_KEY.names
        )
        self._waiting = replace(self.quarantine, path=f"{store_dir}/waiting")
        self._files = KeyedTable(
            spark, f"{store_dir}/load_report", _FILE_REPORT_SCHEMA, ["file_name"]
        )
        self._lines_path = f"{store_dir}/order_items"

    def lines(self) -> DataFrame:
        """Read the loaded order lines."""
        return read_committed_batches(self.spark, ITEM_FILES.schema, self._lines_path)

    def report(self) -> DataFrame:
        """Return counts by outcome and the total loaded price for each file with data records."""
        has_records = F.greatest(*[f"{outcome}_count" for outcome in _OUTCOMES]) > 0
        return self._files.read().where(has_records).drop("header")

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw records."""
        item_records = records.where(F.col("source_name") == ITEM_FILES.source)
        return sinks.start(item_records, self.write_batch, self.store_dir, every)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the previous batch's state, skipping already committed writes."""
        new_headers = batch.where(is_header())
        retry_records = self._waiting.read(as_of=batch_id - 1)
        retry_records = lookup_join(
            retry_records, new_headers.select("file_name"), "file_name", "semi"
        )
        previous_report = self._files.read(
            batch.select("file_name").distinct(), as_of=batch_id - 1
        )
        known_headers = previous_report.where(F.isnotnull("header")).select(
            "file_name",
            F.lit(0).alias("record_no"),
            F.lit(ITEM_FILES.source).alias("source_name"),
            F.col("header").alias("record_text"),
        )

        with workspace(self.spark) as materialize:
            parsed = materialize(
                parse_records(
                    union_by_name([batch, known_headers, retry_records]),
                    ITEM_FILES,
                    materialize,
                )
            )
            rejected = parsed.where(~is_loaded())
            writes = [
                lambda: append_batch(
                    _select_valid_lines(parsed), self._lines_path, batch_id
                )
            ]
            if sinks.is_batch_pending(self.quarantine, batch_id):
                writes.append(
                    lambda: self.quarantine.replace_keys(
                        retry_records, rejected, batch_id
                    )
                )
            if sinks.is_batch_pending(self._waiting, batch_id):
                files_with_header = (
                    union_by_name([new_headers, known_headers])
                    .select("file_name")
                    .distinct()
                )
                awaiting_header = lookup_join(
                    rejected, files_with_header, "file_name", "anti"
                )
                writes.append(
                    lambda: self._waiting.replace_keys(
                        retry_records, awaiting_header, batch_id
                    )
                )
            if sinks.is_batch_pending(self._files, batch_id):
                file_totals = _aggregate_file_totals(
                    previous_report, new_headers, retry_records, parsed
                )
                writes.append(lambda: self._files.upsert(file_totals, version=batch_id))
            run_concurrently(self.spark, *writes)


def _select_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_loaded()).to(ITEM_FILES.schema)


def _aggregate_file_totals(
    previous_report: DataFrame,
    headers: DataFrame,
    retry_records: DataFrame,
    parsed: DataFrame,
) -> DataFrame:
    """Compute updated report rows for the files in a batch.

    Retried records were previously counted as `bad_shape`, so they are subtracted from that count.
    """
    count_cols = {
        f"{name}_count": (F.col("outcome") == name).cast("long") for name in _OUTCOMES
    }
    entries = union_by_name(
        [
            previous_report,
            headers.select("file_name", F.col("record_text").alias("header")),
            retry_records.select("file_name", F.lit(-1).alias("bad_shape_count")),
            parsed.withColumns(count_cols | {"price_total": F.col("price")}),
        ]
    )
    return entries.groupBy("file_name").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        total_or_zero("price_total").alias("price_total"),
        F.max("header").alias("header"),
    )
