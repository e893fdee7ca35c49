"""Incrementally load batches of raw CSV files into an existing star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starlane.jobs.star_build import star_summary
from starlane.operators import ingest
from starlane.operators.star import (
    STAR_SCHEMAS,
    select_customer_attributes,
    customer_dimension,
    build_sales_fact,
    build_time_dimension,
)
from starlane.plans.joins import lookup_join
from starlane.plans.narrowing import prefilter_by_keys
from starlane.plans.parallel import run_concurrently
from starlane.plans.picks import get_max_row_per_key, get_min_row_per_key
from starlane.plans.scratch import Materializer, staged, workspace
from starlane.sources.frames import union_by_name
from starlane.sources.keyed_table import KeyedTable
from starlane.sources.parquet_files import (
    ValidatedTables,
    read_validated_tables,
    write_with_quarantine,
)
from starlane.sources.schemas import LONG, ORDER_VERSION_SCHEMA, STRING, build_schema

CHANGED_RECORD = "changed_record"

_FILE_RULES = (ingest.ORDER_FILES, ingest.ITEM_FILES, ingest.CUSTOMER_FILES)
_COLUMN_TYPES = {
    field.name: field.dataType for rules in _FILE_RULES for field in rules.schema
}
_LEDGER_SCHEMAS = (
    build_schema(source_name=STRING, **_COLUMN_TYPES),
    ingest.QUARANTINE_SCHEMA,
)
_SEEN_SCHEMA = build_schema(ingest.RECORD_KEY, text_hashes=ArrayType(LONG))


class IncrementalStar:
    """Incrementally maintains the fact table and the customer and time dimensions in `store_dir`.

    `sources` holds the typed orders, line items, payments and customers for the initial load. Every
    incoming record is kept in a ledger, because a line item may arrive long before its order. Each
    load recomputes the affected keys from the sources and ledger, and only then marks its records
    as seen. Loads are therefore idempotent, whether the previous attempt failed or completed.
    """

    def __init__(
        self, spark: SparkSession, sources: Mapping[str, DataFrame], store_dir: str
    ):
        def get_star_table(name: str, key: str, unique: bool = True) -> KeyedTable:
            return KeyedTable(
                spark, f"{store_dir}/{name}", STAR_SCHEMAS[name], [key], unique
            )

        self.spark = spark
        self.sources = sources
        self._ledger_dir = f"{store_dir}/ledger"
        self.dim_customer = get_star_table("dim_customer", "customer_id")
        self.dim_time = get_star_table("dim_time", "ts")
        self.fact_sales = get_star_table("fact_sales", "order_id", unique=False)
        self._seen = KeyedTable(
            spark, f"{store_dir}/seen", _SEEN_SCHEMA, ingest.RECORD_KEY.names
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return snapshots of the three tables, unaffected by later loads."""
        return {
            "dim_customer": self.dim_customer.read(),
            "dim_time": self.dim_time.read(),
            "fact_sales": self.fact_sales.read(),
        }

    def initialize(self) -> None:
        """Create the three tables from the typed sources if they do not exist."""
        orders = self.sources["shop_orders"]
        fact = build_sales_fact(
            self.sources["order_items"], orders, self.sources["order_payments"]
        )
        run_concurrently(
            self.spark,
            lambda: self.dim_customer.create(
                customer_dimension(self.sources["shop_customers"])
            ),
            lambda: self.dim_time.create(build_time_dimension(orders)),
            lambda: self.fact_sales.create(fact),
        )

    def load(self, records: DataFrame) -> DataFrame:
        """Load new records and return each table's row count before and after.

        Records are keyed by file name and record number. If a key is redelivered with different
        text, the original is kept and the new version is quarantined as a `changed_record`.
        """
        tables_before = self.tables()
        load_id = self._seen.version + 1
        with workspace(self.spark) as materializer:
            unseen = materializer(self._unseen(records))
            parsed = _parse_unseen_records(
                unseen, records.where(ingest.is_header()), materializer
            )
            batch = write_with_quarantine(
                parsed,
                ingest.is_loaded(),
                self._ledger_dir,
                f"load={load_id}",
                *_LEDGER_SCHEMAS,
            )
            if batch.accepted.inputFiles():
                ledger = self._ledger(load_id).accepted
                run_concurrently(
                    self.spark,
                    lambda: self._merge_customers(batch.accepted),
                    lambda: self._merge_times(batch.accepted, ledger),
                    lambda: self._merge_fact(batch.accepted, ledger),
                )
            self._seen.upsert(unseen, version=load_id)
        return _compare_summaries(tables_before, self.tables())

    def quarantine(self) -> DataFrame:
        """Return the rejected records of all completed loads, with raw text and rejection reason."""
        return self._ledger(self._seen.version).quarantine

    def _unseen(self, records: DataFrame) -> DataFrame:
        """Return records whose text is new for their key, appending its hash to `text_hashes`."""
        joined = records.join(
            self._seen.read(keys=records), ingest.RECORD_KEY.names, "left"
        )
        seen_hashes = F.coalesce("text_hashes", F.array())
        text_hash = F.xxhash64("record_text")
        unseen = joined.where(~F.array_contains(seen_hashes, text_hash))
        return unseen.withColumn("text_hashes", F.array_append(seen_hashes, text_hash))

    def _ledger(self, last_load_id: int) -> ValidatedTables:
        load_dirs = [
            f"{self._ledger_dir}/load={load_id}" for load_id in range(last_load_id + 1)
        ]
        return read_validated_tables(self.spark, load_dirs, *_LEDGER_SCHEMAS)

    def _merge_customers(self, batch: DataFrame) -> None:
        incoming = select_customer_attributes(
            _select_source_records(batch, ingest.CUSTOMER_FILES)
        )
        existing = self.dim_customer.read(
            keys=incoming.select("customer_id").distinct()
        )
        self.dim_customer.upsert(
            get_min_row_per_key(union_by_name([existing, incoming]), "customer_id")
        )

    def _merge_times(self, batch: DataFrame, ledger: DataFrame) -> None:
        """Refresh incoming orders' old and new timestamps, dropping those no order references."""
        versions = self._order_versions(ledger).withColumnRenamed(
            "order_purchase_timestamp", "ts"
        )
        incoming_ids = (
            _select_source_records(batch, ingest.ORDER_FILES)
            .select("order_id")
            .distinct()
        )
        affected_versions = lookup_join(
            prefilter_by_keys(versions, incoming_ids), incoming_ids, "order_id", "semi"
        )
        with staged(affected_versions.select("ts").dropna().distinct()) as timestamps:
            latest_orders = _latest_order_versions(
                versions, prefilter_by_keys(versions, timestamps).select("order_id")
            )
            referenced_times = build_time_dimension(latest_orders, "ts").join(
                timestamps, "ts", "semi"
            )
            self.dim_time.replace_keys(timestamps, referenced_times)

    def _merge_fact(self, batch: DataFrame, ledger: DataFrame) -> None:
        """Rebuild the fact rows of every order referenced in the batch."""
        order_ids = batch.select("order_id").dropna().distinct()
        orders = _latest_order_versions(self._order_versions(ledger), order_ids).join(
            order_ids, "order_id", "semi"
        )
        items = union_by_name(
            [
                self.sources["order_items"],
                _select_source_records(ledger, ingest.ITEM_FILES),
            ]
        )
        items = prefilter_by_keys(items, order_ids)
        payments = prefilter_by_keys(self.sources["order_payments"], order_ids)
        self.fact_sales.replace_keys(
            order_ids, build_sales_fact(items, orders, payments)
        )

    def _order_versions(self, ledger: DataFrame) -> DataFrame:
        versions = union_by_name(
            [
                self.sources["shop_orders"],
                _select_source_records(ledger, ingest.ORDER_FILES),
            ]
        )
        return versions.select(*ORDER_VERSION_SCHEMA.names, *ingest.RECORD_KEY.names)


def _parse_unseen_records(
    unseen: DataFrame, headers: DataFrame, materializer: Materializer
) -> DataFrame:
    """Parse new records using their batch's headers, and mark changed records as rejected."""
    is_new = F.size("text_hashes") == 1
    new = union_by_name([unseen.where(is_new & ~ingest.is_header()), headers])
    changed = (
        unseen.where(~is_new)
        .drop("text_hashes")
        .withColumn("outcome", F.lit(CHANGED_RECORD))
    )
    return union_by_name(
        [
            *(ingest.parse_records(new, rules, materializer) for rules in _FILE_RULES),
            changed,
        ]
    )


def _latest_order_versions(versions: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the latest versions of `order_ids` by file and record; may include other orders."""
    return get_max_row_per_key(
        prefilter_by_keys(versions, order_ids), ["order_id"], ingest.RECORD_KEY.names
    )


def _select_source_records(records: DataFrame, rules: ingest.FileRules) -> DataFrame:
    return records.where(F.col("source_name") == rules.source).select(
        *rules.schema.names
    )


def _compare_summaries(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    summary_before = star_summary(before).select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    summary_after = (
        star_summary(after)
        .drop("column_count")
        .toDF("table_name", "rows_after", "revenue_after")
    )
    return summary_before.join(summary_after, "table_name")
