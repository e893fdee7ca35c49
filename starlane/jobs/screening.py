"""Load jobs that write valid rows and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.ingest import (
    QUARANTINE_SCHEMA,
    FileRules,
    is_loaded,
    parse_records,
)
from starlane.operators.reconciliation import check_orders
from starlane.sources.parquet_files import ValidatedTables, write_with_quarantine


class MalformedValueError(ValueError):
    """Raised when a strict load encounters a value that cannot be parsed."""


def load_files(
    records: DataFrame, rules: FileRules, out_dir: str, strict: bool = False
) -> ValidatedTables:
    """Load the raw records of one source into a typed table and a quarantine table.

    With `strict`, a malformed value in a validated column, such as an order's purchase timestamp,
    fails the load before anything is written.
    """
    parsed = parse_records(records, rules)
    if strict and (
        bad_row := parsed.where(F.col("outcome").isin(*rules.checked.values())).first()
    ):
        raise MalformedValueError(
            f"{bad_row.outcome} in record {bad_row.record_no} of {bad_row.file_name}"
        )
    return write_with_quarantine(
        parsed, is_loaded(), out_dir, rules.source, rules.schema, QUARANTINE_SCHEMA
    )


def validate_orders(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, out_dir: str
) -> ValidatedTables:
    """Write valid orders to a clean table and quarantine the rest with the rules they violate."""
    checked = check_orders(orders, order_items, customers)
    is_valid = F.size("broken_rules") == 0
    return write_with_quarantine(
        checked, is_valid, out_dir, "checked_orders", orders.schema, checked.schema
    )
