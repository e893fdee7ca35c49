"""Ingestion of raw CSV records whose headers vary between files.

The input has one row per record: `file_name`, `record_no` (0 for the header), `source_name` and
`record_text`. Records are parsed without being grouped by file, so a file may be of any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlane.functions import csv_text
from starlane.functions.labels import first_matching_label
from starlane.plans.joins import can_broadcast, lookup_join
from starlane.plans.scratch import Materializer, materialize
from starlane.sources.schemas import (
    AMOUNT,
    INT,
    LONG,
    SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

LOADED, BAD_SHAPE = "loaded", "bad_shape"

RECORD_KEY = build_schema(file_name=STRING, record_no=LONG)
QUARANTINE_SCHEMA = build_schema(SCHEMAS["csv_records"], outcome=STRING)

_PARSERS = {
    STRING: lambda text: text,
    INT: csv_text.parse_count,
    AMOUNT: csv_text.parse_money,
    TIMESTAMP_NTZ: csv_text.parse_timestamp,
}


@dataclass(frozen=True)
class FileRules:
    """Validation rules for one source, mapping each column to its outcome on failure.

    `required` columns must be non-null, and `checked` columns must parse when a value is present.
    In any other column, an unparseable value becomes null.
    """

    source: str
    required: Mapping[str, str] = field(default_factory=dict)
    checked: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The schema of loaded records: the record key followed by the source's columns."""
        return build_schema(RECORD_KEY, SCHEMAS[self.source])


ORDER_FILES = FileRules(
    "shop_orders",
    {"order_id": "missing_id"},
    {"order_purchase_timestamp": "bad_timestamp"},
)
ITEM_FILES = FileRules(
    "order_items",
    {"order_id": "bad_value"},
    {"price": "bad_value", "freight_value": "bad_value"},
)
REVIEW_FILES = FileRules("order_reviews", checked={"review_score": "bad_score"})
CUSTOMER_FILES = FileRules("shop_customers", {"customer_id": "missing_id"})
FILE_RULES = {
    r.source: r for r in (ORDER_FILES, ITEM_FILES, REVIEW_FILES, CUSTOMER_FILES)
}


def is_header() -> Column:
    """Return a predicate that matches header records."""
    return F.col("record_no") == 0


def is_loaded() -> Column:
    """Return a predicate that matches parsed records that passed validation."""
    return F.col("outcome") == LOADED


def _parse_headers(records: DataFrame) -> DataFrame:
    names = csv_text.parse_header(F.col("record_text"))
    return records.where(is_header()).select(
        "file_name", "source_name", names.alias("names")
    )


def _with_fields(
    records: DataFrame, layouts: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Join data records to their file's layout and split them into `fields`.

    For a large input, the layouts are materialized first so that the broadcast decision uses
    their actual size.
    """
    layouts = layouts if can_broadcast(layouts) else materializer(layouts)
    data_records = lookup_join(records.where(~is_header()), layouts, "file_name")
    return data_records.withColumn(
        "fields", csv_text.split_fields(F.col("record_text"))
    )


def _matches_header_width() -> Column:
    return F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))


def parse_records(
    records: DataFrame, rules: FileRules, materializer: Materializer = materialize
) -> DataFrame:
    """Parse one source's data records into typed columns by header name and add an `outcome`.

    Loaded records keep only their parsed values; rejected records keep only their raw text.
    """
    schema = SCHEMAS[rules.source]
    records = records.where(F.col("source_name") == rules.source)
    positions = [
        (F.array_position("names", name) - 1).cast("int") for name in schema.names
    ]
    layouts = _parse_headers(records).select(
        "file_name",
        F.array_size("names").alias("width"),
        F.array(*positions).alias("positions"),
    )

    text_columns = {
        f"{name}_text": csv_text.unquote_field(F.get("fields", F.get("positions", i)))
        for i, name in enumerate(schema.names)
    }
    typed_columns = {
        c.name: _PARSERS[c.dataType](F.col(f"{c.name}_text")) for c in schema
    }
    violations = [
        (BAD_SHAPE, ~_matches_header_width()),
        *[(outcome, F.isnull(name)) for name, outcome in rules.required.items()],
        *[
            (outcome, F.isnotnull(f"{name}_text") & F.isnull(name))
            for name, outcome in rules.checked.items()
        ],
    ]
    parsed = (
        _with_fields(records, layouts, materializer)
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    is_valid = is_loaded()
    return parsed.withColumn(
        "outcome", first_matching_label(violations, LOADED)
    ).select(
        *RECORD_KEY.names,
        "source_name",
        *[F.when(is_valid, F.col(name)).alias(name) for name in schema.names],
        F.when(~is_valid, F.col("record_text")).alias("record_text"),
        "outcome",
    )


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    `loses_zeros` flags codes, such as postal prefixes, that would lose leading zeros if read as
    integers.
    """
    headers = _parse_headers(records)
    columns = headers.select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    data_records = _with_fields(
        records, headers.select("file_name", F.array_size("names").alias("width"))
    )
    fields = F.posexplode(F.when(_matches_header_width(), F.col("fields"))).alias(
        "position", "field"
    )
    cells = data_records.select("file_name", fields)
    cells = cells.withColumn("value", csv_text.unquote_field(F.col("field")))

    value = F.col("value")
    integer_value = F.when(
        csv_text.matches_fully(value, "-?[0-9]+"), value.try_cast("bigint")
    )
    type_checks = {
        "int": integer_value.between(-(2**31), 2**31 - 1),
        "bigint": integer_value.isNotNull(),
        "double": csv_text.matches_fully(value, r"-?[0-9]+(?:\.[0-9]+)?"),
        "timestamp": csv_text.parse_timestamp(value).isNotNull(),
    }
    column_stats = cells.groupBy("file_name", "position").agg(
        F.count(value).alias("value_count"),
        F.count_if(value.startswith("0") & (F.length(value) > 1)).alias("zero_led"),
        *[
            F.count_if(check).alias(f"fit_{name}")
            for name, check in type_checks.items()
        ],
    )

    count = F.col("value_count")
    all_match = {
        name: (count > 0) & (F.col(f"fit_{name}") == count) for name in type_checks
    }
    return (
        columns.join(column_stats, ["file_name", "position"], "left")
        .fillna(0)
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            "value_count",
            first_matching_label(all_match.items(), "string").alias("inferred_type"),
            (all_match["bigint"] & (F.col("zero_led") > 0)).alias("loses_zeros"),
        )
    )


def header_drift(
    records: DataFrame, expected: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each file's missing, extra and reordered columns against its expected header."""
    source = F.col("source_name")
    expected_names = F.coalesce(
        *[F.when(source == name, F.lit(list(expected[name]))) for name in expected]
    )
    actual_names = F.coalesce(F.array_distinct("names"), F.array())
    headers = _parse_headers(records.where(source.isin(*expected)))
    headers = headers.withColumns({"wanted": expected_names, "found": actual_names})
    counts = records.groupBy("file_name").agg(
        F.count_if(~is_header()).alias("record_count")
    )

    def format_difference(column: str, exclude: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(column, exclude)), ",")

    is_reordered = F.array_intersect("wanted", "found") != F.array_intersect(
        "found", "wanted"
    )
    return headers.join(counts, "file_name").select(
        "file_name",
        "source_name",
        format_difference("wanted", exclude="found").alias("missing_columns"),
        format_difference("found", exclude="wanted").alias("extra_columns"),
        is_reordered.alias("reordered"),
        "record_count",
    )
