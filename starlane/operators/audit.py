"""Read-only data quality reports on raw tables. No rows are rejected or modified."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StructField

from starlane.functions.money import ratio
from starlane.plans.ordered import OrderedGroups, group_sum, exclusive_running_sum
from starlane.sources.frames import create_literal_df, union_by_name
from starlane.sources.schemas import LONG, STRING, build_schema

Tables = Mapping[str, DataFrame]

REPORT_SCHEMA = build_schema(section=STRING, item=STRING, total=LONG)
_COLUMN_KEY = ["table_name", "column_name"]


class ForeignKey(NamedTuple):
    """A column in `child` that references the column of the same name in `parent`."""

    child: str
    column: str
    parent: str


# Primary keys, foreign keys and categorical columns that the star schema expects in the sources.
SOURCE_KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_no"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "shop_customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_names": ["product_category_name"],
}
SOURCE_FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("order_reviews", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
    ForeignKey("products", "product_category_name", "category_names"),
)
CATEGORICAL_COLUMNS = {
    "shop_orders": ["order_status"],
    "order_payments": ["payment_type", "payment_installments"],
    "order_reviews": ["review_score"],
    "shop_customers": ["customer_state", "customer_city"],
    "sellers": ["seller_state"],
    "products": ["product_category_name"],
}


def table_inventory(tables: Tables) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        table.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each value of a column, including null, most frequent first."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.asc_nulls_last(column))


def _count_nulls(name: str) -> Column:
    """Count the nulls in a column. The name is quoted because it may come from any CSV header."""
    return F.count_if(F.isnull("`" + name.replace("`", "``") + "`"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the null count of each column. NaN and empty strings are not null."""
    return df.agg(*[_count_nulls(name).alias(name) for name in columns or df.columns])


def source_report(sources: Tables) -> DataFrame:
    """Report row and column counts for all sources, plus status and null counts for orders."""
    # Count rows and nulls per status so that one scan of the orders covers all report sections.
    orders = sources["shop_orders"]
    metrics = [
        _report_metric("rows", F.lit("shop_orders"), F.count("*")),
        _report_metric("status", F.col("order_status"), F.count("*")),
        *[
            _report_metric("nulls", F.lit(name), _count_nulls(name))
            for name in orders.columns
        ],
    ]
    per_status = orders.groupBy("order_status").agg(F.array(*metrics).alias("figures"))
    default_rows = [
        ("rows", "shop_orders", 0),
        ("columns", "shop_orders", len(orders.columns)),
        *[("nulls", name, 0) for name in orders.columns],
    ]
    defaults = create_literal_df(orders.sparkSession, default_rows, REPORT_SCHEMA)
    entries = per_status.select(F.inline("figures")).union(defaults)
    report = entries.groupBy("section", "item").agg(F.sum("total").alias("total"))

    other_sources = {
        name: table for name, table in sources.items() if name != "shop_orders"
    }
    if not other_sources:
        return report
    inventory = table_inventory(other_sources).toDF("item", "rows", "columns")
    return union_by_name(
        [report, inventory.unpivot("item", ["rows", "columns"], "section", "total")]
    )


def _report_metric(section: str, item: Column, count: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"), item.alias("item"), count.alias("total")
    )


def _as_text(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.cast("string").alias(field.name)


def _value_histogram(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count rows per distinct value, cast to string, for all given columns in one shuffle."""
    unpivoted = union_by_name(
        tables[name]
        .select(
            F.lit(name).alias("table_name"),
            *[_as_text(tables[name].schema[c]) for c in names],
        )
        .unpivot("table_name", list(names), "column_name", "value")
        for name, names in columns.items()
    )
    return unpivoted.groupBy(*_COLUMN_KEY, "value").agg(F.count("*").alias("row_count"))


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))


def column_profile(tables: Tables) -> DataFrame:
    """Profile each column's null and exact distinct counts, plus blanks and max string length."""
    value = F.col("value")
    histogram = _value_histogram(
        tables, {name: table.columns for name, table in tables.items()}
    )
    stats = histogram.groupBy(*_COLUMN_KEY).agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        _count_rows_where(F.trim(value) == "").alias("blank_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    columns = create_literal_df(
        stats.sparkSession,
        [
            (name, f.name, f.dataType == STRING)
            for name in tables
            for f in tables[name].schema
        ],
        build_schema(table_name=STRING, column_name=STRING, is_text=BooleanType()),
    )
    profile = columns.join(stats, _COLUMN_KEY, "left")
    profile = profile.fillna(
        0, ["row_count", "null_count", "distinct_count", "blank_count"]
    )
    string_stats = {
        n: F.when(F.col("is_text"), F.col(n)) for n in ("blank_count", "max_length")
    }
    return profile.withColumns(string_stats).drop("is_text")


def value_frequencies(
    tables: Tables, columns: Mapping[str, Sequence[str]] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the share and rank of each value in the given columns, to help spot misspellings."""
    order_by = [F.desc("row_count"), F.asc_nulls_last("value")]
    ranked = OrderedGroups.of(
        _value_histogram(tables, columns), _COLUMN_KEY, order_by
    ).with_columns(
        above=exclusive_running_sum(F.lit(1)), table_rows=group_sum(F.col("row_count"))
    )
    return ranked.rows.select(
        *_COLUMN_KEY,
        "value",
        "row_count",
        ratio("row_count", "table_rows").alias("share"),
        (F.col("above") + 1).cast("int").alias("frequency_rank"),
    )


def count_duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = SOURCE_KEYS
) -> DataFrame:
    """Count duplicate keys per table, distinguishing exact duplicates from conflicting rows."""

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        distinct_rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
        per_key = distinct_rows.groupBy(*keys[name]).agg(
            F.sum("_copies").alias("rows"), F.count("*").alias("variants")
        )
        row_count = F.col("rows")
        distinct_count = F.col("variants")
        return per_key.select(
            F.lit(name).alias("table_name"),
            F.sum(row_count).alias("row_count"),
            F.count("*").alias("key_count"),
            F.count_if(row_count > 1).alias("repeated_keys"),
            F.sum(row_count - distinct_count).alias("exact_copies"),
            F.count_if(distinct_count > 1).alias("conflicting_keys"),
            F.max(row_count).alias("max_rows_per_key"),
        )

    return union_by_name(audit_table(name, tables[name]) for name in keys).fillna(0)


def count_orphan_keys(
    tables: Tables, foreign_keys: Iterable[ForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows whose key is null or missing from the parent.

    Child and parent keys are unioned and aggregated instead of joined, so hot keys are aggregated
    map-side and duplicate parent keys cause no fan-out.
    """

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key = F.col(fk.column)
        child_keys = tables[fk.child].select(key, F.lit(True).alias("is_child"))
        parent_keys = tables[fk.parent].select(key, F.lit(False).alias("is_child"))
        grouped = child_keys.union(parent_keys).groupBy(key)
        per_key = grouped.agg(
            F.count_if("is_child").alias("row_count"),
            F.bool_and("is_child").alias("no_parent"),
        )
        is_orphan = key.isNotNull() & F.col("no_parent")
        return per_key.select(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent).alias("parent_table"),
            _count_rows_where(F.lit(True)).alias("row_count"),
            _count_rows_where(key.isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return union_by_name(audit_foreign_key(fk) for fk in foreign_keys)
