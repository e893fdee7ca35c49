"""Phase one: load the CSV sources and report on their data quality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.audit import REPORT_SCHEMA, source_report
from starlane.sources.csv_files import DEFAULT_MANIFEST, CsvLayout, load_sources
from starlane.sources.frames import create_literal_df, union_by_name
from starlane.sources.schemas import SOURCE_SCHEMAS, STRING, build_schema

_RAW_SCHEMAS = {
    name: build_schema(**dict.fromkeys(schema.names, STRING))
    for name, schema in SOURCE_SCHEMAS.items()
}


def audit_sources(
    spark: SparkSession,
    source_dir: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    check_types: bool = False,
    layouts: Mapping[str, CsvLayout] | None = None,
) -> DataFrame:
    """Report row and column counts for each source, plus status and null counts for orders.

    Values are read as raw strings: no record is rejected, and only empty fields count as missing.
    `check_types` adds an `unparsable` section listing columns with values that cannot be cast to
    the expected type. Pass `layouts` to reuse the result of `detect_source_layouts`.
    """
    sources = load_sources(
        spark, source_dir, manifest, _RAW_SCHEMAS, layouts, mode="PERMISSIVE"
    )
    names_to_check = [
        name for name in sources if check_types and name in SOURCE_SCHEMAS
    ]
    return union_by_name(
        [
            source_report(sources),
            *[_count_unparsable_values(name, sources[name]) for name in names_to_check],
        ]
    )


def _count_unparsable_values(name: str, source: DataFrame) -> DataFrame:
    typed_fields = [
        c
        for c in SOURCE_SCHEMAS[name]
        if c.dataType != STRING and c.name in source.columns
    ]
    if not typed_fields:
        return create_literal_df(source.sparkSession, [], REPORT_SCHEMA)
    metrics = [
        F.struct(
            F.lit("unparsable").alias("section"),
            F.lit(f"{name}.{c.name}").alias("item"),
            (F.count(c.name) - F.count(F.col(c.name).try_cast(c.dataType))).alias(
                "total"
            ),
        )
        for c in typed_fields
    ]
    counts = source.agg(F.array(*metrics).alias("figures"))
    return counts.select(F.inline("figures")).where(F.col("total") > 0)
