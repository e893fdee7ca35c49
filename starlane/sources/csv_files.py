"""Read and write UTF-8 CSV with headers, preserving text, decimal precision and leading zeros."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starlane.plans.parallel import parallel_map
from starlane.sources import files
from starlane.sources.csv_splitting import splittable_form
from starlane.sources.schemas import SOURCE_SCHEMAS, SOURCES, STRING, TIMESTAMP_NTZ

# Maps each source name to a file or directory, relative to the source directory.
DEFAULT_MANIFEST = {name: f"{name}.csv" for name in SOURCES}

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
RECORDS_PER_FILE = 1_000_000

# Quotes are escaped only by doubling. Without `charToEscapeQuoteEscaping`, NUL characters are lost.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_STRICT_READ_OPTIONS = {**_CSV_OPTIONS, "enforceSchema": False, "mode": "FAILFAST"}

# Spark reads a quoted empty field as null unless `nullValue` is set to a different sentinel.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0null\0"}


class CsvLayout(NamedTuple):
    """The column names of a CSV source, and the path and reader options needed to read it."""

    header: list[str]
    path: str
    options: dict


def detect_layout(spark: SparkSession, path: str, **options) -> CsvLayout:
    """Detect the layout of the CSV at `path`. Large files are scanned and may be copied."""
    header = (
        spark.read.options(**{**_STRICT_READ_OPTIONS, "multiLine": True, **options})
        .csv(path)
        .columns
    )
    path, split_options = (
        (path, {}) if "multiLine" in options else splittable_form(spark, path)
    )
    return CsvLayout(header, path, split_options)


def detect_source_layouts(
    spark: SparkSession, source_dir: str, manifest: Mapping[str, str] = DEFAULT_MANIFEST
) -> dict[str, CsvLayout]:
    """Detect the layout of each source in the manifest. Layouts are valid until the files change."""
    paths = [f"{source_dir}/{path}" for path in manifest.values()]
    layouts = parallel_map(spark, lambda path: detect_layout(spark, path), paths)
    return dict(zip(manifest, layouts, strict=True))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    layout: CsvLayout | None = None,
    **options,
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of files with the same header.

    With a `schema`, columns are matched by name regardless of header order, and undeclared
    columns are read as strings. Without one, Spark infers the types in an extra pass.
    A malformed value fails the read unless `mode="PERMISSIVE"` makes it null. Large files are
    scanned for multiline fields and then split across tasks; pass `multiLine` or a previously
    detected `layout` to skip the scan.
    """
    header, path, split_options = layout or detect_layout(spark, path, **options)
    reader = spark.read.options(**_STRICT_READ_OPTIONS | options | split_options)
    if schema is None:
        return reader.csv(path, inferSchema=True).toDF(*header)
    header = header or schema.names
    fields = [
        schema[name] if name in schema.names else StructField(name, STRING)
        for name in header
    ]
    return reader.csv(path, schema=StructType(fields))


def load_sources(
    spark: SparkSession,
    source_dir: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    layouts: Mapping[str, CsvLayout] | None = None,
    **options,
) -> dict[str, DataFrame]:
    """Load each source in a name-to-path manifest, using its declared schema if it has one."""

    def load_source(name: str) -> DataFrame:
        path = f"{source_dir}/{manifest[name]}"
        layout = (layouts or {}).get(name)
        return read_csv(spark, path, schemas.get(name), layout, **options)

    return dict(zip(manifest, parallel_map(spark, load_source, manifest), strict=True))


def export_csv(
    df: DataFrame, folder: str, name: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write `df` as CSV files under `folder/name`, overwriting any existing output.

    `order_by` produces a single sorted file and is intended for reports of bounded size.
    """
    if order_by:
        df = df.repartition(1).sortWithinPartitions(*order_by)
    # Casting to string writes fractional seconds only when non-zero, which `timestampNTZFormat` cannot.
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TIMESTAMP_NTZ
    ]
    df = df.withColumns({col: F.col(col).cast("string") for col in timestamp_cols})
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(files.get_safe_output_path(df.sparkSession, folder, name), mode="overwrite")


def read_export(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the output of `export_csv`. Empty strings become null unless `keep_empty_text` is set."""
    options = _CSV_OPTIONS | (_KEEP_EMPTY_STRING_OPTIONS if keep_empty_text else {})
    reader = spark.read.options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{name}", schema=schema)


def export_sources(
    spark: SparkSession, tables: Mapping[str, DataFrame], source_dir: str
) -> None:
    """Export typed source tables as CSV to the paths in `DEFAULT_MANIFEST`."""
    parallel_map(
        spark,
        lambda name: export_csv(tables[name], source_dir, DEFAULT_MANIFEST[name]),
        tables,
    )
