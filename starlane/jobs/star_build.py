"""Phase two: build the star schema from the CSV sources and write it as Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.money import MONEY_TOTAL, total
from starlane.operators.star import STAR_SCHEMAS, StarSchema, build_star
from starlane.plans.joins import can_broadcast
from starlane.plans.parallel import parallel_map
from starlane.plans.scratch import workspace
from starlane.sources import files
from starlane.sources.csv_files import DEFAULT_MANIFEST, CsvLayout, load_sources
from starlane.sources.frames import union_by_name
from starlane.sources.parquet_files import read_parquet, write_table
from starlane.sources.schemas import STAR_SOURCES

_STATE_FILE = "_star_state"
_WRITING, _COMPLETE = "writing", "complete"

_FACT_SOURCES = ("order_items", "shop_orders", "order_payments")


class IncompleteStarError(RuntimeError):
    """Raised when the star schema is missing or its last build did not finish."""


def write_star(star: StarSchema, model_dir: str) -> None:
    """Write each of the five tables to its own directory, overwriting any previous build.

    The tables commit separately, so a state file tells readers whether they are consistent.
    """
    spark = star.fact_sales.sparkSession
    tables = star.tables()
    files.write_text(spark, f"{model_dir}/{_STATE_FILE}", _WRITING)
    parallel_map(
        spark,
        lambda n: write_table(tables[n].to(STAR_SCHEMAS[n]), model_dir, n),
        tables,
    )
    files.write_text(spark, f"{model_dir}/{_STATE_FILE}", _COMPLETE)


def star_is_complete(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the last `write_star` to `model_dir` completed."""
    state_path = f"{model_dir}/{_STATE_FILE}"
    return (
        files.exists(spark, state_path)
        and files.read_text(spark, state_path) == _COMPLETE
    )


def read_star(spark: SparkSession, model_dir: str) -> StarSchema:
    """Read the star schema, raising `IncompleteStarError` if it is missing or partially written."""
    if not star_is_complete(spark, model_dir):
        raise IncompleteStarError(f"No complete star in {model_dir}; build it first")
    return StarSchema(
        **{
            n: read_parquet(spark, s, f"{model_dir}/{n}")
            for n, s in STAR_SCHEMAS.items()
        }
    )


def build_stored_star(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    lenient: bool = False,
    layouts: Mapping[str, CsvLayout] | None = None,
) -> StarSchema:
    """Build the star schema from seven CSV sources, write it, and read it back.

    A value that cannot be parsed as its column type fails the build, or becomes null if `lenient`
    is set. Pass `layouts` to reuse the result of `detect_source_layouts`.
    """
    star_manifest = {name: manifest[name] for name in STAR_SOURCES}
    mode = "PERMISSIVE" if lenient else "FAILFAST"
    sources = load_sources(spark, source_dir, star_manifest, layouts=layouts, mode=mode)
    with workspace(spark) as materialize:
        # A join too large to broadcast scans its inputs more than once, so materialize them first
        # to avoid parsing the CSV files again.
        if not can_broadcast(
            union_by_name([sources["shop_orders"], sources["order_payments"]])
        ):
            parsed = parallel_map(
                spark, lambda name: materialize(sources[name]), _FACT_SOURCES
            )
            sources.update(zip(_FACT_SOURCES, parsed, strict=True))
        write_star(build_star(sources), model_dir)
    return read_star(spark, model_dir)


def star_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals for a load: row and column counts per table, and fact table revenue."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        revenue = (
            total("unit_price")
            if name == "fact_sales"
            else F.lit(None).cast(MONEY_TOTAL)
        )
        return table.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            revenue.alias("revenue"),
        )

    return union_by_name(summarize_table(name, table) for name, table in tables.items())
