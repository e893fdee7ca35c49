"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import starlane
from starlane.llm import arrays
from starlane.plans.scratch import Materializer, create_session_temp_dir, workspace
from starlane.session import using_settings
from starlane.sources import files

# Target bytes of text per batch. Vectorised code uses many times its input size in memory.
BATCH_BYTES = 2**21

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(starlane.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    temp_dir = create_session_temp_dir(spark)
    zip_path = f"{temp_dir}/{Path(temp_dir).name}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def lean_workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Open a `workspace` that cleans up each table's shuffle files once it is materialized."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_settings(spark, cleanup_conf), workspace(spark) as materializer:
        yield materializer


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Spark's idle workers would otherwise hold it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_batch_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Return slices that split `texts` into batches of about `BATCH_BYTES` each."""
    return arrays.batch_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `compute` to batches of texts and any additional columns."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        outputs = [
            compute(*[column[batch] for column in columns])
            for batch in text_batch_slices(columns[0])
        ]
        result = pa.concat_arrays([output.cast(arrow_type) for output in outputs])
        outputs.clear()
        release_memory()
        return result

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on it.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


def table_builder(schema: str) -> Callable[[dict], pa.Table]:
    """Return a function that converts a dict of columns to an Arrow table with a Spark `schema`."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def build_table(columns: dict) -> pa.Table:
        release_memory()
        return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

    return build_table


def map_groups(
    df: DataFrame, keys: list[str], compute: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `compute` to each group of rows. The caller is responsible for bounding group sizes."""
    ship_package(df.sparkSession)
    build_table = table_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda rows: build_table(compute(rows)), schema
    )
