"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starlane.sources import files
from starlane.sources.parquet_files import read_parquet

# Computes a DataFrame once, truncates its lineage and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_session_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark)}/starlane-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory that is deleted when the context exits."""
    path = create_session_temp_dir(spark)
    try:
        yield path
    finally:
        files.remove(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage, keeping the result until the application exits.

    A Parquet table is far smaller than an RDD checkpoint, supports column pruning, and
    provides accurate size statistics for planning downstream joins.
    """
    return _store(df, create_session_temp_dir(df.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _store(df, temp_dir)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` as a temporary table that is deleted when the context exits."""
    with workspace(df.sparkSession) as materializer:
        yield materializer(df)


def _store(df: DataFrame, base_dir: str) -> DataFrame:
    path = f"{base_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return read_parquet(df.sparkSession, df.schema, path)
