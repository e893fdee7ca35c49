"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.sources.parquet_files import get_source_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` without enforcing a schema."""
    return spark.read.parquet(get_source_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set. A null ID is never held out."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
