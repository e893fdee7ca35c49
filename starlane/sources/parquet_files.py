"""Parquet I/O for typed sources, full tables, validated tables and append-only batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlane.sources import files
from starlane.sources.frames import create_literal_df
from starlane.sources.schemas import SCHEMAS


def get_source_path(data_dir: str, name: str) -> str:
    """Return the path to a source's typed copy, a file or directory named `<name>.parquet`."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source or feed with its declared schema."""
    return read_parquet(spark, SCHEMAS[name], get_source_path(data_dir, name))


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read zero or more Parquet paths without triggering a schema inference job."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> str:
    """Create or overwrite the table `name` in `folder` with `df` and return its path."""
    path = files.get_safe_output_path(df.sparkSession, folder, name)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return path


def materialize_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and read it back from storage."""
    return read_parquet(df.sparkSession, df.schema, write_table(df, folder, name))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `write_table` completed for `path`, based on its `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


class ValidatedTables(NamedTuple):
    """The accepted and quarantined rows from a validation, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    folder: str,
    name: str,
    accepted_schema: StructType,
    quarantine_schema: StructType,
) -> ValidatedTables:
    """Split rows into the tables `<name>/table=accepted` and `<name>/table=quarantine`.

    One job writes both, so the input is read once and the tables stay consistent after a failure.
    """
    routed = df.withColumn(
        "table", F.when(is_valid, "accepted").otherwise("quarantine")
    )
    path = write_table(routed, folder, name, partition_by="table")
    return read_validated_tables(
        df.sparkSession, [path], accepted_schema, quarantine_schema
    )


def read_validated_tables(
    spark: SparkSession,
    paths: Sequence[str],
    accepted_schema: StructType,
    quarantine_schema: StructType,
) -> ValidatedTables:
    """Read the output of one or more `write_with_quarantine` runs."""

    def read_table(table: str, schema: StructType) -> DataFrame:
        partition_paths = [f"{path}/table={table}" for path in paths]
        return read_parquet(
            spark,
            schema,
            *[path for path in partition_paths if files.exists(spark, path)],
        )

    return ValidatedTables(
        read_table("accepted", accepted_schema),
        read_table("quarantine", quarantine_schema),
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table. Retrying the last committed batch is a no-op."""
    spark, name = df.sparkSession, f"batch={batch_id}"
    if is_committed(spark, f"{path}/batch={batch_id + 1}"):
        raise RuntimeError(f"{path} is ahead of batch {batch_id}")
    if not is_committed(spark, f"{path}/{name}"):
        write_table(df, path, name)


def read_committed_batches(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read the committed batches of an append-only table. Only the last can be uncommitted."""
    name_parts = [name.partition("=") for name in files.list_names(spark, path)]
    batch_ids = sorted(int(value) for key, _, value in name_parts if key == "batch")
    batch_paths = [f"{path}/batch={batch_id}" for batch_id in batch_ids]
    if batch_paths and not is_committed(spark, batch_paths[-1]):
        batch_paths.pop()
    return read_parquet(spark, schema, *batch_paths)
