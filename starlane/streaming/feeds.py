"""Parquet streaming sources that read a landing directory or replay a static table."""

import math

from pyspark.sql import DataFrame, SparkSession

from starlane.plans.joins import input_bytes
from starlane.plans.scratch import create_session_temp_dir
from starlane.sources.parquet_files import read_parquet, read_source, get_source_path
from starlane.sources.schemas import SCHEMAS

INPUT_BYTES_PER_STATE_PARTITION = 512 * 2**20


def read_landing_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream incoming files for the source `name` using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def replay_source(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored source in roughly `num_batches` micro-batches, e.g. for a backfill.

    Source files are streamed in place. A table with too few files is first copied into more files.
    """
    source_df = read_source(spark, data_dir, name)
    landing_dir = get_source_path(data_dir, name)
    file_count = len(source_df.inputFiles())
    if file_count < num_batches:
        landing_dir = f"{create_session_temp_dir(spark)}/{name}"
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(landing_dir)
        file_count = len(
            read_parquet(spark, source_df.schema, landing_dir).inputFiles()
        )
    return read_landing_stream(
        spark, landing_dir, name, math.ceil(file_count / num_batches)
    )


def estimate_state_partitions(*tables: DataFrame) -> int:
    """Estimate the number of state store partitions needed to stream these tables."""
    partitions_by_size = math.ceil(
        sum(map(input_bytes, tables)) / INPUT_BYTES_PER_STATE_PARTITION
    )
    return max(
        partitions_by_size, tables[0].sparkSession.sparkContext.defaultParallelism
    )
