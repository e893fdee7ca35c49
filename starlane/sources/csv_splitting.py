"""Parallel reads of large CSV files, including files with multiline fields.

Spark splits a file only when told that every line is a record; otherwise a single task reads the
whole file. A distributed scan checks whether that holds. If not, quote parity identifies the record
boundaries: a line with an odd number of quotes starts a multiline record, and the next such line
ends it. The input is then rewritten as multiple files without splitting any record.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.csv_text import is_whole_record
from starlane.plans.joins import input_bytes
from starlane.plans.scratch import create_session_temp_dir, staged
from starlane.sources import files

# Files up to this size are parsed by a single task instead of being pre-scanned and split.
SMALL_FILE_BYTES = 2**24

_UNSPLIT = {"multiLine": True}
_COPIED = {"multiLine": True, "header": False, "lineSep": "\n"}
_SPLIT = ["file", "split"]


def splittable_form(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Return a path and reader options for a CSV with a header, splitting it where possible.

    Files whose quoting violates RFC 4180 have ambiguous record boundaries and are not split.
    """
    lines = spark.read.text(path)
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    if _all_files_fit_task_size(spark, path, input_bytes(lines), split_bytes):
        return path, _UNSPLIT
    lines_are_records, max_split_offset = lines.agg(
        F.every(is_whole_record(F.col("value"))), F.max("_metadata.file_block_start")
    ).first()
    if lines_are_records is not False:
        return path, {"multiLine": False}
    if max_split_offset < split_bytes:
        return path, _UNSPLIT
    with staged(_read_lines_with_quote_parity(spark, path)) as lines:
        return (
            (_write_splittable_copy(lines), _COPIED)
            if _is_well_formed(lines)
            else (path, _UNSPLIT)
        )


def _all_files_fit_task_size(
    spark: SparkSession, path: str, total: int, split_bytes: int
) -> bool:
    """Check that no file exceeds one task's share of `total` bytes, using only file metadata."""
    bytes_per_core = total / spark.sparkContext.defaultParallelism
    task_bytes = min(split_bytes, max(SMALL_FILE_BYTES, bytes_per_core))
    return total <= task_bytes or all(
        size <= task_bytes for size in files.iter_file_sizes(spark, path)
    )


def _read_lines_with_quote_parity(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with quote parity (`odd`) and a per-file count of prior odd lines (`before`)."""
    value = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        value,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        (F.regexp_count(value, F.lit('"')) % 2).alias("odd"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy(*_SPLIT).orderBy("order")
    split_totals = lines.groupBy(*_SPLIT).agg(
        F.sum("odd").alias("odd"), F.min_by(value.endswith("\r"), "order").alias("crlf")
    )
    splits = split_totals.select(
        *_SPLIT,
        (F.sum("odd").over(file_window) - F.col("odd")).alias("carried"),
        F.first("crlf").over(file_window).alias("crlf"),
    )
    return lines.join(splits, _SPLIT).withColumns(
        {
            "value": F.when(
                F.col("crlf"), F.regexp_replace(value, r"\r\z", "")
            ).otherwise(value),
            "before": F.col("carried") + F.sum("odd").over(split_window) - F.col("odd"),
            "is_header": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )


def _is_well_formed(lines: DataFrame) -> bool:
    """Check that all files share a single-line header and every line is a valid record fragment."""
    starts_in_quotes = F.expr("before % 2 = 1")
    ends_in_quotes = F.expr("(before + odd) % 2 = 1")
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "value", F.when(ends_in_quotes, '"')
    )
    header = F.when(F.col("is_header"), F.col("value"))
    is_valid = (
        F.every(is_whole_record(balanced_line))
        & F.every(header.isNull() | (header.rlike(r"\A[^\r]++\z") & ~ends_in_quotes))
        & (F.min(header) == F.max(header))
    )
    return lines.agg(is_valid).first()[0]


def _write_splittable_copy(lines: DataFrame) -> str:
    data_lines = lines.where(~F.col("is_header"))
    is_single_line = F.expr("before % 2 = 0 AND odd = 0")
    multiline_parts = data_lines.where(~is_single_line).repartition(
        "file", F.floor(F.col("before") / 2)
    )
    records = data_lines.where(is_single_line).union(
        multiline_parts.sortWithinPartitions(*_SPLIT, "order")
    )
    output_dir = f"{create_session_temp_dir(lines.sparkSession)}/records"
    records.select("value").write.option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir
