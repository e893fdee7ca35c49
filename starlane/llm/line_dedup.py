"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    with_lookup_column,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from starlane.plans.joins import lookup_join
from starlane.plans.scratch import materialize, workspace

# A normalised line is identified by two independent 64-bit hashes.
_LINE_KEY = ["hash_a", "hash_b"]


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines that occur in at least `min_docs` documents from all but one of those documents.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z; those shorter than
    `min_chars` code points after trimming are always kept. The document with the highest `doc_id`
    keeps all its occurrences. Adds `n_lines` (the original count), `n_dropped` and `kept_text`.

    A null or empty text counts as one empty line. Rows with the same `doc_id` count as one
    document, as do all rows with a null `doc_id`, which sorts lowest. Only hashes and positions are
    aggregated; the texts are shuffled once, to join with the positions to drop. No Python runs on
    the executors.
    """
    row_key = [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]
    with workspace(docs.sparkSession) as store:
        lines_df = store(_hash_lines(docs, row_key, min_chars))
        common_lines_df = store(_find_common_lines(lines_df, min_docs))
        duplicates_df = lookup_join(
            lines_df, common_lines_df, _LINE_KEY, "inner"
        ).where(~F.equal_null("doc_id", "keeper"))
        drop_positions_df = materialize(
            duplicates_df.groupBy("doc_id", "text_hash").agg(_collect_positions())
        )
    positions_col = unused_column_name(docs, "dropped")
    # The positions grow with the corpus and compress too well for their file size to justify a
    # broadcast. A shuffle hash join avoids sorting the texts.
    joined_df = with_lookup_column(
        docs, row_key, drop_positions_df.hint("shuffle_hash"), positions_col
    )
    return with_struct_fields(joined_df, _reassemble(F.col(positions_col))).drop(
        positions_col
    )


def _hash_lines(docs: DataFrame, row_key: list[Column], min_chars: int) -> DataFrame:
    exploded_lines = F.posexplode(F.split(text_or_empty(), "\n")).alias(
        "position", "line"
    )
    lines_df = docs.select(*row_key, "text").select(
        "doc_id", "text_hash", exploded_lines
    )
    long_lines_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(WHITE_SPACE))
    ).where(F.length("line") >= min_chars)
    normalised_df = long_lines_df.withColumn("line", ascii_lower(F.col("line")))
    hash_columns = {name: F.xxhash64(F.lit(name), "line") for name in _LINE_KEY}
    return normalised_df.withColumns(hash_columns).drop("line")


def _find_common_lines(lines_df: DataFrame, min_docs: int) -> DataFrame:
    """Return each line found in at least `min_docs` documents, with the `doc_id` that keeps it.

    To avoid skew, a hot line's rows are spread across partitions by `doc_id` and reach the final
    aggregation as partial counts.
    """
    line_docs_df = lines_df.select(*_LINE_KEY, "doc_id").distinct()
    doc_counts_df = line_docs_df.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    return doc_counts_df.where(F.col("n_docs") >= min_docs).drop("n_docs")


def _collect_positions() -> Column:
    return F.collect_set("position").alias("positions")


def _reassemble(drop_positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        filtered_text = F.concat_ws(
            "\n", F.transform(F.sort_array(keep_positions), lambda i: lines[i])
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(drop_positions), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            F.when(drop_positions.isNull(), text_or_empty())
            .otherwise(filtered_text)
            .alias("kept_text"),
        )

    return let(F.split(text_or_empty(), "\n"), build_result)
