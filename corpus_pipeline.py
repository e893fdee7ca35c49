"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All but the last return the columns of `docs`. Stages that rewrite text update
`n_chars` to match and preserve nulls; see the individual operators for other edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import bpe
from starlane.llm.columns import has_words
from starlane.llm.decontamination import decontaminate
from starlane.llm.jaccard_join import drop_near_duplicates
from starlane.llm.line_dedup import drop_common_lines
from starlane.llm.queries import ENCODING_RANKS, TOXICITY_THRESHOLD
from starlane.llm.tables import read_table, tokenizer_path, training_labels
from starlane.llm.toxicity import fit_toxicity
from starlane.plans.scratch import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    labels = training_labels(spark, sf_dir, "toxic")
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return (
        model.score(_wrap_rows(docs))
        .where(F.col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines found in five or more documents, and drop documents this leaves empty."""
    is_changed = F.col("n_dropped") > 0
    kept_text = F.col("kept_text")
    deduplicated = drop_common_lines(_wrap_rows(docs))
    return _unwrap_with_updated_text(
        deduplicated.where(~is_changed | has_words(kept_text)), is_changed, kept_text
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop mostly contaminated documents."""
    scanned = decontaminate(_wrap_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return _unwrap_with_updated_text(
        scanned.where("kept"), F.col("n_hit") > 0, F.col("clean_text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, BPE `token_ids` and a `round_trip` flag for lossless decoding."""
    ranks_path = tokenizer_path(ENCODING_RANKS)
    decoded = bpe.decode(
        bpe.encode(docs.select("doc_id", "text"), ranks_path), ranks_path
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a `row` struct that protects columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_with_updated_text(
    wrapped: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    row = F.col("row").withField("text", new_text)
    row_schema = wrapped.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length(new_text).cast(row_schema["n_chars"].dataType)
        )
    return wrapped.select(
        F.when(is_changed, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")
