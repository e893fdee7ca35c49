"""Test that every operator accepts empty input and preserves unrelated columns of any name."""

import pytest
from pyspark.sql import functions as F

from starlane.llm import bpe
from starlane.llm.decontamination import decontaminate
from starlane.llm.jaccard_join import count_links, near_duplicate_classes
from starlane.llm.line_dedup import drop_common_lines
from starlane.llm.quality_classifier import fit_quality
from starlane.llm.quality_rules import apply_quality_rules
from starlane.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS
from starlane.llm.substring_dedup import remove_repeats
from starlane.llm.tables import tokenizer_path
from starlane.llm.token_counts import count_tokens
from starlane.llm.toxicity import fit_toxicity
from starlane.llm.url_filter import apply_url_rules
from tests.llm.corpus import create_df, generate_text, assert_rows_equal

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id key digest row index block anchor label line start entry pivot text_hash a.b "
    "_record _KEY0 _key1 _counts _ids _findings _latest _block _words _entry _class _repeats "
    "_dropped _links n_rows"
).split()


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def make_url_rules(docs):
    return docs.selectExpr("'org' AS host", "'/' AS path", "'block' AS verdict")


# Operators keyed by the name of one of their output columns.
OPERATORS = {
    "n_tokens": lambda docs: count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER), 200, 60
    ),
    "n_hit": lambda docs: decontaminate(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "verdict": lambda docs: apply_url_rules(docs, make_url_rules(docs), docs),
    "component_id": near_duplicate_classes,
    "n_links": count_links,
    "kept_bytes": remove_repeats,
    "evidence": lambda docs: fit_toxicity(docs, make_labels(docs)).score(docs),
    "token_ids": lambda docs: bpe.encode(docs, tokenizer_path(ENCODING_RANKS), 200),
    "n_dropped": lambda docs: drop_common_lines(docs, min_docs=2),
    "score": lambda docs: fit_quality(docs, make_labels(docs)).score(docs),
    "kept": apply_quality_rules,
}


@pytest.fixture
def docs(spark):
    valid_df = create_df(
        spark, [(1, generate_text(1, 80)), (2, generate_text(1, 80)), (3, "short")]
    )
    # The last text is deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 4, concat(repeat('word ', 50), CAST(X'FFC3' AS string), ' end')"
    )
    return valid_df.union(malformed_df).withColumn("url", F.lit("http://example.org/"))


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_unrelated_columns_and_overwrites_output_columns(docs, result):
    extra_cols = {
        name: F.create_map(F.lit(name), "doc_id")
        for name in [*CONFLICTING_COLUMN_NAMES, result]
    }
    input_df = docs.withColumns(extra_cols | {"lang": F.lit(None).cast("string")})
    output_df = OPERATORS[result](input_df)
    assert output_df.columns[: len(input_df.columns)] == input_df.columns
    assert not any(
        name.startswith("_") for name in output_df.columns[len(input_df.columns) :]
    )
    assert output_df.schema[result].dataType != input_df.schema[result].dataType
    other_cols = [f"`{name}`" for name in input_df.columns if name != result]
    assert_rows_equal(
        output_df.select(other_cols),
        list(map(tuple, input_df.select(other_cols).collect())),
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(spark, docs, tmp_path, result):
    docs.limit(0).write.parquet(f"{tmp_path}/empty")
    output_df = OPERATORS[result](spark.read.parquet(f"{tmp_path}/empty"))
    assert result in output_df.columns and output_df.collect() == []
