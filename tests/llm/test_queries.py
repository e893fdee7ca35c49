"""Tests for the corpus queries on the sample tables."""

import hashlib
import re

import duckdb
import numpy as np
import pytest

from starlane.llm import queries
from starlane.llm.tables import read_table
from tests.llm.corpus import assert_rows_equal
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_tokens import (
    make_reference_counter,
    make_reference_encoding,
    read_ranks,
)
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def documents(spark, sample_shop):
    docs = read_table(spark, sample_shop, "documents")
    return [(row.doc_id, row.text) for row in docs.collect()]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.common_lines, queries.COMMON_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_shop, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_shop}/{name}.parquet").create_view(name)
    expected = connection.sql(statement).to_arrow_table()
    result = query(spark, sample_shop)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_token_counts_match_reference_tokenizer(spark, sample_shop, documents):
    count = make_reference_counter(queries.COUNTING_TOKENIZER)
    counts = [(doc_id, len(text.encode()), count(text)) for doc_id, text in documents]
    assert_rows_equal(
        queries.token_counts(spark, sample_shop),
        [(*row, row[2] > 1024) for row in counts],
    )


def test_bpe_round_trip_digests_match_tiktoken(spark, sample_shop, documents):
    encode = make_reference_encoding(read_ranks()).encode_ordinary
    encoded = [
        (doc_id, np.array(encode(text), "<u4"), text.encode())
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(data)) for doc_id, ids, data in encoded
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_shop), expected)


def test_repeated_substrings_match_brute_force(spark, sample_shop, documents):
    expected = [
        (
            doc_id,
            len(kept_bytes) + sum(ends) - sum(starts),
            sum(ends) - sum(starts),
            len(starts),
            sha256(kept_bytes),
        )
        for doc_id, starts, ends, kept_bytes in reference_substring_dedup(
            documents, 100
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, sample_shop), expected)


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, sample_shop):
    verdicts_df = queries.quality_verdicts(spark, sample_shop)
    labelled_pdf = verdicts_df.join(
        read_table(spark, sample_shop, "labels"), "doc_id"
    ).toPandas()
    keep_rate = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rate[0] < 0.1 and keep_rate[1] > 0.97


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.common_lines, queries.quality_verdicts]
)
def test_native_queries_run_no_python_on_executors(spark, sample_shop, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD", get_executed_plan(query(spark, sample_shop))
    )
