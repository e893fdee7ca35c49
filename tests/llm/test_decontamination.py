"""Test suffix-automaton decontamination against a brute-force n-gram search."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlane.llm import arrays
from starlane.llm.decontamination import ItemMatcher, decontaminate
from starlane.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    create_df,
    lower,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
)
from tests.support import get_executed_plan

ITEM_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def search(text, items, min_words=10, coverage=1.0):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        size = min(min_words, math.ceil(coverage * len(item_words)))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def test_automaton_returns_longest_match_at_each_position():
    rng = np.random.default_rng(1)
    items = [rng.integers(3, size=size) for size in (40, 300, 7, 1)]
    text = np.concatenate(
        [rng.integers(-1, 3, 200), items[1], rng.integers(3, size=400)]
    )
    automaton = SuffixAutomaton(
        np.concatenate(items), arrays.lengths_to_offsets(list(map(len, items)))
    )
    _, lengths = automaton.stream(text, np.array([0, len(text)]))
    item_bytes = b"|".join(bytes(item.tolist()) for item in items)
    text_bytes = bytes((text % 9).tolist())
    for end, length in enumerate(lengths, start=1):
        assert text_bytes[end - length : end] in item_bytes
        assert length == end or text_bytes[end - length - 1 : end] not in item_bytes


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("abC", max_size=9).map(" ".join), max_size=6),
    st.lists(st.text("abcé", max_size=30).map(", ".join), min_size=1, max_size=4),
    st.integers(1, 5),
    st.sampled_from([0.5, 1.0]),
)
def test_hits_match_brute_force_search(items, texts, min_words, coverage):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    table = pa.table({"item_id": item_ids, "text": pa.array(items, pa.binary())})
    null_spans = pa.nulls(
        len(texts), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    actual = ItemMatcher(table, min_words, coverage).scan(
        pa.array(texts, pa.binary()), null_spans
    )
    assert [
        (row["n_words"], row["n_hit"], row["items"]) for row in actual.to_pylist()
    ] == [search(text, enumerate(items), min_words, coverage) for text in texts]


@pytest.mark.parametrize("shard_bytes", [150, 2**23])
def test_handles_edge_cases_with_single_or_multiple_shards(spark, shard_bytes):
    long_item = generate_text(1, 30)
    short_item = generate_text(2, 12)
    edge_case_items = [(2, long_item), (4, None), (5, "?!"), (None, short_item)]
    items = [(2, long_item), (10, long_item), (3, "École İstanbul"), *edge_case_items]
    prefix = " ".join(long_item.split()[:9])
    texts = [
        f"x {long_item.upper()} y",
        f"{prefix}! {short_item}",
        f"{generate_text(3, 200_000)} {long_item}",
        prefix,
    ]
    rows = with_edge_case_rows(texts)
    actual = decontaminate(
        create_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
    )
    expected = [(doc_id, *search(text, items)) for doc_id, text in rows]
    assert_rows_equal(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_matched_spans_and_rejects_heavily_contaminated_docs(spark):
    texts = ["Déjà vu, all: Two-Words; over again", "two words, mostly", None]
    docs = create_df(spark, enumerate(texts, start=1))
    actual = decontaminate(docs, create_df(spark, [(7, "two words")], ITEM_SCHEMA))
    assert "Exchange" not in get_executed_plan(actual)
    expected = [
        (1, "Déjà vu, all: ; over again", True),
        (2, ", mostly", False),
        (3, "", True),
    ]
    assert_rows_equal(actual.select("doc_id", "clean_text", "kept"), expected)
    assert actual.where("doc_id = 1").first().spans == [(16, 25)]


def test_empty_benchmark_produces_no_matches(spark):
    actual = decontaminate(
        create_df(spark, [(1, "some words")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert_rows_equal(actual.select("n_words", "n_hit", "item_ids"), [(2, 0, [])])
