"""Test that each text gets corpus-wide counts for its hashes, with single- or multi-hop fan-out."""

from collections import Counter

import pytest

from starlane.llm import arrays, census
from starlane.llm.words import NON_SPACE, split_words
from tests.llm.corpus import create_df, generate_text, assert_rows_equal
from tests.support import get_executed_plan


@pytest.mark.parametrize(("fan_out", "hops"), [(100, 1), (6, 2), (3, 3)])
def test_corpus_counts_match_python_counter(spark, monkeypatch, fan_out, hops):
    class WordCounts:
        def __init__(self, rows):
            self.ids = rows["doc_id"]
            self.words = split_words(rows["text"], NON_SPACE)
            self.hashes = self.words.hashes[self.words.codes]

        def conclude(self, counts):
            return {
                "doc_id": self.ids,
                "counts": arrays.pack_lists(counts, self.words.offsets),
            }

    texts = ["", *(generate_text(n, n) for n in range(60)), *["hot hot words"] * 30]
    monkeypatch.setattr(census, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(census, "BLOCK_BYTES", 1000)
    docs = create_df(spark, enumerate(texts)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    actual = census.with_corpus_counts(
        docs, ["text"], WordCounts, "doc_id long, counts array<long>"
    )
    assert get_executed_plan(actual).count("FlatMapCoGroupsInArrow") == hops
    counts = Counter(" ".join(texts).split())
    assert_rows_equal(
        actual,
        [(n, [counts[word] for word in text.split()]) for n, text in enumerate(texts)],
    )
