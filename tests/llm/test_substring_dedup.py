"""Tests that suffix array deduplication matches a brute-force sliding window scan."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlane.llm import substring_dedup
from starlane.llm.deep_shallow import sort_suffixes
from starlane.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
)


def reference_substring_dedup(rows, window_size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removed_mask = np.zeros(len(data) + 1, bool)
        for offset in range(len(data) - window_size + 1):
            if data[offset : offset + window_size] in seen:
                removed_mask[offset : offset + window_size] = True
            seen.add(data[offset : offset + window_size])
        span_bounds = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes()
        results[row] = (row[0], span_bounds[::2], span_bounds[1::2], kept_bytes)
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows, window_size):
    deduped_df = remove_repeats(create_df(spark, rows), window_size)
    spans_df = deduped_df.select(
        "doc_id", "removed_spans.start", "removed_spans.end", "kept_bytes"
    )
    assert_rows_equal(spans_df, reference_substring_dedup(rows, window_size))


@pytest.fixture(scope="module")
def rows():
    passage = generate_text(1, 40)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 30 - n)}"
            for n in range(30)
        ),
        *(
            apply_random_edits(generate_text(2, 300), seed, seed % 5)
            for seed in range(10)
        ),
        *(
            f"{delimiter}{digits[:n]}{delimiter}"
            for delimiter, n in zip("<>|", (99, 100, 101), strict=True)
        ),
        *(
            "".join(random.Random(seed).choices(["ab" * 20, "c"], k=30))
            for seed in range(4)
        ),
        "x" * 100,
        "y" * 101,
        "né " * 400,
        digits[150:210],
        digits[210:270],
        digits[150:270],
    ]
    random.Random(0).shuffle(texts)
    return with_edge_case_rows(
        [*texts, f"{generate_text(3, 15_000)} {passage} {generate_text(3, 14_000)}"]
    )


@pytest.mark.parametrize("size", [100, 13])
def test_removed_bytes_match_brute_force(spark, rows, size):
    assert_matches_reference(spark, rows, size)


def test_extending_skewed_anchors_does_not_change_result(spark, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_BUCKET", 9)
    assert_matches_reference(spark, rows, 100)


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    deduped_df = remove_repeats(
        create_df(spark, [(1, "0123456789 a"), (1, "b 0123456789")]), 10
    )
    assert sorted(len(row.kept_bytes) for row in deduped_df.collect()) == [2, 12]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 25]), max_size=25
    ),
    st.integers(1, 120),
)
def test_deep_shallow_sort_builds_suffix_array(parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data))
    lengths = np.minimum(len(data) - starts, depth)
    suffix_array, is_duplicate = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths
    )
    suffixes = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(starts) and suffixes == sorted(suffixes)
    assert list(is_duplicate) == [
        i > 0 and suffixes[i - 1] == suffix for i, suffix in enumerate(suffixes)
    ]
