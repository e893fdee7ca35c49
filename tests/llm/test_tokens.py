"""Tests that token counts and BPE ids match the reference tokenizers run on unchunked text."""

import base64
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, processors

from starlane.llm import bpe, encoders, merge_tree
from starlane.llm.merge_tree import Vocabulary, encode_pieces
from starlane.llm.tables import tokenizer_path
from starlane.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
)
from tests.support import get_executed_plan

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [*"' \n\xa0\x1caé1!😀", "'re", "ll", "  ", "<|endoftext|>"]


def make_edge_case_texts():
    fuzzed_texts = [
        "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=600))
        for seed in range(12)
    ]
    runs = "a" * 3001, " " * 900, "ab1" * 99
    long_run_texts = [
        f"{generate_text(1, 50)} {run} {generate_text(2, 50)}" for run in runs
    ]
    return [
        *fuzzed_texts,
        *long_run_texts,
        generate_text(3, 5000),
        generate_text(4, 400).replace(" ", ""),
        "x" * 129,
        "y " * 64,
    ]


def make_reference_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_reference_encoding(ranks, pattern=bpe.PRETOKENIZE_PATTERN.pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def read_ranks():
    lines = map(bytes.split, Path(tokenizer_path(RANKS_FILE)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def library():
    return make_reference_encoding(read_ranks())


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = with_edge_case_rows(make_edge_case_texts())
    count = make_reference_counter(name)
    counts_df = count_tokens(
        create_df(spark, rows), tokenizer_path(name), 128, overlap_chars=40
    )
    assert_rows_equal(
        counts_df.drop("n_chunks"), [(*row, count(row[1])) for row in rows]
    )


def test_overlap_widens_only_for_texts_that_fail_to_align(spark):
    docs = create_df(spark, [(1, "word " * 256), (2, "w" * 1280), (3, "short")])
    counts_df = count_tokens(
        docs, tokenizer_path("byte_bpe_50k.json"), 128, overlap_chars=40
    )
    assert_rows_equal(counts_df.select("doc_id", "n_chunks"), [(1, 10), (2, 1), (3, 1)])


def test_chunking_prefilters_by_byte_length_and_splits_by_char_length(spark, tmp_path):
    rows = [(1, "éé à " * 25), (1, "éé à " * 50), (2, None), (None, "")]
    create_df(spark, rows).write.parquet(path := f"{tmp_path}/docs")
    docs = spark.read.parquet(path)
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    counts_df = count_tokens(docs, tokenizer_file, 128, overlap_chars=40)
    assert "octet_length" in get_executed_plan(counts_df)
    assert_rows_equal(
        counts_df.select("doc_id", "n_chunks"), [(1, 1), (1, 2), (2, 1), (None, 1)]
    )


def test_counts_are_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 20)
    encoder = encoders.load_encoder(tokenizer_path("byte_bpe_50k.json"))
    texts = [*make_edge_case_texts(), *EDGE_CASE_TEXTS[1:]]
    count = make_reference_counter("byte_bpe_50k.json")
    assert encoder.count(texts) == encoder.count(texts) == list(map(count, texts))


def test_punctuation_and_plain_words_cause_no_redundant_encoding():
    encoder = encoders.load_encoder(tokenizer_path("byte_bpe_50k.json"))
    texts = ["Naïve naïve, naïve. naïve words, words.", "Naïve, words naïve."]
    with patch.object(encoder, "_count_each", wraps=encoder._count_each) as count_spy:
        counts = [encoder.count([text])[0] for text in texts]
    assert counts == list(map(make_reference_counter("byte_bpe_50k.json"), texts))
    encoded_words = [word for call in count_spy.call_args_list for word in call.args[0]]
    assert sorted(encoded_words) == [" naïve", ",", ".", "Naïve"]


@pytest.fixture(
    params=[
        [],
        ["a.b", "re"],
        [
            AddedToken("a1", single_word=True),
            AddedToken("[a]", lstrip=True, single_word=True),
        ],
    ],
    ids=["as it is", "added words", "added whole words"],
)
def extended_tokenizer(request):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(request.param)
    return tokenizer


def make_random_texts():
    # Synthetic data: a random mix of letters, digits, symbols and every kind of whitespace.
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    frequent_fragments = [
        *EDGE_CASE_FRAGMENTS,
        "a.b",
        "a1",
        "[a]",
        "_",
        "à",
        "ÿ",
        "Ġ",
        "中",
        "\u180e",
        "\ufffd",
        " word",
    ]
    fragments = [*map(chr, range(128)), *whitespace, *frequent_fragments * 8]
    return [
        "".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(3000)
    ]


def test_per_word_counts_match_full_text_counts(extended_tokenizer):
    encoder = encoders.JsonEncoder(extended_tokenizer.to_str())
    texts = make_random_texts()
    expected = [
        len(extended_tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert encoder.count(texts) == encoder.count(texts) == expected
    assert (encoder.count([]), encoder.count([""])) == ([], [0])


@pytest.mark.parametrize("trim_offsets", [False, True])
def test_skipping_middle_range_preserves_outer_token_boundaries(
    extended_tokenizer, trim_offsets
):
    extended_tokenizer.post_processor = processors.ByteLevel(trim_offsets=trim_offsets)
    encoder = encoders.JsonEncoder(extended_tokenizer.to_str())

    def get_outer_boundaries(boundaries, middle):
        pairs = zip(
            boundaries.starts.tolist(), boundaries.tokens_before.tolist(), strict=True
        )
        return boundaries.n_tokens, [pair for pair in pairs if pair[0] not in middle]

    for text in [*make_random_texts(), *make_edge_case_texts()]:
        middle = range(len(text) // 5, len(text) * 4 // 5)
        all_boundaries = encoder.boundaries(text)
        assert get_outer_boundaries(
            encoder.boundaries(text, middle), middle
        ) == get_outer_boundaries(all_boundaries, middle)
    assert len(encoder.boundaries("word " * 1000, range(20, 4980)).starts) < 12


@pytest.mark.parametrize("segment_chars", [50, 65_536])
def test_token_ids_match_tiktoken_and_round_trip(spark, library, segment_chars):
    rows = with_edge_case_rows([*make_edge_case_texts(), generate_text(5, 60_000)])
    ranks_path = tokenizer_path(RANKS_FILE)
    decoded_df = bpe.decode(
        bpe.encode(create_df(spark, rows), ranks_path, segment_chars), ranks_path
    )
    expected = [
        (doc_id, text, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df, expected)


def test_pretokenization_matches_tiktoken_where_unicode_tables_differ(spark, library):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_encoding = make_reference_encoding(
        {bytes([value]): value for value in range(256)}, alnum_pattern
    )
    tiktoken_alnum_chars = alnum_encoding.decode(
        alnum_encoding.encode_ordinary(all_chars)
    )
    mismatched_chars = sorted(
        set(regex.findall(alnum_pattern, all_chars)) ^ set(tiktoken_alnum_chars)
    )
    text = "é " + "".join(f"a{char}'s {char}1  {char}." for char in mismatched_chars)
    encoded_df = bpe.encode(create_df(spark, [(1, text)]), tokenizer_path(RANKS_FILE))
    assert encoded_df.first().token_ids == library.encode_ordinary(text)


def test_decode_skips_null_and_unknown_ids(spark, library):
    ids = library.encode_ordinary("ok")
    docs = create_df(
        spark, [(None,), ([],), ([-1, *ids, None, 10**6],)], "token_ids array<int>"
    )
    assert_rows_equal(
        bpe.decode(docs, tokenizer_path(RANKS_FILE)).select("decoded"),
        [(b"",), (b"",), (b"ok",)],
    )


def test_long_periodic_piece_is_realigned_at_every_split_boundary(library):
    pieces = [" " + "a" * 50_001, "abc" * 9_001, "=" * 30_003]
    ids = encode_pieces(
        Vocabulary.read(tokenizer_path(RANKS_FILE)), pa.array(pieces, pa.large_binary())
    )
    assert ids.to_pylist() == list(map(library.encode_ordinary, pieces))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=6 * merge_tree.LEAF_BYTES), min_size=1),
)
def test_merge_tree_matches_tiktoken_for_arbitrary_ranks(tokens, pieces):
    ranked_tokens = [
        *(bytes([value]) for value in range(256)),
        *map(str.encode, tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    pieces = [*pieces, "".join(pieces) * 3]
    ids = encode_pieces(Vocabulary(ranks), pa.array(pieces, pa.large_binary()))
    assert ids.to_pylist() == list(
        map(make_reference_encoding(ranks, ".+").encode_ordinary, pieces)
    )
