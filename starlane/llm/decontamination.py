"""Benchmark decontamination: remove benchmark passages from training texts with a suffix automaton."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.columns import unused_column_name, text_bytes, text_or_empty
from starlane.llm.spans import SPANS_TYPE, Spans
from starlane.llm.suffix_automaton import SuffixAutomaton
from starlane.llm.tasks import make_text_udf
from starlane.llm.words import ALPHANUMERIC, Words, split_words
from starlane.plans.scratch import materialize, workspace

_CONTAMINATION_SCHEMA = f"struct<n_words long, n_hit long, spans {SPANS_TYPE}, items array<string>, rest binary>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    max_doc_coverage: float = 0.5,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Find and remove the passages each text shares with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    counts as a hit if it has at least `min_words` words or covers at least the fraction
    `item_coverage` of its benchmark item. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by hits;
    - `item_ids`: the IDs of the items that were hit, as sorted distinct strings;
    - `spans`: the runs of words covered by hits, as UTF-8 byte ranges;
    - `clean_text`: the text with those spans removed;
    - `kept`: false if hits cover more than the fraction `max_doc_coverage` of the words.

    A null or empty text has no words and is kept. Items without words match nothing, duplicate
    items count once, and an item with a null ID produces hits but is omitted from `item_ids`.

    The texts are never shuffled. The automaton is broadcast, so a benchmark larger than
    `shard_bytes` is split into shards of about that size, each requiring one pass over the texts.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "A hit needs at least one word and a positive share of its item"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)

    result_col = unused_column_name(docs, "findings")
    result = F.col(result_col)
    scanned_df = docs.withColumn(result_col, F.lit(None).cast(_CONTAMINATION_SCHEMA))
    with workspace(docs.sparkSession) as store:
        for shard_index in range(n_shards):
            if shard_index > 0:
                scanned_df = (
                    materialize(scanned_df)
                    if shard_index == n_shards - 1
                    else store(scanned_df)
                )
            shard = items.where(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_index
            ).toArrow()
            scanned_df = _scan(
                scanned_df, result_col, ItemMatcher(shard, min_words, item_coverage)
            )
    output_columns = {
        "n_words": result["n_words"],
        "n_hit": result["n_hit"],
        "item_ids": F.sort_array(F.array_compact(result["items"])),
        "spans": result["spans"],
        "clean_text": F.coalesce(result["rest"].cast("string"), text_or_empty()),
        "kept": result["n_hit"] <= max_doc_coverage * result["n_words"],
    }
    return scanned_df.withColumns(output_columns).drop(result_col)


def _scan(docs: DataFrame, result_col: str, matcher: "ItemMatcher") -> DataFrame:
    """Scan the texts against one benchmark shard and merge the results into `result_col`."""
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda *batch: broadcast_matcher.value.scan(*batch),
        _CONTAMINATION_SCHEMA,
    )
    previous_result = F.col(result_col)
    shard_col = unused_column_name(docs, "latest")
    item_ids = F.array_union(
        F.col(shard_col)["items"], _or_empty(previous_result["items"])
    )
    scanned_df = docs.withColumn(
        shard_col, scan_udf(text_bytes(), previous_result["spans"])
    )
    return scanned_df.withColumn(
        result_col, F.col(shard_col).withField("items", item_ids)
    ).drop(shard_col)


def _or_empty(item_ids: Column) -> Column:
    return F.coalesce(item_ids, F.array().cast("array<string>"))


class ItemMatcher:
    """Matches texts against benchmark items with a suffix automaton and identifies the hits.

    A *window* is a minimum-length hit, identified by a (state, word count) pair. Windows are
    numbered from 1 in the sort order of those pairs; window 0 is empty and means no hit.
    """

    def __init__(self, items: pa.Table, min_words: int, item_coverage: float):
        words = split_words(items["text"], ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(words.codes, words.offsets)

        item_lengths = np.diff(words.offsets)
        item_indices = arrays.lengths_to_parent_indices(item_lengths)
        min_lengths = (
            np.ceil(np.round(item_coverage * item_lengths, 9))
            .clip(1, min_words)
            .astype(int)[item_indices]
        )
        states, match_lengths = automaton.stream(words.codes, words.offsets)
        states, min_lengths, item_indices = (
            values[match_lengths >= min_lengths]
            for values in (states, min_lengths, item_indices)
        )
        window_keys = automaton.suffix_states(states, min_lengths) << 32 | min_lengths
        self._keys = np.union1d(window_keys, [0])
        self._sizes = self._keys % 2**32
        self._shortest = min_lengths.min(initial=min_words)

        window_item_pairs = np.unique(
            self._keys.searchsorted(window_keys) << 32 | item_indices
        )
        self._holders = window_item_pairs % 2**32
        self._holder_offsets = (window_item_pairs >> 32).searchsorted(
            np.arange(len(self._keys) + 1)
        )
        self._inherited = self._windows_above()
        self._next_shorter = np.append(
            0, self._longest(self._keys[1:] >> 32, self._sizes[1:] - 1)
        )

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return the contamination result for each text, merging in its `previous_spans`."""
        words = split_words(texts, ALPHANUMERIC)
        code_to_symbol = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[words.codes]
        states, match_lengths = self._automaton.stream(
            symbols, words.offsets, self._shortest
        )
        last_words = np.flatnonzero(match_lengths >= self._shortest)
        windows = self._longest(states[last_words], match_lengths[last_words])
        last_words = last_words[windows > 0]
        windows = windows[windows > 0]

        text_indices = words.offsets.searchsorted(last_words, "right") - 1
        text_starts = arrays.unpack_bytes(texts)[1]
        hit_starts = (
            words.byte_starts[last_words - self._sizes[windows] + 1]
            - text_starts[text_indices]
        )
        hits = Spans(
            text_indices,
            hit_starts,
            words.byte_ends[last_words] - text_starts[text_indices],
        )
        spans = hits.merged(Spans.unpack(previous_spans))
        return arrays.pack_struct(
            n_words=np.diff(words.offsets),
            n_hit=_count_words_within(spans, words, text_starts),
            spans=spans.pack(len(texts)),
            items=self._items_of(text_indices, windows, len(texts)),
            rest=spans.cut_from(texts),
        )

    def _longest(self, states: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        """Return the longest window that is a suffix of each match."""
        candidates = self._keys.searchsorted(states << 32 | match_lengths, "right") - 1
        return np.where(
            self._keys[candidates] >> 32 == states, candidates, self._inherited[states]
        )

    def _windows_above(self) -> np.ndarray:
        """Return the longest window among each state's suffix-link ancestors."""
        suffix_links = self._automaton.link
        state_windows = np.zeros_like(suffix_links)
        inherited = np.zeros_like(suffix_links)
        ancestors = np.arange(len(suffix_links))
        np.maximum.at(state_windows, self._keys >> 32, np.arange(len(self._keys)))
        pending = ancestors.copy()
        while len(pending):
            ancestors[pending] = suffix_links[ancestors[pending]]
            inherited[pending] = state_windows[ancestors[pending]]
            pending = pending[(inherited[pending] == 0) & (ancestors[pending] > 0)]
        return inherited

    def _items_of(
        self, text_indices: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return the item IDs for each text's windows, including windows that are their suffixes."""
        frontiers = [np.unique(text_indices << 32 | windows)]
        while len(frontier := frontiers[-1]):
            suffix_windows = self._next_shorter[frontier % 2**32]
            frontiers.append(
                (frontier >> 32 << 32 | suffix_windows)[suffix_windows > 0]
            )
        text_indices, windows = np.divmod(np.unique(np.concatenate(frontiers)), 2**32)
        starts = self._holder_offsets[windows]
        counts = self._holder_offsets[windows + 1] - starts
        text_item_pairs = (
            np.repeat(text_indices, counts) << 32
            | self._holders[arrays.concat_ranges(starts, counts)]
        )
        text_indices, item_indices = np.divmod(np.unique(text_item_pairs), 2**32)
        offsets = text_indices.searchsorted(np.arange(n_texts + 1))
        return arrays.pack_lists(self._item_ids.take(item_indices), offsets)


def _count_words_within(
    spans: Spans, words: Words, text_starts: np.ndarray
) -> np.ndarray:
    start_indices = words.byte_starts.searchsorted(
        text_starts[spans.owners] + spans.starts
    )
    end_indices = words.byte_starts.searchsorted(text_starts[spans.owners] + spans.ends)
    return np.bincount(
        spans.owners, end_indices - start_indices, len(text_starts) - 1
    ).astype(np.int64)
