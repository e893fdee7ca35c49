"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is a suffix truncated to the minimum duplicate length. Its *anchor* is its minimizer: the
smallest hash among its substrings of a fixed, shorter length, so equal windows have equal anchors.
Consecutive windows that share an anchor position form a *segment*, which is stored only once.

1. Count anchors across the corpus and drop the segments whose anchor is unique.
2. Bucket the remaining segments by anchor to co-locate equal windows.
3. Sort each bucket's suffixes. In each run of equal windows, all but the earliest are duplicates.

Whole segments are also deduplicated before and after the shuffle, so a passage with many copies is
shuffled once per block. A skewed anchor, too frequent for one bucket, is replaced by a longer one,
and finally by the hash of the whole window.
"""

import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.census import with_corpus_counts
from starlane.llm.columns import with_lookup_column, let, unused_column_name, text_bytes
from starlane.llm.deep_shallow import sort_suffixes
from starlane.llm.spans import SPANS_TYPE, Spans
from starlane.llm.tasks import lean_workspace, map_groups, make_text_udf
from starlane.llm.words import HASH_MULTIPLIER
from starlane.plans.scratch import materialize
from starlane.sources.frames import union_by_name

# Anchor length for each successive pass, as a fraction of the window length.
ANCHOR_SHARES = (0.36, 0.85, 1.0)

STRETCHES_PER_BUCKET = 16_384
WINDOWS_PER_PIECE = 2**16
SUFFIXES_PER_SORT = 2**16

_SPAN_ROWS = "doc_id long, text_hash long, start long, end long"


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Matches may overlap but never cross documents, and all are computed on the original input.
    Adds `removed_spans` (maximal UTF-8 byte ranges) and `kept_bytes`, which is binary because
    removing a span may split a character.

    A null text is treated as empty. A null `doc_id` sorts last. Rows with the same `doc_id` and
    text count as one document; different texts with the same `doc_id` are ordered by hash.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    row_key = [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    ]
    with lean_workspace(docs.sparkSession) as materializer:
        chunks_df, span_dfs = _split_into_chunks(docs, row_key, min_bytes), []
        for anchor_fraction in ANCHOR_SHARES:
            build_segments = partial(
                _AnchoredSegments,
                window=min_bytes,
                anchor=math.ceil(anchor_fraction * min_bytes),
            )
            schema = f"{_SPAN_ROWS}, text binary, anchor long, n_stretches long"
            segments_df = materializer(
                with_corpus_counts(
                    chunks_df, ["text_hash", "start"], build_segments, schema
                )
            )
            is_skewed = (F.col("n_stretches") > STRETCHES_PER_BUCKET) & F.lit(
                anchor_fraction < 1
            )
            span_dfs.append(
                segments_df.where(F.isnull("text")).drop(
                    "text", "anchor", "n_stretches"
                )
            )
            span_dfs.append(
                _sort_in_buckets(
                    segments_df.where(F.isnotnull("text") & ~is_skewed), min_bytes
                )
            )
            chunks_df = segments_df.where(is_skewed).select(
                "doc_id", "text_hash", "start", "text"
            )
            if chunks_df.isEmpty():
                break
        spans_by_doc = union_by_name(span_dfs).groupBy("doc_id", "text_hash")
        duplicates_df = materialize(
            spans_by_doc.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )

    temp_col = unused_column_name(docs, "repeats")
    remove_spans_udf = make_text_udf(
        docs.sparkSession, _remove_spans, f"spans {SPANS_TYPE}, rest binary"
    )
    annotated_df = with_lookup_column(
        docs, row_key, duplicates_df, temp_col
    ).withColumn(temp_col, remove_spans_udf(text_bytes(), temp_col))
    output_cols = {
        "removed_spans": F.col(temp_col)["spans"],
        "kept_bytes": F.coalesce(F.col(temp_col)["rest"], text_bytes()),
    }
    return annotated_df.withColumns(output_cols).drop(temp_col)


def _split_into_chunks(
    docs: DataFrame, row_key: list[Column], window: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""

    def split_text(text: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.length(text) - window + 1, F.lit(WINDOWS_PER_PIECE)
        )
        chunk_size = WINDOWS_PER_PIECE + window - 1
        chunks = F.transform(starts, lambda start: F.substring(text, start, chunk_size))
        return F.when(F.length(text) >= window, chunks)

    chunks_df = docs.select(*row_key, "text").select(
        "doc_id",
        "text_hash",
        F.posexplode(let(text_bytes(), split_text)).alias("start", "text"),
    )
    return chunks_df.withColumn(
        "start", F.col("start").cast("long") * WINDOWS_PER_PIECE
    )


def _sort_in_buckets(segments_df: DataFrame, window: int) -> DataFrame:
    n_buckets = 1 + segments_df.count() // STRETCHES_PER_BUCKET
    bucket = F.pmod("anchor", n_buckets)
    bucketed_df = segments_df.drop("end", "n_stretches").withColumn("bucket", bucket)
    return map_groups(
        bucketed_df,
        ["bucket"],
        partial(_find_repeats_in_bucket, window=window),
        _SPAN_ROWS,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged = Spans.unpack(spans).merged()
    return arrays.pack_struct(
        spans=merged.pack(len(texts)), rest=merged.cut_from(texts)
    )


class _Chunks:
    """A batch of document chunks, each beginning at byte offset `start` of its document."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
        )
        self.data, self.offsets = arrays.unpack_bytes(self.rows["text"])
        doc_ids = self.rows["doc_id"]
        key_cols = (doc_ids.is_null(), doc_ids.fill_null(0), self.rows["text_hash"])
        doc_offsets = arrays.run_offsets(*[column.to_numpy() for column in key_cols])
        first_row = np.repeat(doc_offsets[:-1], np.diff(doc_offsets))
        self._shifts = (
            (first_row << 32) + self.rows["start"].to_numpy() - self.offsets[:-1]
        )

    def origins(self, positions: np.ndarray) -> np.ndarray:
        """Map `positions` in `data` to corpus-order sort keys that pack document and offset."""
        return (
            positions + self._shifts[self.offsets.searchsorted(positions, "right") - 1]
        )

    def have_earlier_twin(
        self, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag each substring at `positions` that equals another of them earlier in the corpus."""
        order, equals_previous = sort_suffixes(self.data, positions, lengths)
        origins = self.origins(positions)[order]
        is_duplicate = np.empty(len(positions), bool)
        earliest = np.minimum.reduceat(origins, np.flatnonzero(~equals_previous))
        is_duplicate[order] = origins > earliest[np.cumsum(~equals_previous) - 1]
        return is_duplicate

    def span_columns(
        self, positions: np.ndarray, lengths: np.ndarray, merge: bool = True
    ) -> dict:
        """Convert the substrings at `positions` to columns of document keys and byte ranges."""
        owners, starts = np.divmod(self.origins(positions), 2**32)
        spans = Spans(owners, starts, starts + lengths)
        owners, starts, ends = spans.merged() if merge else spans
        doc_keys = {
            name: self.rows[name].take(owners) for name in ("doc_id", "text_hash")
        }
        return {**doc_keys, "start": starts, "end": ends}


class _AnchoredSegments:
    """The segments in a block of chunks. `hashes` holds their anchors."""

    def __init__(self, rows: pa.Table, window: int, anchor: int):
        self._excerpts = _Chunks(rows)
        data = self._excerpts.data
        offsets = self._excerpts.offsets
        segment_batches = [
            _find_anchored_segments(
                data, offsets[batch.start : batch.stop + 1], window, anchor
            )
            for batch in arrays.batch_slices(np.diff(offsets), WINDOWS_PER_PIECE // 2)
        ]
        self._at, self._lengths, self.hashes = map(
            np.concatenate, zip(*segment_batches, strict=True)
        )

    def conclude(self, counts: np.ndarray) -> pa.Table:
        """Return duplicates confirmed in this block as spans, and other candidates with text."""
        candidates = np.flatnonzero(counts > 1)
        is_duplicate = np.zeros(len(counts), bool)
        for batch in np.array_split(
            candidates, 1 + len(candidates) // SUFFIXES_PER_SORT
        ):
            is_duplicate[batch] = self._excerpts.have_earlier_twin(
                self._at[batch], self._lengths[batch]
            )
        duplicate_spans = self._excerpts.span_columns(
            self._at[is_duplicate], self._lengths[is_duplicate]
        )
        unresolved = candidates[~is_duplicate[candidates]]
        positions = self._at[unresolved]
        lengths = self._lengths[unresolved]
        content = self._excerpts.data.tobytes()
        texts = [
            content[i : i + n]
            for i, n in zip(positions.tolist(), lengths.tolist(), strict=True)
        ]
        segments = self._excerpts.span_columns(positions, lengths, merge=False) | {
            "text": pa.array(texts, pa.binary()),
            "anchor": self.hashes[unresolved].view(np.int64),
            "n_stretches": counts[unresolved],
        }
        return pa.concat_tables(
            [pa.table(segments), pa.table(duplicate_spans)], promote_options="default"
        )


def _find_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple:
    """Return the position, length and anchor of each segment in the texts delimited by `offsets`.

    A segment also ends when its anchor leaves the sliding window, even if an equal one follows.
    Each of its windows therefore has the anchor at a different offset, and no two are equal.
    """
    base, offsets = offsets[0], offsets - offsets[0]
    powers, inverse_powers = _rolling_hash_powers(int(offsets[-1]).bit_length())
    prefix_sums = np.zeros(offsets[-1] + 1, np.uint64)
    np.cumsum(
        data[base : base + offsets[-1]] * powers[: offsets[-1]], out=prefix_sums[1:]
    )
    hashes = (prefix_sums[anchor:] - prefix_sums[:-anchor]) * inverse_powers[
        : len(prefix_sums) - anchor
    ]

    minimizers, width = hashes, 1
    while step := min(width, window - anchor + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
        minimizers[:-1] == hashes[: len(minimizers) - 1]
    )
    is_boundary[offsets[:-1]] = True
    boundaries = np.flatnonzero(is_boundary)
    ends = np.minimum(
        boundaries[1:] + window - 1,
        offsets[offsets.searchsorted(boundaries[:-1], "right")],
    )
    within_text = ends - boundaries[:-1] >= window
    starts = boundaries[:-1][within_text]
    ends = ends[within_text]
    anchors = (minimizers[starts] ^ minimizers[starts] >> 29) * HASH_MULTIPLIER
    return base + starts, ends - starts, anchors ^ anchors >> 32


@lru_cache(maxsize=4)
def _rolling_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the factors that turn prefix sums into a position-independent polynomial hash."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    return (
        np.full(2**bits, HASH_MULTIPLIER).cumprod(),
        np.full(2**bits, inverse).cumprod() * HASH_MULTIPLIER,
    )


def _find_repeats_in_bucket(rows: pa.Table, window: int) -> dict:
    """Find duplicate segments, then duplicate windows in distinct segments that share an anchor."""
    segments = _Chunks(rows)
    positions = segments.offsets[:-1]
    lengths = np.diff(segments.offsets)
    is_duplicate = segments.have_earlier_twin(positions, lengths)
    duplicates = [(positions[is_duplicate], lengths[is_duplicate])]

    anchors = segments.rows["anchor"].to_numpy()
    distinct_indices = np.flatnonzero(~is_duplicate)
    distinct_indices = distinct_indices[np.argsort(anchors[distinct_indices])]
    offsets = arrays.run_offsets(anchors[distinct_indices])
    shares_anchor = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    n_windows = np.where(shares_anchor, lengths[distinct_indices] - window + 1, 0)
    for batch in arrays.batch_slices(
        arrays.segment_sums(n_windows, offsets), SUFFIXES_PER_SORT
    ):
        segment_slice = slice(offsets[batch.start], offsets[batch.stop])
        suffixes = arrays.concat_ranges(
            positions[distinct_indices[segment_slice]], n_windows[segment_slice]
        )
        window_lengths = np.full(len(suffixes), window)
        is_duplicate_window = segments.have_earlier_twin(suffixes, window_lengths)
        duplicates.append(
            (suffixes[is_duplicate_window], window_lengths[is_duplicate_window])
        )
    return segments.span_columns(*map(np.concatenate, zip(*duplicates, strict=True)))
