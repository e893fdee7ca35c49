"""Byte ranges to remove from a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starlane.llm import arrays

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Half-open byte ranges `[start, end)`. `owners` holds the index of each span's text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def unpack(cls, span_lists: pa.Array) -> "Spans":
        """Build spans from a `SPANS_TYPE` column, treating null as an empty list."""
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        return cls(
            arrays.lengths_to_parent_indices(
                span_lists.value_lengths().fill_null(0).to_numpy()
            ),
            starts,
            ends,
        )

    def pack(self, n_texts: int) -> pa.Array:
        """Convert to a `SPANS_TYPE` column. The spans must already be merged."""
        offsets = self.owners.searchsorted(np.arange(n_texts + 1))
        return arrays.pack_lists(
            arrays.pack_struct(start=self.starts, end=self.ends), offsets
        )

    def merged(self, *others: "Spans") -> "Spans":
        """Return the sorted union with `others`, merging overlapping and adjacent spans."""
        owners, starts, ends = map(np.concatenate, zip(self, *others, strict=True))
        start_keys = np.sort(owners << 32 | starts)
        end_keys = np.sort(owners << 32 | ends)
        is_gap = np.ones(len(start_keys) + 1, bool)
        is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
        start_keys = start_keys[is_gap[:-1]]
        end_keys = end_keys[is_gap[1:]]
        return Spans(start_keys >> 32, start_keys % 2**32, end_keys % 2**32)

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Remove the already merged spans from `texts`. Returns null for a text with no spans."""
        data, offsets = arrays.unpack_bytes(texts)
        boundaries = (
            np.column_stack([self.starts, self.ends]) + offsets[self.owners, None]
        )
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_removed = np.bincount(
            self.owners, self.ends - self.starts, len(texts)
        ).astype(np.int64)
        remaining = arrays.pack_bytes(
            data[keep_mask], offsets - arrays.lengths_to_offsets(n_removed)
        )
        return remaining.take(pa.array(np.arange(len(texts)), mask=n_removed == 0))
