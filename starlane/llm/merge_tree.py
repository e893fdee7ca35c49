"""Vectorised byte-pair encoding (BPE) of byte strings, implemented as a tree reduction.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes. Encodings therefore form a monoid. To combine two, re-encode a window of tokens
around their boundary. If the window's first and last tokens are unchanged, every adjacent pair is
known to be valid, so nothing outside the window can change. Otherwise, double the window and retry.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlane.llm import arrays

LEAF_BYTES = 12

_NO_MERGE = np.iinfo(np.int32).max
_INSIDE_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary from a rank file. The pair whose bytes have the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.large_binary()
        )
        self._byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(sorted(merges), np.int64).reshape(-1, 3).T
        self._pairs = np.append(left * self.size + right, self.size**2)
        self._merged = np.append(merged, _NO_MERGE).astype(np.int32)
        # Forming a token that is part of a lower-ranked token can enable a higher-priority merge.
        self._interrupts = np.zeros(self.size, bool)
        self._interrupts[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a file with a Base64 token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_buffer: np.ndarray,
    ) -> None:
        """Encode disjoint ranges of `data` directly, vectorised across all ranges.

        Writes each token's rank to `token_buffer` at its first byte, and `_INSIDE_TOKEN` at its
        remaining bytes.
        """
        positions = arrays.concat_ranges(starts, ends - starts)
        lengths = ends - starts
        token_buffer[positions] = _INSIDE_TOKEN
        tokens = self._byte_ranks[data[positions]]
        pair_ranks = np.empty_like(tokens)
        stale_indices = np.arange(len(positions))
        while len(positions):
            offsets = arrays.lengths_to_offsets(lengths)
            pair_ranks[stale_indices] = self._rank_of(
                tokens[stale_indices], tokens.take(stale_indices + 1, mode="clip")
            )
            pair_ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(pair_ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            finished = target_ranks == _NO_MERGE
            token_buffer[positions[finished]] = tokens[finished]

            merge_indices = np.flatnonzero((pair_ranks == target_ranks) & ~finished)
            merge_indices = merge_indices[
                self._may_merge_together(
                    merge_indices, pair_ranks[merge_indices], offsets
                )
            ]
            tokens[merge_indices] = pair_ranks[merge_indices]
            active = ~finished
            changed = np.zeros(len(positions), bool)
            active[merge_indices + 1] = False
            changed[merge_indices] = changed[merge_indices - 1] = True
            lengths = (lengths - np.diff(merge_indices.searchsorted(offsets)))[
                min_ranks != _NO_MERGE
            ]
            active = np.flatnonzero(active)
            positions = positions[active]
            tokens = tokens[active]
            pair_ranks = pair_ranks[active]
            stale_indices = np.flatnonzero(changed[active])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded_pairs = pa.array(
            left.astype(np.int64) * self.size + right
        ).dictionary_encode()
        distinct_pairs = encoded_pairs.dictionary.to_numpy()
        indices = self._pairs.searchsorted(distinct_pairs)
        ranks = np.where(
            self._pairs[indices] == distinct_pairs, self._merged[indices], _NO_MERGE
        )
        return ranks[encoded_pairs.indices.to_numpy()]

    def _may_merge_together(
        self, positions: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each range's lowest-ranked pairs that sequential BPE would also merge."""
        indices = np.arange(len(positions))
        overlap_offsets = arrays.run_offsets(positions - indices)
        is_even_in_run = (
            indices - np.repeat(overlap_offsets[:-1], np.diff(overlap_offsets))
        ) % 2 == 0
        is_leftmost = np.zeros(len(positions) + 1, bool)
        is_leftmost[positions.searchsorted(offsets)] = True
        return is_leftmost[:-1] | (is_even_in_run & ~self._interrupts[ranks])


def encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.Array:
    """Return the token ranks of each byte string. A string that is already a token is not split."""
    data, offsets = arrays.unpack_bytes(pieces)
    token_buffer = np.full(len(data), _INSIDE_TOKEN, np.int32)
    token_buffer[offsets[:-1]] = pc.index_in(pieces, vocabulary.tokens).fill_null(
        _INSIDE_TOKEN
    )
    unmatched = np.flatnonzero(token_buffer[offsets[:-1]] == _INSIDE_TOKEN)
    _encode_halves(
        vocabulary, data, offsets[unmatched], offsets[unmatched + 1], token_buffer
    )
    token_starts = np.flatnonzero(token_buffer != _INSIDE_TOKEN)
    return arrays.pack_lists(
        token_buffer[token_starts], token_starts.searchsorted(offsets)
    )


def _encode_halves(
    vocabulary: Vocabulary,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    token_buffer: np.ndarray,
) -> None:
    """Encode leaf ranges directly; split the rest in half, recurse and combine the results."""
    is_leaf = ends - starts <= LEAF_BYTES
    vocabulary.merge(data, starts[is_leaf], ends[is_leaf], token_buffer)
    if is_leaf.all():
        return
    starts, ends = starts[~is_leaf], ends[~is_leaf]
    midpoints = (starts + ends) // 2
    _encode_halves(
        vocabulary,
        data,
        np.append(starts, midpoints),
        np.append(midpoints, ends),
        token_buffer,
    )

    low, high, step = midpoints, midpoints, 2
    while len(starts):
        boundaries = _token_boundaries(token_buffer, starts, ends)
        first = np.maximum(
            boundaries.searchsorted(low) - step, boundaries.searchsorted(starts)
        )
        last = (
            np.minimum(
                boundaries.searchsorted(high) + step, boundaries.searchsorted(ends)
            )
            - 1
        )
        low, last_start, high = (
            boundaries[first],
            boundaries[last],
            boundaries[last + 1],
        )
        first_token = token_buffer[low]
        last_token = token_buffer[last_start]
        vocabulary.merge(data, low, high, token_buffer)
        left_changed = (token_buffer[low] != first_token) & (low > starts)
        right_changed = (token_buffer[last_start] != last_token) & (high < ends)
        starts, low, high, ends = (
            bounds[left_changed | right_changed] for bounds in (starts, low, high, ends)
        )
        step *= 2


def _token_boundaries(
    token_buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the sorted, distinct offsets at which tokens in the encoded ranges start or end."""
    positions = arrays.concat_ranges(starts, ends - starts)
    boundaries = np.sort(
        np.append(positions[token_buffer[positions] != _INSIDE_TOKEN], ends)
    )
    return boundaries[arrays.run_offsets(boundaries)[:-1]]
