"""Exact top-k cosine similarity search using a block-max inverted index."""

import numpy as np

from starlane.llm import arrays
from starlane.llm.tfidf import SparseRows

BLOCK_ROWS = 32

# Each hit is packed into one integer: the fixed-point cosine (36 fractional bits) in the high bits
# and the row index in the low bits.
_ROW_BITS = 26
_COSINE_SCALE = 2**36
_BOUND_CELLS = 2**21


class BlockMaxIndex:
    """Inverted index of non-negative unit vectors, with the maximum weight per term and block.

    The maxima give an upper bound on a query's cosine similarity with any row in a block. A search
    visits blocks in descending order of that bound and stops at the first one that cannot improve
    its k-th best hit.
    """

    def __init__(self, vectors: SparseRows, n_terms: int):
        self._rows = _order_by_top_terms(vectors)
        indexed = vectors.take(self._rows)
        self._n_blocks = -(-len(self._rows) // BLOCK_ROWS)
        blocks, slots = np.divmod(
            arrays.lengths_to_parent_indices(indexed.sizes), BLOCK_ROWS
        )
        posting_keys = indexed.columns.astype(np.int64) * self._n_blocks + blocks
        sort_order = np.argsort(posting_keys, kind="stable")
        self._slots = slots[sort_order]
        self._weights = indexed.weights[sort_order]
        self._offsets = posting_keys[sort_order].searchsorted(
            np.arange(n_terms * self._n_blocks + 1)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (indexed.columns, blocks), indexed.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's top `k` hits, best first.

        If fewer than `k` rows share a term with the query, pad with row -1 and similarity 0.
        """
        hits = np.zeros((len(queries.sizes), k), np.int64)
        non_empty = np.flatnonzero(queries.sizes)
        for batch in arrays.batch_slices(
            queries.sizes[non_empty] * self._n_blocks, _BOUND_CELLS
        ):
            hits[non_empty[batch]] = self._search(queries.take(non_empty[batch]), k)
        rows = np.append(self._rows, -1)[np.where(hits > 0, hits % 2**_ROW_BITS, -1)]
        return rows, (hits >> _ROW_BITS) / _COSINE_SCALE

    def _search(self, queries: SparseRows, k: int) -> np.ndarray:
        term_bounds = queries.weights[:, None] * self._maxima[queries.columns]
        bounds = np.add.reduceat(term_bounds, queries.offsets[:-1]) * _COSINE_SCALE
        top_hits = np.zeros((len(bounds), k), np.int64)
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, kind="stable").T:
            bound = bounds[active, blocks[active]]
            active = active[np.rint(bound) > top_hits[active, 0] >> _ROW_BITS]
            if not len(active):
                break
            hits = self._score(queries.take(active), blocks[active])
            top_hits[active] = np.sort(np.hstack([top_hits[active], hits]))[:, -k:]
        return top_hits[:, ::-1]

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Score each query against the postings in its assigned block and return packed hits."""
        query_indices = arrays.lengths_to_parent_indices(queries.sizes)
        posting_keys = (
            queries.columns.astype(np.int64) * self._n_blocks + blocks[query_indices]
        )
        counts = self._offsets[posting_keys + 1] - self._offsets[posting_keys]
        postings = arrays.concat_ranges(self._offsets[posting_keys], counts)
        products = np.repeat(queries.weights, counts) * self._weights[postings]
        targets = np.repeat(query_indices, counts) * BLOCK_ROWS + self._slots[postings]
        cosines = np.bincount(targets, products, len(blocks) * BLOCK_ROWS).reshape(
            len(blocks), -1
        )
        quantized = np.rint(cosines * _COSINE_SCALE).astype(np.int64)
        rows = blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
        return np.where(quantized > 0, quantized << _ROW_BITS | rows, 0)


def _order_by_top_terms(vectors: SparseRows) -> np.ndarray:
    """Return the indices of non-empty rows, sorted by their highest-weighted terms.

    Placing similar rows together keeps the block upper bounds tight.
    """
    weight_order = np.lexsort(
        (-vectors.weights, arrays.lengths_to_parent_indices(vectors.sizes))
    )
    terms = np.split(vectors.columns[weight_order], vectors.offsets[1:-1])
    rows = sorted(np.flatnonzero(vectors.sizes), key=lambda row: terms[row].tolist())
    return np.array(rows, np.int64)
