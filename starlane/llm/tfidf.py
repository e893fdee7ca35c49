"""Labelled examples and their TF-IDF vectors, for the nearest-neighbour classifiers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.columns import text_bytes
from starlane.llm.tasks import make_text_udf
from starlane.plans.picks import get_top_n_rows

# Cap on a term's count per example, so that one repetitive text cannot dominate the statistics.
USES_PER_EXAMPLE = 8

_EXAMPLE_ORDER = ("hash", "label", "doc_id")


class Terms(NamedTuple):
    """Term occurrences in a batch: `owners` indexes the texts and `codes` indexes `hashes`."""

    hashes: np.ndarray
    owners: np.ndarray
    codes: np.ndarray


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format; the non-zero entries of row `i` start at `offsets[i]`."""

    offsets: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        sizes = self.sizes[rows]
        indices = arrays.concat_ranges(self.offsets[:-1][rows], sizes)
        return SparseRows(
            arrays.lengths_to_offsets(sizes),
            self.columns[indices],
            self.weights[indices],
        )

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), width))
        matrix[arrays.lengths_to_parent_indices(self.sizes), self.columns] = (
            self.weights
        )
        return matrix


class Examples(NamedTuple):
    """Labelled vectors, sorted by text hash so that their order is independent of storage."""

    doc_ids: np.ndarray
    labels: np.ndarray
    vectors: SparseRows


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` documents by hash, returning `doc_id`, binary `text` and `label`.

    `labels` has the columns `doc_id` and `label`. Rows with a null id, or a label other than 0 or
    1, are ignored. An id with both labels is labelled 1, and an id with several texts keeps the
    one with the smallest hash.
    """
    labels_by_doc = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max("label").cast("int").alias("label"))
    matched = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled = matched.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return get_top_n_rows(texts, ["doc_id"], [F.xxhash64("text")], 1, "rank").drop(
        "rank"
    )


def term_statistics(
    examples: DataFrame, analyzer: Callable[[pa.Array], Terms]
) -> DataFrame:
    """Compute the document frequency and occurrence counts of each `term`.

    `n_docs` is the document frequency, `uses` the total count and `positive` the count in positive
    examples. Each example contributes at most `USES_PER_EXAMPLE` occurrences of a term.
    """

    def count_terms(texts: pa.Array) -> pa.Array:
        terms = analyzer(texts)
        offsets, codes, counts = _build_count_matrix(
            terms.owners, terms.codes, len(texts)
        )
        entries = arrays.pack_struct(
            term=terms.hashes.view(np.int64)[codes], uses=counts
        )
        return arrays.pack_lists(entries, offsets)

    return_type = "array<struct<term: long, uses: long>>"
    count_terms_udf = make_text_udf(examples.sparkSession, count_terms, return_type)
    capped_count = F.least("uses", F.lit(USES_PER_EXAMPLE))
    return (
        examples.select("label", F.inline(count_terms_udf("text")))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum(capped_count).alias("uses"),
            F.sum(capped_count * F.col("label")).alias("positive"),
        )
    )


class TfIdf:
    """An L2-normalised TF-IDF vectoriser with a fixed vocabulary and square-root term frequency."""

    def __init__(
        self, analyzer: Callable[[pa.Array], Terms], vocab: pa.Table, n_examples: int
    ):
        self._terms_of = analyzer
        self._terms = vocab["term"].combine_chunks()
        self._idf = 1 + np.log((1 + n_examples) / (1 + vocab["n_docs"].to_numpy()))
        self.n_terms = len(vocab)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return one sparse row per text, empty if the text has no terms in the vocabulary."""
        terms = self._terms_of(texts)
        vocab_ids = (
            pc.index_in(terms.hashes.view(np.int64), self._terms)
            .fill_null(-1)
            .to_numpy()
        )
        columns = vocab_ids[terms.codes]
        counts = _build_count_matrix(
            terms.owners[columns >= 0], columns[columns >= 0], len(texts)
        )
        weights = np.sqrt(counts.weights) * self._idf[counts.columns]
        rows = arrays.lengths_to_parent_indices(counts.sizes)
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def collect(self, examples: DataFrame) -> Examples:
        """Vectorise a bounded sample on the executors and collect the vectors without the texts."""

        def vectorise(texts: pa.Array) -> pa.Array:
            offsets, columns, weights = self.vectors(texts)
            return arrays.pack_lists(
                arrays.pack_struct(term=columns, weight=weights), offsets
            )

        return_type = "array<struct<term: int, weight: double>>"
        vector = make_text_udf(examples.sparkSession, vectorise, return_type)(
            "text"
        ).alias("vector")
        vectorised = examples.select(
            "doc_id", "label", F.xxhash64("text").alias("hash"), vector
        )
        table = vectorised.toArrow().sort_by(
            [(name, "ascending") for name in _EXAMPLE_ORDER]
        )
        vectors = table["vector"].combine_chunks()
        columns, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        rows = SparseRows(
            arrays.lengths_to_offsets(vectors.value_lengths().to_numpy()),
            columns,
            weights,
        )
        return Examples(table["doc_id"].to_numpy(), table["label"].to_numpy(), rows)


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> SparseRows:
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseRows(
        (cells >> 32).searchsorted(np.arange(n_rows + 1)), cells % 2**32, counts
    )
