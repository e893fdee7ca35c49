"""Quality scoring with a k-nearest-neighbours classifier over latent semantic analysis (LSA)."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.columns import text_bytes
from starlane.llm.tasks import make_text_udf
from starlane.llm.tfidf import (
    Examples,
    SparseRows,
    Terms,
    TfIdf,
    sample_examples,
    term_statistics,
)
from starlane.llm.words import NON_SPACE, Words, split_words
from starlane.plans.scratch import staged

# Approximate number of cells per block in blocked matrix multiplication.
BLOCK_CELLS = 2**19

# Votes are weighted by cosine similarity to this power, so rare text types are not outvoted.
SHARPNESS = 8

PHRASE_WORDS = 4

# Word shape lookup: letters and digits map to their character class, other ASCII is unchanged.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)

# Non-word terms use small integer IDs. These start right after the word shape range.
_ECHO_TERM, _REPEAT_TERM, _LENGTH_TERMS = range(2**24, 2**24 + 3)
_TIE_TOLERANCE = 1e-9


class QualityModel:
    """A truncated SVD basis of the training TF-IDF matrix, and the examples projected onto it."""

    def __init__(
        self, tfidf: TfIdf, examples: Examples, dimensions: int, neighbours: int
    ):
        self._tfidf = tfidf
        self._labels = examples.labels.astype(float)
        self._neighbours = min(neighbours, len(examples.labels))
        gram = np.zeros((tfidf.n_terms, tfidf.n_terms))
        for block in self._dense_blocks(examples.vectors):
            gram += block.T @ block
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        self._basis = np.ascontiguousarray(
            eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
        )
        self._examples = np.ascontiguousarray(self._project(examples.vectors).T)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`: the cosine-weighted fraction of nearest neighbours labelled as good.

        The search is brute force, and examples tied with the k-th neighbour also vote. A score
        depends only on the text. A text similar to no example scores 0, as does a null or empty
        one unless the training set contains such texts. Does not shuffle the texts.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession, lambda texts: model.value._judge(texts), "double"
        )
        return docs.withColumn("score", score_udf(text_bytes()))

    def _judge(self, texts: pa.Array) -> pa.Array:
        latent = self._project(self._tfidf.vectors(texts))
        scores = np.zeros(len(texts))
        if self._neighbours > 0:
            for block in _blocks(len(texts), len(self._labels)):
                scores[block] = self._vote(latent[block] @ self._examples)
        return pa.array(scores.round(9))

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        kth_cosine = np.partition(cosines, -self._neighbours)[:, -self._neighbours]
        flat_indices = np.flatnonzero(
            cosines >= np.maximum(kth_cosine - _TIE_TOLERANCE, _TIE_TOLERANCE)[:, None]
        )
        rows, neighbour_indices = np.divmod(flat_indices, cosines.shape[1])
        weights = cosines[rows, neighbour_indices] ** SHARPNESS
        positive_weights = np.bincount(
            rows, weights * self._labels[neighbour_indices], len(cosines)
        )
        return positive_weights / np.maximum(
            np.bincount(rows, weights, len(cosines)), _TIE_TOLERANCE
        )

    def _project(self, vectors: SparseRows) -> np.ndarray:
        blocks = [block @ self._basis for block in self._dense_blocks(vectors)]
        latent = np.vstack([self._basis[:0], *blocks])
        return latent / np.maximum(
            np.linalg.norm(latent, axis=1, keepdims=True), _TIE_TOLERANCE
        )

    def _dense_blocks(self, vectors: SparseRows):
        for block in _blocks(len(vectors.sizes), self._tfidf.n_terms):
            yield vectors.take(block).dense(self._tfidf.n_terms)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    dimensions: int = 48,
    max_examples: int = 10_000,
    max_terms: int = 1_024,
) -> QualityModel:
    """Fit on at most `max_examples` of the documents that have `labels` (`doc_id`, `label`).

    The features are words, word shapes (such as capitals followed by `!`), a term for each
    repeated word or phrase, and a length bucket. Only the `max_terms` most frequent are kept.
    The limits bound the size of the broadcast model. See `sample_examples` for label edge cases.
    """
    with staged(sample_examples(docs, labels, max_examples)) as examples:
        term_stats = term_statistics(examples, _terms)
        top_terms = term_stats.orderBy(F.desc("uses"), "term").limit(max_terms)
        tfidf = TfIdf(_terms, top_terms.toArrow(), examples.count())
        return QualityModel(tfidf, tfidf.collect(examples), dimensions, neighbours)


def _blocks(n_rows: int, width: int):
    return arrays.batch_slices(np.full(n_rows, width), BLOCK_CELLS)


def _terms(texts: pa.Array) -> Terms:
    words = split_words(texts, NON_SPACE)
    lengths = np.diff(words.offsets)
    hashes = words.hashes
    word_rows = arrays.lengths_to_parent_indices(lengths)
    dup_word_rows = word_rows[1:][
        (words.codes[1:] == words.codes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    n_distinct_phrases = np.array(
        [len(shingles) for shingles in words.shingle_sets(PHRASE_WORDS)]
    )
    dup_phrase_rows = arrays.lengths_to_parent_indices(
        np.maximum(lengths - PHRASE_WORDS + 1 - n_distinct_phrases, 0)
    )
    extra_term_ids = [
        _word_shapes(words, arrays.unpack_bytes(texts)[0]),
        np.full(len(dup_word_rows), _ECHO_TERM),
        np.full(len(dup_phrase_rows), _REPEAT_TERM),
        _LENGTH_TERMS + np.frexp(lengths)[1],
    ]
    extra_terms = pa.array(np.concatenate(extra_term_ids)).dictionary_encode()
    return Terms(
        np.append(hashes, extra_terms.dictionary.to_numpy().view(np.uint64)),
        np.concatenate(
            [
                word_rows,
                word_rows,
                dup_word_rows,
                dup_phrase_rows,
                np.arange(len(texts)),
            ]
        ),
        np.append(words.codes, len(hashes) + extra_terms.indices.to_numpy()),
    )


def _word_shapes(words: Words, data: np.ndarray) -> np.ndarray:
    """Pack the character classes of each word's first two bytes and last byte into an integer."""
    first = words.byte_starts
    last = words.byte_ends - 1
    second = np.minimum(first + 1, last)
    return (
        _BYTE_SHAPES[data[first]] << 16
        | _BYTE_SHAPES[data[second]] << 8
        | _BYTE_SHAPES[data[last]]
    )
