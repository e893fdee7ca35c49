"""Toxicity scores from the nearest labelled examples, with those examples as evidence."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.block_max import BlockMaxIndex
from starlane.llm.columns import text_bytes, with_struct_fields
from starlane.llm.tasks import make_text_udf
from starlane.llm.tfidf import Examples, Terms, TfIdf, sample_examples, term_statistics
from starlane.llm.words import ALPHANUMERIC, split_words
from starlane.plans.scratch import workspace

# A neighbour at cosine distance d has weight 1 / (d + NEAREST_DISTANCE).
NEAREST_DISTANCE = 0.02

# An indicative term is at least this many times as frequent in toxic texts as in non-toxic ones.
MIN_INDICATIVE_RATIO = 8

STEM_BYTES = np.array([4, 5, 6, 7], np.uint64)

# Sentinel term emitted for every word. Its value is too small to collide with a stem.
_ANY_WORD = 1

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
)


class ToxicityModel:
    """A k-nearest-neighbour classifier that uses Platt scaling to turn votes into probabilities."""

    def __init__(self, tfidf: TfIdf, examples: Examples, neighbours: int):
        self._tfidf, self._neighbours = tfidf, neighbours
        self._index = BlockMaxIndex(examples.vectors, tfidf.n_terms)
        self._doc_ids = examples.doc_ids
        self._labels = np.append(examples.labels, 0)
        # Calibrate on leave-one-out votes, excluding each example from its own neighbours.
        rows, cosines = self._index.nearest(examples.vectors, neighbours + 1)
        non_self = np.argsort(rows == np.arange(len(rows))[:, None], kind="stable")[
            :, :neighbours
        ]
        votes = self._vote(
            *(np.take_along_axis(values, non_self, 1) for values in (rows, cosines))
        )
        self._slope, self._intercept = _fit_sigmoid(votes, examples.labels)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and the `evidence` for it.

        The evidence lists the nearest examples with their `doc_id`, `label` and `cosine`. A score
        depends only on the text. A text without words, such as a null or empty one, has no
        evidence and scores as if all its neighbours were non-toxic. The texts are not shuffled.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession, lambda texts: model.value._judge(texts), _SCORE_SCHEMA
        )
        return with_struct_fields(docs, score_udf(text_bytes()))

    def _judge(self, texts: pa.Array) -> pa.Array:
        rows, cosines = self._index.nearest(
            self._tfidf.vectors(texts), self._neighbours
        )
        is_match = rows >= 0
        evidence = arrays.pack_struct(
            doc_id=self._doc_ids[rows[is_match]],
            label=self._labels[rows[is_match]],
            cosine=cosines[is_match],
        )
        return arrays.pack_struct(
            score=_sigmoid(self._slope * self._vote(rows, cosines) + self._intercept),
            evidence=arrays.pack_lists(
                evidence, arrays.lengths_to_offsets(is_match.sum(axis=1))
            ),
        )

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the distance-weighted fraction of toxic neighbours, or zero if there are none."""
        weights = (rows >= 0) / (1 - cosines + NEAREST_DISTANCE)
        return (weights * self._labels[rows]).sum(axis=1) / np.maximum(
            weights.sum(axis=1), 1e-9
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 7,
    max_examples: int = 10_000,
    max_terms: int = 1_024,
) -> ToxicityModel:
    """Fit on at most `max_examples` of the documents that have `labels` (`doc_id`, `label`).

    Toxicity depends on only a few words, so neighbours over the full vocabulary would merely share
    a topic. The vocabulary is therefore limited to at most `max_terms` terms: the words and stems
    that indicate toxicity, and one term that counts all words, which normalises for text length.
    The two limits bound the size of the broadcast model. If there are no toxic examples, every
    score is 0. See `sample_examples` for how invalid or conflicting labels are handled.
    """
    with workspace(docs.sparkSession) as store:
        examples = store(
            _deduplicate_examples(store(sample_examples(docs, labels, max_examples)))
        )
        vocab = _select_indicative_terms(
            store(term_statistics(examples, _terms))
        ).limit(max_terms)
        tfidf = TfIdf(_terms, vocab.toArrow(), examples.count())
        return ToxicityModel(tfidf, tfidf.collect(examples), neighbours)


def _terms(texts: pa.Array) -> Terms:
    """Emit each word, its byte prefixes as stems to match inflected forms, and `_ANY_WORD`."""
    words = split_words(texts, ALPHANUMERIC)
    data, offsets = arrays.unpack_bytes(words.vocabulary)
    prefixes = data.take(offsets[:-1, None] + np.arange(8), mode="clip").view("<u8")
    stems = (prefixes % 256**STEM_BYTES) * (np.diff(offsets)[:, None] >= STEM_BYTES)
    word_terms = np.column_stack(
        [words.hashes, stems, np.full_like(words.hashes, _ANY_WORD)]
    )
    terms = pa.array(word_terms[word_terms > 0]).dictionary_encode()
    counts = (word_terms > 0).sum(axis=1)
    positions = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[words.codes], counts[words.codes]
    )
    text_indices = arrays.lengths_to_parent_indices(
        arrays.segment_sums(counts[words.codes], words.offsets)
    )
    return Terms(
        terms.dictionary.to_numpy(), text_indices, terms.indices.to_numpy()[positions]
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make all their words appear indicative of their label.

    Each signature combines two of a text's smallest shingle hashes, so near-duplicates are likely
    to share at least one.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = split_words(texts, ALPHANUMERIC).shingle_sets(3)
        min_hashes = [shingles[:6].view(np.int64) for shingles in shingle_sets]
        return pa.array(
            [hashes + np.roll(hashes, 1) for hashes in min_hashes], pa.list_(pa.int64())
        )

    signatures_udf = make_text_udf(
        examples.sparkSession, compute_signatures, "array<long>"
    )
    rank = F.struct(F.xxhash64("text"), "doc_id").alias("rank")
    signatures = examples.select(
        "doc_id", "label", rank, F.explode(signatures_udf("text")).alias("signature")
    )
    min_rank = F.min("rank").over(Window.partitionBy("signature", "label"))
    duplicates = signatures.withColumn("first", min_rank).where(
        F.col("rank") != F.col("first")
    )
    return examples.join(F.broadcast(duplicates.select("doc_id")), "doc_id", "anti")


def _select_indicative_terms(term_stats: DataFrame) -> DataFrame:
    """Return `_ANY_WORD` followed by the terms that indicate toxicity, strongest first.

    Terms must pass a likelihood-ratio test corrected for multiple comparisons.
    """
    is_tested = F.col("n_docs") > 1
    toxic_count = F.col("positive")
    term_count = F.col("uses")
    totals = term_stats.agg(
        F.count_if(is_tested), F.sum(toxic_count), F.sum(term_count)
    )
    n_tested, total_toxic, total_count = totals.first()
    toxic_rate = ((total_toxic or 0) + 1) / ((total_count or 0) + 2)

    def class_llr(count: Column, base_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (term_count * base_rate))
        ).otherwise(0.0)

    llr = class_llr(toxic_count, toxic_rate) + class_llr(
        term_count - toxic_count, 1 - toxic_rate
    )
    meets_ratio = toxic_count / toxic_rate >= MIN_INDICATIVE_RATIO * (
        term_count - toxic_count
    ) / (1 - toxic_rate)
    is_any_word = F.col("term") == _ANY_WORD
    selected = term_stats.where(
        is_any_word | (is_tested & meets_ratio & (llr > math.log(1 + n_tested)))
    )
    return selected.orderBy(is_any_word.desc(), llr.desc(), "term")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, smoothing the targets to keep the slope finite."""
    n_toxic = np.sum(labels == 1)
    n_non_toxic = np.sum(labels == 0)
    if n_toxic == 0:
        return 0.0, -math.inf
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (scores - targets))
    return coefficients[0], coefficients[1]
