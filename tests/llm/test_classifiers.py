"""Tests for exact nearest-neighbour search and classifier accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlane.llm import arrays, queries
from starlane.llm.block_max import BLOCK_ROWS, BlockMaxIndex
from starlane.llm.quality_classifier import fit_quality
from starlane.llm.tables import read_table, training_labels
from starlane.llm.tfidf import SparseRows, sample_examples
from starlane.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    create_df,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id long, label int"


def make_unit_norm_rows(seed, n_rows, n_terms=40):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 4, (n_rows, n_terms)) * (
        rng.random((n_rows, n_terms)) < 0.06
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    offsets = arrays.lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    return matrix, SparseRows(offsets, np.nonzero(matrix)[1], matrix[matrix > 0])


@pytest.mark.parametrize("n_rows", [3, 2000])
def test_index_returns_exact_nearest_neighbours(n_rows):
    (index_matrix, index_vectors), (query_matrix, query_vectors) = make_unit_norm_rows(
        1, n_rows
    ), make_unit_norm_rows(2, 300)
    row_indices, cosines = BlockMaxIndex(index_vectors, 40).nearest(query_vectors, 5)
    expected_cosines = np.hstack([query_matrix @ index_matrix.T, np.zeros((300, 5))])
    assert cosines == pytest.approx(-np.sort(-expected_cosines)[:, :5], abs=1e-9)
    assert cosines == pytest.approx(
        np.take_along_axis(expected_cosines, row_indices, 1), abs=1e-9
    )


def test_index_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(make_unit_norm_rows(1, 4000)[1], 40)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    index.nearest(make_unit_norm_rows(2, 100)[1], 5)
    assert len(scored_blocks) < 0.25 * 100 * 4000 / BLOCK_ROWS


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, sample_shop, query, label):
    scored = query(spark, sample_shop).join(
        read_table(spark, sample_shop, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toPandas()
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.85
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.03
    train_labels = training_labels(spark, sample_shop, label)
    assert train_labels.where(F.col("doc_id").isin(*held_out.doc_id)).isEmpty()


@pytest.fixture(scope="module")
def labelled():
    """Return rows and labels where every fourth text has made-up toxic words and label 1."""
    toxic_phrases = ["Grob! Snarf! ", "Snarf! Plonk! ", "Plonk! Grob! "]
    texts = [
        generate_text(n, 40) + (f" {toxic_phrases[n % 3] * 4}" if n % 4 == 0 else "")
        for n in range(120)
    ]
    labels = [(n - 2, int(n % 4 == 0)) for n in range(100)]
    rows = with_edge_case_rows(
        [*texts, f"{generate_text(1, 100_000)} {toxic_phrases[0] * 9000}"]
    )
    return rows, [*labels, labels[0], (None, 1), (1, None), (3, 7), (9999, 1)]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_depend_only_on_text_and_cover_edge_cases(spark, labelled, fit):
    rows, labels = labelled
    docs = create_df(spark, rows)
    reordered = create_df(spark, rows[::-1], partitions=1)
    scored = fit(docs, create_df(spark, labels, LABEL_SCHEMA)).score(docs).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in scored)
    assert all((scores[text] > 0.5) == ("!" in text) for _, text in rows[100:121])
    assert scores[None] == scores[""]
    rescored = fit(reordered, create_df(spark, labels[::-1], LABEL_SCHEMA)).score(
        reordered.drop("doc_id")
    )
    assert {row.text: row.score for row in rescored.collect()} == pytest.approx(scores)


def test_evidence_lists_nearest_toxic_examples(spark, labelled):
    rows, labels = labelled
    model = fit_toxicity(
        create_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA), neighbours=3
    )
    texts = [
        (1, f"{generate_text(500, 40)} {'snarf grob ' * 4}"),
        (2, "hello"),
        (3, ""),
    ]
    toxic, non_toxic, empty = model.score(create_df(spark, texts)).collect()
    assert [(hit.label, round(hit.cosine, 6)) for hit in toxic.evidence] == [
        (1, 1.0)
    ] * 3
    assert all((hit.doc_id + 2) % 12 == 0 for hit in toxic.evidence)
    assert [hit.label for hit in non_toxic.evidence] == [0] * 3 and empty.evidence == []
    assert empty.score == non_toxic.score < 0.1 < 0.8 < toxic.score


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_are_zero_without_labels(spark, fit):
    docs = create_df(spark, [(1, "some words"), (2, None)])
    assert_rows_equal(
        fit(docs, create_df(spark, [], LABEL_SCHEMA)).score(docs).select("score"),
        [(0.0,)] * 2,
    )


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    docs = create_df(spark, [(n % 20, f"text {n}") for n in range(200)])
    labels = create_df(spark, [(n, n % 2) for n in range(1000)], LABEL_SCHEMA)
    assert sample_examples(docs, labels, 7).count() == 7
