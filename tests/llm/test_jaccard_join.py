"""Test the metric-space join's pairs and connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starlane.llm import voronoi
from starlane.llm.components import component_roots
from starlane.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from starlane.plans.scratch import workspace
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    lower,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
    split_words,
)


def shingles(text, width):
    words = split_words(lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(texts, width, threshold):
    sets = {text: shingles(text, width) for text in texts}
    pairs = combinations([text for text in sets if sets[text]], 2)
    scored_pairs = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= Fraction(threshold)]


def min_doc_id(rows, texts):
    return min((i for i, text in rows if text in texts and i is not None), default=None)


def brute_force_clusters(rows, width, threshold):
    clusters = {text: {text} for _, text in rows}
    for a, b, _ in brute_force_similar_pairs(clusters, width, threshold):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    n_shingles = {text: len(shingles(text, width)) for text in clusters}
    return [
        (i, n_shingles[t], min_doc_id(rows, clusters[t]) if n_shingles[t] else i)
        for i, t in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold groups, a chain of overlapping texts, boilerplate and very short texts."""
    groups = [
        apply_random_edits(generate_text(base, 150), seed, seed % 7)
        for base in (1, 2)
        for seed in range(45)
    ]
    words = generate_text(3, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    boilerplate = [
        f"{generate_text(4, 80)} {generate_text(100 + n, n)}" for n in range(1, 25)
    ]
    boundary_texts = [" ".join(map(str, range(n))) for n in (20, 23)]
    texts = [
        *groups,
        *chain,
        *boilerplate,
        *boundary_texts,
        "A b",
        "a  B",
        "a b a",
        *groups[:9],
    ]
    random.Random(0).shuffle(texts)
    return with_edge_case_rows(
        [*texts, generate_text(5, 50_000), generate_text(5, 48_000)]
    )


@pytest.fixture
def leaf_regions(monkeypatch):
    """Record the region of each shingle set sent to a task for comparison."""
    regions = []
    original_map_groups = voronoi.map_groups

    def record_regions(leaves, *args):
        regions.extend(row.region for row in leaves.select("region").collect())
        return original_map_groups(leaves, *args)

    monkeypatch.setattr(voronoi, "map_groups", record_regions)
    return regions


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Limit leaf regions to about a dozen texts to force splitting and tiling."""
    monkeypatch.setattr(voronoi, "LEAF_WEIGHT", 12 * voronoi.MIN_SET_WEIGHT)
    monkeypatch.setattr(voronoi, "MAX_SET_WEIGHT", voronoi.MIN_SET_WEIGHT)


def test_components_match_brute_force(spark, rows):
    actual = near_duplicate_classes(create_df(spark, rows), 4, 0.85)
    assert_rows_equal(actual.drop("text"), brute_force_clusters(rows, 4, "0.85"))


def test_components_match_brute_force_with_splitting_tiling_and_skew(
    spark, rows, tiny_tasks, as_at_scale
):
    assert_rows_equal(
        near_duplicate_classes(create_df(spark, rows)).drop("text"),
        brute_force_clusters(rows, 5, "0.8"),
    )


def test_recursive_partitioning_finds_all_pairs(
    spark, rows, tiny_tasks, leaf_regions, monkeypatch
):
    monkeypatch.setattr(voronoi, "USEFUL_SPLIT", 0.99)
    words = generate_text(6, 700).split()
    suffixes = [words[group * 70 :][: 68 + n] for group in range(8) for n in range(3)]
    short_suffix_texts = [
        " ".join([generate_text(7, 300), *suffix]) for suffix in suffixes
    ]
    long_suffix_texts = [
        f"{' '.join(words)} {generate_text(200 + n, 400)}" for n in range(30)
    ]
    rows = [*rows, *enumerate([*short_suffix_texts, *long_suffix_texts], start=1000)]
    pairs = brute_force_similar_pairs({text for _, text in rows}, 2, "0.9")
    expected = [
        (*sorted(min_doc_id(rows, {t}) for t in pair), float(s)) for *pair, s in pairs
    ]
    assert_rows_equal(similar_pairs(create_df(spark, rows), 2, 0.9), expected)
    assert any("/" in region for region in leaf_regions) and any(
        ":" in region for region in leaf_regions
    )


def test_link_counts_match_brute_force(spark, rows):
    rows = [*rows, *((1000 + n, generate_text(1, 150)) for n in range(200))]
    text_counts = Counter(text for _, text in rows if split_words(text))
    link_counts = Counter({text: count - 1 for text, count in text_counts.items()})
    for a, b, _ in brute_force_similar_pairs(text_counts, 5, "0.8"):
        link_counts.update({a: text_counts[b], b: text_counts[a]})
    expected = [
        (i, link_counts[text], min_doc_id(rows, {text} & text_counts.keys()))
        for i, text in rows
    ]
    assert_rows_equal(count_links(create_df(spark, rows)).drop("text"), expected)


def test_prunes_large_group_just_below_threshold(spark, tiny_tasks, leaf_regions):
    rows = [
        (n, f"{generate_text(1, 100)} {n} {generate_text(10 + n, 14)}")
        for n in range(200)
    ]
    actual = near_duplicate_classes(create_df(spark, rows))
    assert_rows_equal(actual.drop("text"), brute_force_clusters(rows, 5, "0.8"))
    assert len(leaf_regions) < len(rows)


def test_dense_clusters_with_shared_passage_use_few_pivots(spark, monkeypatch):
    """Use six well-separated near-duplicate clusters whose rarest shared shingles are the same."""
    prefix = generate_text(1, 30)
    bodies = [generate_text(10 + n, 60) for n in range(6)]
    texts = [f"{n} {prefix} {body}" for body in bodies for n in range(40)]
    texts += [
        f" {prefix[-60:]} ".join([generate_text(100 + n, 150), *bodies])
        for n in range(250)
    ]
    pivots = set()
    original_replicate = voronoi.VoronoiJoin._replicate_to_neighbours

    def record_pivots(join, assignments):
        pivots.update(row.pivot for row in assignments.collect())
        return original_replicate(join, assignments)

    monkeypatch.setattr(voronoi.VoronoiJoin, "_replicate_to_neighbours", record_pivots)
    monkeypatch.setattr(voronoi, "CROWD", 0.25)
    rows = list(enumerate(texts))
    expected = [(n, n - n % 40 if n < 240 else n) for n, _ in rows]
    assert_rows_equal(
        near_duplicate_classes(create_df(spark, rows)).select("doc_id", "component_id"),
        expected,
    )
    assert len(pivots) < 30


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    expected = [
        (3, apply_random_edits(text, 1, 1)),
        (None, other_text),
        (8, ""),
        (9, ""),
        (10, None),
        (11, "alone"),
    ]
    duplicates = [
        (5, text),
        (None, text),
        (3, expected[0][1]),
        (None, other_text),
        (8, ""),
        (12, "ALONE"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_df(spark, duplicates + expected)), expected
    )


def test_long_path_graph_converges_in_few_iterations(spark):
    path = random.Random(1).sample(range(10**6), 300)
    materialized_dfs = []
    with workspace(spark) as materialize:

        def record_and_materialize(df):
            materialized_dfs.append(df)
            return materialize(df)

        edges = create_df(
            spark, list(zip(path, path[1:], strict=False)), "a long, b long"
        )
        root, *other_nodes = sorted(path)
        assert_rows_equal(
            component_roots(edges, record_and_materialize),
            [(node, root) for node in other_nodes],
        )
    assert len(materialized_dfs) < 60
