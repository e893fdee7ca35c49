"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each text is represented by its set of shingles: runs of `shingle_words` words, split on ASCII
whitespace with A-Z lowercased. A shorter text has a single shingle containing all its words. Two
texts are linked if their Jaccard similarity is at least `min_similarity`. A null, empty or blank
text has no shingles and no links. Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.census import with_corpus_counts
from starlane.llm.columns import (
    with_lookup_column,
    has_words,
    unused_column_name,
    text_bytes,
    text_digest,
)
from starlane.llm.components import component_roots
from starlane.llm.tasks import lean_workspace, text_batch_slices
from starlane.llm.voronoi import VoronoiJoin
from starlane.llm.words import NON_SPACE, split_words
from starlane.plans.joins import key_join, lookup_join
from starlane.plans.picks import get_top_n_rows
from starlane.plans.scratch import Materializer, materialize

_PROFILE_SCHEMA = (
    "digest binary, doc_id long, size long, n_unique long, rarity double, "
    "elements array<long>, prefix array<long>"
)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    An unlinked row gets its own `doc_id`. Links depend only on the text, even when a `doc_id` is
    duplicated or null. A component in which every `doc_id` is null has a null ID.
    """
    components_df = _assign_components(docs, shingle_words, min_similarity)
    lookup_col = unused_column_name(docs, "class")
    lookup_df = components_df.select("digest", F.struct("size", "component_id"))
    n_shingles = F.col(lookup_col)["size"]
    component_id = F.col(lookup_col)["component_id"]
    output_columns = {
        "n_shingles": n_shingles,
        "component_id": F.when(n_shingles > 0, component_id).otherwise(F.col("doc_id")),
    }
    return (
        with_lookup_column(docs, [text_digest()], lookup_df, lookup_col, lookup_join)
        .withColumns(output_columns)
        .drop(lookup_col)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each connected component.

    Rows with the same `doc_id` and text are deduplicated even if the text has no words.
    """
    components_df = _assign_components(docs, shingle_words, min_similarity)
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "rank")
    blank_text_key = F.concat(
        text_digest(), F.concat_ws("", F.lit("#"), "doc_id").cast("binary")
    )
    keyed_df = docs.withColumn(
        key_col,
        F.when(has_words(F.col("text")), text_digest()).otherwise(blank_text_key),
    )
    # Exact duplicates are dropped before the shuffle, and the join reuses the partitioning.
    deduplicated_df = get_top_n_rows(
        keyed_df, [key_col], [F.col("doc_id").asc_nulls_last()], 1, rank_col
    )
    near_duplicates_df = components_df.where(~F.col("represents")).select(
        F.col("digest").alias(key_col)
    )
    return key_join(deduplicated_df, near_duplicates_df, key_col, "anti").drop(
        key_col, rank_col
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return every linked pair of distinct texts as `doc_id_a`, `doc_id_b` and `similarity`.

    Each text is identified by the minimum `doc_id` among its exact duplicates. The output grows
    quadratically with the size of a near-duplicate group, so prefer `near_duplicate_classes` if
    only the groups are needed.
    """
    with lean_workspace(docs.sparkSession) as store:
        points_df, edges_df = _find_similarity_edges(
            docs, shingle_words, _as_fraction(min_similarity), store
        )
        pairs_df = edges_df
        for endpoint in "ab":
            doc_ids_df = points_df.select(
                F.col("id").alias(endpoint), F.col("doc_id").alias(f"doc_id_{endpoint}")
            )
            pairs_df = lookup_join(pairs_df, doc_ids_df, endpoint, sample_from=edges_df)
        sorted_ids = F.array_sort(F.array("doc_id_a", "doc_id_b"))
        result_df = pairs_df.select(
            sorted_ids[0].alias("doc_id_a"),
            sorted_ids[1].alias("doc_id_b"),
            "similarity",
        )
        return materialize(result_df)


def count_links(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Add `n_links`, the number of other rows linked to each row, and `text_id`.

    `text_id` is the minimum `doc_id` among the text's exact duplicates, as in `similar_pairs`.
    Exact duplicates and repeated rows count as links without generating pairs; distinct
    near-duplicates do generate pairs, as in `similar_pairs`. A text without words has no links
    and a null `text_id`.
    """
    with lean_workspace(docs.sparkSession) as store:
        points_df, edges_df = _find_similarity_edges(
            docs, shingle_words, _as_fraction(min_similarity), store
        )
        docs_by_digest = docs.where(has_words(F.col("text"))).groupBy(
            text_digest().alias("digest")
        )
        texts_df = store(
            docs_by_digest.agg(
                F.count("*").alias("n_rows"), F.min("doc_id").alias("text_id")
            )
        )
        ids_df = points_df.select("id", "digest")
        row_counts_df = ids_df.join(texts_df, "digest").select(
            F.col("id").alias("partner"), "n_rows"
        )
        symmetric_edges_df = (
            edges_df.select("a", "b")
            .union(edges_df.select("b", "a"))
            .toDF("id", "partner")
        )
        weighted_edges_df = lookup_join(
            symmetric_edges_df, row_counts_df, "partner", "inner"
        )
        neighbour_counts_df = (
            weighted_edges_df.groupBy("id")
            .agg(F.sum("n_rows").alias("n_near"))
            .join(ids_df, "id")
        )
        n_links = (F.col("n_rows") - 1 + F.coalesce("n_near", F.lit(0))).alias(
            "n_links"
        )
        link_counts_df = texts_df.join(neighbour_counts_df, "digest", "left").select(
            "digest", F.struct(n_links, "text_id")
        )
        lookup_df = materialize(link_counts_df)
    lookup_col = unused_column_name(docs, "links")
    output_columns = {
        "n_links": F.coalesce(F.col(lookup_col)["n_links"], F.lit(0)),
        "text_id": F.col(lookup_col)["text_id"],
    }
    return (
        with_lookup_column(docs, [text_digest()], lookup_df, lookup_col, lookup_join)
        .withColumns(output_columns)
        .drop(lookup_col)
    )


def _find_similarity_edges(
    docs: DataFrame, shingle_words: int, similarity: Fraction, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized points and distinct edges (point IDs `a`, `b` and `similarity`)."""
    points_df = store(
        _points(store(_build_shingle_profiles(docs, shingle_words, similarity)))
    )
    edges_df = VoronoiJoin(points_df, similarity, spanning=False, store=store).links()
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return points_df, store(edges_df.select(*endpoints, "similarity").distinct())


def _as_fraction(min_similarity: float) -> Fraction:
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    return Fraction(min_similarity).limit_denominator(10**6)


def _assign_components(
    docs: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return `digest`, `size`, `component_id` and `represents` for each distinct text.

    `represents` is true if the text is the representative of its component.
    """
    with lean_workspace(docs.sparkSession) as store:
        similarity = _as_fraction(min_similarity)
        profiles_df = store(_build_shingle_profiles(docs, shingle_words, similarity))
        representatives_df = _component_representatives(
            store(_points(profiles_df)), similarity, store
        )
        texts_df = profiles_df.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
        components_df = texts_df.join(representatives_df, "digest", "left").select(
            "digest",
            "size",
            F.least("doc_id", "first.doc_id").alias("component_id"),
            (F.coalesce("first.digest", "digest") == F.col("digest")).alias(
                "represents"
            ),
        )
        return materialize(components_df)


def _component_representatives(
    points_df: DataFrame, similarity: Fraction, store: Materializer
) -> DataFrame:
    edges_df = VoronoiJoin(points_df, similarity, spanning=True, store=store).links()
    # Graph contraction needs randomly ordered IDs. xxhash64 of one 64-bit value is collision-free.
    roots_df = component_roots(edges_df.select(F.xxhash64("a"), F.xxhash64("b")), store)
    with_roots_df = points_df.withColumn("id", F.xxhash64("id")).join(
        roots_df, "id", "left"
    )
    members_df = store(
        with_roots_df.select("digest", "doc_id", F.coalesce("root", "id").alias("root"))
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    representatives_df = members_df.groupBy("root").agg(representative)
    return lookup_join(members_df, representatives_df, "root").select("digest", "first")


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    texts_df = docs.select(
        text_digest().alias("digest"),
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    build_shingle_sets = partial(
        _ShingleSets, width=shingle_words, similarity=similarity
    )
    return with_corpus_counts(texts_df, ["digest"], build_shingle_sets, _PROFILE_SCHEMA)


def _points(profiles_df: DataFrame) -> DataFrame:
    """Return the distinct texts that are candidates for a link, each with a unique ID.

    Texts with more common shingles get lower IDs, so pivots are central to their near-duplicates.
    """
    candidates_df = profiles_df.where(F.size("prefix") > 0)
    distinct_df = get_top_n_rows(
        candidates_df, ["digest"], [F.col("doc_id").asc_nulls_last()], 1, "rank"
    )
    rarity_bucket = F.floor(4 * F.log2("rarity")).cast("long")
    return distinct_df.withColumn(
        "id", F.shiftleft(rarity_bucket, 55) + F.monotonically_increasing_id()
    )


class _ShingleSets:
    """The shingle sets of a block's distinct texts, concatenated in `hashes`."""

    def __init__(self, rows: pa.Table, width: int, similarity: Fraction):
        indexed_rows = rows.append_column("row", pa.array(np.arange(len(rows))))
        rows_by_digest = indexed_rows.group_by("digest", use_threads=False)
        self._texts = rows_by_digest.aggregate([("doc_id", "min"), ("row", "min")])
        texts = rows["text"].take(self._texts["row_min"])
        word_batches = (
            split_words(texts[batch], NON_SPACE) for batch in text_batch_slices(texts)
        )
        shingle_sets = [
            shingles for words in word_batches for shingles in words.shingle_sets(width)
        ]
        self._sizes = np.array(list(map(len, shingle_sets)))
        self._similarity = similarity
        self.hashes = np.concatenate(shingle_sets)

    def conclude(self, counts: np.ndarray) -> dict:
        """Build each text's profile, including its shingle set and its prefix for prefix filtering.

        The prefix holds the rarest shingles, one more than a matching text can lack. Shingles that
        occur in no other text are excluded from it. If that leaves the prefix empty, the text
        cannot have a link, so its shingle set is dropped too.
        """
        sizes = self._sizes
        offsets = arrays.lengths_to_offsets(self._sizes)
        min_overlap = -(
            -sizes * self._similarity.numerator // self._similarity.denominator
        )
        n_unique = arrays.segment_sums(counts == 1, offsets)
        prefix_lengths = (sizes - min_overlap + 1 - n_unique).clip(0, sizes)
        n_elements = np.where(prefix_lengths > 0, sizes, 0)
        element_indices = arrays.concat_ranges(offsets[:-1], n_elements)
        element_offsets = arrays.lengths_to_offsets(n_elements)
        text_indices = arrays.lengths_to_parent_indices(n_elements)
        frequency_order = np.argsort(
            text_indices << 32 | counts[element_indices], kind="stable"
        )
        elements = self.hashes[element_indices[frequency_order]].view(np.int64)
        prefixes = elements[
            arrays.concat_ranges(element_offsets[:-1] + n_unique, prefix_lengths)
        ]
        return {
            "digest": self._texts["digest"],
            "doc_id": self._texts["doc_id_min"],
            "size": sizes,
            "n_unique": n_unique,
            "rarity": np.bincount(text_indices, 1 / counts[element_indices], len(sizes))
            / np.maximum(sizes, 1),
            "elements": arrays.pack_lists(elements, element_offsets),
            "prefix": arrays.pack_lists(
                prefixes, arrays.lengths_to_offsets(prefix_lengths)
            ),
        }
