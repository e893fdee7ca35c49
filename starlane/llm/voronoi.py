"""An exact set-similarity self-join under the Jaccard distance, using Voronoi partitioning.

Some sets are selected as pivots, and every set is assigned to the region of its nearest pivot. A
set is replicated into other regions that the triangle inequality cannot rule out, so every similar
pair shares at least one region. Regions too large for a task are partitioned recursively.

Nearly all documents are at distance 1 from any given pivot, so a few pivots cannot partition a
whole corpus. The first level therefore has one pivot per cluster, and each set is compared only
with the pivots found through its `prefix`. Similar sets always share a prefix element, so this
prefix filtering misses no pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.tasks import map_groups
from starlane.plans.joins import lookup_join
from starlane.plans.picks import get_top_n_rows
from starlane.plans.scratch import Materializer
from starlane.sources.frames import union_by_name

# Tuning parameters that do not affect the result: the maximum radius of a first-level region, the
# number of candidates from which a set picks its nearest pivot, and the number of pivots per split.
REGION_RADIUS = 0.5
CANDIDATE_PIVOTS = 2
PIVOTS_PER_SPLIT = 12

# Unassigned sets that share a prefix element are retried with MORE_PIVOTS times as many pivots,
# provided that leaves more than CROWD sets per pivot.
MORE_PIVOTS = 8
CROWD = 16

# Maximum weight of a region joined in one task. A set's weight is its size, clamped to the bounds.
LEAF_WEIGHT = 2**19
MIN_SET_WEIGHT, MAX_SET_WEIGHT = 2**8, 2**17

# A split must leave at most this fraction of the comparisons to justify its replication cost.
USEFUL_SPLIT = 0.7

_ROUNDING = 1e-9
_MATRIX_CELLS = 2**21


class VoronoiJoin:
    """A similarity self-join over the materialized `points`.

    `points` has the columns `id`, `size`, `elements`, `prefix` and `n_unique`, the number of
    elements that occur in no other set. Lower ids are preferred as pivots.

    With `spanning`, only enough edges are kept to preserve the connected components. A set similar
    to its pivot is then marked `tied`, meaning connected to the region's core, and two tied sets
    need no comparison. This avoids quadratic cost for large groups of near-duplicates.
    """

    def __init__(
        self,
        points: DataFrame,
        similarity: Fraction,
        spanning: bool,
        store: Materializer,
    ):
        self._points, self._store = points, store
        self._similarity = similarity
        self._spanning = spanning
        self._reach = float(1 - similarity) + _ROUNDING

    def links(self) -> DataFrame:
        """Return id pairs `a`, `b`, possibly duplicated, and their `similarity` unless spanning."""
        assignments = self._store(self._assign_homes())
        distance_dfs = [
            assignments,
            self._store(self._replicate_to_neighbours(assignments)),
        ]
        members = union_by_name(distance_dfs).select(
            F.col("pivot").cast("string").alias("region"),
            "id",
            F.expr(
                f"greatest(least(size, {MAX_SET_WEIGHT}), {MIN_SET_WEIGHT}) AS weight"
            ),
            (F.col("close") & F.lit(self._spanning)).alias("tied"),
        )
        leaves = union_by_name(self._divide(members, distance_dfs))
        leaf_edges = map_groups(
            leaves.join(self._points.select("id", "elements"), "id"),
            ["region"],
            partial(_join_leaf, similarity=self._similarity, spanning=self._spanning),
            "a long, b long, similarity double",
        )
        if not self._spanning:
            return leaf_edges
        pivot_edges = (
            union_by_name(distance_dfs)
            .where("close")
            .selectExpr("id AS a", "pivot AS b")
        )
        return union_by_name([leaf_edges, pivot_edges])

    def _assign_homes(self) -> DataFrame:
        """Assign each set to a pivot, or to itself if no candidate is within `REGION_RADIUS`.

        If many unassigned sets still share a prefix element, their regions would all be neighbours.
        These sets are retried among themselves, with more pivots on each iteration.
        """
        assignments = []
        pending = self._points.select("id", "prefix")
        n_buckets = 1
        while True:
            candidates = self._near_candidates(pending, n_buckets)
            assignments.append(_nearest_pivots(candidates))
            assigned_ids = union_by_name(
                [candidates.select("id"), candidates.select(F.col("pivot").alias("id"))]
            ).distinct()
            n_buckets *= MORE_PIVOTS
            pending = self._store(
                _sets_with_frequent_prefix(
                    pending.join(assigned_ids, "id", "anti"), CROWD * n_buckets
                )
            )
            if pending.isEmpty():
                break
        return self._points.join(union_by_name(assignments), "id", "left").select(
            "id",
            "size",
            F.coalesce("home.pivot", "id").alias("pivot"),
            F.coalesce("home.distance", F.lit(0.0)).alias("distance"),
            F.coalesce("home.close", F.lit(True)).alias("close"),
        )

    def _near_candidates(self, sets: DataFrame, n_buckets: int) -> DataFrame:
        """Return each set's candidate pivots that lie within `REGION_RADIUS`.

        Up to `n_buckets` pivots are selected per prefix element, and each set is compared with a
        few of those selected for its own elements.
        """
        postings = _postings(sets)
        bucket_pivots = postings.groupBy("element", F.pmod("id", n_buckets)).agg(
            F.min("id").alias("pivot")
        )
        element_pivots = bucket_pivots.groupBy("element").agg(
            F.collect_list("pivot").alias("pivots")
        )
        joined = lookup_join(postings, element_pivots, "element", "inner")
        pairs = (
            joined.selectExpr("id", "explode(pivots) AS pivot")
            .where("pivot < id")
            .distinct()
        )
        candidates = get_top_n_rows(
            pairs, ["id"], [F.col("pivot")], CANDIDATE_PIVOTS * n_buckets, "rank"
        )
        distances = self._store(self._measure(self._store(candidates.drop("rank"))))
        return distances.where(F.col("distance") <= REGION_RADIUS)

    def _replicate_to_neighbours(self, assignments: DataFrame) -> DataFrame:
        """Replicate each set to the neighbouring regions that may contain a similar set.

        Regions are neighbours if their members' prefixes overlap, and sets are replicated from the
        smaller region to the larger. If a set is similar to a member of a region, its distance to
        that region's pivot is at most the region's radius plus the distance threshold.
        """
        region_stats = assignments.groupBy("pivot").agg(
            F.count("*").alias("n_members"),
            F.max("distance").alias("radius"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
        prefixes = assignments.join(self._points.select("id", "prefix"), "id")
        region_elements = prefixes.select(
            "pivot", F.explode("prefix").alias("element")
        ).distinct()
        postings = region_elements.join(region_stats, "pivot")
        is_smaller = F.struct("a.n_members", "a.pivot") < F.struct(
            "b.n_members", "b.pivot"
        )
        size_filter = self._is_close(
            F.col("a.most"), F.col("b.least")
        ) & self._is_close(F.col("b.most"), F.col("a.least"))
        overlaps = (
            postings.alias("a")
            .join(postings.alias("b"), "element")
            .where(is_smaller & size_filter)
        )
        neighbours = overlaps.selectExpr(
            "a.pivot AS home", "b.pivot", "b.radius"
        ).distinct()
        candidates = assignments.select("id", F.col("pivot").alias("home")).join(
            neighbours, "home"
        )
        distances = self._store(self._measure(self._store(candidates.drop("home"))))
        return distances.where(F.col("distance") <= F.col("radius") + self._reach).drop(
            "radius"
        )

    def _divide(
        self, members: DataFrame, distance_dfs: list[DataFrame]
    ) -> list[DataFrame]:
        """Recursively partition regions into task-sized leaves that cover all unresolved pairs.

        Appends the pivot distances it computes to `distance_dfs`.
        """
        is_unresolved = (F.count("*") > 1) & ~F.every("tied")
        total_weight = F.sum("weight").alias("total")
        sizes = (
            members.groupBy("region")
            .agg(total_weight, is_unresolved.alias("open"))
            .where("open")
        )
        members = self._store(
            lookup_join(members, sizes.drop("open"), "region", "inner")
        )
        leaves = [members.where(F.col("total") <= LEAF_WEIGHT).select("region", "id")]
        oversized = members.where(F.col("total") > LEAF_WEIGHT)
        if oversized.isEmpty():
            return leaves

        pairs = self._store(_with_pivots(self._store(self._with_a_chance(oversized))))
        distance_dfs.append(self._store(self._measure(pairs)))
        cells = self._store(self._cells_with_windows(distance_dfs[-1]))
        share = F.sum(F.col("weight") / F.col("total")).alias("share")
        should_split = (F.sum(F.col("share") ** 2) <= USEFUL_SPLIT).alias("useful")
        decisions = (
            cells.groupBy("region", "pivot")
            .agg(share)
            .groupBy("region")
            .agg(should_split)
        )
        cells = lookup_join(cells, decisions, "region", "inner")
        subregions = cells.where("useful").select(
            F.concat_ws("/", "region", "pivot").alias("region"), "id", "weight", "tied"
        )
        unsplittable = cells.where(~F.col("useful") & F.col("at_home"))
        return [
            *leaves,
            _split_into_tiles(unsplittable),
            *self._divide(subregions, distance_dfs),
        ]

    def _with_a_chance(self, members: DataFrame) -> DataFrame:
        """Prune sets that have too many unique elements to match any member of their region."""
        member_stats = members.join(self._points.select("id", "size", "n_unique"), "id")
        region_minima = member_stats.groupBy("region").agg(
            F.min("size").alias("least_size"), F.min("n_unique").alias("least_unique")
        )
        min_union = F.expr("greatest(size + least_unique, least_size + n_unique)")
        can_match = self._is_close(F.col("size") - F.col("n_unique"), min_union)
        with_bounds = lookup_join(
            member_stats, region_minima, "region", sample_from=members
        )
        return with_bounds.where(can_match).select(*members.columns)

    def _cells_with_windows(self, distances: DataFrame) -> DataFrame:
        """Assign each set to its nearest pivot's cell and to bordering cells with higher pivot ids.

        If a set is similar to one in another cell, its distance to that cell's pivot exceeds the
        distance to its own pivot by at most twice the distance threshold.
        """
        set_window = Window.partitionBy("region", "id")
        matches_tied_pivot = F.max(F.col("close") & F.col("pivot_tied")).over(
            set_window
        )
        nearest = F.min(F.struct("distance", "pivot")).over(set_window)
        assigned = distances.withColumns(
            {"home": nearest, "tied": F.col("tied") | matches_tied_pivot}
        )
        within_margin = F.col("distance") - F.col("home.distance") <= 2 * self._reach
        cells = assigned.where(within_margin & (F.col("pivot") >= F.col("home.pivot")))
        is_nearest = (F.col("pivot") == F.col("home.pivot")).alias("at_home")
        return cells.select(
            "region", "total", "pivot", "id", "weight", "tied", is_nearest
        )

    def _measure(self, pairs: DataFrame) -> DataFrame:
        """Add each set's `size`, its Jaccard `distance` to `pivot` and the match flag `close`."""
        sets = pairs.join(self._points.select("id", "size", "elements"), "id")
        pivots = self._points.selectExpr("id AS pivot", "elements AS pivot_elements")
        joined = lookup_join(sets, pivots, "pivot", "inner", sample_from=pairs)
        intersection = F.size(F.array_intersect("elements", "pivot_elements")).cast(
            "long"
        )
        union = F.col("size") + F.size("pivot_elements") - intersection
        return joined.select(
            *pairs.columns,
            "size",
            (1 - intersection / union).alias("distance"),
            self._is_close(intersection, union).alias("close"),
        )

    def _is_close(self, intersection: Column, union: Column) -> Column:
        return (
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator
        )


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("id", F.explode("prefix").alias("element"))


def _sets_with_frequent_prefix(sets: DataFrame, threshold: int) -> DataFrame:
    """Return the sets with a prefix element that occurs in more than `threshold` prefixes."""
    frequent = (
        _postings(sets).groupBy("element").count().where(F.col("count") > threshold)
    )
    return sets.join(
        _postings(sets).join(frequent, "element").select("id").distinct(), "id"
    )


def _nearest_pivots(candidates: DataFrame) -> DataFrame:
    """Select each set's nearest pivot as `home`, preferring pivots not assigned to another one."""
    covered = candidates.selectExpr("id AS pivot", "true AS covered").distinct()
    best_pivot = F.min(F.struct("covered", "distance", "pivot", "close")).alias("home")
    return lookup_join(candidates, covered, "pivot").groupBy("id").agg(best_pivot)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Pair each member with every pivot sampled from its region."""
    bucket = F.pmod(F.xxhash64("region", "id"), PIVOTS_PER_SPLIT)
    pivot = F.min(
        F.struct(F.col("id").alias("pivot"), F.col("tied").alias("pivot_tied"))
    )
    bucket_pivots = members.groupBy("region", bucket).agg(pivot.alias("drawn"))
    pivots = bucket_pivots.groupBy("region").agg(
        F.collect_list("drawn").alias("pivots")
    )
    return lookup_join(members, pivots, "region").select(
        *members.columns, F.inline("pivots")
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition regions that pivots cannot split into blocks, with one tile per block pair.

    Pairs of two tied blocks are skipped.
    """

    def count_blocks(tied: bool) -> Column:
        weight = F.sum(F.when(F.col("tied") == tied, F.col("weight")).otherwise(0))
        return F.ceil(2 * weight / LEAF_WEIGHT)

    counts = members.groupBy("region").agg(
        count_blocks(False).alias("loose"), count_blocks(True).alias("core")
    )
    n_untied = F.col("loose")
    n_tied = F.col("core")
    id_hash = F.xxhash64("id")
    block = F.when(F.col("tied"), n_untied + F.pmod(id_hash, n_tied)).otherwise(
        F.pmod(id_hash, n_untied)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(F.col("tied"), n_untied).otherwise(n_untied + n_tied) - 1
    )
    replicated = lookup_join(
        members, counts.where(n_untied > 0), "region", "inner"
    ).select(
        "region", "id", block.alias("own"), F.explode(paired_blocks).alias("other")
    )
    tile = F.concat_ws(
        ":", "region", F.least("own", "other"), F.greatest("own", "other")
    )
    return replicated.select(tile.alias("region"), "id")


def _join_leaf(members: pa.Table, similarity: Fraction, spanning: bool) -> dict:
    ids = members["id"].to_numpy()
    elements, offsets = arrays.unpack_lists(members["elements"].combine_chunks())
    sizes = np.diff(offsets)
    intersection = _intersection_sizes(elements, sizes)
    union = sizes[:, None] + sizes - intersection
    is_match = intersection * similarity.denominator >= union * similarity.numerator
    if spanning:
        return {
            "a": ids,
            "b": ids[_label_components(is_match)],
            "similarity": pa.nulls(len(ids)),
        }
    a, b = np.nonzero(np.triu(is_match, 1))
    return {"a": ids[a], "b": ids[b], "similarity": intersection[a, b] / union[a, b]}


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared elements.

    Only the off-diagonal entries are valid.
    """
    order = np.argsort(elements)
    frequencies = np.diff(arrays.run_offsets(elements[order]))
    rows = arrays.lengths_to_parent_indices(sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = arrays.lengths_to_offsets(frequencies)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch in arrays.batch_slices(
        np.full(len(frequencies), len(sizes)), _MATRIX_CELLS
    ):
        incidence = np.zeros((len(sizes), len(frequencies[batch])), np.float32)
        entries = slice(offsets[batch.start], offsets[batch.stop])
        incidence[
            rows[entries], arrays.lengths_to_parent_indices(frequencies[batch])
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
