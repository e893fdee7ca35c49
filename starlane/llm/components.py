"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.plans.joins import lookup_join
from starlane.plans.scratch import Materializer


def component_roots(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `id` and `root` for each non-root node, where `root` is its component's smallest id.

    `edge_list` has two columns of node ids. Each iteration merges every node, along with its edges,
    into its smallest neighbour if that neighbour has a lower id. With randomly ordered ids, such as
    hashes, the number of iterations is logarithmic in the component size.
    """
    edges = materialize(_orient_edges(edge_list.toDF("high", "low")))
    roots = None
    while not edges.isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low")).toDF("id", "root")
        )
        if roots is None:
            roots = parents
        else:
            candidates = _relabel_nodes(roots, "root", parents).union(parents)
            roots = materialize(
                candidates.groupBy("id").agg(F.min("root").alias("root"))
            )
        edges = materialize(
            _orient_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "high", parents), "low", parents, edges
                )
            )
        )
    return edges.toDF("id", "root") if roots is None else roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(high, low) AS high", "least(high, low) AS low"
    )
    return oriented.where(F.col("high") != F.col("low")).distinct()


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    parents: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    joined = lookup_join(
        df, parents.toDF(node_col, "moved"), node_col, sample_from=sample_from
    )
    return joined.withColumn(node_col, F.coalesce("moved", node_col)).drop("moved")
