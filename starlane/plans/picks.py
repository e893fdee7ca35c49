"""Deduplication and top-N selection per group, discarding most rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row per key, comparing non-key columns in schema order with nulls last."""
    value_cols = [name for name in df.columns if name != key]
    sort_exprs = [expr for name in value_cols for expr in (F.isnull(name), F.col(name))]
    min_df = df.groupBy(key).agg(F.min(F.struct(*sort_exprs)).alias("row"))
    return min_df.select(key, *[f"row.{name}" for name in value_cols])


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by the `order_by` columns, with nulls sorting lowest."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*order_by, *value_cols)).alias("row"))
    return max_df.select(
        *[name if name in keys else f"row.{name}" for name in df.columns]
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int | None,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group (overall if `keys` is empty), ranked from 1 in `rank_col`.

    Spark pushes a limit on `row_number` below the shuffle, so each task emits at most `n` rows
    per group. If `n` is None, all rows are kept, which is only suitable for groups of bounded size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn(rank_col, row_number)
    return ranked_df if n is None else ranked_df.where(F.col(rank_col) <= n)
