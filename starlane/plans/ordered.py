"""Window calculations over groups that are too large for one task.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
slices of similar size and the window runs per slice. When a group spans multiple slices, each
partial result is combined with aggregates from the group's other slices. Only the first and last
group of a slice can cross a boundary, which limits those aggregates to two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starlane.plans.joins import key_join
from starlane.plans.scratch import materialize

_SLICE, _POSITION = "_slice", "_position"


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into per-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def exclusive_running_sum(weight: Column) -> SlicedWindowFunction:
    """Sum `weight` over the preceding rows of the group, returning 0 for the first row."""

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(
        lambda window: sum_preceding(weight, window), F.sum(weight), sum_preceding, _add
    )


def group_sum(weight: Column) -> SlicedWindowFunction:
    """Sum `weight` over the entire group."""

    def sum_all(value: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(value).over(frame)

    def sum_other_slices(slice_sum: Column, window: WindowSpec) -> Column:
        other_sum = sum_all(slice_sum, window) - slice_sum
        return F.when(other_sum != 0, other_sum)

    slice_sum = F.coalesce(F.sum(weight), F.lit(0))
    return SlicedWindowFunction(
        lambda window: sum_all(weight, window), slice_sum, sum_other_slices, _add
    )


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return the previous row's `value`, or null on a group's first row. `value` must be non-null."""
    last = F.max_by(value, _POSITION)
    return SlicedWindowFunction(
        F.lag(value).over, last, lambda v, window: F.lag(v).over(window), F.coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's `value`, or null on a group's last row. `value` must be non-null."""
    first = F.min_by(value, _POSITION)
    return SlicedWindowFunction(
        F.lead(value).over, first, lambda v, window: F.lead(v).over(window), F.coalesce
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null `value` up to and including the current row (an as-of lookup)."""

    def forward_fill(column: Column, window: WindowSpec, end: int = -1) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return F.last(column, ignorenulls=True).over(frame)

    last = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
    return SlicedWindowFunction(
        lambda window: forward_fill(value, window, 0), last, forward_fill, F.coalesce
    )


def _add(within: Column, across: Column) -> Column:
    return F.coalesce(within, F.lit(0)) + F.coalesce(across, F.lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted groups of rows, range-partitioned into slices of similar size."""

    sliced: DataFrame
    keys: Sequence[str]
    edge_groups: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition `df`. Ties on `keys` and `order_by` share a slice, so many ties cause skew."""
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        position_cols = {
            _SLICE: F.spark_partition_id(),
            _POSITION: F.monotonically_increasing_id(),
        }
        # Range bounds are sampled, so materialize to ensure every reader sees the same slices.
        sliced_df = materialize(sorted_df.withColumns(position_cols))
        return cls(
            sliced_df, keys, _get_boundary_groups(sliced_df, keys) if keys else None
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with any added window columns, excluding the internal slice columns."""
        return self.sliced.drop(_SLICE, _POSITION)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by `condition`. Subsequent window functions see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add a column for each window function."""
        partition_cols = [*self.keys, _SLICE]
        row_window = Window.partitionBy(*partition_cols).orderBy(_POSITION)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = {name: f"_carry_{name}" for name in window_funcs}

        boundary_rows = self.sliced
        if self.edge_groups is not None:
            boundary_groups = F.broadcast(self.edge_groups)
            boundary_rows = key_join(
                boundary_rows, boundary_groups, partition_cols, "semi", nulls_match=True
            )
        summary_df = boundary_rows.groupBy(*partition_cols).agg(
            *[func.summary.alias(name) for name, func in window_funcs.items()]
        )
        carry_exprs = {
            carry_cols[n]: func.across(F.col(n), slice_window)
            for n, func in window_funcs.items()
        }
        carry_df = summary_df.withColumns(carry_exprs).select(
            *partition_cols, *carry_exprs
        )
        carry_df = carry_df.dropna(how="all", subset=list(carry_exprs))

        joined_df = key_join(
            self.sliced, F.broadcast(carry_df), partition_cols, "left", nulls_match=True
        )
        result_exprs = {
            name: func.combine(func.within(row_window), F.col(carry_cols[name]))
            for name, func in window_funcs.items()
        }
        return replace(
            self, sliced=joined_df.withColumns(result_exprs).drop(*carry_exprs)
        )


def _get_boundary_groups(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the first and last group in each slice."""
    group_key = F.struct(*keys)
    boundary_keys = F.array(
        F.min_by(group_key, _POSITION), F.max_by(group_key, _POSITION)
    )
    return (
        sliced_df.groupBy(_SLICE)
        .agg(boundary_keys.alias("ends"))
        .select(_SLICE, F.inline("ends"))
    )


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Flag as `is_middle` the one or two rows of each group whose mean is its exact median.

    `weight` is the frequency of each row's value.
    """
    groups = OrderedGroups.of(df, keys, order_by)
    rows = groups.with_columns(
        _below=exclusive_running_sum(weight), _all=group_sum(weight)
    ).rows
    preceding, total = F.col("_below"), F.col("_all")
    is_median = (
        (weight > 0) & (2 * preceding <= total) & (2 * (preceding + weight) >= total)
    )
    return rows.withColumn("is_middle", is_median).drop("_below", "_all")
