"""Expressions that label rows by matching rule or aggregation grain."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Iterable[tuple[str, Column]]


def first_matching_label(rules: Rules, default: str) -> Column:
    """Return the name of the first matching rule, or `default` if none matches."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in rules], F.lit(default)
    )


def all_matching_labels(rules: Rules) -> Column:
    """Return an array of the names of all matching rules."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules])
    )


def grain_name(names_by_id: Mapping[int, str]) -> Column:
    """Build the `grain` column of a cube or rollup by mapping each grouping ID to its name."""
    map_args = [F.lit(item) for pair in names_by_id.items() for item in pair]
    return F.create_map(*map_args)[F.grouping_id().cast("int")].alias("grain")
