"""Many-to-one joins that do not send a hot key to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it alone would fill this many tasks, and holds this many rows at least, as
# estimated from a sample of this fraction.
HOT_TASK_SHARES = 1.0
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.005

# Keys beyond the hottest thousand hold under 0.1% of the rows each; they take the plain join.
MAX_HOT_KEYS = 1_000

JoinKeys = str | Sequence[str]


@dataclass(frozen=True)
class KeySample:
    """A sample of a table's keys that any number of joins can share. It is drawn on first need.

    `shares()` gives the keys of at least `HOT_KEY_ROWS` rows by their `hash`, each with its share
    of all rows.
    """

    hash: Column
    shares: Callable[[], dict[int, float]]

    @classmethod
    def of(cls, rows: DataFrame, keys: JoinKeys) -> "KeySample":
        """The sample of the `keys` of `rows`."""
        keys = _normalize_keys(keys)
        return cls(
            hash_join_keys(rows, keys),
            cache(lambda: _estimate_large_key_shares(rows, keys)),
        )


def input_bytes(df: DataFrame) -> int:
    """The size of all that `df` is derived from. An input of unknown size counts as huge."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def can_broadcast(lookup: DataFrame) -> bool:
    """Whether the inputs of `lookup` are within the session's broadcast threshold.

    This bounds any lookup that has no more rows than its inputs, and unlike the optimizer's
    estimate it stays meaningful after a join.
    """
    return (
        input_bytes(lookup) <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def key_join(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """An inner, left, semi or anti equi-join on columns of the same name; keeps the left ones."""
    renamed = {key: f"_right_{key}" for key in _normalize_keys(keys)}
    conditions = [
        F.equal_null(key, other) if nulls_match else F.col(key) == F.col(other)
        for key, other in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key, however the rows are spread over the keys.

    A lookup of checked small size is broadcast. Otherwise a job samples the keys. The rows of hot
    ones, null included, stay where they were read and meet their few lookup rows by broadcast;
    the others take the plain join. The sample decides only where rows go, never what is joined.
    If `rows` is costly to compute, pass the table that its keys come from as `sample_from`.
    If that table is joined more than once, pass one `sample` of it to each join instead.
    """
    keys = _normalize_keys(keys)
    if can_broadcast(lookup):
        return key_join(rows, F.broadcast(lookup), keys, how, nulls_match)
    sample = sample or KeySample.of(rows if sample_from is None else sample_from, keys)
    hashes = _get_hot_key_hashes(
        sample, rows.sparkSession._jconf.numShufflePartitions()
    )
    if not hashes:
        return key_join(rows, lookup, keys, how, nulls_match)

    hot = sample.hash.isin(hashes)
    shuffled = key_join(rows.where(~hot), lookup, keys, how, nulls_match)
    in_place = key_join(
        rows.where(hot), F.broadcast(lookup.where(hot)), keys, how, nulls_match
    )
    return shuffled.union(in_place)


def hash_join_keys(like: DataFrame, keys: Sequence[str]) -> Column:
    """A hash of the keys in the types that they have in `like`, so both sides of a join agree."""
    return F.xxhash64(*[F.col(key).try_cast(like.schema[key].dataType) for key in keys])


def _estimate_large_key_shares(
    rows: DataFrame, keys: Sequence[str]
) -> dict[int, float]:
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts = (
        sample.select(hash_join_keys(rows, keys).alias("key")).rollup("key").count()
    )
    hottest = dict(
        counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS + 1).collect()
    )
    total = hottest.pop(None, 0)
    least = HOT_KEY_ROWS * SAMPLE_FRACTION
    return {key: count / total for key, count in hottest.items() if count >= least}


def _get_hot_key_hashes(sample: KeySample, tasks: int) -> list[int]:
    return [
        key
        for key, share in sample.shares().items()
        if share >= HOT_TASK_SHARES / tasks
    ]


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
