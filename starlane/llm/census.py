"""Compute the corpus-wide frequency of every hash in each text.

One row per hash would be several times the size of the corpus, so texts are grouped into blocks of
a few megabytes instead. Each block pre-aggregates its hash counts and sends them, packed by hash
range, to reducer groups, which return the totals in the same order. Each hash therefore costs only
a few bytes of shuffle, and even a hot key reaches its reducer only once per sender.

With very many blocks, each block would have too few hashes per range for packing to pay off. The
partial counts then pass through intermediate aggregators, each of which merges one wide hash range
from a subset of the blocks and forwards it to the next level.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.tasks import map_groups, table_builder

BLOCK_BYTES = 2**22

# Maximum destinations per group. One aggregation level handles up to 32 GB of text, two 256 TB.
MAX_FAN_OUT = 2**13

_BYTES_PER_ROW = 64
_TALLIES = "group long, sender long, marks binary, counts binary"
_ANSWERS = "group long, sender long, counts binary"


class Block(Protocol):
    """A batch of texts with well-mixed 64-bit `hashes`, which must not depend on row order."""

    hashes: np.ndarray

    def conclude(self, counts: np.ndarray) -> dict:
        """Build the output columns from the corpus-wide count of each entry in `hashes`."""


BlockReader = Callable[[pa.Table], Block]


def with_corpus_counts(
    df: DataFrame, key_cols: list[str], read_block: BlockReader, schema: str
) -> DataFrame:
    """Group `df` into blocks and return the output of `Block.conclude` for each one.

    `df` must have a binary `text` column. Rows from the same input partition with equal `key_cols`
    share a block, so `read_block` can deduplicate them while a hot key is still split across
    blocks. Counts are never underestimated. About one hash in ten thousand is overcounted, because
    the final level compares only 32 bits within a range.
    """
    total_bytes = df.agg(F.sum(F.length("text") + _BYTES_PER_ROW)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism, 2)
    depth = math.ceil(math.log(min_blocks, MAX_FAN_OUT))
    fan_out = math.ceil(min_blocks ** (1 / depth))
    salted_hash = F.xxhash64(*key_cols, F.spark_partition_id())
    blocks = df.withColumn("group", F.pmod(salted_hash, fan_out**depth))
    return _exchange_counts(
        blocks,
        read_block,
        schema,
        fan_out,
        n_ranges=fan_out,
        per_range=fan_out ** (depth - 1),
    )


def _exchange_counts(
    groups: DataFrame,
    read_block: BlockReader,
    schema: str,
    fan_out: int,
    n_ranges: int,
    per_range: int,
) -> DataFrame:
    """Shuffle partial counts to the next level and finalize each group with the returned totals.

    The next level has `per_range` groups for each of `n_ranges` hash ranges.
    """
    mark_type = np.uint32 if per_range == 1 else np.uint64
    read_partials = partial(_PartialCounts, mark_type=mark_type)
    build_table = table_builder(schema)

    def emit_partials(rows: pa.Table) -> dict:
        group_id, (hashes, counts) = rows["group"][0].as_py(), _sum_counts_by_hash(
            read_block(rows)
        )
        range_ids = (hashes >> 32) * n_ranges >> 32
        offsets = arrays.run_offsets(range_ids)
        return {
            "group": range_ids[offsets[:-1]] * per_range + group_id % per_range,
            "sender": np.full(len(offsets) - 1, group_id),
            "marks": arrays.pack_bytes(hashes.astype(mark_type), offsets),
            "counts": _pack_counts(counts, offsets),
        }

    def finalize_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = read_block(rows)
        unique_hashes, inverse = np.unique(block.hashes, return_inverse=True)
        counts = _unpack(totals.sort_by("sender")["counts"], np.uint32)[0]
        if len(counts) != len(unique_hashes):
            raise RuntimeError("The documents changed between two readings")
        return build_table(block.conclude(counts[inverse]))

    partials = map_groups(groups, ["group"], emit_partials, _TALLIES)
    if per_range == 1:
        totals = map_groups(
            partials, ["group"], lambda rows: read_partials(rows).total(), _ANSWERS
        )
    else:
        n_subranges = n_ranges * fan_out
        totals = _exchange_counts(
            partials,
            read_partials,
            _ANSWERS,
            fan_out,
            n_subranges,
            per_range // fan_out,
        )
    return (
        groups.groupBy("group")
        .cogroup(totals.groupBy("group"))
        .applyInArrow(finalize_block, schema)
    )


class _PartialCounts:
    """The partial counts received by one group.

    At intermediate levels, this acts as a `Block` whose output is the totals for its senders.
    """

    def __init__(self, rows: pa.Table, mark_type: type):
        self._rows = rows
        self.hashes, self._offsets = _unpack(rows["marks"], mark_type)
        self.counts = _unpack(rows["counts"], np.uint32)[0]

    def total(self) -> dict:
        """Return the totals for each sender. Requires all partial counts for the hash range."""
        hash_indices = pa.array(self.hashes).dictionary_encode().indices.to_numpy()
        return self.conclude(np.bincount(hash_indices, self.counts)[hash_indices])

    def conclude(self, counts: np.ndarray) -> dict:
        packed = _pack_counts(counts, self._offsets)
        return {
            "group": self._rows["sender"],
            "sender": self._rows["group"],
            "counts": packed,
        }


def _sum_counts_by_hash(block: Block) -> tuple[np.ndarray, np.ndarray]:
    if not isinstance(block, _PartialCounts):
        return np.unique(block.hashes, return_counts=True)
    unique_hashes, inverse = np.unique(block.hashes, return_inverse=True)
    return unique_hashes, np.bincount(inverse, block.counts)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.pack_bytes(counts.clip(max=2**32 - 1).astype(np.uint32), offsets)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.unpack_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
