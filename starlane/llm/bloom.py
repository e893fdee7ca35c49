"""A blocked Bloom filter that is built by an aggregation and probed by a broadcast join."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.columns import unused_column_name

# A block is one cache line. Each key sets one bit in every word of its block, giving a false
# positive rate of about 0.1% at this load.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32

# Caps the filter at 32 MB. Beyond 16 million keys, the false positive rate rises.
MAX_BLOCKS = 2**19


class BlockedBloomFilter:
    """Approximate membership test for a column of `table`, with no false negatives."""

    def __init__(self, table: DataFrame, column: str):
        self.n_blocks = min(
            max(math.ceil(table.count() / KEYS_PER_BLOCK), 1), MAX_BLOCKS
        )
        words = F.array(*map(F.bit_or, _bit_masks(F.col(column))))
        self._blocks = table.groupBy(self._block_of(F.col(column))).agg(words)

    def possible_hits(self, df: DataFrame, value: Column) -> DataFrame:
        """Return all rows whose `value` is in the indexed column, plus any false positives."""
        return self._probe(df, value, "semi")

    def certain_misses(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the complement of `possible_hits`: rows whose `value` is definitely absent."""
        return self._probe(df, value, "anti")

    def _block_of(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), value), self.n_blocks)

    def _probe(self, df: DataFrame, value: Column, how: str) -> DataFrame:
        block_col = unused_column_name(df, "block")
        words_col = unused_column_name(df, "words")
        bits_set = [
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(value))
        ]
        join_condition = reduce(
            and_, bits_set, self._block_of(value) == F.col(block_col)
        )
        return df.join(
            F.broadcast(self._blocks.toDF(block_col, words_col)), join_condition, how
        )


def _bit_masks(value: Column) -> list[Column]:
    """Return a single-bit mask per block word, each selected by six bits of the hash of `value`."""
    fingerprint = F.xxhash64(F.lit("bits"), value)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(fingerprint, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
