"""Prefiltering of large tables to reduce the shuffle when only some keys are needed.

The wanted keys are encoded in a Bloom filter, stored as a table of 64-bit words. Its size is
capped, so it can always be broadcast. Too many keys raise the false positive rate but never cause
false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.plans.joins import KeySample, can_broadcast, hash_join_keys
from starlane.sources.frames import create_literal_df
from starlane.sources.schemas import LONG, build_schema

# At most 32 MB of bits. The false positive rate is 1% at 10 million keys and 30% at 100 million.
FILTER_WORDS = 2**22


def split_by_bloom_filter(
    df: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on the columns of `wanted`.

    Rows with the same key go to the same output, and null counts as a key. A small table is not
    worth filtering, so all of its rows are returned as possible matches.
    """
    if can_broadcast(df):
        return df, df.limit(0)
    key_hash = hash_join_keys(df, wanted.columns)
    bloom_filter = _words(wanted, key_hash)
    might_match = _bloom_might_contain(key_hash)
    return df.join(bloom_filter, might_match, "semi"), df.join(
        bloom_filter, might_match, "anti"
    )


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep all rows with `wanted` keys. Follow with an exact join to remove false positives."""
    return split_by_bloom_filter(df, wanted)[0]


def prefilter_key_sample(sample: KeySample, wanted: DataFrame) -> KeySample:
    """Derive a key sample for the output of `prefilter_by_keys` from the full table's sample.

    The table is not rescanned. Any remaining frequent key could account for nearly all of the
    filtered rows, so each is assigned a share of 1.0.
    """

    def compute_shares() -> dict[int, float]:
        if not sample.shares():
            return {}
        frequent_keys = create_literal_df(
            wanted.sparkSession, zip(sample.shares()), build_schema(key=LONG)
        )
        remaining_keys = frequent_keys.join(
            _words(wanted, sample.hash), _bloom_might_contain(F.col("key")), "semi"
        )
        return {key: 1.0 for (key,) in remaining_keys.collect()}

    return KeySample(sample.hash, compute_shares)


def _words(wanted: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(key_hash)
    return F.broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )


def _bloom_might_contain(key_hash: Column) -> Column:
    word_index, mask = _bloom_word_and_mask(key_hash)
    return (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    return F.pmod(key_hash, FILTER_WORDS), _bit_mask(key_hash, 32).bitwiseOR(
        _bit_mask(key_hash, 40)
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    position = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
