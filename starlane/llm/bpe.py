"""Byte-level BPE encoding and decoding by tree reduction.

For large documents, the upper levels of the tree are DataFrame rows: segments are encoded in
parallel tasks and concatenated by aggregation. Segments always end on a pre-token boundary, so
concatenating them needs no boundary window. The lower levels, which do, are in `merge_tree`.
"""

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm import arrays
from starlane.llm.columns import (
    with_lookup_column,
    unused_column_name,
    text_bytes,
    text_digest,
    text_or_empty,
)
from starlane.llm.merge_tree import Vocabulary, encode_pieces
from starlane.llm.tasks import release_memory, ship_package, make_text_udf

# Standard byte-level BPE pre-tokenizer: contractions, letters, digits, symbols and whitespace.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. `tiktoken` pre-tokenizes with that version, so it
# treats them as symbols.
_RECENT_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_RECENT_UNICODE_PATTERN = re.compile(f"[{_RECENT_UNICODE_RANGES}]")

SEGMENTS_PER_JOIN = 64
DECODE_LEAF_TOKENS = 2**16


def encode(docs: DataFrame, ranks_path: str, segment_chars: int = 65_536) -> DataFrame:
    """Tokenize each text into a `token_ids` column, matching `tiktoken` without special tokens.

    `ranks_path` is a `.tiktoken` rank file on the machine that submits the job. Null or empty text
    produces no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Texts of at most
    `segment_chars` characters are encoded without a shuffle.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(ranks_path))
    encode_udf = make_text_udf(
        spark, lambda texts: _encode(vocabulary.value, texts), "array<int>"
    )

    ids_col = unused_column_name(docs, "ids")
    is_short = F.length(text_or_empty()) <= segment_chars
    short_encoded = docs.where(is_short).withColumn(ids_col, encode_udf(text_bytes()))
    long_docs = docs.where(~is_short)
    ids_by_digest = _encode_in_segments(long_docs, encode_udf, segment_chars)
    encoded = short_encoded.union(
        with_lookup_column(long_docs, [text_digest()], ids_by_digest, ids_col)
    )
    return encoded.withColumn("token_ids", F.col(ids_col)).drop(ids_col)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is empty if `token_ids` is null.

    Null and out-of-vocabulary ids are skipped.
    """
    ship_package(encoded.sparkSession)
    tokens = Vocabulary.read(ranks_path).tokens
    token_bytes = encoded.sparkSession.sparkContext.broadcast(
        pa.concat_arrays([tokens, pa.nulls(1, tokens.type)]).fill_null(b"")
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        decoded = _decode(token_bytes.value, ids).cast(pa.binary())
        release_memory()
        return decoded

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def _split(text: str) -> list[str]:
    """Split `text` with `PRETOKENIZE_PATTERN`, using Unicode 16.0 character classes."""
    if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text):
        return PRETOKENIZE_PATTERN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in PRETOKENIZE_PATTERN.finditer(
            _RECENT_UNICODE_PATTERN.sub("#", text)
        )
    ]


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Tokenize a batch of texts, encoding each distinct pre-token only once."""
    pieces = [_split(text.decode(errors="replace")) for text in texts.to_pylist()]
    dict_array = pa.array(
        list(chain.from_iterable(pieces)), pa.large_binary()
    ).dictionary_encode()
    ids, offsets = arrays.unpack_lists(
        encode_pieces(vocabulary, dict_array.dictionary).take(dict_array.indices)
    )
    return arrays.pack_lists(
        ids, offsets[arrays.lengths_to_offsets(list(map(len, pieces)))]
    )


def _encode_in_segments(
    docs: DataFrame, encode_udf: Callable[[Column], Column], segment_chars: int
) -> DataFrame:
    """Encode each distinct text in segments and return its digest and token ids."""
    segment_pattern = rf"(?sU).{{1,{segment_chars}}}+.*?(?:(?<=\S)(?=[ \n])|\z)"
    exploded = F.posexplode(F.regexp_extract_all("text", F.lit(segment_pattern), 0))
    texts = docs.select(text_digest().alias("digest"), "text")
    segments = texts.select("digest", exploded.alias("index", "segment")).distinct()
    leaves = segments.withColumn("ids", encode_udf(F.col("segment").cast("binary")))
    concat_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("index", "ids")))["ids"]
    ).alias("ids")
    parent = F.floor(F.col("index") / SEGMENTS_PER_JOIN).alias("parent")
    branches = (
        leaves.groupBy("digest", parent)
        .agg(concat_ids)
        .withColumnRenamed("parent", "index")
    )
    return branches.groupBy("digest").agg(concat_ids)


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes. Unknown ids map to the last entry of `token_bytes`."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_ends = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )[1:]
    data, byte_ends = _decode_halves(token_bytes, ids, row_ends)
    return arrays.pack_bytes(data, np.append(0, byte_ends))


def _decode_halves(
    token_bytes: pa.Array, ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recursively decode `ids` to bytes and map the sorted token `positions` to byte offsets."""
    if len(ids) <= DECODE_LEAF_TOKENS:
        unknown_id = len(token_bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = arrays.unpack_bytes(token_bytes.take(lookup_ids))
        return data, offsets[positions]
    mid = len(ids) // 2
    left, left_offsets = _decode_halves(
        token_bytes, ids[:mid], positions[positions < mid]
    )
    right, right_offsets = _decode_halves(
        token_bytes, ids[mid:], positions[positions >= mid] - mid
    )
    return np.append(left, right), np.append(left_offsets, len(left) + right_offsets)
