"""Exact token counts, with very large documents encoded in parallel as overlapping chunks.

A tokenizer splits a text into pre-tokens from left to right, without lookbehind, and encodes each
independently. Two scans that share a pre-token boundary therefore agree from that point on. The
first chunk is aligned with the tokenization of the full text until just before the chunk ends. If
the next chunk has a boundary at the same position in their overlap, it is aligned from there too.
Merging each pair of adjacent chunks at such a boundary thus gives the tokens of the full text.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.columns import (
    with_lookup_column,
    let,
    unused_column_name,
    text_bytes,
    text_digest,
    text_or_empty,
)
from starlane.llm.encoders import load_encoder
from starlane.llm.tasks import make_text_udf
from starlane.plans.scratch import materialize, workspace
from starlane.sources.frames import union_by_name

OVERLAP_GROWTH_FACTOR = 8

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens of each text, matching the tokenizer library's count for the full text.

    `tokenizer_path` is a `tokenizers` `.json` file or a `sentencepiece` `.model` file on the
    machine that submits the job. No BOS or EOS tokens are added. Adds the columns `n_tokens` and
    `n_chunks`, the number of chunks merged. A null or empty text has no tokens.

    If two adjacent chunks share no boundary, for example inside a very long word, the text is
    retried with a larger overlap, if necessary until it fits in a single chunk.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(load_encoder(tokenizer_path))
    count_udf = make_text_udf(
        spark, lambda raw: pa.array(encoder.value.count(_decode(raw))), "long"
    )

    # Check the byte length first: it decides most cases, and counting characters scans the text.
    is_short = (F.octet_length(text_or_empty()) <= chunk_chars) | (
        F.length(text_or_empty()) <= chunk_chars
    )
    counts_col = unused_column_name(docs, "counts")
    short_docs = docs.where(is_short).withColumn(
        counts_col, _counts_struct(count_udf(text_bytes()), F.lit(1))
    )
    long_docs = docs.where(~is_short)
    texts = long_docs.select(text_digest().alias("digest"), "text")
    long_counts = _count_in_chunks(texts, encoder, chunk_chars, overlap_chars)
    counted = short_docs.union(
        with_lookup_column(long_docs, [text_digest()], long_counts, counts_col)
    )
    fields = {field: F.col(counts_col)[field] for field in ("n_tokens", "n_chunks")}
    return counted.withColumns(fields).drop(counts_col)


def _counts_struct(n_tokens: Column, n_chunks: Column) -> Column:
    return F.struct(n_tokens.alias("n_tokens"), n_chunks.cast("long").alias("n_chunks"))


def _decode(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _count_in_chunks(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Count tokens per distinct text, retrying with a larger overlap if its chunks do not align."""
    results = []
    with workspace(texts.sparkSession) as store:
        while True:
            stride = min(max(stride, 2 * overlap), 2**31 - 1)
            chunks = _split_into_chunks(texts, stride, overlap)
            counts = store(
                _merge_chunk_counts(_encode_chunks(chunks, encoder, stride, overlap))
            )
            results.append(counts.where("aligned").select("digest", "counts"))
            unaligned = counts.where(~F.col("aligned"))
            if unaligned.isEmpty():
                return materialize(union_by_name(results))
            texts, overlap = (
                store(texts.join(unaligned, "digest", "semi")),
                overlap * OVERLAP_GROWTH_FACTOR,
            )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every `stride` characters and overlap by `overlap`."""

    def add_overlap(segments: Column) -> Column:
        return F.transform(
            segments,
            lambda segment, i: F.concat_ws(
                "", segment, F.left(F.get(segments, i + 1), F.lit(overlap))
            ),
        )

    segments = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{stride}}}+"), 0)
    chunks = texts.select(
        "digest", F.posexplode(let(segments, add_overlap)).alias("index", "chunk")
    )
    has_new_text = (F.col("index") == 0) | (F.length("chunk") > overlap)
    # This shuffle spreads a text's chunks across tasks and deduplicates them before encoding.
    return chunks.where(has_new_text).distinct()


def _encode_chunks(
    chunks: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the pre-token boundaries in both of its overlaps.

    Each boundary is keyed by its offset in the overlap and maps to the number of tokens discarded
    by merging there: those before it for `head`, and those after it for `tail`. Boundaries within
    the encoder's lookahead of the chunk's end are unreliable and are excluded.
    """

    def encode_chunk(chunk: str) -> dict:
        n_tokens, starts, tokens_before = encoder.value.boundaries(
            chunk, range(overlap, stride)
        )
        head = (starts > 0) & (starts < overlap)
        tail = (starts > stride) & (starts < len(chunk) - encoder.value.lookahead)
        return {
            "n_tokens": n_tokens,
            "head": dict(zip(starts[head], tokens_before[head], strict=True)),
            "tail": dict(
                zip(starts[tail] - stride, n_tokens - tokens_before[tail], strict=True)
            ),
        }

    encode_udf = make_text_udf(
        chunks.sparkSession,
        lambda texts: pa.array(
            [encode_chunk(chunk) for chunk in _decode(texts)], _CHUNK_TYPE
        ),
        "n_tokens long, head map<long, long>, tail map<long, long>",
    )
    encoded = chunks.select(
        "digest", "index", encode_udf(F.col("chunk").cast("binary")).alias("found")
    )
    return encoded.select("digest", "index", "found.*")


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Merge adjacent chunks at their first common boundary and sum the token counts per text."""
    window = Window.partitionBy("digest").orderBy("index")
    paired = encoded.withColumn("next_head", F.lead("head").over(window))
    tail = F.col("tail")
    next_head = F.col("next_head")
    boundary = F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(next_head)))
    n_discarded = F.when(next_head.isNull(), 0).otherwise(
        tail[boundary] + next_head[boundary]
    )
    return paired.groupBy("digest").agg(
        _counts_struct(F.sum(F.col("n_tokens") - n_discarded), F.count("*")).alias(
            "counts"
        ),
        F.every(n_discarded.isNotNull()).alias("aligned"),
    )
