"""One full-table report query per corpus operator, with the signature `name(spark, data_dir)`.

Large values are returned as SHA-256 digests so that runs can be compared cheaply. Queries that can
be expressed in plain SQL are followed by their DuckDB equivalent.
"""

import hashlib
import string
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlane.llm import arrays, bpe
from starlane.llm.columns import text_bytes
from starlane.llm.decontamination import decontaminate
from starlane.llm.jaccard_join import near_duplicate_classes
from starlane.llm.line_dedup import drop_common_lines
from starlane.llm.quality_classifier import fit_quality
from starlane.llm.quality_rules import apply_quality_rules
from starlane.llm.substring_dedup import remove_repeats
from starlane.llm.tables import is_held_out, read_table, tokenizer_path, training_labels
from starlane.llm.token_counts import count_tokens
from starlane.llm.toxicity import fit_toxicity
from starlane.llm.url_filter import apply_url_rules
from starlane.sources.frames import create_literal_df

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORD = r"'[^ \t-\r]+'"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontaminate(
        _read_documents(spark, data_dir), benchmark_df, min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE item IS NOT NULL AND words != []
), runs AS (
    SELECT doc_id, item, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split JOIN sizes ON item IS NULL OR size = least(len(words), 10)
), hit_words AS (
    SELECT d.doc_id, i.item, unnest(range(d.start, d.start + d.size)) AS word
    FROM runs d JOIN runs i USING (phrase) WHERE d.item IS NULL AND i.item IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE item IS NULL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and which of the `URL_RULES` matched."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, schema),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    docs = _read_documents(spark, data_dir)
    components_df = near_duplicate_classes(docs, shingle_words=4, min_similarity=0.85)
    return components_df.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), {_WORD}) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN range(1, greatest(len(words) - 2, 2))
                                  IF words != []]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating substrings of at least 100 bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(model.score(docs), TOXICITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of both steps."""
    ranks_path = tokenizer_path(ENCODING_RANKS)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating lines of 40+ characters in 5+ documents."""
    deduplicated_df = drop_common_lines(
        _read_documents(spark, data_dir), min_chars=40, min_docs=5
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


COMMON_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWER}) AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(keeper, doc_id) = doc_id AS stays FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(model.score(docs), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the default rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts_df = apply_quality_rules(_read_documents(spark, data_dir))
    return verdicts_df.select("doc_id", *metric_cols, "base_failed", "kept")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _sha256_of_ids(rows: pa.Array) -> pa.Array:
    ids, offsets = arrays.unpack_lists(rows)
    packed = (ids[start:end].astype("<u4") for start, end in pairwise(offsets))
    return pa.array([hashlib.sha256(row).hexdigest() for row in packed], pa.string())
