"""Tests that URL verdicts are exact regardless of the Bloom filter's false positive rate."""

import pytest
from pyspark.sql import functions as F

from starlane.llm import bloom
from starlane.llm.bloom import BlockedBloomFilter
from starlane.llm.queries import URL_RULES
from starlane.llm.url_filter import canonical_url, apply_url_rules
from tests.llm.corpus import create_df, assert_rows_equal

RULE_SCHEMA = "host string, path string, verdict string"

CASES = [
    ("http://Example.ORG/es/1?q#f", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "http://a.b.example.org/en/12",
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/?u=http://a.org/", "com", "/de/", "com/de/", "block"),
    ("https://É.example.com/fr/\n", "É.example.com", "/fr/\n", "com/fr/", "allow"),
    (
        "https://www.example.net/bad/?utm_source=x",
        "www.example.net",
        "/bad/",
        None,
        "block",
    ),
    ("https://example.net/bad/worse", "example.net", "/bad/worse", None, "allow"),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 1])
def test_verdicts_are_exact_with_default_and_saturated_bloom_filter(
    spark, as_at_scale, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    edge_case_rules = [
        ("Both.test", None, "allow"),
        ("both.test", "", "block"),
        (None, "/", "block"),
    ]
    rules_df = create_df(
        spark,
        [*URL_RULES, *URL_RULES, *edge_case_rules, ("net", "/", None)],
        RULE_SCHEMA,
    )
    urls = [("http://example.net/bad",), ("http://example.org/en/2",), (None,)]
    blocklist_df = create_df(spark, urls, "url string")
    blocklist_df = blocklist_df.union(
        spark.range(5000).select(F.format_string("http://%d.test/", "id"))
    )
    host = "a." * 20_000 + "com"
    path = "/de/" + "x" * 200_000
    cases = [
        *CASES,
        *[CASES[0]] * 30,
        (f"http://{host}{path}", host, path, "com/de/", "block"),
    ]
    pages_df = create_df(spark, [case[:1] for case in cases], "url string")
    assert_rows_equal(apply_url_rules(pages_df, rules_df, blocklist_df), cases)


def test_empty_rules_allow_every_page(spark):
    verdicts_df = apply_url_rules(
        create_df(spark, [("http://a.org/",)], "url string"),
        create_df(spark, [], RULE_SCHEMA),
    )
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [(None, "allow")])


def test_url_variants_normalize_to_same_canonical_url(spark):
    variants = [
        "http://example.net/a?x=1&y=2",
        "HTTP://me@WWW.Example.net.:80/a/?y=2&ref=z&x=1#t",
    ]
    urls_df = create_df(spark, [(url,) for url in variants], "url string")
    assert_rows_equal(
        urls_df.select(canonical_url(F.col("url"))), [("example.net/a?x=1&y=2",)] * 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloomFilter(spark.range(10_000), "id")
    assert bloom_filter.certain_misses(spark.range(10_000), F.col("id")).isEmpty()
    assert (
        0
        < bloom_filter.possible_hits(spark.range(10_000, 110_000), F.col("id")).count()
        < 300
    )
