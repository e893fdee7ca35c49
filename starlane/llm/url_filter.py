"""URL filtering of pages against allowlists and blocklists of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.bloom import BlockedBloomFilter
from starlane.llm.columns import ascii_lower, with_lookup_column, unused_column_name
from starlane.plans.joins import lookup_join
from starlane.plans.scratch import materialize, staged

_URL = r"(?s)://([^/?#]*+)([^?#]*+)\??([^#]*+)"

# URL components that do not identify a page: credentials, "www.", a trailing dot and default ports
# in the host, and tracking parameters in the query.
_HOST_NOISE = r"(?s)\A(?:[^@]*+@)?(?:www\.)?|\.?(?::80|:443)?\z"
_TRACKING = r"\A(?:utm_\w*|ref|fbclid|gclid)(?:=|\z)"

# Prefix for whole-URL keys. A host cannot contain it, so these never collide with rule keys.
_WHOLE_URL_PREFIX = "?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no `://`.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`, or an empty string if there is no `://`."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise `url` to its canonical form, or null if it has no host.

    Removes the scheme, fragment, trailing slash, tracking parameters and the host components
    matched by `_HOST_NOISE`. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), _HOST_NOISE, "")
    path = F.regexp_replace(url_path(url), r"/\z", "")
    parameters = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page by `url`, adding `host`, `path`, `rule` and `verdict` (allow or block).

    `rules` has the columns `host`, `path` and `verdict`. A rule matches pages on its host or any
    subdomain whose path starts with the rule's path. The longest match wins and is reported as host
    plus path; ties go to the longer host and then to `block`. A page with no matching rule has a
    null `rule` and is blocked only if its `canonical_url` equals that of a `url` in `blocked_urls`.

    A null URL, or one without `://`, has an empty host and path and is allowed. Entries without a
    host or verdict are ignored, and a null path in a rule matches every path.

    Each URL is expanded into its candidate lookup keys. A Bloom filter built from both lists drops
    nearly all of them before the shuffle, and a hash join removes the false positives. No Python
    runs on the executors.
    """
    url = F.col("url")
    with staged(_build_rule_lookup(rules, blocked_urls)) as lookup:
        candidates = _candidate_keys(pages, lookup, whole_urls=blocked_urls is not None)
        prefiltered = BlockedBloomFilter(lookup, "key").possible_hits(
            candidates, F.col("key")
        )
        matches = lookup_join(prefiltered, lookup.hint("shuffle_hash"), "key", "inner")
        priority = F.struct(
            F.length("rule").alias("length"), "host_length", "verdict", "rule"
        )
        verdicts = materialize(
            matches.groupBy("url").agg(F.max(priority).alias("entry"))
        )

    # A second Bloom filter keeps unmatched pages, and therefore their content, out of the shuffle.
    url_bloom = BlockedBloomFilter(verdicts, "url")
    entry_col = unused_column_name(pages, "entry")
    joined = with_lookup_column(
        url_bloom.possible_hits(pages, url), [url], verdicts, entry_col, lookup_join
    )
    all_pages = joined.union(
        url_bloom.certain_misses(pages, url).withColumn(entry_col, F.lit(None))
    )
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(entry_col)["rule"],
        "verdict": F.coalesce(F.col(entry_col)["verdict"], F.lit("allow")),
    }
    return all_pages.withColumns(output_columns).drop(entry_col)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group)


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Combine the rules and blocked URLs into a lookup table with one row per key."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries = rules.where(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        F.concat(host, path).alias("key"),
        F.concat(host, path).alias("rule"),
        F.length(host).alias("host_length"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    if blocked_urls is not None:
        keys = blocked_urls.select(_whole_url_key().alias("key")).dropna()
        blocked = keys.withColumn("verdict", F.lit("block"))
        entries = entries.unionByName(blocked, allowMissingColumns=True)
    return entries.groupBy("key").agg(
        *[F.max(name).alias(name) for name in entries.columns[1:]]
    )


def _candidate_keys(pages: DataFrame, lookup: DataFrame, whole_urls: bool) -> DataFrame:
    """Explode each URL into parent-domain and path-prefix keys, at lengths that occur in rules."""
    sizes = lookup.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()
    host_labels, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parent_domains = F.transform(
        host_labels, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    prefix_lengths = F.filter(path_lengths, lambda n: n <= F.length(path))
    keys = F.flatten(
        F.transform(
            F.array_distinct(parent_domains),
            lambda domain: F.transform(
                prefix_lengths, lambda n: F.concat(domain, F.left(path, n))
            ),
        )
    )
    if whole_urls:
        keys = F.array_append(keys, _whole_url_key())
    parsed_urls = pages.select(
        url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    return parsed_urls.where(host != "").select("url", F.explode(keys).alias("key"))


def _whole_url_key() -> Column:
    return F.concat(F.lit(_WHOLE_URL_PREFIX), canonical_url(F.col("url")))
