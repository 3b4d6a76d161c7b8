"""Classify URLs against a few site rules and a block list of any size, using only built-in functions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from starmill.llm.bloom import BlockedBloomFilter
from starmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_url_rules(
    df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` columns. Both inputs hold their URLs in `url_column`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked
    when it is `listed`, meaning its canonical form is on the block list. A Bloom filter rules out most
    rows without a shuffle. Only possible matches are shuffled into an exact hash join, which removes
    false positives and relies on adaptive query execution to handle skewed URLs.

    A null URL or one without "://" has an empty host and path and is never listed. Each input row is
    returned exactly once, regardless of duplicates in either input. The added columns overwrite
    existing columns of the same name.
    """
    blocked_urls_df = materialize(
        block_list_df.select(canonical_url(col(url_column)).alias("canonical"))
        .dropna()
        .distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls_df, xxhash64("canonical"))

    parsed_df = df.select(
        struct("*").alias("row"),
        url_host(col(url_column)).alias("host"),
        url_path(col(url_column)).alias("path"),
        canonical_url(col(url_column)).alias("canonical"),
    )
    probed_df = bloom.probe(parsed_df.withColumn("hash", xxhash64("canonical")), "hash")
    unmatched_df = probed_df.filter("NOT possible").withColumn("listed", lit(False))
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined_df = (
        probed_df.filter("possible")
        .join(lookup_df, "canonical", "left")
        .fillna(False, "listed")
    )

    with_rule_df = unmatched_df.unionByName(joined_df).withColumn(
        "rule", _longest_matching_rule(rules, col("host"), col("path"))
    )
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("rule.name"))
        .withField(
            "verdict",
            coalesce("rule.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)),
        )
        .withField("listed", col("listed"))
    )
    return with_rule_df.select(output_row.alias("row")).select("row.*")


def url_host(url: Column) -> Column:
    """Extract the host, from the first "://" to the next "/", "?" or "#", and lowercase its ASCII letters."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no "://".

    Strips the scheme, user info, "www.", default port, trailing dots and slashes, tracking parameters
    and fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    return when(
        url.contains("://"), rtrim(concat(host, path, lit("?"), query), lit("?"))
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
