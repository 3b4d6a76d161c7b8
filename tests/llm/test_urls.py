"""Tests for URL canonicalization and filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, xxhash64

from starmill.llm.bloom import BlockedBloomFilter
from starmill.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, apply_url_rules
from tests.llm.support import assert_runs_without_python, physical_plan
from tests.support.compare import evaluate, sort_rows, collect_sorted_rows

RULES = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
RULES += [UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "org", "/tie")]


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://user@WWW.Example.com.:443/A/?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        "http://example.com/?gclid=1&": "example.com",
        "http://example.com:8080/a#b?c": "example.com:8080/a",
        "example.com/a": None,
        None: None,
    }
    assert evaluate(
        spark, lambda url_col: canonical_url(col(url_col)), list(cases)
    ) == list(cases.values())


def test_longest_matching_rule_takes_precedence_over_block_list(spark):
    long_path = "/" + "p" * 500_000
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            True,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK, False),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK, False),
        ("http://example.net?/en/", "example.net", "", None, ALLOW, False),
        ("http://planet/", "planet", "/", None, ALLOW, False),
        ("http://tie.org/tie", "tie.org", "/tie", "org/tie", BLOCK, False),
        ("a\nb://Ä.com/x\ny://z.net/", "Ä.com", "/x\ny://z.net/", None, ALLOW, False),
        (f"http://a.com{long_path}", "a.com", long_path, None, ALLOW, False),
        *[("https://www.bad.com/page/#top", "www.bad.com", "/page/", None, BLOCK, True)]
        * 2,
        *[
            (url, "", "", None, ALLOW, False)
            for url in (None, "", "bad.com/page", "://")
        ],
    ]
    urls = spark.createDataFrame(
        [row[:1] for row in expected], "url string"
    ).selectExpr("*", "1 AS host", "2 AS hash")
    block_list_urls = [
        "http://bad.com/page",
        "http://bad.com/page/",
        "http://a.example.net/en/x?q",
        None,
        "",
    ]
    block_list = spark.createDataFrame(
        [(url,) for url in block_list_urls], "url string"
    )
    result = apply_url_rules(urls, block_list, RULES)
    assert collect_sorted_rows(result.filter("hash = 2").drop("hash")) == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        apply_url_rules(urls, block_list.limit(0)), "verdict"
    ) == [(ALLOW,)] * len(expected)
    assert apply_url_rules(urls.limit(0), block_list, RULES).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), xxhash64("id"))
    candidates = bloom.probe(
        spark.range(500_000).withColumn("hash", xxhash64("id")), "hash"
    ).filter("possible")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 100


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("starmill.llm.bloom.MAX_BLOCKS", 3)
    urls = spark.range(5000).selectExpr(
        "id", "concat('http://example.com/', id) AS url"
    )
    result = apply_url_rules(urls, urls.filter("id < 600"))
    assert_runs_without_python(result)
    assert "ShuffledHashJoin" in physical_plan(result)
    assert collect_sorted_rows(result, "id", "verdict") == [
        (url_id, BLOCK if url_id < 600 else ALLOW) for url_id in range(5000)
    ]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")
