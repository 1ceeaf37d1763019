"""Compare token-indexed URL matching with a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import re
import time
from random import Random

import pytest
from pyspark.sql.functions import lit

from shelfshift.llm.queries import SITE_RULES
from shelfshift.llm.urls import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.support import lower_ascii
from tests.support import assert_same_rows

SITES = [
    *SITE_RULES,
    ("block", "a.org", "/pri"),
    ("allow", "a.org", "/pri"),
    ("block", "b.org", ""),
]
PATTERNS = [
    ("block", "^ads^"),
    ("allow", "^ads^*free"),
    ("block", "track"),
    ("block", "?x=(1)^"),
]
PATTERNS += [("block", "^*/e*n*^"), ("allow", "**e*e^*.net*")]


def _create_rules_df(spark):
    sites_df = spark.createDataFrame(
        [*SITES, ("block", None, "/")], ["action", "host", "path"]
    )
    patterns_df = spark.createDataFrame(
        [*PATTERNS * 2, (None, "a"), ("block", None)], ["action", "pattern"]
    )
    return build_site_rules(sites_df).union(build_pattern_rules(patterns_df))


def _match_rules_brute_force(url: str | None) -> tuple:
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matches = [
        (True, len(site + prefix), action, site + prefix)
        for action, site, prefix in SITES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    for action, pattern in PATTERNS:
        regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\^", "[^a-z0-9]")
        normalized_url = lower_ascii(f" {host}{path}{query} ")
        has_literals = all(
            literal in normalized_url for literal in re.split("[*^]", pattern)
        )
        if has_literals and re.search(regex, normalized_url, re.DOTALL):
            matches.append((False, len(pattern), action, pattern))
    *_, verdict, rule = max(matches, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_classification_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("shelfshift.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    url_parts = [
        ["http://", "://", "", "x:/", "a?b://"],
        ["", "www.", "WWW.", "ads.", "roads.", "not", "É.", "a\n."],
        [
            "example.com",
            "example.NET",
            "com",
            "a.org",
            "b.org",
            "b.org.c",
            "example.com:80",
            "",
        ],
        [
            "",
            "/",
            "/en/",
            "/EN/1",
            "/en",
            "/es/x",
            "/private",
            "/ADS/a-free",
            "/r/http://a.net/fr/",
        ],
        ["", "?x=(1)", "?backtracks", "#/ads/", "?/en/"],
    ]
    urls = [None, "", "http://a.com/" + "long/" * 50_000]
    urls += ["".join(map(rng.choice, url_parts)) for _ in range(3000)]
    pages_df = spark.createDataFrame(zip(urls), "url string")
    classified_df = classify_urls(
        pages_df.withColumns({"rule": lit(1), "token": lit(2)}), _create_rules_df(spark)
    )
    assert classified_df.columns == [
        "url",
        "token",
        "host",
        "path",
        "rule",
        "rule_kind",
        "verdict",
    ]
    assert_same_rows(
        classified_df.drop("token", "rule_kind"), map(_match_rules_brute_force, urls)
    )


def test_multiple_wildcards_match_long_url_in_linear_time(spark):
    rules_df = spark.createDataFrame(
        [("block", "^cheap^*cheap*/*pills^")], ["action", "pattern"]
    )
    url_expr = "concat('http://a.test/', repeat('cheap/', 200000), repeat('pills', int(id))) AS url"
    start = time.monotonic()
    classified_df = classify_urls(
        spark.range(2).selectExpr("id", url_expr), build_pattern_rules(rules_df)
    )
    assert_same_rows(
        classified_df.select("id", "verdict"), [(0, "allow"), (1, "block")]
    )
    assert time.monotonic() - start < 30


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        zip(["com"] * 3 + ["example"] * 2 + ["en", "a", "org"] * 4), ["token"]
    )
    index = {
        row.rule: row.token
        for row in index_rules(_create_rules_df(spark), tokens_df).collect()
    }
    assert (
        index["example.com/en/"] == "example" and index["www.example.com/en/"] == "www"
    )
    assert (
        index["a.org/pri"] == "org"
        and index["^ads^*free"] == "ads"
        and index["track"] == ""
    )


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = spark.range(1).select(lit("http://ads.test/").alias("url"))
    assert classify_urls(pages_df.limit(0), _create_rules_df(spark)).collect() == []
    assert (
        classify_urls(pages_df, _create_rules_df(spark).limit(0), default="block")
        .first()
        .verdict
        == "block"
    )
