"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from rebuy.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    filter_urls,
    probe_bloom_filter,
)
from tests.llm.support import uses_python_worker, table, with_conflicting_columns


def _create_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/")]
    rules += [UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test")]
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
        "https://example.org/listed": ("example.org", "/listed", "org/", ALLOW),
        "https://example.org?next=http://b.test/es/": ("example.org", "", None, ALLOW),
        "x://tie.test#/a": ("tie.test", "", "tie.test", BLOCK),
        "http://www.bad.test:80/page/?utm_source=a": (
            "www.bad.test:80",
            "/page/",
            None,
            BLOCK,
        ),
        "http://bad.test/Page": ("bad.test", "/Page", None, ALLOW),
        "http://ÉX.test/"
        + "a\n" * 100_000: ("Éx.test", "/" + "a\n" * 100_000, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = _create_urls_df(
        spark, ["https://bad.test/page"] * 2 + ["https://example.org/listed", None, ""]
    )
    result_df = filter_urls(
        with_conflicting_columns(
            _create_urls_df(spark, [*expected] * 2), "host", "block", "bits"
        ),
        blocklist_df,
        rules,
    )
    rows = result_df.collect()
    assert (
        not uses_python_worker(result_df)
        and len(rows) == 2 * len(expected)
        and {row.bits for row in rows} == {"mine"}
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://me@WWW.Site.test.:443//a/./%62%2Fc+d/?z=1&utm_medium=x&a=2#top": "site.test/a/b%2Fc+d?a=2&z=1",
        "https://site.test:8080/100%/": "site.test:8080/100%",
        "https://site.test/?ref=x&referrer=y": "site.test?referrer=y",
        "file:///etc": None,
    }
    assert (
        dict(
            _create_urls_df(spark, expected)
            .select("url", canonical_url("url"))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(30_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") < 10_000).alias("entered")
    )
    probed_df = probe_bloom_filter(
        keys_df, keys_df.filter("entered"), "key", blocks=10_000 * 12 // 512
    )
    hit_rates = dict(
        probed_df.groupBy("entered").agg(F.avg(F.col("possible").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and 0 < hit_rates[False] < 0.01


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, no_broadcasts
):
    url_col = F.format_string("https://site.test/%d", F.greatest("id", F.lit(999)))
    pages_df = spark.range(3000).withColumn("url", url_col)
    result_df = filter_urls(pages_df, pages_df.filter("id % 3 = 0"), bits_per_url=0.5)
    assert {row.id for row in result_df.filter("verdict = 'block'").collect()} == {
        *range(999),
        *range(999, 3000, 3),
    }


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    empty_df = _create_urls_df(spark, [])
    single_url_df = _create_urls_df(spark, ["https://site.test/"])
    assert (
        filter_urls(empty_df, single_url_df).collect() == []
        and filter_urls(single_url_df, empty_df).first().verdict == ALLOW
    )
    with pytest.raises(ValueError, match="allows or blocks"):
        filter_urls(single_url_df, empty_df, [UrlRule("deny", "test")])
