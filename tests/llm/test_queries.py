"""Tests for the predefined corpus queries on the sample tables."""

import base64
import hashlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

from rebuy.llm import queries, queries_sql
from rebuy.sources.tables import table_path
from tests.compare import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def documents(data_dir):
    return pd.read_parquet(table_path(data_dir, "documents"))


@pytest.fixture(scope="module")
def pages(data_dir):
    return pd.read_parquet(table_path(data_dir, "pages"))


def test_identifies_language_of_every_document_and_page(
    spark, data_dir, documents, pages
):
    languages_df = to_pandas(queries.language_identification(spark, data_dir))
    docs_df = languages_df.merge(documents)
    pages_df = languages_df.merge(pages)
    assert (len(docs_df), len(pages_df), len(languages_df)) == (
        len(documents),
        len(pages),
        len(documents) + len(pages),
    )
    assert (
        docs_df.language == docs_df.lang
    ).mean() > 0.97 and docs_df.accepted.mean() > 0.99
    assert (pages_df.language == pages_df.url.str.split("/").str[3]).mean() > 0.95


def test_flags_verbatim_benchmark_contamination_with_few_extra_matches(
    spark, data_dir, documents
):
    benchmark_items = pd.read_parquet(table_path(data_dir, "benchmark")).text
    contamination_df = to_pandas(queries.benchmark_leaks(spark, data_dir)).merge(
        documents
    )
    has_exact_match = contamination_df.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert (
        len(contamination_df) == len(documents)
        and has_exact_match.any()
        and (contamination_df.distance[has_exact_match] == 0).all()
    )
    assert contamination_df.contaminated.sum() < 1.2 * has_exact_match.sum()


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, data_dir, documents
):
    deduped_df = to_pandas(queries.line_dedup(spark, data_dir))
    counts_before, counts_after = (
        Counter(filter(None, "\n".join(df.text).split("\n")))
        for df in (documents, deduped_df)
    )
    assert (
        len(deduped_df) == len(documents)
        and set(counts_after.values()) == {1}
        and len(counts_after) > 0.9 * len(counts_before)
    )
    assert (
        counts_before.total() - counts_after.total() == deduped_df.lines_removed.sum()
    )


def test_source_mixture_matches_target_weights(spark, data_dir):
    sampled_df = to_pandas(queries.source_mixture(spark, data_dir))
    domain_by_source = {
        source: domain
        for domain, sources in queries.CURATED_SOURCES.items()
        for source in sources
    }
    token_shares = sampled_df.n_tokens / sampled_df.n_tokens.sum()
    domain_shares = token_shares.groupby(
        sampled_df.source.map(domain_by_source).fillna("web")
    ).sum()
    assert domain_shares.to_dict() == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)
    assert token_shares.groupby(sampled_df.lang).sum().to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.03
    )


def test_jaccard_components_match_reference_sql(spark, data_dir, documents):
    with duckdb.connect() as connection:
        expected_df = (
            connection.register("documents", documents)
            .sql(queries_sql.JACCARD_COMPONENTS_SQL)
            .df()
        )
    assert_same_rows(queries.jaccard_join(spark, data_dir), expected_df)


def test_warc_round_trip_preserves_every_page(spark, data_dir, pages):
    index_df = (
        to_pandas(queries.warc_round_trip(spark, data_dir))
        .drop(columns="url")
        .merge(pages)
    )
    payloads = [html.encode() for html in index_df.html]
    assert len(index_df) == len(pages) and list(index_df.payload_bytes) == list(
        map(len, payloads)
    )
    assert list(index_df.payload_digest) == [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
