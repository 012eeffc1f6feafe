"""Filter URLs using host and path rules and a blocklist of any size.

The blocklist is encoded as a blocked Bloom filter: a URL's hash selects one block of eight 64-bit words and one
bit in each word, so a probe is a join with a single small row. Only URLs that hit the filter
are shuffled for the exact join with the blocklist, which removes the false positives.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.expressions import ascii_lower, null_to_empty, pack_rows, unpack_rows
from rebuy.operators.joins import lookup_join
from rebuy.sources.folders import materialize, materialize_with_counts

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"^(?i)(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"
# Percent-encoded unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form; null if the URL has no host.

    Strips the scheme, user info, ``www.``, default ports, fragment, tracking parameters, ``./`` segments and repeated
    or trailing slashes. Decodes percent-encoded unreserved characters in the path and sorts the query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    decoded_path = F.url_decode(
        F.replace(
            F.regexp_replace(
                url_path(url), f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"
            ),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    query_params = F.filter(
        F.split(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws(
            "?",
            F.concat(host, F.regexp_replace(decoded_path, r"/\.?(?=/|$)", "")),
            query,
        ),
    )


def filter_urls(
    df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: float = 12,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, the ``verdict``, ``canonical_url`` and ``listed``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when
    its canonical form equals that of an entry in the ``url`` column of ``blocklist_df``. ``bits_per_url``
    sizes the Bloom filter; it affects how many rows are shuffled but never the result.

    Each input row is returned once, so duplicates are preserved; duplicates in the blocklist have no effect. A URL
    that is null, empty or missing ``://`` has an empty host and path and is allowed; such blocklist entries are
    ignored. Other columns pass through unless their name collides with an output column.
    """
    flagged_df = _mark_listed(
        pack_rows(df, canonical_url=canonical_url(url_col)), blocklist_df, bits_per_url
    )
    raw_url = F.col("row")[url_col]
    classified_df = (
        flagged_df.withColumns({"host": url_host(raw_url), "path": url_path(raw_url)})
        .withColumn("fit", _match_longest_rule(rules, F.col("host"), F.col("path")))
        .withColumn("rule", F.col("fit.name"))
        .withColumn(
            "verdict",
            F.coalesce("fit.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW)),
        )
    )
    return unpack_rows(
        classified_df, ["host", "path", "rule", "verdict", "canonical_url", "listed"]
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule either allows or blocks, not {sorted(invalid_verdicts)}."
        )
    matches = [
        F.when(
            ((host == rule.host.lower()) | host.endswith(f".{rule.host.lower()}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _mark_listed(
    df: DataFrame, blocklist_df: DataFrame, bits_per_url: float
) -> DataFrame:
    """Add ``listed``. Both sides of the exact join are plain shuffles, so Spark can split partitions skewed by a hot URL."""
    canonical_df = blocklist_df.select(canonical_url("url").alias("canonical_url"))
    entries_df, num_entries = materialize_with_counts(canonical_df.distinct().dropna())
    probed_df = probe_bloom_filter(
        df,
        entries_df,
        "canonical_url",
        math.ceil(num_entries * bits_per_url / (64 * len(_BLOOM_WORD_COLUMNS))),
    )
    misses_df = probed_df.filter(~F.col("possible")).withColumn("listed", F.lit(False))
    lookup_df = entries_df.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    hits_df = (
        probed_df.filter("possible")
        .join(lookup_df, "canonical_url", "left")
        .fillna({"listed": False})
    )
    return misses_df.unionByName(hits_df)


def probe_bloom_filter(
    df: DataFrame, entries_df: DataFrame, key_col: str, blocks: int
) -> DataFrame:
    """Add ``possible``, which is true for every row whose key is in ``entries_df`` and for a few false positives.

    A small filter is broadcast. A larger one stays partitioned by block, and only its hot blocks are broadcast.
    """
    hashes = {
        "block": F.pmod(F.xxhash64(key_col), F.lit(max(blocks, 1))),
        "bits": F.xxhash64(key_col, F.lit("bits")),
    }
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_df = (
        entries_df.withColumns(hashes)
        .groupBy("block")
        .agg(*(F.bit_or(masks[word]).alias(word) for word in _BLOOM_WORD_COLUMNS))
    )
    probed_df = lookup_join(
        df.withColumns(hashes),
        materialize(bloom_df),
        ["block"],
        "left",
        lookup_rows=blocks,
    )
    all_bits_set = reduce(
        and_,
        (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
        F.col(key_col).isNotNull(),
    )
    return probed_df.withColumn(
        "possible", F.coalesce(all_bits_set, F.lit(False))
    ).drop(*hashes, *_BLOOM_WORD_COLUMNS)
