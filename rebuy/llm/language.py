"""Language identification that combines text likelihoods with signals from the markup and hostname.

By Bayes' rule, the posterior is proportional to the product of the text likelihood, the declared language's
likelihood and the host prior. The prior is estimated from the host's other texts and smoothed hierarchically
towards its domain, top-level domain (TLD) and the corpus. The text likelihood therefore dominates for long
texts, while short texts rely more on the other signals.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import map_rows
from rebuy.llm.expressions import let, null_to_empty, pack_rows, total, unpack_rows
from rebuy.llm.footprint import small_footprint
from rebuy.llm.language_model import LanguageModel
from rebuy.operators.joins import BROADCAST_ROWS, lookup_join
from rebuy.sources.folders import materialize, materialize_with_counts

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly in one language.
SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Prior share of a country-code TLD's texts assumed to be in its primary language.
_SUFFIX_SHARE = 0.8
_HOST_LEVEL_PATTERNS = {
    "suffix": r"[^.]*$",
    "domain": r"[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?$",
}
_MARKUP_PATTERN = r"(?is)<(script|style|nav)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[a-z/!?][^>]*>?|&#?\w+;"
_DECLARED_LANGUAGE_PATTERN = r"""(?i)(?:<html\b[^<>]*\blang|content-language["']?\s+content)\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_RESULT_COLUMNS = ["language", "confidence", "accepted"]


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, entities, scripts, styles and navigation from an HTML page."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language code, without its region, from a page's ``lang`` attribute or content-language tag."""
    return F.lower(F.regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1))


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    min_confidence: float = 0.6,
    smoothing: float = 10.0,
) -> DataFrame:
    """Add the most probable ``language``, its posterior ``confidence``, and whether it is ``accepted``.

    ``smoothing`` is the weight of the parent prior at each level, as a pseudocount of texts. The reliability
    of declared languages is estimated from all rows that have one.

    A text that is null, has no letters or fits no language is ``und`` with confidence 0, regardless of other
    signals. A null host or declaration, or a declared language unknown to the model, is ignored.
    Ties are broken alphabetically. Texts are not truncated. Every input row is returned once; rows with the
    same text, host and declaration count once towards the priors. Other columns pass through unless they
    share a name with a result column.
    """
    keyed, predictions = _classify_rows(
        df, model, (text, host, declared), min_confidence, smoothing
    )
    return unpack_rows(
        lookup_join(keyed, materialize(predictions), ["row_key"], "left"),
        _RESULT_COLUMNS,
    )


def keep_identified(
    df: DataFrame,
    model: LanguageModel,
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    min_confidence: float = 0.6,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with the schema unchanged."""
    keyed, predictions = _classify_rows(
        df, model, (text, host, declared), min_confidence, smoothing
    )
    rejected, count = materialize_with_counts(
        predictions.filter(~F.col("accepted")).select("row_key")
    )
    return unpack_rows(
        lookup_join(keyed, rejected, ["row_key"], "left_anti", lookup_rows=count)
    )


def _classify_rows(
    df: DataFrame,
    model: LanguageModel,
    input_columns: Sequence,
    min_confidence: float,
    smoothing: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with a ``row_key`` hash of text, host and declaration, and one prediction per key."""
    text, host, declared = (
        F.lit("") if column is None else null_to_empty(column)
        for column in input_columns
    )
    host = F.regexp_replace(F.lower(host), r"\.?(:\d*)?$", "")
    row_key = F.xxhash64(text, host, declared)

    def score_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        return ((*metadata, model.log_likelihoods(body)) for *metadata, body in rows)

    schema = "row_key long, host string, declared string, likelihoods array<double>"
    texts = df.select(row_key, host, declared, text.cast("binary")).toDF(
        "row_key", "host", "declared", "body"
    )
    scored = map_rows(texts, score_rows, schema)
    with small_footprint(df.sparkSession):
        evidence = materialize(
            scored.dropDuplicates(["row_key"]).withColumn(
                "vote", _softmax(F.col("likelihoods"))
            )
        )
    posteriors = _with_posterior(evidence, model.languages, smoothing)
    posterior = F.col("posterior")
    best_position = F.array_position(posterior, F.array_max(posterior)).cast("int")
    predictions = posteriors.select(
        "row_key",
        F.get(
            F.lit([UNDETERMINED, *model.languages]), F.coalesce(best_position, F.lit(0))
        ).alias("language"),
        F.coalesce(F.array_max(posterior), F.lit(0.0)).alias("confidence"),
        F.coalesce(F.array_max(posterior) >= min_confidence, F.lit(False)).alias(
            "accepted"
        ),
    )
    return pack_rows(df, row_key=row_key), predictions


def _with_posterior(
    evidence: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Add the ``posterior`` column, using leave-one-out priors so that a row's own text is not counted twice."""
    num_languages = len(languages)
    vote = F.col("vote")
    if not num_languages:
        return evidence.withColumn("posterior", vote)
    declared_idx = (
        F.array_position(F.lit(list(languages)), F.col("declared")).cast("int") - 1
    )
    agreement = F.get(vote, declared_idx)
    corpus_votes, agreement_sum, num_declared = evidence.agg(
        _elementwise_sum(vote, num_languages), F.sum(agreement), F.count(agreement)
    ).first()
    reliability = max(
        ((agreement_sum or 0) + 0.9 * smoothing) / (num_declared + smoothing),
        1 / num_languages,
    )

    def smooth_prior(level_votes: Column, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            level_votes,
            vote,
            lambda all_votes, own_vote: F.greatest(all_votes - own_vote, F.lit(0.0)),
        )
        return _normalize(
            F.zip_with(
                other_votes,
                parent_prior,
                lambda observed, expected: observed + smoothing * expected,
            )
        )

    corpus_prior = smooth_prior(
        F.lit(corpus_votes), F.lit([1 / num_languages] * num_languages)
    )
    tld_language_idx = F.col("native_no")
    prior = F.transform(
        corpus_prior,
        lambda prob, i: F.coalesce(
            prob + _SUFFIX_SHARE * ((tld_language_idx == i).cast("double") - prob), prob
        ),
    )
    for level in (*_HOST_LEVEL_PATTERNS, "host"):
        prior = smooth_prior(F.col(f"{level}_votes"), prior)

    def add_declaration_score(score: Column, i: Column) -> Column:
        return score + F.log(
            F.when(declared_idx == i, reliability).otherwise(
                (1 - reliability) / max(num_languages - 1, 1) or 1.0
            )
        )

    prior = F.when(F.col("host") == "", corpus_prior).otherwise(prior)
    scores = F.transform(
        F.zip_with(
            "likelihoods",
            prior,
            lambda log_likelihood, prob: log_likelihood + F.log(prob),
        ),
        add_declaration_score,
    )
    keyed = evidence.withColumn("host_key", F.xxhash64("host"))
    joined = lookup_join(
        keyed,
        _aggregate_host_votes(evidence, languages),
        ["host_key"],
        "left",
        _broadcast_row_limit(num_languages),
    )
    return joined.withColumn("posterior", _softmax(scores))


def _aggregate_host_votes(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each host's vote totals at host, domain and TLD level, and the index of the TLD's primary language."""
    num_languages = len(languages)
    host_parts = {
        level: F.regexp_extract("host", rf"(?<![^.]){pattern}", 0)
        for level, pattern in _HOST_LEVEL_PATTERNS.items()
    }
    tld_language_cases = [
        F.when(host_parts["suffix"].isin(*SUFFIXES.get(language, ())), i)
        for i, language in enumerate(languages)
    ]
    hosts, num_hosts = materialize_with_counts(
        evidence.groupBy("host")
        .agg(_elementwise_sum(F.col("vote"), num_languages).alias("host_votes"))
        .select(
            *(
                F.xxhash64(part).alias(f"{level}_key")
                for level, part in (host_parts | {"host": F.col("host")}).items()
            ),
            F.coalesce(*tld_language_cases).alias("native_no"),
            "host_votes",
        )
    )
    joined = hosts
    for level in _HOST_LEVEL_PATTERNS:
        level_votes = hosts.groupBy(f"{level}_key").agg(
            _elementwise_sum(F.col("host_votes"), num_languages).alias(f"{level}_votes")
        )
        joined = lookup_join(
            joined,
            level_votes,
            [f"{level}_key"],
            "left",
            _broadcast_row_limit(num_languages),
            lookup_rows=num_hosts,
        )
    return materialize(joined)


def _broadcast_row_limit(num_languages: int) -> int:
    """Return the broadcast row limit, scaled down because vote rows get wider with more languages."""
    return BROADCAST_ROWS // num_languages


def _elementwise_sum(vector: Column, length: int) -> Column:
    return F.array(*(F.coalesce(F.sum(vector[i]), F.lit(0.0)) for i in range(length)))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            total(values),
            lambda weight_sum: F.transform(values, lambda value: value / weight_sum),
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_score: F.transform(
                values, lambda value: F.exp(value - max_score)
            ),
        )

    return _normalize(let(scores, shifted_exp))
