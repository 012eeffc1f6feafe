"""Predefined corpus queries. Each takes a SparkSession and the data directory and processes the full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import decontamination, jaccard, language, lines, mixing, warc
from rebuy.llm.language_model import fit_language_model
from rebuy.llm.tables import read_corpus_table
from rebuy.llm.urls import url_host
from rebuy.sources.folders import new_scratch_path

# Curated sources by domain; all other sources are treated as web text.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8",),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.2, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}


def training_mixture() -> mixing.Mixture:
    """Build the target mixture: upweight curated domains and smaller languages, and weight a domain's sources equally."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    levels = (
        mixing.MixtureLevel(
            "domain", F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS
        ),
        mixing.MixtureLevel("lang", "lang", LANGUAGE_WEIGHTS, default_weight=0.02),
        mixing.MixtureLevel("source", "source"),
    )
    return mixing.Mixture(levels, max_epochs=3)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page; each row has either a ``doc_id`` or a ``page_id``.

    Pages provide their declared language and host as extra signals. Documents use their source as the host,
    and their ``lang`` is used only to train the text model.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        language.extract_visible_text("html").alias("text"),
        url_host("url").alias("host"),
        language.extract_declared_language("html").alias("declared"),
    )
    texts_df = docs_df.select(
        "doc_id", "text", F.col("source").alias("host")
    ).unionByName(pages_df, allowMissingColumns=True)
    identified_df = language.identify_languages(
        texts_df, fit_language_model(docs_df), host="host", declared="declared"
    )
    return identified_df.select(
        "doc_id", "page_id", "language", "confidence", "accepted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its word edit distance."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(
        docs_df.select("doc_id", "text"), benchmark_df
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of lines that occur earlier in the corpus."""
    return lines.dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch in which it is used."""
    return mixing.sample_mixture(
        read_corpus_table(spark, data_dir, "documents"), training_mixture()
    ).drop("text", "n_chars")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, using an 85% Jaccard similarity threshold on four-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(
        docs_df, jaccard.SimilarityConfig(words=4, percent=85)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, read them back and return the payload index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_payload_index(warc.read_archives(spark, archive_dir))
