"""Build a training mixture from raw documents in five stages, materializing the output of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.decontamination import decontaminate
from rebuy.llm.jaccard import drop_near_duplicates
from rebuy.llm.language import keep_identified
from rebuy.llm.language_model import fit_language_model
from rebuy.llm.lines import dedup_lines
from rebuy.llm.mixing import sample_mixture
from rebuy.llm.queries import training_mixture
from rebuy.llm.tables import read_corpus_table
from rebuy.sources.folders import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified from their text or other documents of the same source."""
    return keep_identified(
        docs.select(*COLUMNS), fit_language_model(docs), host="source"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduped_df = dedup_lines(docs.select(*COLUMNS))
    filtered_df = deduped_df.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontaminate(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain, language and source weights."""
    return sample_mixture(docs.select(*COLUMNS), training_mixture())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
