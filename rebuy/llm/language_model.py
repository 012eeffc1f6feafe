"""Naive Bayes model that computes per-language text likelihoods from hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import map_rows
from rebuy.llm.footprint import small_footprint
from rebuy.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

MAX_LANGUAGES = 300

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Weights for smoothing each language's trigram distribution with the pooled and uniform distributions.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.005
# Trigrams overlap, so each byte would otherwise count three times as evidence.
_OVERLAP = 3
_TRIGRAM_BATCH_SIZE = 1 << 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Per-trigram log-likelihood ratios against uniform noise, with one column per language plus a pooled column."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, text: bytes | None) -> list[float] | None:
        """Return per-language log-likelihoods, or None if the text has no letters or scores no better than noise."""
        features = hash_trigrams(text or b"")
        scores = np.zeros(len(self.languages) + 1)
        for start in range(0, len(features), _TRIGRAM_BATCH_SIZE):
            batch_weights = self.weights.take(
                features[start : start + _TRIGRAM_BATCH_SIZE], axis=0
            )
            scores += np.ones(len(batch_weights), np.float32) @ batch_weights
        return (scores[:-1] / _OVERLAP).tolist() if scores[-1] > 0 else None


def hash_trigrams(text: bytes) -> np.ndarray:
    """Hash each byte trigram of a UTF-8 text to a feature index. ASCII digits and punctuation are word separators."""
    codes = np.frombuffer(
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY).split()), np.uint8
    ).astype(np.uint32)
    return (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * _HASH_MULTIPLIER >> (
        32 - _FEATURE_BITS
    )


def fit_language_model(
    training_df: DataFrame, label_column: str = "lang", sample_rows: int = 5000
) -> LanguageModel:
    """Fit a model on the full ``text`` of about ``sample_rows`` rows per label, or all rows if there are fewer.

    Sampling is based on the text hash, so it is deterministic. Rows with a null or empty label are
    ignored. If there is no labelled text, the model has no languages.
    """
    examples = training_df.select(
        F.col(label_column).alias("label"), F.col("text").cast("binary")
    ).filter(F.col("label") != "")
    label_counts = examples.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_column} has more than {MAX_LANGUAGES} languages."
        )
    fraction = F.coalesce(
        *(
            F.when(F.col("label") == label, sample_rows / count)
            for label, count in label_counts
        ),
        F.lit(0.0),
    )
    sample = examples.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40) < fraction
    )
    partial_counts = map_rows(
        sample, _count_trigrams, "label string, feature int, seen long"
    )
    with small_footprint(training_df.sparkSession):
        counts_table = (
            partial_counts.groupBy("label", "feature")
            .agg(F.sum("seen").alias("seen"))
            .toArrow()
        )

    languages, language_indices = np.unique(
        counts_table["label"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((_FEATURES, len(languages)))
    counts[counts_table["feature"].to_numpy(), language_indices] = counts_table[
        "seen"
    ].to_numpy()
    language_probs = counts / counts.sum(axis=0)
    pooled_probs = language_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    smoothed_probs = np.hstack(
        [
            (1 - _POOLED_SHARE) * language_probs + _POOLED_SHARE * pooled_probs,
            pooled_probs,
        ]
    )
    weights = np.log((1 - _UNIFORM_SHARE) * smoothed_probs * _FEATURES + _UNIFORM_SHARE)
    return LanguageModel(tuple(languages), weights.astype(np.float32))


def _count_trigrams(examples: Iterable[tuple]) -> Iterator[tuple]:
    counts_by_label = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for label, text in examples:
        np.add.at(counts_by_label[label], hash_trigrams(text or b""), 1)
    for label, counts in counts_by_label.items():
        yield from (
            (label, feature, int(counts[feature]))
            for feature in np.flatnonzero(counts).tolist()
        )
