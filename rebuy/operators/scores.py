"""Filter, deduplicate and pivot model scores."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a probability in [0, 1], dropping null and NaN values."""
    return scores.filter(F.col("purchase_probability").between(0.0, 1.0))


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep valid scores with a 0/1 label. Duplicate rows are preserved."""
    return filter_valid_scores(scores).filter(F.col("target").isin(0, 1))


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score per customer, cutoff and model, breaking ties by highest probability."""
    latest_score = F.max(F.struct("scored_at", "purchase_probability"))[
        "purchase_probability"
    ]
    return (
        filter_valid_scores(scores)
        .groupBy("customer_id", "cutoff_date", "model")
        .agg(latest_score.alias("purchase_probability"))
    )


def probability_column_name(model: str) -> str:
    """Return a model's scorecard column name: ``Prévu-Net`` becomes ``prevu_net_prob``."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFKD", model)
        if not unicodedata.combining(char)
    )
    return "_".join([*re.findall(r"\w+", unaccented.lower()), "prob"])


def build_scorecard(
    scores: DataFrame, by: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot scores to one row per ``by`` key and one probability column per listed model; others get no column."""
    model_by_column = {probability_column_name(model): model for model in models}
    if len(model_by_column) < len(models):
        raise ValueError(f"These model names do not give distinct columns: {models}")
    probability = F.col("purchase_probability")
    return scores.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("model") == model, probability)).alias(name)
            for name, model in model_by_column.items()
        )
    )
