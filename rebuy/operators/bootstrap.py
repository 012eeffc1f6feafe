"""Bootstrap confidence intervals for macro-F1, resampled by customer."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions import metrics
from rebuy.functions.metrics import CONFUSION_COLUMNS
from rebuy.session import pickle_modules_by_value

pickle_modules_by_value(__name__)


def macro_f1_intervals(
    scores_df: DataFrame,
    confidence: float = 0.95,
    replicates: int = 4000,
    seed: int = 42,
) -> DataFrame:
    """Compute each model's macro-F1 and its confidence interval, resampling each customer's rows as a unit.

    Uses a Poisson bootstrap, which needs no shuffle per replicate. Customers with the same pattern of confusion
    counts are interchangeable, so they are sampled together: the cost scales with the number of distinct
    patterns rather than customers. Sampling is seeded by pattern, so partitioning and retries do not affect the result.
    """
    patterns_df = (
        scores_df.groupBy("model", "customer_id")
        .agg(*metrics.confusion_counts(metrics.predicts_purchase()))
        .groupBy("model", *CONFUSION_COLUMNS)
        .agg(F.count("*").alias("customers"))
    )
    count_cols = ["customers", *CONFUSION_COLUMNS]
    replicate_schema = "model string, replicate bigint, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    is_original = F.col("replicate") == 0
    resampled_f1 = F.when(~is_original, F.col("macro_f1"))
    tail_prob = (1 - confidence) / 2
    return (
        patterns_df.mapInPandas(
            partial(_sample_replicates, replicates=replicates, seed=seed),
            replicate_schema,
        )
        .groupBy("model", "replicate")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("macro_f1", metrics.macro_f1())
        .groupBy("model")
        .agg(
            *(
                F.max(F.when(is_original, F.col(name))).alias(name)
                for name in ("customers", "macro_f1")
            ),
            F.percentile(resampled_f1, tail_prob).alias("lower_bound"),
            F.percentile(resampled_f1, 1 - tail_prob).alias("upper_bound"),
        )
    )


def _sample_replicates(
    batches: Iterator[pd.DataFrame], replicates: int, seed: int
) -> Iterator[pd.DataFrame]:
    """Yield partial counts per replicate for each batch of patterns; replicate 0 is the original sample."""
    for batch in batches:
        for model, patterns_pdf in batch.groupby("model"):
            totals = np.zeros(
                (replicates + 1, 1 + len(CONFUSION_COLUMNS)), dtype=np.int64
            )
            for num_customers, *pattern in patterns_pdf[
                ["customers", *CONFUSION_COLUMNS]
            ].to_numpy():
                sampled_counts = np.random.default_rng([seed, *pattern]).poisson(
                    num_customers, replicates + 1
                )
                sampled_counts[0] = num_customers
                totals += np.outer(sampled_counts, [1, *pattern])
            totals_pdf = pd.DataFrame(totals, columns=["customers", *CONFUSION_COLUMNS])
            yield totals_pdf.assign(model=model, replicate=totals_pdf.index)
