"""Approximate metrics with documented error bounds, using mergeable sketches to avoid sorts and distinct shuffles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import clock, metrics
from rebuy.functions.clock import OBSERVATION_DAYS, SLOTS_PER_DAY
from rebuy.functions.lines import is_purchase, total
from rebuy.operators.evaluation import auc_from_score_counts
from rebuy.operators.joins import lookup_join
from rebuy.sources.folders import materialize

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8 percent above that.
THETA_LG_ENTRIES = 14


def estimate_daily_window_counts(
    lines: DataFrame, observation_days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Count purchase lines and estimate distinct customers, invoices and products in each day's rolling window.

    Each line is sketched once, in its time slot. Slots are then grouped into window-length blocks, so each
    window is a suffix of one block plus a prefix of the next. Two cumulative unions per block therefore
    cover all days, instead of one union per day and slot.
    """
    distinct_cols = {
        "customers": "customer_id",
        "invoices": "invoice_no",
        "products": "stock_code",
    }
    window_slots = observation_days * SLOTS_PER_DAY
    slot_sketches = materialize(
        lines.filter(F.col("invoice_date").isNotNull())
        .groupBy(clock.slot(F.col("invoice_date")).alias("slot"))
        .agg(
            F.count_if(is_purchase()).alias("purchase_lines"),
            *(
                F.theta_sketch_agg(
                    F.when(is_purchase(), F.xxhash64(column)), THETA_LG_ENTRIES
                ).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    next_day = F.floor(F.col("slot") / SLOTS_PER_DAY).cast("int") + 1
    cutoff_days = slot_sketches.agg(
        F.sequence(F.min(next_day), F.max(next_day)).alias("days")
    ).select(F.explode("days").alias("day"))

    def aggregate_partial_block(
        boundary_slot: Column, sort_order: Callable[[str], Column]
    ) -> DataFrame:
        block_window = Window.partitionBy(
            F.floor(F.col("slot") / window_slots)
        ).orderBy(sort_order("slot"))
        return (
            slot_sketches.unionByName(
                cutoff_days.withColumn("slot", boundary_slot), allowMissingColumns=True
            )
            .select(
                "day",
                F.sum("purchase_lines").over(block_window).alias("purchase_lines"),
                *(
                    F.theta_union_agg(name, THETA_LG_ENTRIES)
                    .over(block_window)
                    .alias(name)
                    for name in distinct_cols
                ),
            )
            .filter(F.col("day").isNotNull())
        )

    window_end = F.col("day") * SLOTS_PER_DAY
    return (
        aggregate_partial_block(window_end - window_slots, F.desc)
        .unionByName(aggregate_partial_block(window_end, F.asc))
        .groupBy(F.date_from_unix_date("day").alias("cutoff_date"))
        .agg(
            total("purchase_lines").alias("purchase_lines"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, THETA_LG_ENTRIES)
                ).alias(name)
                for name in distinct_cols
            ),
        )
    )


def estimate_feature_quantiles(
    panel: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles per feature and cutoff, with a rank error of at most 0.05 percent."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = panel.groupBy("cutoff_date").agg(
        F.count("*").alias("customers"),
        *(
            F.percentile_approx(F.col(name).cast("double"), fractions, 2000).alias(name)
            for name in features
        ),
    )
    return (
        quantiles.unpivot(
            ["cutoff_date", "customers"], list(features), "feature", "estimates"
        )
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile_no", F.lit(list(percentiles))[F.col("position")])
        .select("cutoff_date", "feature", "percentile_no", "customers", "estimate")
    )


def estimate_auc(
    scores: DataFrame, by: Sequence[str], num_quantiles: int = 2000
) -> DataFrame:
    """Estimate AUC in one pass by summarizing each class's scores as ``num_quantiles`` evenly spaced quantiles.

    Each class's CDF has an error of at most ``1 / (2 * num_quantiles) + 1 / QUANTILE_ACCURACY`` at any score.
    The AUC error is at most twice that (0.0007 by default), regardless of score distribution or ties.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(step + 0.5) / num_quantiles}D' for step in range(num_quantiles))})"
    )
    target = F.col("target")
    score_desc_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    return (
        scores.groupBy(*by, "target")
        .agg(
            F.count("*").alias("class_rows"),
            F.percentile_approx(
                "purchase_probability", midpoints, QUANTILE_ACCURACY
            ).alias("scores"),
        )
        .select(*by, "target", "class_rows", F.explode("scores").alias("score"))
        .groupBy(*by, "score")
        .agg(
            *metrics.class_counts(),
            F.max(F.col("class_rows") * target).alias("positive_rows"),
            F.max(F.col("class_rows") * (1 - target)).alias("negative_rows"),
        )
        .withColumn(
            "negatives_before",
            F.sum("negatives").over(score_desc_window) - F.col("negatives"),
        )
        .groupBy(*by)
        .agg(F.max("positive_rows"), F.max("negative_rows"), auc_from_score_counts())
        .toDF(*by, "positives", "negatives", "auc_estimate")
    )


def estimate_top_fraction_threshold(
    scores: DataFrame, by: Sequence[str], fraction: float = 0.1
) -> DataFrame:
    """Estimate the score threshold for the top ``fraction`` of each group, with its exact precision and lift."""
    threshold = F.percentile_approx(
        "purchase_probability", 1 - fraction, QUANTILE_ACCURACY
    )
    thresholds = materialize(scores.groupBy(*by).agg(threshold.alias("score_cut")))
    is_selected = metrics.predicts_purchase(F.col("score_cut"))
    precision = F.avg(F.when(is_selected, F.col("target")))
    return (
        lookup_join(scores, thresholds, by, "inner")
        .groupBy(*by)
        .agg(
            F.count("*").alias("scored_rows"),
            F.max("score_cut").alias("score_cut"),
            F.count_if(is_selected).alias("selected_rows"),
            precision.alias("precision_selected"),
            metrics.ratio_or_zero(precision, F.avg("target")).alias("lift_selected"),
        )
    )
