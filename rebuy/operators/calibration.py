"""Reliability metrics and isotonic probability calibration for model scores."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.ranking import assign_range_slices
from rebuy.session import pickle_modules_by_value

NUM_BANDS = 10

# Maximum number of partial isotonic fits over adjacent score ranges that are merged in one task.
FAN_IN = 256

_POINT_SCHEMA = "model string, slice_no int, purchase_probability double, scored_rows bigint, buyers bigint"

pickle_modules_by_value(__name__)


def compute_reliability(scores: DataFrame) -> DataFrame:
    """Compute mean probability, observed rate and Brier score per model and probability band of width 0.1."""
    probability = F.col("purchase_probability")
    band = sum(
        (probability >= edge / NUM_BANDS).cast("int") for edge in range(1, NUM_BANDS)
    )
    error = probability - F.col("target")
    return scores.groupBy("model", band.alias("band")).agg(
        F.count("*").alias("scored_rows"),
        F.avg(probability).alias("avg_purchase_probability"),
        F.avg("target").alias("target_rate"),
        F.avg(error * error).alias("brier_score"),
    )


def calibrate(scores: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression of ``target`` on the score; return one row per model and distinct score.

    Pooling adjacent violators gives the same result in any order, so each range slice of a model's scores
    is fitted independently, producing a small step function. Adjacent partial fits are then merged
    hierarchically until one per model remains, and its fitted purchase rates are mapped back to the
    scores in each slice.
    """
    point_key = ["model", "slice_no", "purchase_probability"]
    score_counts = scores.groupBy("model", "purchase_probability").agg(
        F.count("*").alias("scored_rows"), F.sum("target").alias("buyers")
    )
    points = assign_range_slices(score_counts, ["model"], ["purchase_probability"])
    steps = _pool_runs(points, 1)
    slices_per_run = FAN_IN
    while slices_per_run < int(
        scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        steps = _pool_runs(steps, slices_per_run)
        slices_per_run = slices_per_run * FAN_IN
    # A slice may start in the middle of a step, so add its lowest score as a zero-weight point to look up its rate.
    slice_starts = points.groupBy("model", "slice_no").agg(
        F.min("purchase_probability"), F.lit(0), F.lit(0)
    )
    steps = (
        steps.union(slice_starts)
        .groupBy("model")
        .applyInPandas(_with_step_rates, f"{_POINT_SCHEMA}, step_rate double")
    )
    score_window = Window.partitionBy("model", "slice_no").orderBy(
        "purchase_probability"
    )
    return (
        points.unionByName(
            steps.select(*point_key, "step_rate"), allowMissingColumns=True
        )
        .withColumn("calibrated_probability", F.max("step_rate").over(score_window))
        .where(F.col("step_rate").isNull())
        .drop("slice_no", "step_rate")
    )


def _pool_runs(points: DataFrame, slices_per_run: int) -> DataFrame:
    """Compute a partial isotonic fit for each run of ``slices_per_run`` consecutive slices."""
    runs = points.withColumn(
        "run", F.floor(F.col("slice_no") / slices_per_run)
    ).repartition("model", "run")
    return runs.sortWithinPartitions(
        "model", "run", "purchase_probability"
    ).mapInPandas(_pool_batches, _POINT_SCHEMA)


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Pool sorted points into blocks with strictly increasing rates (PAVA), each keyed by its first point.

    Vectorized passes merge whole non-increasing runs while that removes more than 1% of the points. A single
    sequential pass over the remaining blocks then completes the fit.
    """
    starts = np.arange(len(points))
    counts = points["scored_rows"].to_numpy()
    buyers = points["buyers"].to_numpy()
    while len(
        offsets := np.flatnonzero(np.diff(buyers / counts, prepend=-1) > 0)
    ) < 0.99 * len(counts):
        starts = starts[offsets]
        counts = np.add.reduceat(counts, offsets)
        buyers = np.add.reduceat(buyers, offsets)
    blocks: list[tuple[int, int, int]] = []
    for start, row_count, buyer_count in zip(
        starts.tolist(), counts.tolist(), buyers.tolist()
    ):
        while blocks and blocks[-1][2] * row_count >= buyer_count * blocks[-1][1]:
            start, prev_row_count, prev_buyer_count = blocks.pop()
            row_count = row_count + prev_row_count
            buyer_count = buyer_count + prev_buyer_count
        blocks.append((start, row_count, buyer_count))
    starts, counts, buyers = np.array(blocks).T
    return points.iloc[starts].assign(scored_rows=counts, buyers=buyers)


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the isotonic fit of each run in a sorted partition. Only one input batch is in memory at a time."""
    fits: dict[tuple, pd.DataFrame] = {}
    for batch in batches:
        for run_key, run_points in batch.groupby(["model", "run"]):
            fits[run_key] = _pool_adjacent_violators(
                pd.concat([fits.get(run_key), run_points])
            )
    yield from (fit.drop(columns="run") for fit in fits.values())


def _with_step_rates(steps: pd.DataFrame) -> pd.DataFrame:
    fit = _pool_adjacent_violators(
        steps[steps["scored_rows"] > 0].sort_values("purchase_probability")
    )
    step_indices = (
        fit["purchase_probability"].searchsorted(
            steps["purchase_probability"], side="right"
        )
        - 1
    )
    return steps.assign(
        step_rate=(fit["buyers"] / fit["scored_rows"]).to_numpy()[step_indices]
    )
