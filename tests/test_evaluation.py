"""Test evaluation metrics and threshold tuning against hand-computed results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.functions import metrics
from rebuy.operators import evaluation, thresholds
from rebuy.operators.scores import probability_column_name, build_scorecard
from rebuy.schemas import DOUBLE, LONG, STRING, build_schema
from rebuy.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows, table

DAY = date(2024, 1, 31)
TARGETS = [0, 1, 1, 1, 0, 1, 0, 0, 0, 0]
PROBABILITIES = [0.9, 0.9, 0.8, 0.6, 0.55, 0.41, 0.3, 0.3, 0.2, 0.1]


@pytest.fixture
def scores(spark):
    mixed_rows = [
        (customer_id, DAY, *values)
        for customer_id, values in enumerate(
            zip(TARGETS, ["mixed"] * 10, PROBABILITIES), 1
        )
    ]
    return table(
        spark,
        "score_history",
        [*mixed_rows, (1, DAY, 1, "buyers", 0.9), (1, DAY, 0, "nobody", 0.1)],
    )


def collect_by_model(df, *columns):
    return {row[0]: row[1:] for row in collect_sorted_rows(df, "model", *columns)}


def test_decision_metrics_average_over_present_classes_only(scores):
    metrics_df = evaluation.evaluate_decisions(
        scores, ["model"], metrics.predicts_purchase()
    )
    assert collect_by_model(
        metrics_df, *metrics.CONFUSION_COLUMNS, *metrics.decision_metrics()
    ) == {
        "mixed": pytest.approx((3, 2, 1, 4, 23 / 33, 17 / 24, 4 / 6, 3 / 4, 3 / 5)),
        "buyers": (1, 0, 0, 0, 1, 1, 0, 1, 1),
        "nobody": (0, 0, 0, 1, 1, 1, 1, 0, 0),
    }


def test_macro_f1_matches_expected_values_exactly(spark):
    expected = {
        (1029, 725, 140, 277): 0.5472434727659927,
        (491, 268, 678, 734): 0.5587277018223571,
        (745, 169, 486, 772): 0.6983880148955184,
        (49, 16, 43, 75): 0.6709535854691737,
    }
    counts = create_literal_df(
        spark, expected, build_schema(**dict.fromkeys(metrics.CONFUSION_COLUMNS, LONG))
    )
    assert {
        row[:4]: row[4]
        for row in collect_sorted_rows(counts.withColumn("f1", metrics.macro_f1()))
    } == expected


def test_auc_gives_ties_half_credit_and_top_k_breaks_ties_by_customer(
    scores, many_slices
):
    columns = (
        "auc",
        "precision_top_10pct",
        "lift_top_10pct",
        "precision_top_20pct",
        "lift_top_20pct",
    )
    assert collect_by_model(
        evaluation.compute_ranking_metrics(scores, ["model"], (10, 20)), *columns
    ) == {
        "mixed": (0.8125, 1, 2.5, 0.5, 1.25),
        "buyers": (None, 1, 1, 1, 1),
        "nobody": (None, 0, 0, 0, 0),
    }


def test_tuning_selects_lowest_threshold_on_ties(scores):
    tuned = collect_by_model(
        thresholds.tune_thresholds(scores, ["model"]),
        "selected_threshold",
        "train_macro_f1",
    )
    assert tuned["mixed"] == (0.30999999999999994, 0.8)
    assert tuned["buyers"] == (0.05, 1)


def test_threshold_counts_are_exact_for_scores_within_one_ulp(spark):
    grid = np.linspace(0.05, 0.95, 91)
    values = np.concatenate(
        [grid, np.nextafter(grid, 0), np.nextafter(grid, 1), np.arange(101) / 100]
    )
    df = create_literal_df(spark, zip(values), build_schema(value=DOUBLE))
    for value, threshold_count in df.withColumn(
        "reached", metrics.count_thresholds_reached(F.col("value"))
    ).collect():
        assert threshold_count == np.sum(grid <= value)


def test_rank_ignores_floating_point_noise(spark):
    rows = [("b", 0.5 + 1e-14), ("a", 0.5), ("c", 0.5 + 1e-9), ("B", 0.1)]
    ranked_df = evaluation.with_rank(
        create_literal_df(spark, rows, build_schema(name=STRING, mean=DOUBLE)),
        "mean",
        "name",
    )
    assert [(row.place, row.name) for row in ranked_df.collect()] == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
        (4, "B"),
    ]


def test_scorecard_columns_must_be_distinct(scores):
    assert probability_column_name("Prévu-Net") == "prevu_net_prob"
    with pytest.raises(ValueError, match="distinct"):
        build_scorecard(scores, ["customer_id"], ["agency_v2", "Agency_V2"])
