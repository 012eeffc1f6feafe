"""Test reports against hand-calculated results for three customers and two cutoffs."""

import math
from datetime import date, datetime

import pytest

from rebuy.queries import features, profiles, scores
from tests.builders import make_line, collect_sorted_rows, write_tables

APRIL, MAY = date(2024, 4, 30), date(2024, 5, 31)
# Customer 1 is a repeat buyer. Customer 2 appears only at the April cutoff; the label ignores their later invoice.
# Customer 3 buys twice in May and never again.
INVOICES = {
    1: {"1": "2024-01-01", "2": "2024-04-20", "3": "2024-05-10", "4": "2024-08-29"},
    2: {"5": "2024-01-15", "WC6": "2024-06-15"},
    3: {"7": "2024-05-20", "8": "2024-05-25"},
}
SCORES = [
    (1, APRIL, "m", 0.9),
    (2, APRIL, "m", 0.1),
    (1, MAY, "m", 0.5),
    (3, MAY, "m", 0.2),
    (2, MAY, "m", 0.9),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        invoice_lines=[
            make_line(*invoice, customer_id)
            for customer_id, invoices in INVOICES.items()
            for invoice in invoices.items()
        ],
        customer_scores=[(*score, datetime(2024, 6, 1)) for score in SCORES],
    )


def test_label_conflicts(spark, folder):
    assert collect_sorted_rows(features.label_conflicts(spark, folder)) == [
        (APRIL, 2, 1, 1, 5.0),
        (MAY, 2, 1, 0, 0.0),
    ]


def test_horizon_labels(spark, folder):
    assert collect_sorted_rows(features.horizon_labels(spark, folder)) == [
        (1, APRIL, datetime(2024, 5, 10), 10, 1, 1, 1, None),
        (1, MAY, datetime(2024, 8, 29), 90, 0, 0, 1, None),
        (2, APRIL, None, None, 0, 0, 0, None),
        (3, MAY, None, None, 0, 0, 0, None),
    ]


def test_repurchase_survival(spark, folder):
    active_df = (
        features.repurchase_survival(spark, folder)
        .filter("segment = 'Recently_Active'")
        .drop("segment")
    )
    days = sorted(active_df.collect())
    assert [day.day_no for day in days] == list(range(91))
    assert days[10] == pytest.approx((10, 3, 1, 0, 1 / 3)) and days[
        90
    ] == pytest.approx((90, 2, 1, 1, 2 / 3))


def test_cohort_repeat_rates(spark, folder):
    assert collect_sorted_rows(features.cohort_repeat_rates(spark, folder)) == [
        (date(2024, 1, 1), 2, 2, 0, 0.0, None),
        (date(2024, 5, 1), 1, 1, 1, 1.0, 5.0),
    ]


def test_segment_transitions(spark, folder):
    assert collect_sorted_rows(profiles.segment_transitions(spark, folder)) == [
        (APRIL, MAY, "Absent", "Recently_Active", 1, 1.0, 0.0),
        (APRIL, MAY, "New_or_One_Time", "Absent", 1, 1.0, None),
        (APRIL, MAY, "Recently_Active", "Recently_Active", 1, 1.0, 1.0),
    ]


def test_feature_drift(spark, folder):
    # Frequencies change from (1, 2) to (2, 2), so smoothed bin counts go from (1.5, 1.5, 0.5) to (0.5, 2.5, 0.5).
    drift_df = profiles.feature_drift(spark, folder).filter("feature = 'frequency'")
    assert collect_sorted_rows(drift_df) == [
        (MAY, "frequency", 3, pytest.approx((math.log(3) + math.log(5 / 3)) / 3.5))
    ]


def test_models_versus_baselines(spark, folder):
    # The model predicts every label correctly. The baseline is correct in April and has a macro-F1 of 1/3 in May.
    comparison_df = scores.models_versus_baselines(spark, folder).filter(
        "baseline = 'Frequency_GTE_2'"
    )
    assert collect_sorted_rows(comparison_df) == [
        ("m", "Frequency_GTE_2", 2, 4, 1.0, pytest.approx(2 / 3), 1)
    ]
