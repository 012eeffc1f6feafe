"""Test sketches, calibration, bootstrap intervals and budget allocation against reference computations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebuy.operators import calibration, campaigns, sketches
from rebuy.queries import inputs, profiles, scores
from rebuy.schemas import DOUBLE, PANEL_KEY, STRING, build_schema
from rebuy.sources.tables import create_literal_df, read_table
from tests import brute_force
from tests.builders import make_line, collect_sorted_rows, table, write_tables
from tests.compare import assert_same_rows, to_pandas

DAY = date(2024, 6, 30)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request, many_slices):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(spark, folder):
    return to_pandas(inputs.score_history(spark, folder))


def test_window_counts(spark, folder):
    lines = to_pandas(inputs.cleaned_lines(spark, folder))
    purchases = lines[(lines.quantity > 0) & (lines.is_return == 0)]
    counts = to_pandas(profiles.approx_window_counts(spark, folder)).sort_values(
        "cutoff_date"
    )
    days = pd.date_range(
        lines.invoice_date.min().date(), lines.invoice_date.max().date()
    ) + timedelta(days=1)
    assert list(counts.cutoff_date) == list(days.date)
    for day, row in zip(days, counts.itertuples()):
        window = purchases[
            purchases.invoice_date.between(day - timedelta(days=120), day)
        ]
        assert row.purchase_lines == len(window)
        exact_counts = window[["customer_id", "invoice_no", "stock_code"]].nunique()
        assert [row.customers, row.invoices, row.products] == list(exact_counts)


def test_high_cardinality_window_counts_ignore_duplicates_and_row_order(spark):
    lines = spark.range(120_000).selectExpr(
        "id AS customer_id",
        "string(id) AS invoice_no",
        "'' AS stock_code",
        "1 AS quantity",
        "int(id = 0) AS is_return",
        "timestamp_ntz '2024-01-01 10:00:00' + make_dt_interval(int(if(id = 0, 125, id % 3))) AS invoice_date",
    )
    counts = to_pandas(sketches.estimate_daily_window_counts(lines))
    assert np.allclose(counts.customers, counts.purchase_lines, rtol=0.05, atol=0)
    assert np.allclose(counts.invoices, counts.purchase_lines, rtol=0.05, atol=0)
    assert (
        counts.products == (counts.purchase_lines > 0)
    ).all() and counts.purchase_lines.min() == 0
    counts_with_duplicates = sketches.estimate_daily_window_counts(
        lines.union(lines).repartition(5)
    )
    assert_same_rows(
        counts_with_duplicates.drop("purchase_lines"),
        counts.drop(columns="purchase_lines"),
    )


def test_feature_quantiles(spark, folder):
    panel_by_cutoff = dict(
        list(to_pandas(inputs.panel(spark, folder)).groupby("cutoff_date"))
    )
    estimates = to_pandas(profiles.approx_feature_quantiles(spark, folder))
    assert len(estimates) == len(panel_by_cutoff) * 19 * 6
    for row in estimates.itertuples():
        values = panel_by_cutoff[row.cutoff_date][row.feature].to_numpy()
        quantile = row.percentile_no / 100
        is_tied = np.isclose(values, row.estimate, rtol=1e-12)
        assert row.customers == len(values) and is_tied.any()
        assert (
            np.sum((values < row.estimate) & ~is_tied)
            <= (quantile + 0.002) * len(values) + 1
        )
        assert (
            np.sum((values < row.estimate) | is_tied)
            >= (quantile - 0.002) * len(values) - 1
        )


def test_approx_auc(spark, folder, history):
    expected = [
        (
            model,
            sum(rows.target == 1),
            sum(rows.target == 0),
            brute_force.auc(rows.target, rows.purchase_probability),
        )
        for model, rows in history.groupby("model")
    ]
    estimates = to_pandas(scores.approx_auc(spark, folder)).sort_values("model")
    assert [row[:3] for row in estimates.itertuples(index=False)] == [
        row[:3] for row in expected
    ]
    assert list(estimates.auc_estimate) == pytest.approx(
        [row[3] for row in expected], abs=0.001
    )


def test_approx_auc_handles_near_identical_scores_and_single_class(spark):
    target = (F.rand(1) < F.col("id") / 300_000).cast("int")
    near_identical_scores = spark.range(300_000).select(
        F.lit("a").alias("model"),
        target.alias("target"),
        (0.5 + F.col("id") * 1e-15).alias("purchase_probability"),
    )
    positives = near_identical_scores.where("target = 1").withColumn(
        "model", F.lit("b")
    )
    two_class_row, single_class_row = collect_sorted_rows(
        sketches.estimate_auc(near_identical_scores.union(positives), ["model"]),
        "model",
        "negatives",
        "auc_estimate",
    )
    assert two_class_row[2] == pytest.approx(5 / 6, abs=0.002) and single_class_row == (
        "b",
        0,
        None,
    )


def test_approx_top_fraction_threshold(spark, folder, history):
    groups = dict(list(history.groupby(["model", "cutoff_date"])))
    estimates = scores.approx_top_fraction_cut(spark, folder).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate.model, estimate.cutoff_date]
        selected = rows[rows.purchase_probability >= estimate.score_cut]
        assert estimate.score_cut == selected.purchase_probability.min()
        assert (
            sum(rows.purchase_probability > estimate.score_cut) <= 0.102 * len(rows) + 1
        )
        assert (estimate.scored_rows, estimate.selected_rows) == (
            len(rows),
            len(selected),
        )
        assert len(selected) >= 0.098 * len(rows) - 1
        assert estimate.precision_selected == pytest.approx(selected.target.mean())
        assert estimate.lift_selected == pytest.approx(
            selected.target.mean() / (rows.target.mean() or 1)
        )


def test_calibration_matches_isotonic_regression(spark, odd_dir, many_slices):
    calibrated = to_pandas(scores.calibrate_scores(spark, odd_dir))
    history = to_pandas(inputs.score_history(spark, odd_dir))
    points = history.groupby(["model", "purchase_probability"]).target.agg(
        scored_rows="size", buyers="sum"
    )
    fitted = [
        brute_force.fit_isotonic(rows.scored_rows, rows.buyers)
        for _, rows in points.groupby("model")
    ]
    assert_same_rows(
        calibrated,
        points.assign(calibrated_probability=np.concatenate(fitted)).reset_index(),
    )


def test_calibration_pools_trailing_violator_across_partitions_and_batches(
    spark, many_slices, request, monkeypatch
):
    monkeypatch.setattr(calibration, "FAN_IN", 2)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, 3)
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    monotonic_rows = [
        (1, DAY, int(row < step), "m", step / 100)
        for step in range(60)
        for row in range(60)
    ]
    history = table(
        spark, "score_history", monotonic_rows + [(1, DAY, 0, "m", 0.99)] * 1500
    )
    points = to_pandas(calibration.calibrate(history).orderBy("purchase_probability"))
    assert list(points.calibrated_probability) == pytest.approx(
        brute_force.fit_isotonic(points.scored_rows, points.buyers)
    )
    assert 20 < points.calibrated_probability.nunique() < 40


def test_bootstrap_bounds_match_resampling_with_replacement(spark, folder, history):
    intervals = scores.macro_f1_intervals(spark, folder).collect()
    assert sorted(intervals) == sorted(
        scores.macro_f1_intervals(spark, folder).collect()
    )
    assert len(intervals) == history.model.nunique()
    for interval in intervals:
        rows = history[history.model == interval.model]
        customer_indices, customers = pd.factorize(rows.customer_id)
        predicted = rows.purchase_probability >= 0.5
        draws = np.random.default_rng(0).multinomial(
            len(customers), [1 / len(customers)] * len(customers), 2000
        )
        bootstrap_f1_scores = [
            brute_force.macro_f1(rows.target, predicted, draw[customer_indices])
            for draw in draws
        ]
        low, high = np.percentile(bootstrap_f1_scores, [2.5, 97.5])
        assert interval.customers == len(customers)
        assert interval.macro_f1 == pytest.approx(
            brute_force.macro_f1(rows.target, predicted)
        )
        assert (interval.lower_bound, interval.upper_bound) == pytest.approx(
            (low, high), abs=(high - low) / 5 + 1e-12
        )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.0, [0, 0, 0, 0, 0]),
        (11.0, [10, 0.6, 0.3, 0.1, 0]),
        (200.0, [100, 60, 30, 10, 0]),
        (280.0, [100, 100, 60, 20, 0]),
        (999.0, [100, 100, 100, 100, 0]),
    ],
)
def test_budget_above_customer_limit_is_redistributed(
    spark, many_slices, budget, expected
):
    rows = [
        (i, DAY, "ab"[i > 1], value)
        for i, value in enumerate([1000.0, 60.0, 30.0, 10.0, 0.0])
    ]
    customers = create_literal_df(
        spark, rows, build_schema(PANEL_KEY, segment=STRING, expected_value=DOUBLE)
    )
    plans = [campaigns.Budget(DAY, 1, budget, 100.0)]
    allocation = to_pandas(
        campaigns.allocate_budgets(customers, plans).orderBy("customer_id")
    )
    assert list(allocation.budget) == pytest.approx(expected)
    assert list(allocation.segment_budget) == pytest.approx(
        [sum(expected[:2])] * 2 + [sum(expected[2:])] * 3
    )


def test_expected_values_use_valid_scores_at_cutoff_and_exclude_later_lines(
    spark, tmp_path
):
    scored_at = pd.Timestamp("2024-06-30 12:00")
    score_rows = [
        (1, DAY, "a", 0.2),
        (1, DAY, "b", 0.6),
        (2, DAY, "a", 1.0),
        (3, DAY, "a", 1.0),
    ]
    score_rows += [(1, date(2024, 5, 31), "a", 0.9), (1, date(2024, 7, 31), "a", 7.0)]
    lines = [
        make_line("1", "2024-06-01", 1, 80),
        make_line("2", "2024-07-01", 1),
        make_line("C3", "2024-06-01", 2, -1),
    ]
    tables = {
        "customer_scores": [(*row, scored_at) for row in score_rows],
        "campaign_budgets": [(1, DAY, 6.0, 100.0)],
    }
    data_dir = write_tables(tmp_path, invoice_lines=lines, **tables)
    allocation = scores.campaign_budget_allocation(spark, data_dir)
    assert collect_sorted_rows(
        allocation, "customer_id", "purchase_probability", "customer_value", "budget"
    ) == [pytest.approx(row) for row in [(1, 0.4, 300, 6), (2, 1, 0, 0), (3, 1, 0, 0)]]


def test_valid_budgets_are_fully_allocated_up_to_customer_limits(spark, folder):
    plans = to_pandas(read_table(spark, folder, "campaign_budgets")).fillna(
        {"customer_limit": np.inf}
    )
    scored_cutoffs = set(
        to_pandas(read_table(spark, folder, "customer_scores")).cutoff_date
    )
    valid_plans = plans[
        (plans.total_budget > 0)
        & (plans.customer_limit > 0)
        & plans.cutoff_date.isin(scored_cutoffs)
    ]
    allocations = to_pandas(scores.campaign_budget_allocation(spark, folder)).groupby(
        "budget_id"
    )
    assert set(allocations.groups) == set(valid_plans.budget_id)
    for plan in valid_plans.itertuples():
        allocation = allocations.get_group(plan.budget_id)
        assert (
            allocation.customer_id.is_unique
            and allocation.budget.between(0, plan.customer_limit).all()
        )
        max_spend = plan.customer_limit * sum(allocation.expected_value > 0)
        assert allocation.budget.sum() == pytest.approx(
            min(plan.total_budget, max_spend)
        )
        assert allocation.sort_values("expected_value").budget.is_monotonic_increasing
