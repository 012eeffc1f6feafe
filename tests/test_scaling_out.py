"""Test skew handling for large groups and hot keys, and check the structure of physical plans."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rebuy.learning.backtest import backtest
from rebuy.learning.folds import PanelSizes
from rebuy.learning.learners import Logistic
from rebuy.operators.calendar import Timeline
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.features import _aggregate_by_slot, build_customer_features
from rebuy.operators.joins import lookup_join
from rebuy.operators.ranking import assign_range_slices, with_running_totals
from rebuy.queries import features, features_sql, inputs, scores
from rebuy.schemas import LONG, STRING, build_schema
from rebuy.sources.folders import materialize
from rebuy.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows
from tests.compare import assert_matches_sql


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", f"{i % 40}"]), i, rng.choice([None, *range(-9, 9)]))
        for i in range(2000)
    ]
    return rows, create_literal_df(
        spark, rows, build_schema(key=STRING, no=LONG, value=LONG)
    )


def test_hot_key_is_split_into_balanced_range_slices(skewed, many_slices):
    sizes = (
        assign_range_slices(skewed[1], ["key"], ["no"])
        .groupBy("slice_no")
        .count()
        .collect()
    )
    assert len(sizes) == 8 and max(size["count"] for size in sizes) < 400


def test_running_totals_carry_across_slices(skewed, many_slices):
    rows, df = skewed
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0], -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for position, (_, row_no, _) in enumerate(group):
            preceding = [value for _, _, value in group[:position] if value is not None]
            expected.append(
                (
                    row_no,
                    sum(preceding),
                    sum(row[2] or 0 for row in group),
                    max(preceding, default=None),
                )
            )
    value = F.col("value")
    totals_df = with_running_totals(
        df, ["key"], [F.desc("no")], {"sum": value}, {"top": value}
    )
    assert collect_sorted_rows(
        totals_df, "no", "sum_before", "sum_total", "top_before"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, how):
    hot_or_null_key = (
        F.when(F.col("id") < 3000, 4)
        .when(F.col("id") < 4000, 5)
        .when(F.col("id") < 5000, None)
    )
    df = spark.range(12_000).withColumn("key", hot_or_null_key.otherwise(F.col("id")))
    lookup_df = spark.range(0, 20_000, 2).selectExpr("id AS key", "-id AS found")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how, broadcast_rows=10)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "query",
    [
        inputs.panel,
        features.planned_snapshots,
        features.purchase_gaps,
        features.request_time_features,
        features.horizon_labels,
        scores.label_scores,
        scores.fold_metrics,
        scores.calibrate_scores,
        scores.campaign_target_list,
    ],
)
def test_plans_have_only_equi_joins_and_no_single_partition_exchange(
    spark, odd_dir, query
):
    main_plan = physical_plan(query(spark, odd_dir)).split("Subquery")[0]
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert node not in main_plan


def test_unselected_features_are_pruned_from_plan(spark, odd_dir):
    plan = physical_plan(features.trailing_activity(spark, odd_dir))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange hashpartitioning") == 4
        and plan.count("Window [") == 1
    )
    assert "stock_code" not in plan and "description" not in plan


def test_product_counts_are_aggregated_by_customer_in_one_shuffle(spark, odd_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        physical_plan(inputs.panel(spark, odd_dir)),
    )
    assert len(shuffles) == 6 and all(
        "stock_code" in keys for keys in shuffles if "first_no" in keys
    )


def test_customer_rows_per_task_do_not_grow_with_invoice_or_partition_count(
    spark, many_slices
):
    def build_customer_lines(session, num_invoices):
        raw_df = session.range(num_invoices).selectExpr(
            "string(id) AS invoice_no",
            "'A' AS stock_code",
            "'' AS description",
            "1L AS quantity",
            "timestamp_ntz '2024-01-01 10:00:00' + make_dt_interval(int(id % 3), 0, 0, id / 100) AS invoice_date",
            "1D AS unit_price",
            "1L AS customer_id",
            "'' AS country",
        )
        return clean_lines(raw_df)

    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.shuffle.partitions", "300")
    scaled_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    calendar = Timeline.of(build_customer_lines(spark, 3)).today()
    for session, num_invoices in [
        (spark, 30_000),
        (spark, 300_000),
        (scaled_session, 30_000),
    ]:
        lines_df = build_customer_lines(session, num_invoices)
        assert _aggregate_by_slot(lines_df, calendar, False).count() == 3
        assert collect_sorted_rows(
            build_customer_features(lines_df, calendar), "frequency", "gap_count"
        ) == [(num_invoices, num_invoices - 1)]


def test_request_features_scan_lines_once_with_date_predicate_pushdown(
    spark, odd_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(lookup_join, "__defaults__", (-1, None))
    for module in ("requests", "ranking"):
        monkeypatch.setattr(f"rebuy.operators.{module}.materialize", materialize_spy)
    features_df = features.request_time_features(spark, odd_dir)
    plans.append(physical_plan(features_df))
    [scan] = [
        node for plan in plans for node in plan.splitlines() if "invoice_lines" in node
    ]
    assert (
        "GreaterThanOrEqual(invoice_date" in scan
        and "LessThanOrEqual(invoice_date" in scan
    )
    assert_matches_sql(features_df, features_sql.REQUEST_TIME_FEATURES, odd_dir)


def test_backtest_prunes_partitions_and_does_not_materialize_training_scores(
    panel, monkeypatch
):
    materialized = []

    def materialize_spy(df):
        materialized.append((physical_plan(df), materialize(df)))
        return materialized[-1][1]

    monkeypatch.setattr("rebuy.learning.backtest.materialize", materialize_spy)
    fold = PanelSizes(panel).fittable_folds()[-1]
    backtest(panel, [fold], [Logistic()])
    (test_plan, test_scores_df), (training_plan, histogram_df), _ = materialized
    assert all(
        re.search(r"PartitionFilters: \[[^]]*cutoff_date", plan)
        for plan in (test_plan, training_plan)
    )
    assert (
        test_scores_df.count() == fold.test_rows
        and histogram_df.count() <= 92 < fold.training.rows
    )


def test_cohort_repeat_rates_apply_window_group_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(features.cohort_repeat_rates(spark, odd_dir))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )
