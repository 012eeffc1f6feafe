"""Campaign targeting and per-customer budget allocation based on model scores."""

import math
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.customers import segment
from rebuy.functions.metrics import predicts_purchase
from rebuy.operators.calendar import Calendar, Cutoff, Timeline
from rebuy.operators.features import build_customer_features
from rebuy.operators.joins import join_literal, lookup_join
from rebuy.operators.ranking import (
    ceil_percent_of,
    with_row_number,
    with_running_totals,
)
from rebuy.operators.scores import get_latest_scores
from rebuy.operators.sketches import QUANTILE_ACCURACY
from rebuy.operators.thresholds import FOLD_KEY
from rebuy.schemas import DATE, DOUBLE, LONG, PANEL_KEY, build_schema
from rebuy.sources.folders import materialize

_BUDGET_SCHEMA = build_schema(
    cutoff_date=DATE, budget_id=LONG, total_budget=DOUBLE, customer_limit=DOUBLE
)


class Budget(NamedTuple):
    """A campaign budget for the customers scored at one cutoff, with a per-customer limit."""

    cutoff_date: date
    budget_id: int
    total_budget: float
    customer_limit: float


def select_top_customers(scores: DataFrame, percent: int = 10) -> DataFrame:
    """Select the top ``percent`` of customers (rounded up) per model and cutoff, with their score rank as ``place``.

    An approximate percentile first gives a guaranteed lower bound on the exact score threshold. Only customers
    at or above that bound are ranked, so the result is exact while sorting far fewer rows.
    """
    latest_scores = materialize(get_latest_scores(scores))
    lower_quantile = max(1 - (percent + 1) / 100, 0.0)
    bounds = latest_scores.groupBy(*FOLD_KEY).agg(
        ceil_percent_of(F.count("*"), percent).alias("places"),
        F.percentile_approx(
            "purchase_probability", lower_quantile, QUANTILE_ACCURACY
        ).alias("floor"),
    )
    candidates = lookup_join(
        latest_scores, materialize(bounds), FOLD_KEY, "inner"
    ).filter(predicts_purchase(F.col("floor")))
    return (
        with_row_number(
            candidates,
            FOLD_KEY,
            [F.desc("purchase_probability"), F.desc("customer_id")],
        )
        .filter(F.col("position") <= F.col("places"))
        .select(
            *FOLD_KEY,
            "customer_id",
            "purchase_probability",
            F.col("position").alias("place"),
        )
    )


def filter_valid_budgets(budgets_df: DataFrame) -> list[Budget]:
    """Collect the manually entered budgets with a date and positive amounts. A null or NaN limit means no limit."""
    capped_df = budgets_df.withColumn(
        "customer_limit", F.least("customer_limit", "total_budget")
    ).dropna()
    valid_df = capped_df.filter(
        (F.col("customer_limit") > 0) & (F.col("total_budget") < math.inf)
    )
    return [Budget(*row) for row in valid_df.select(*Budget._fields).collect()]


def compute_expected_values(
    scores: DataFrame, lines: DataFrame, days: Collection[date]
) -> DataFrame:
    """Compute the expected spend within the horizon for each customer scored at one of the cutoff ``days``.

    ``purchase_probability`` is the mean of the models' latest scores. ``customer_value`` is the net
    spend in the observation window scaled to the horizon length, or 0 if that is negative or null.
    """
    mean_scores = (
        get_latest_scores(scores.filter(F.col("cutoff_date").isin(*days)))
        .groupBy(*PANEL_KEY.names)
        .agg(F.avg("purchase_probability").alias("purchase_probability"))
    )
    projected_spend = (
        F.col("net_monetary") * F.col("horizon_days") / F.col("observation_days")
    )
    features = build_customer_features(
        lines, Calendar(Timeline.of(lines), map(Cutoff, days))
    ).select(
        *PANEL_KEY.names,
        "frequency",
        "recency",
        projected_spend.alias("customer_value"),
    )
    customer_value = F.greatest("customer_value", F.lit(0.0))
    return (
        mean_scores.join(features, PANEL_KEY.names, "left")
        .fillna({"frequency": 0})
        .select(
            *PANEL_KEY.names,
            segment().alias("segment"),
            "purchase_probability",
            customer_value.alias("customer_value"),
            (customer_value * F.col("purchase_probability")).alias("expected_value"),
        )
    )


def allocate_budgets(customers: DataFrame, budgets: Sequence[Budget]) -> DataFrame:
    """Allocate each budget to its cutoff's customers in proportion to ``expected_value``, up to ``customer_limit``.

    Any excess over the limit is redistributed to the other customers, so the whole budget is spent
    unless every customer is capped. Each row also gets its segment's total as ``segment_budget``.
    """
    customers = materialize(customers)
    value = F.col("expected_value")
    limit = F.col("customer_limit")
    ranked = with_running_totals(
        customers.filter(value > 0).select(
            "cutoff_date", "customer_id", "expected_value"
        ),
        ["cutoff_date"],
        ["expected_value", "customer_id"],
        {"rows": F.lit(1), "value": value},
    )
    # Each row gives a candidate rate, assuming all higher-value customers are capped; the true rate is the maximum.
    num_capped = F.col("rows_total") - F.col("rows_before") - 1
    rate = F.max(
        (F.col("total_budget") - num_capped * limit) / (F.col("value_before") + value)
    ).alias("rate")
    rates = materialize(
        join_literal(ranked, budgets, _BUDGET_SCHEMA).groupBy("budget_id").agg(rate)
    )

    with_rates = lookup_join(
        join_literal(customers, budgets, _BUDGET_SCHEMA), rates, ["budget_id"], "left"
    ).fillna({"rate": 0})
    allocated = with_rates.select(
        "budget_id",
        *customers.columns,
        F.least(value * F.col("rate"), limit).alias("budget"),
    )
    segment_totals = materialize(
        allocated.groupBy("budget_id", "segment").agg(
            F.sum("budget").alias("segment_budget")
        )
    )
    with_totals = lookup_join(
        allocated, segment_totals, ["budget_id", "segment"], "inner"
    )
    return with_totals.select(*allocated.columns, "segment_budget")
