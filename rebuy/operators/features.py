"""Point-in-time customer features and labels for all cutoffs of a calendar in a single query plan.

Windows overlap (4x for month-ends, 17x for Mondays), but rows are never replicated before a shuffle.
Lines are pre-aggregated to invoices and then to *visits*, a customer's invoices in one time slot.
Both steps mitigate skew by distributing a wholesale account across all tasks, and they reduce it to a row
count that depends on the calendar rather than on purchase volume or cluster size. Only then are the visits
repartitioned by customer and joined to their windows. Catalyst's column pruning skips the computation of
columns that are not selected.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.clock import days, start_of_day, full_days_between
from rebuy.functions.customers import round_net_amount, recency
from rebuy.functions.lines import is_purchase, is_repurchase
from rebuy.operators.calendar import Calendar, Cutoff

WINDOW_KEY = ["customer_id", "cutoff_no"]
TRAILING_DAYS = (60, 90)
# Avoids division by zero in the diversity score for customers with no purchases.
DIVERSITY_SMOOTHING = 1e-5
# Decimal places for monetary sums; this rounding only removes floating-point noise caused by summation order.
SUM_DECIMALS = 8

_MONETARY_COLUMNS = [
    "gross_monetary",
    "return_amount",
    *(f"spend_last_{span}d" for span in TRAILING_DAYS),
]

# The first slot of each span over which invoices are counted.
_WINDOW_STARTS = {
    "window_start": lambda cutoff: cutoff.observed.start,
    **{
        f"start_{span}d": partial(Cutoff.trailing_start, days=span)
        for span in TRAILING_DAYS
    },
}

# Aggregate lines to one row per invoice and slot.
_INVOICE_AGGREGATES = {
    "line_count": "count(*)",
    "is_return": "max(is_return)",
    "repurchase": "bool_or(repurchase)",
    "first_purchase_at": "min(if(purchase, invoice_date, null))",
    "last_purchase_at": "max(if(purchase, invoice_date, null))",
    "purchase_spend": "sum(if(purchase, total_spend, 0))",
    "net_monetary": "sum(total_spend)",
    "gross_monetary": "sum(gross_spend)",
    "return_amount": "sum(return_amount)",
    "gross_quantity": "sum(gross_quantity)",
    "return_quantity": "sum(return_quantity)",
}
_ADDITIVE_COLUMNS = (
    "line_count",
    "net_monetary",
    "gross_monetary",
    "return_amount",
    "gross_quantity",
    "return_quantity",
)
_ROLLUP_AGGREGATES = {
    "first_purchase_at": "min(first_purchase_at)",
    "last_purchase_at": "max(last_purchase_at)",
    **{name: f"coalesce(sum({name}), 0)" for name in _ADDITIVE_COLUMNS},
}
# Aggregate invoices to visits.
_SLOT_AGGREGATES = {
    "invoices": "count(*)",
    "purchase_invoices": "count(first_purchase_at)",
    "return_invoices": "sum(is_return)",
    "repurchase": "bool_or(repurchase)",
    "last_invoice_at": "max(first_purchase_at)",
    "purchase_spend": "coalesce(sum(purchase_spend), 0)",
    **_ROLLUP_AGGREGATES,
}
# Aggregate visits to windows. An invoice is counted only on its first occurrence within each span.
_WINDOW_AGGREGATES = {
    "invoice_count": "sum(if(seen_before >= window_start, 0, invoices))",
    "return_invoices": "sum(if(seen_before >= window_start, 0, return_invoices))",
    "frequency": "sum(if(bought_before >= window_start, 0, purchase_invoices))",
    **{
        f"freq_last_{span}d": f"sum(if(slot < start_{span}d OR bought_before >= start_{span}d, 0, purchase_invoices))"
        for span in TRAILING_DAYS
    },
    **{
        f"spend_last_{span}d": f"sum(if(slot < start_{span}d, 0, purchase_spend))"
        for span in TRAILING_DAYS
    },
    "gap_sum": "coalesce(sum(gap), 0)",
    "gap_squares": "coalesce(sum(gap * gap), 0)",
    **_ROLLUP_AGGREGATES,
}
_RATIOS = {
    "avg_basket_size": "line_count / invoice_count",
    "mean_quantity_per_invoice": "gross_quantity / invoice_count",
    "mean_spend_per_invoice": "gross_monetary / invoice_count",
    "diversity_score": f"unique_products / (gross_quantity + double({DIVERSITY_SMOOTHING}))",
    "customer_age_ratio": "recency / (lifetime_days + 1)",
    "return_ratio": "try_divide(return_amount, gross_monetary)",
    "purchase_interval_mean": "if(gap_count > 0, gap_sum / gap_count, observation_days)",
    "purchase_interval_std": (
        "if(gap_count > 1, sqrt((gap_count * gap_squares - gap_sum * gap_sum) / (gap_count * (gap_count - 1D))), 0)"
    ),
}


def _to_aliased_columns(sql_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql_expr} AS {name}") for name, sql_expr in sql_exprs.items()]


def _aggregate_by_slot(
    lines: DataFrame, calendar: Calendar, labelled: bool
) -> DataFrame:
    """Pre-aggregate lines to a few rows per customer and slot.

    An invoice can have lines in several slots. ``seen_before`` and ``bought_before`` hold the slots of its
    previous line and previous purchase, rounded down to the start of a span. Both are part of the
    grouping key.
    """
    flagged = lines.withColumns(
        {"purchase": is_purchase(), "repurchase": is_repurchase()}
    )
    lines_in_range = calendar.in_reach(flagged, labelled)
    invoices = lines_in_range.groupBy("customer_id", "invoice_no", "slot").agg(
        *_to_aliased_columns(_INVOICE_AGGREGATES)
    )
    invoice_window = Window.partitionBy("customer_id", "invoice_no").orderBy("slot")
    lookback = invoice_window.rowsBetween(Window.unboundedPreceding, -1)
    span_start = F.col("span_start")
    history_cols = {
        "seen_before": F.max(span_start).over(lookback),
        "bought_before": F.max(
            F.when(F.col("first_purchase_at").isNotNull(), span_start)
        ).over(lookback),
    }
    return (
        calendar.with_span_start(invoices, _WINDOW_STARTS.values())
        .withColumns(history_cols)
        .groupBy("customer_id", "slot", *history_cols)
        .agg(*_to_aliased_columns(_SLOT_AGGREGATES))
    )


def _aggregate_by_window(
    visits: DataFrame, calendar: Calendar, labelled: bool
) -> DataFrame:
    """Compute counts, sums, first and last purchase times and, if ``labelled``, the label per customer and cutoff."""
    visits = visits.repartition("customer_id")
    agg_exprs = _to_aliased_columns(_WINDOW_AGGREGATES)
    if labelled:
        # The window's last visit determines the label: its next repurchase is the first one after the cutoff.
        lookahead = (
            Window.partitionBy("customer_id")
            .orderBy(F.desc("slot"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        visits = visits.withColumn(
            "next_repurchase",
            F.min(F.when(F.col("repurchase"), F.col("slot"))).over(lookahead),
        )
        agg_exprs += _to_aliased_columns(
            {"target": "min(if(next_repurchase <= label_end, 1, 0))"}
        )

    # Invoices in the same slot are less than a day apart, so only gaps between slots can be non-zero.
    is_first_seen = F.expr("if(bought_before >= window_start, false, true)")
    lookback = (
        Window.partitionBy(*WINDOW_KEY)
        .orderBy("first_purchase_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_invoice_at = F.max(F.when(is_first_seen, F.col("last_invoice_at"))).over(
        lookback
    )
    return (
        calendar.observed(
            visits, **_WINDOW_STARTS, label_end=lambda cutoff: cutoff.future.stop - 1
        )
        .withColumn(
            "gap",
            F.when(
                is_first_seen,
                full_days_between(previous_invoice_at, F.col("first_purchase_at")),
            ),
        )
        .groupBy(*WINDOW_KEY)
        .agg(*agg_exprs)
    )


def build_customer_features(
    lines: DataFrame,
    calendar: Calendar,
    *,
    labelled: bool = False,
    money_decimals: int = SUM_DECIMALS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one feature row per cutoff and customer with at least one line in the observation window.

    Besides ``rebuy.schemas.FEATURES``, the output includes invoice, line and gap counts, the first and last
    purchase times and the return measures. ``labelled`` adds ``target``, which also reads lines after the cutoff.
    ``store`` materializes the visits, with all their columns, so that upstream shuffle files can be freed early.
    """
    visits = _aggregate_by_slot(lines, calendar, labelled)
    totals = calendar.with_dates(
        _aggregate_by_window(store(visits) if store else visits, calendar, labelled)
    )
    stats = calendar.with_distinct_count(
        totals, lines.filter(is_purchase()), "stock_code", "unique_products"
    )

    cutoff_ts = start_of_day(F.col("cutoff_date"))
    observation_days = F.col("observation_days")
    first_purchase_at = F.col("first_purchase_at")
    last_purchase_at = F.col("last_purchase_at")
    window_start = cutoff_ts - days(observation_days)
    derived_cols = {
        "cutoff_month": F.month("cutoff_date"),
        "recency": recency(last_purchase_at, cutoff_ts, observation_days),
        "lifetime_days": F.coalesce(
            full_days_between(first_purchase_at, cutoff_ts), observation_days
        ),
        "first_purchase_at": F.coalesce(first_purchase_at, window_start),
        "last_purchase_at": F.coalesce(last_purchase_at, window_start),
        "gap_count": F.greatest(F.col("frequency") - 1, F.lit(0)),
        "net_monetary": round_net_amount(F.col("net_monetary")),
        **{name: F.round(name, money_decimals) for name in _MONETARY_COLUMNS},
    }
    recency_ratio = F.col("recency") / (F.col("purchase_interval_mean") + 1)
    return (
        stats.withColumns(derived_cols)
        .select("*", *_to_aliased_columns(_RATIOS))
        .withColumn("recency_vs_cadence", recency_ratio)
    )


def compute_purchase_gaps(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each observation window's purchase invoices, with the full days since the customer's previous one.

    Only the first invoice of a day can have a non-zero gap. Those gaps are computed on daily aggregates
    and joined back by invoice, so no task has to sort all of a customer's invoices.
    """
    invoices = (
        calendar.observed(lines.filter(is_purchase()))
        .groupBy(*WINDOW_KEY, "invoice_no")
        .agg(F.min("invoice_date").alias("invoice_time"))
    )
    previous_invoice_at = F.lag("last_at").over(
        Window.partitionBy(*WINDOW_KEY).orderBy("invoice_day")
    )
    daily_gaps = (
        invoices.groupBy(
            *WINDOW_KEY, F.col("invoice_time").cast("date").alias("invoice_day")
        )
        .agg(
            F.min(F.struct("invoice_time", "invoice_no")).alias("opener"),
            F.max("invoice_time").alias("last_at"),
        )
        .withColumn(
            "gap", full_days_between(previous_invoice_at, F.col("opener.invoice_time"))
        )
        .select(*WINDOW_KEY, "opener.invoice_no", "invoice_day", "gap")
    )
    return calendar.with_dates(
        invoices.join(daily_gaps, [*WINDOW_KEY, "invoice_no"], "left")
    ).select(
        "customer_id",
        "cutoff_date",
        "invoice_no",
        "invoice_time",
        F.when(F.col("invoice_day").isNull(), 0)
        .otherwise(F.col("gap"))
        .alias("days_between"),
    )
