"""Repurchase labels: whether, and how soon, a customer purchased again."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import clock
from rebuy.functions.clock import HORIZON_DAYS
from rebuy.functions.customers import segment
from rebuy.functions.lines import is_purchase, is_repurchase, total
from rebuy.operators.calendar import Calendar
from rebuy.operators.features import WINDOW_KEY, build_customer_features
from rebuy.schemas import PANEL_KEY


def _max_invoice_date(lines: DataFrame) -> Column:
    """Return the latest invoice date as a scalar subquery."""
    return lines.agg(F.max("invoice_date")).scalar()


def build_repurchase_labels(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Build ``target`` for each ``cutoff_no`` and observed customer: 1 if they purchased in the label window.

    Requires a single shuffle of two bitmasks per customer.
    """
    masked = calendar.with_masks(
        lines, seen=lambda cutoff: cutoff.observed, ahead=lambda cutoff: cutoff.future
    )
    customers = masked.groupBy("customer_id", "first_no").agg(
        F.bit_or("seen").alias("seen"),
        F.bit_or(F.when(is_repurchase(), F.col("ahead")).otherwise(0)).alias("bought"),
    )
    targets = calendar.per_bit(
        "if(getbit(seen, {bit}) = 1, int(getbit(bought, {bit})), null)"
    )
    return (
        customers.select(
            "customer_id", "first_no", F.posexplode(targets).alias("bit", "target")
        )
        .filter(F.col("target").isNotNull())
        .select(
            "customer_id",
            (F.col("first_no") + F.col("bit")).alias("cutoff_no"),
            "target",
        )
    )


def count_label_conflicts(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Count, per cutoff, customers labelled 0 despite a label-window line that the features treat as a purchase.

    This happens when the return marker appears in the middle of an invoice number, as in ``WC12``.
    """
    future_purchases = calendar.future(lines.filter(is_purchase()))
    missed_spend = F.when(F.col("target") == 0, F.col("spend"))
    conflicts = (
        build_repurchase_labels(lines, calendar)
        .join(
            future_purchases.groupBy(*WINDOW_KEY).agg(
                F.sum("total_spend").alias("spend")
            ),
            WINDOW_KEY,
            "left",
        )
        .groupBy("cutoff_no")
        .agg(
            F.count("*").alias("customers"),
            F.sum("target").alias("buyers"),
            F.count(missed_spend).alias("missed_buyers"),
            total(missed_spend).alias("missed_spend"),
        )
    )
    return calendar.with_dates(conflicts).select("cutoff_date", *conflicts.columns[1:])


def build_horizon_labels(
    lines: DataFrame, calendar: Calendar, horizons: Sequence[int] = (30, 60, 90, 180)
) -> DataFrame:
    """Find the next purchase at any time after each cutoff, and add a label for each horizon the data covers.

    Each purchase is assigned only to the latest cutoff before it. A running minimum over each customer's
    cutoffs in descending order then backfills the earlier cutoffs.
    """
    purchases = calendar.following(lines.filter(is_repurchase())).select(
        *WINDOW_KEY, "invoice_date"
    )
    observed = calendar.observed(lines).select(
        *WINDOW_KEY, F.lit(True).alias("observed")
    )
    cutoff_desc_window = Window.partitionBy("customer_id").orderBy(F.desc("cutoff_no"))
    next_purchases = (
        purchases.unionByName(observed, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min("invoice_date").alias("next_purchase_at"),
            F.max("observed").alias("observed"),
        )
        .withColumn(
            "next_purchase_at", F.min("next_purchase_at").over(cutoff_desc_window)
        )
        .filter("observed")
    )
    cutoff = clock.start_of_day(F.col("cutoff_date"))
    next_purchase_at = F.col("next_purchase_at")
    last_slot = max(calendar.timeline.slots, default=0)

    def build_target(horizon_days: int) -> Column:
        horizon_end = cutoff + clock.days(horizon_days)
        label = F.when(next_purchase_at <= horizon_end, 1).otherwise(0)
        return F.when(clock.slot(horizon_end) <= last_slot, label).alias(
            f"target_{horizon_days}d"
        )

    return calendar.with_dates(next_purchases).select(
        "customer_id",
        "cutoff_date",
        "next_purchase_at",
        clock.full_days_between(cutoff, next_purchase_at).alias(
            "days_to_next_purchase"
        ),
        *map(build_target, horizons),
    )


def compute_repurchase_survival(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the Kaplan-Meier cumulative repurchase rate by segment and days since cutoff.

    Each customer counts once per cutoff. Customers with no next purchase are censored on the last day of data.
    """
    follow_up_days = clock.full_days_between(
        clock.start_of_day(F.col("cutoff_date")), _max_invoice_date(lines)
    )
    has_repurchased = F.col("days_to_next_purchase").isNotNull()
    event_counts = (
        build_horizon_labels(lines, calendar, horizons=())
        .join(
            build_customer_features(lines, calendar).select(
                *PANEL_KEY.names, segment().alias("segment")
            ),
            PANEL_KEY.names,
        )
        .withColumn("last_day", F.coalesce("days_to_next_purchase", follow_up_days))
        .groupBy("segment", "last_day")
        .agg(
            F.count_if(has_repurchased).alias("buyers"),
            F.count_if(~has_repurchased).alias("censored"),
        )
    )
    first_day = F.coalesce(
        F.lag("last_day").over(Window.partitionBy("segment").orderBy("last_day")) + 1,
        F.lit(0),
    )
    is_last_day = (F.col("day_no") == F.col("last_day")).cast("long")
    cumulative_window = Window.partitionBy("segment").orderBy("day_no")
    at_risk = F.sum(F.col("buyers") + F.col("censored")).over(
        Window.partitionBy("segment").orderBy(F.desc("day_no"))
    )
    return (
        event_counts.withColumn("first_day", first_day)
        .withColumn("day_no", F.explode(F.sequence("first_day", "last_day")))
        .withColumns(
            {name: F.col(name) * is_last_day for name in ("buyers", "censored")}
        )
        .select("segment", "day_no", at_risk.alias("at_risk"), "buyers", "censored")
        .withColumn(
            "repurchased_share",
            1
            - F.product(1 - F.col("buyers") / F.col("at_risk")).over(cumulative_window),
        )
    )


def with_target(
    scores: DataFrame, lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``target`` for arbitrary ``customer_id`` and ``cutoff_date`` pairs; null until the horizon has elapsed.

    Lines are aggregated to each customer's distinct purchase days before the join with the scores.
    """
    purchase_days = (
        lines.filter(is_repurchase())
        .select(
            "customer_id", clock.next_cutoff_day(F.col("invoice_date")).alias("day")
        )
        .distinct()
        .groupBy("customer_id")
        .agg(F.collect_list("day").alias("buying_days"))
    )
    cutoff_date = F.col("cutoff_date")
    has_repurchased = F.exists(
        "buying_days", lambda day: clock.within_horizon(cutoff_date, day, horizon_days)
    )
    horizon_elapsed = clock.start_of_day(cutoff_date) + clock.days(
        horizon_days
    ) <= _max_invoice_date(lines)
    return (
        scores.join(purchase_days, "customer_id", "left")
        .withColumn(
            "target", F.when(horizon_elapsed, F.when(has_repurchased, 1).otherwise(0))
        )
        .drop("buying_days")
    )


def compute_cohort_repeat_rates(
    lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the repeat rate within the horizon and the mean days to repeat, by month of first purchase.

    Spark applies the limit of two invoice timestamps per customer both before and after the shuffle.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_time")
    customers = (
        lines.filter(is_purchase() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_date").alias("invoice_time"))
        .select("customer_id", "invoice_time")
        .distinct()
        .withColumn("visit_no", F.row_number().over(customer_window))
        .filter(F.col("visit_no") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_time").alias("first_at"),
            F.max(F.when(F.col("visit_no") == 2, F.col("invoice_time"))).alias(
                "second_at"
            ),
        )
    )
    first_at = F.col("first_at")
    second_at = F.col("second_at")
    horizon_end = first_at + clock.days(horizon_days)
    is_repeat = F.col("mature") & (second_at <= horizon_end)
    return (
        customers.withColumn("mature", horizon_end <= _max_invoice_date(lines))
        .groupBy(F.trunc(first_at.cast("date"), "month").alias("cohort_month"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("mature").alias("mature_customers"),
            F.count_if(is_repeat).alias("repeat_customers"),
            F.try_divide(F.count_if(is_repeat), F.count_if("mature")).alias(
                "repeat_rate"
            ),
            F.avg(
                F.when(is_repeat, clock.full_days_between(first_at, second_at))
            ).alias("mean_days_to_repeat"),
        )
    )
