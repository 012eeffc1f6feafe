"""Build the training panel (one labelled feature row per customer and cutoff) and its variants."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.clock import HORIZON_DAYS, OBSERVATION_DAYS
from rebuy.operators.calendar import Calendar, Cutoff, Timeline
from rebuy.operators.cleaning import derive_missing_measures
from rebuy.operators.features import SUM_DECIMALS, build_customer_features
from rebuy.operators.joins import join_literal
from rebuy.schemas import FEATURES, INT, LONG, PANEL, PANEL_KEY, build_schema


def _build_labelled_features(
    lines: DataFrame, calendar: Calendar, **options
) -> DataFrame:
    return build_customer_features(
        derive_missing_measures(lines), calendar, labelled=True, **options
    )


def build_panel(
    lines: DataFrame,
    calendar: Calendar,
    money_decimals: int = SUM_DECIMALS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the panel from cleaned lines, deriving the return flag and gross/return measures if missing."""
    return _build_labelled_features(
        lines, calendar, money_decimals=money_decimals, store=store
    ).select(*PANEL.names)


def build_snapshot(
    lines: DataFrame,
    cutoff_date: date,
    observation_days: int = OBSERVATION_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the panel for a single cutoff. Return no rows if its observation or label window is empty."""
    calendar = Calendar(
        Timeline.of(lines), [Cutoff(cutoff_date, observation_days, horizon_days)]
    )
    return build_panel(lines, calendar.usable())


def build_planned_snapshots(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Build panel rows for each user-defined plan, using its cutoff, observation length and horizon.

    Null lengths fall back to the defaults. Plans with a null date, a length below 1 or an empty
    window produce no rows. A snapshot requested by several plans is computed only once.
    """
    valid_plans = plans.fillna(
        {"observation_days": OBSERVATION_DAYS, "horizon_days": HORIZON_DAYS}
    ).filter(
        F.col("cutoff_date").isNotNull()
        & (F.least("observation_days", "horizon_days") >= 1)
    )
    cutoffs = {
        plan.plan_id: Cutoff(plan.cutoff_date, plan.observation_days, plan.horizon_days)
        for plan in valid_plans.collect()
    }
    calendar = Calendar(Timeline.of(lines), cutoffs.values()).usable()
    cutoff_nos = {
        cutoff: cutoff_no for cutoff_no, cutoff in enumerate(calendar.cutoffs)
    }
    plan_rows = [
        (cutoff_nos[cutoff], plan_id)
        for plan_id, cutoff in cutoffs.items()
        if cutoff in cutoff_nos
    ]
    snapshots = join_literal(
        _build_labelled_features(lines, calendar),
        plan_rows,
        build_schema(cutoff_no=INT, plan_id=LONG),
    )
    return snapshots.select("plan_id", *PANEL.names)


def build_current_features(
    lines: DataFrame,
    timeline: Timeline | None = None,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Build unlabelled features for every active customer as of the day after the latest transaction."""
    calendar = (timeline or Timeline.of(lines)).today(observation_days)
    return build_customer_features(lines, calendar).select(
        *PANEL_KEY.names, *FEATURES.names
    )
