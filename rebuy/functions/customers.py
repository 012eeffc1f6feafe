"""Column expressions for point-in-time customer features and segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rebuy.functions.clock import full_days_between

# For customers without purchases, recency defaults to the observation window plus this many days.
NO_PURCHASE_EXTRA_DAYS = 30
# Net amounts are rounded so that a fully returned sale is exactly 0.
NET_DECIMALS = 4
# Recency thresholds for the marketing segments, in days.
ACTIVE_DAYS = 30
DORMANT_DAYS = 90


def recency(
    last_purchase_at: Column, as_of: Column, observation_days: int | Column
) -> Column:
    """Return whole days from the last purchase to ``as_of``, or a default beyond the window if there is none."""
    default_recency = F.lit(observation_days).cast("long") + NO_PURCHASE_EXTRA_DAYS
    return F.coalesce(full_days_between(last_purchase_at, as_of), default_recency)


def round_net_amount(amount: Column) -> Column:
    """Round a sum of sales and returns to remove floating-point error."""
    return F.round(amount, NET_DECIMALS).cast("double")


def segment() -> Column:
    """Assign a marketing segment from ``frequency`` and ``recency``; nulls fall through to ``Established``."""
    return (
        F.when(F.col("frequency") <= 1, "New_or_One_Time")
        .when(F.col("recency") <= ACTIVE_DAYS, "Recently_Active")
        .when(F.col("recency") > DORMANT_DAYS, "Dormant")
        .otherwise("Established")
    )
