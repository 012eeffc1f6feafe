"""Point-in-time features for scoring requests, computed as of each request's timestamp.

Joining requests to lines would pair every request of a wholesale account with all of its lines.
Instead, each request adds two boundary events to its customer's timeline, one at each end of its window,
and features are the differences between the running totals at those events. This costs a single sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions import clock
from rebuy.functions.clock import OBSERVATION_DAYS
from rebuy.functions.customers import round_net_amount, recency, segment
from rebuy.functions.lines import is_purchase
from rebuy.operators.joins import lookup_join
from rebuy.operators.ranking import with_running_totals
from rebuy.sources.folders import materialize

# Tie-break order for equal timestamps. Both window bounds are inclusive, so transactions sort between them.
_WINDOW_START, _BOOKING, _WINDOW_END = -1, 0, 1
# Subtracting long running sums requires exact arithmetic. No decimal type covers the range of a double, so each
# amount is split into a multiple of this unit and a remainder. Infinite amounts are counted separately.
_COARSE_UNIT = 2.0**50
_INFINITY = float("inf")
_MONEY_PARTS = ("coarse", "fine", "above_all", "below_all")


def _split_amount(amount: Column) -> dict[str, Column]:
    finite = F.when(F.abs(amount) < _INFINITY, amount).otherwise(0.0)
    coarse = ((finite - finite % _COARSE_UNIT) / _COARSE_UNIT).try_cast("decimal(28,0)")
    parts = (
        F.coalesce(
            coarse,
            F.raise_error(
                F.format_string(
                    "A booking of %s is too large to add up exactly.", amount
                )
            ),
        ),
        (finite % _COARSE_UNIT).cast("decimal(28,10)"),
        *((sign * amount >= _INFINITY).cast("int") for sign in (1, -1)),
    )
    return dict(zip(_MONEY_PARTS, parts))


def _recombine_amount() -> Column:
    pos_inf, neg_inf = (
        F.when(F.col(name) > 0, _INFINITY).otherwise(0.0)
        for name in ("above_all", "below_all")
    )
    return (
        F.coalesce(F.col("coarse") * _COARSE_UNIT + F.col("fine"), F.lit(0.0))
        + pos_inf
        - neg_inf
    )


def _aggregate_invoice_events(
    lines: DataFrame, requests: DataFrame, observation_days: int
) -> DataFrame:
    """Aggregate lines by requested customer, invoice and timestamp in one scan of the requests' time range."""
    time_range = requests.agg(
        F.min("requested_at").cast("string"), F.max("requested_at").cast("string")
    ).first()
    earliest, latest = (
        F.lit(timestamp).cast("timestamp_ntz") for timestamp in time_range
    )
    invoice_events = materialize(
        lines.filter(
            F.col("invoice_date").between(
                earliest - clock.days(observation_days), latest
            )
        )
        .groupBy("customer_id", "invoice_no", "invoice_date")
        .agg(
            F.sum("total_spend").alias("spend"),
            F.count("*").alias("lines"),
            F.bool_or(is_purchase()).alias("bought"),
        )
    )
    return lookup_join(
        invoice_events,
        requests.select("customer_id").distinct(),
        ["customer_id"],
        "left_semi",
    )


def _build_invoice_session_events(
    invoice_events: DataFrame, observation_days: int
) -> DataFrame:
    """Sessionize each invoice's purchases into start and stop events, splitting on gaps longer than the window.

    A window includes an invoice if and only if it overlaps one of its sessions, and it can never overlap two.
    The distinct invoice count is therefore sessions started by the window end minus those stopped before its start.
    """
    max_gap = clock.days(observation_days)
    invoice_window = Window.partitionBy("customer_id", "invoice_no").orderBy("first_at")
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    is_session_start = F.when(
        F.lag(last_at).over(invoice_window) + max_gap >= first_at, 0
    ).otherwise(1)
    is_session_end = F.when(
        F.lead(first_at).over(invoice_window) - max_gap <= last_at, 0
    ).otherwise(1)
    return (
        invoice_events.filter("bought")
        .groupBy(
            "customer_id",
            "invoice_no",
            clock.period_number(F.col("invoice_date"), observation_days),
        )
        .agg(
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
        .withColumns({"starts": is_session_start, "stops": is_session_end})
        .select(
            "customer_id",
            F.stack(
                F.lit(2), first_at, "starts", F.lit(0), last_at, F.lit(0), "stops"
            ).alias("at", "starts", "stops"),
        )
    )


def _build_customer_events(
    invoice_events: DataFrame, observation_days: int
) -> DataFrame:
    """Build one timeline event per customer and transaction timestamp."""
    event_time = F.col("invoice_date")
    transactions = invoice_events.select(
        "customer_id",
        event_time.alias("at"),
        "spend",
        "lines",
        F.when(F.col("bought"), event_time).alias("purchase"),
    )
    return (
        transactions.unionByName(
            _build_invoice_session_events(invoice_events, observation_days),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "at")
        .agg(
            F.lit(_BOOKING).alias("side"),
            F.max("purchase").alias("purchase"),
            *(
                F.sum(name).alias(name)
                for name in ("spend", "lines", "starts", "stops")
            ),
        )
        .withColumns(_split_amount(F.col("spend")))
        .drop("spend")
    )


def build_request_features(
    requests: DataFrame, lines: DataFrame, observation_days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Compute line count, recency, frequency, net spend and segment per distinct request, as of ``requested_at``."""
    requests = requests.distinct()
    customer_requests = requests.filter(F.col("customer_id").isNotNull())
    invoice_events = _aggregate_invoice_events(
        lines, customer_requests, observation_days
    )

    requested_at = F.col("requested_at")
    bounds = (
        requested_at - clock.days(observation_days),
        F.lit(_WINDOW_START),
        requested_at,
        F.lit(_WINDOW_END),
    )
    boundary_events = customer_requests.select(
        "request_id", "customer_id", F.stack(F.lit(2), *bounds).alias("at", "side")
    )
    timeline = with_running_totals(
        _build_customer_events(invoice_events, observation_days).unionByName(
            boundary_events, allowMissingColumns=True
        ),
        ["customer_id"],
        ["at", "side", "request_id"],
        sums={
            name: F.col(name) for name in ("lines", "starts", "stops", *_MONEY_PARTS)
        },
        maxima={"purchase": F.col("purchase")},
    )

    event_type = F.col("side")
    is_window_end = event_type == _WINDOW_END

    def sum_in_window(name: str) -> Column:
        return F.sum(
            F.when(is_window_end, F.col(f"{name}_before")).otherwise(
                -F.col(f"{name}_before")
            )
        ).alias(name)

    request_totals = (
        timeline.filter(event_type != _BOOKING)
        .groupBy("request_id", "customer_id")
        .agg(
            F.max("at").alias("requested_at"),
            sum_in_window("lines").alias("observed_count"),
            F.sum(
                F.when(is_window_end, F.col("starts_before")).otherwise(
                    -F.col("stops_before")
                )
            ).alias("frequency"),
            *map(sum_in_window, _MONEY_PARTS),
            F.max("purchase_before").alias("last_purchase_at"),
        )
    )
    last_purchase_in_window = F.when(F.col("frequency") > 0, F.col("last_purchase_at"))
    return (
        request_totals.unionByName(
            requests.filter(F.col("customer_id").isNull()), allowMissingColumns=True
        )
        .fillna(0, ["observed_count", "frequency"])
        .select(
            "request_id",
            "customer_id",
            "requested_at",
            "observed_count",
            recency(last_purchase_in_window, requested_at, observation_days).alias(
                "recency"
            ),
            "frequency",
            round_net_amount(_recombine_amount()).alias("net_monetary"),
        )
        .withColumn("segment", segment())
    )
