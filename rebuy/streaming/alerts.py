"""Streaming alerts for customers who have stopped purchasing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rebuy.functions import clock
from rebuy.functions.customers import DORMANT_DAYS
from rebuy.functions.lines import is_purchase
from rebuy.operators.cleaning import clean_lines
from rebuy.schemas import DATE, LONG, TIMESTAMP_NTZ, build_schema
from rebuy.sources.incremental import AppendOnlyTable, KeyedTable
from rebuy.streaming.jobs import StreamingJob, cached

ALERTS = build_schema(
    customer_id=LONG,
    last_purchase_at=TIMESTAMP_NTZ,
    lapsed_at=TIMESTAMP_NTZ,
    came_back_at=TIMESTAMP_NTZ,
)
_ACTIVITY_SCHEMA = build_schema(
    customer_id=LONG,
    period=LONG,
    first_purchase_at=TIMESTAMP_NTZ,
    last_purchase_at=TIMESTAMP_NTZ,
    day=DATE,
)
_BATCH_EVENT_TIME_SCHEMA = build_schema(batch_id=LONG, booked_at=TIMESTAMP_NTZ)


def _aggregate_by_period(activity_df: DataFrame) -> DataFrame:
    last_purchase_at = F.max("last_purchase_at")
    return activity_df.groupBy("customer_id", "period").agg(
        F.min("first_purchase_at").alias("first_purchase_at"),
        last_purchase_at.alias("last_purchase_at"),
        last_purchase_at.cast("date").alias("day"),
    )


class LapseAlerts(StreamingJob):
    """Opens an alert when a customer makes no further purchase for ``lapse_days``, and closes it at their next one.

    Time advances with the maximum event time seen. A lapse cannot fall within a single period of ``lapse_days``,
    so only the first and last purchase per customer and period are stored. Each micro-batch recomputes alerts
    only for customers who purchased in it or whose lapse deadline has just passed. The latter are found by
    last purchase date, and history is read by bucket, which avoids a full scan of the activity table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lapse_days: int = DORMANT_DAYS + 1
    ):
        super().__init__(spark, folder)
        self.lapse_days = lapse_days
        self.activity = AppendOnlyTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, "customer_id", time=["day"]
        )
        self.readings = AppendOnlyTable(
            spark, f"{folder}/clock", _BATCH_EVENT_TIME_SCHEMA, "batch_id"
        )
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ALERTS, ["customer_id"])

    def writer(self, raw_lines: DataFrame) -> DataStreamWriter:
        booked_at = F.col("invoice_date")
        purchased_at = F.when(is_purchase(), booked_at)
        activity_df = (
            clean_lines(raw_lines)
            .filter(booked_at.isNotNull())
            .select(
                "customer_id",
                clock.period_number(booked_at, self.lapse_days).alias("period"),
                purchased_at.alias("first_purchase_at"),
                purchased_at.alias("last_purchase_at"),
                booked_at.alias("booked_at"),
            )
        )
        return activity_df.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_activity_df = self.activity.append(
                _aggregate_by_period(batch_df.dropna(subset="last_purchase_at")),
                batch_id,
            )
            batch_time_df = batch_df.agg(
                F.lit(batch_id).cast("long"), F.max("booked_at")
            ).toDF(*_BATCH_EVENT_TIME_SCHEMA.names)
            self.readings.append(batch_time_df, batch_id)
        prior_booked_at = F.when(F.col("batch_id") < batch_id, F.col("booked_at"))
        max_times_df = self.readings.read().agg(
            F.max(prior_booked_at).cast("string"), F.max("booked_at").cast("string")
        )
        previous_event_time, current_event_time = (
            F.lit(ts).cast("timestamp_ntz") for ts in max_times_df.first()
        )

        lapsed_at = F.col("last_purchase_at") + clock.days(self.lapse_days)
        day_bounds = (
            F.date_sub(ts.cast("date"), self.lapse_days)
            for ts in (previous_event_time, current_event_time)
        )
        due_df = self.activity.read().filter(
            F.col("day").between(*day_bounds)
            & lapsed_at.between(previous_event_time, current_event_time)
        )
        next_purchase_at = F.lead("first_purchase_at").over(
            Window.partitionBy("customer_id").orderBy("period")
        )
        missed_deadline = F.col("came_back_at").isNull() | (
            F.col("came_back_at") > lapsed_at
        )
        with cached(
            new_activity_df.unionByName(due_df).select("customer_id").distinct()
        ) as affected_customers_df:
            alerts_df = (
                _aggregate_by_period(self.activity.read_keys(affected_customers_df))
                .withColumns({"lapsed_at": lapsed_at, "came_back_at": next_purchase_at})
                .filter((lapsed_at <= current_event_time) & missed_deadline)
            )
            self.alerts.replace(alerts_df, keys=affected_customers_df)
        self.alerts.compact()
        self.activity.compact(_aggregate_by_period)
        self.readings.compact(DataFrame.distinct)
