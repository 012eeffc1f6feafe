"""Streaming jobs that track conversions, monitor score quality and serve scoring requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rebuy.functions import clock, metrics
from rebuy.functions.clock import HORIZON_DAYS
from rebuy.functions.customers import segment
from rebuy.functions.lines import is_repurchase
from rebuy.learning.models import score
from rebuy.operators import thresholds
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.joins import BROADCAST_ROWS, lookup_join
from rebuy.operators.scores import filter_labelled_scores
from rebuy.operators.thresholds import FOLD_KEY
from rebuy.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    PANEL_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from rebuy.sources.folders import materialize
from rebuy.sources.incremental import AppendOnlyTable, KeyedTable
from rebuy.streaming.jobs import StreamingJob, cached

CONVERSIONS = build_schema(
    PANEL_KEY, first_purchase_at=TIMESTAMP_NTZ, horizon_spend=DOUBLE
)
SCORE_QUALITY = build_schema(
    model=STRING,
    cutoff_date=DATE,
    scored_rows=LONG,
    target_rate=DOUBLE,
    macro_f1=DOUBLE,
    best_threshold=DOUBLE,
    best_macro_f1=DOUBLE,
)
SCORING_RESPONSES = build_schema(
    build_schema(request_id=LONG),
    PANEL_KEY,
    segment=STRING,
    purchase_probability=DOUBLE,
)
_CUSTOMER_DAY_SCHEMA = build_schema(
    customer_id=LONG, day=DATE, scored=BOOLEAN, purchased_at=TIMESTAMP_NTZ, spend=DOUBLE
)


def _aggregate_by_day(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id", "day").agg(
        F.max("scored").alias("scored"),
        F.min("purchased_at").alias("purchased_at"),
        F.sum("spend").alias("spend"),
    )


class ScoreConversions(StreamingJob):
    """Tracks the first purchase and total spend within the horizon for each scored customer and cutoff.

    A stream-stream join would keep every line in state indefinitely and send all of a wholesale account's
    lines to one task. Instead, both streams are aggregated to one row per customer and day, and each
    micro-batch reprocesses the daily rows of the affected customers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, horizon_days: int = HORIZON_DAYS
    ):
        super().__init__(spark, folder)
        self.horizon_days = horizon_days
        self.days = AppendOnlyTable(
            spark,
            f"{folder}/customer_days",
            _CUSTOMER_DAY_SCHEMA,
            "customer_id",
            time=["day"],
        )
        self.conversions = KeyedTable(
            spark, f"{folder}/conversions", CONVERSIONS, PANEL_KEY.names
        )

    def writer(self, scores: DataFrame, raw_lines: DataFrame) -> DataStreamWriter:
        invoice_date = F.col("invoice_date")
        score_events = scores.select(
            "customer_id",
            F.col("cutoff_date").alias("day"),
            F.lit(True).alias("scored"),
        )
        purchase_events = (
            clean_lines(raw_lines)
            .filter(is_repurchase() & invoice_date.isNotNull())
            .select(
                "customer_id",
                clock.next_cutoff_day(invoice_date).alias("day"),
                invoice_date.alias("purchased_at"),
                F.col("total_spend").alias("spend"),
            )
        )
        return score_events.unionByName(
            purchase_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.conversions.read()

    def _update(self, events: DataFrame, batch_id: int) -> None:
        appended_df = self.days.append(_aggregate_by_day(events), batch_id)
        # Cutoffs more than one horizon before the batch's earliest day cannot change, so older files are skipped.
        earliest_day = F.lit(appended_df.agg(F.min("day")).first()[0]).cast("date")
        affected_df = self.days.read_keys(appended_df.select("customer_id").distinct())
        daily_df = _aggregate_by_day(
            affected_df.filter(
                F.col("day") >= F.date_sub(earliest_day, self.horizon_days)
            )
        )
        customer_window = Window.partitionBy("customer_id").orderBy(
            clock.epoch_day(F.col("day"))
        )
        horizon_window = customer_window.rangeBetween(1, self.horizon_days)
        outcome_columns = {
            "cutoff_date": F.col("day"),
            "first_purchase_at": F.min("purchased_at").over(horizon_window),
            "horizon_spend": F.sum("spend").over(horizon_window),
        }
        is_converted = F.col("scored") & F.col("first_purchase_at").isNotNull()
        self.conversions.replace(
            daily_df.withColumns(outcome_columns).filter(is_converted)
        )
        self.conversions.compact()
        self.days.compact(_aggregate_by_day)


class ScoreMonitor(StreamingJob):
    """Tracks quality and the best threshold per model and cutoff. State is a histogram of under 100 rows per key."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quality = KeyedTable(spark, f"{folder}/quality", SCORE_QUALITY, FOLD_KEY)

    def writer(self, scores: DataFrame) -> DataStreamWriter:
        group_keys = [*FOLD_KEY, metrics.predicts_purchase().alias("predicted")]
        histogram = thresholds.build_threshold_histogram(
            filter_labelled_scores(scores), group_keys
        )
        return histogram.writeStream.outputMode("complete").foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.quality.read()

    def _update(self, histogram: DataFrame, _batch_id: int) -> None:
        metric_columns = {
            "target_rate": (F.col("tp") + F.col("fn")) / F.col("scored_rows"),
            "macro_f1": metrics.macro_f1(),
        }
        with cached(histogram):
            default_confusion = histogram.groupBy(*FOLD_KEY).agg(
                *thresholds.histogram_confusion_aggregates(F.col("predicted"))
            )
            best_thresholds = thresholds.select_best_thresholds(
                thresholds.compute_confusion_curve(histogram, FOLD_KEY), FOLD_KEY
            )
            self.quality.write(
                default_confusion.join(best_thresholds, FOLD_KEY).withColumns(
                    metric_columns
                )
            )


class ScoreRequests(StreamingJob):
    """Responds to each request with a saved model's score for the customer's latest panel row as of request time.

    The panel is scored once, before the stream starts. Responses are upserted by request ID, so retried
    requests and replayed batches create no duplicates. Without a model, the probability is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panel: DataFrame,
        model: PipelineModel | None,
    ):
        super().__init__(spark, folder)
        self.answers = KeyedTable(
            spark, f"{folder}/answers", SCORING_RESPONSES, ["request_id"]
        )
        scored_df = (
            score(model, panel)
            if model
            else panel.withColumn("purchase_probability", F.lit(None).cast("double"))
        )
        rating = F.struct(
            "cutoff_date", segment().alias("segment"), "purchase_probability"
        )
        # A customer has at most one rating per cutoff.
        self.ratings = materialize(
            scored_df.groupBy("customer_id").agg(
                F.collect_list(rating).alias("ratings")
            )
        )
        num_customers, max_ratings = self.ratings.agg(
            F.count("*"), F.max(F.size("ratings"))
        ).first()
        self.broadcast_customers = BROADCAST_ROWS // (max_ratings or 1)
        self.fits_broadcast = num_customers <= self.broadcast_customers

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return requests.writeStream.foreachBatch(self._answer)

    def result(self) -> DataFrame:
        return self.answers.read()

    def _answer(self, requests: DataFrame, _batch_id: int) -> None:
        ratings, join_keys = self.ratings, ["customer_id"]
        if not self.fits_broadcast:
            # Filter to the requested customers first to avoid shuffling all ratings in every micro-batch.
            ratings = lookup_join(
                ratings, requests.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        joined_df = lookup_join(
            requests.distinct(), ratings, join_keys, "left", self.broadcast_customers
        )
        as_of_ratings = F.filter(
            "ratings",
            lambda rating: rating.cutoff_date <= F.col("requested_at").cast("date"),
        )
        latest_df = joined_df.withColumn("latest", F.array_max(as_of_ratings))
        self.answers.replace(latest_df.select("request_id", "customer_id", "latest.*"))
        self.answers.compact()
