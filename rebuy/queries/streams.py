"""Queries that replay the input tables through the streaming jobs and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from rebuy.learning.folds import PanelSizes
from rebuy.learning.learners import Logistic
from rebuy.queries import inputs
from rebuy.sources.folders import materialize, new_scratch_path
from rebuy.sources.tables import read_table
from rebuy.streaming.alerts import LapseAlerts
from rebuy.streaming.customers import CustomerState, MonthEndRfm
from rebuy.streaming.jobs import StreamingJob, replay
from rebuy.streaming.lines import CleanLines, InvoiceUpserts
from rebuy.streaming.scores import ScoreConversions, ScoreMonitor, ScoreRequests


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamingJob], *tables: str
) -> DataFrame:
    return replay(
        job(spark, new_scratch_path(spark, "stream")),
        *(read_table(spark, data_dir, name) for name in tables),
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines as they arrive and append each to the cleaned table exactly once."""
    return _replay(spark, data_dir, CleanLines, "invoice_lines")


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running purchase aggregates per customer as invoice lines arrive."""
    return _replay(spark, data_dir, CustomerState, "invoice_lines")


def stream_month_end_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's recency, frequency, monetary value and segment for every month-end window."""
    return _replay(spark, data_dir, MonthEndRfm, "invoice_lines")


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a customer's recency exceeds 90 days, and close it on their next purchase."""
    return _replay(spark, data_dir, LapseAlerts, "invoice_lines")


def stream_score_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming scores and invoice lines to find each scored customer's first purchase within the horizon."""
    return _replay(
        spark, data_dir, ScoreConversions, "customer_scores", "invoice_lines"
    )


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's metrics and best threshold as labelled scores arrive."""
    return _replay(spark, data_dir, ScoreMonitor, "score_history")


def stream_invoice_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the cleaned table, handling redelivery and out-of-order revisions."""
    return replay(
        InvoiceUpserts(inputs.create_workspace(spark, data_dir)),
        read_table(spark, data_dir, "invoice_changes"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel and a logistic regression model, then use them to serve a stream of scoring requests."""
    workspace = inputs.create_workspace(spark, data_dir)
    panel = materialize(workspace.panel.write(inputs.panel(spark, data_dir)))
    training_set = PanelSizes(panel).whole()
    if training_set.has_both_classes:
        workspace.final_model.write(*Logistic().fit(panel, [training_set]))
    model = workspace.final_model.read() if workspace.final_model.exists() else None
    job = ScoreRequests(spark, f"{workspace.folder}/score_requests", panel, model)
    return replay(job, read_table(spark, data_dir, "scoring_requests"))
