"""Workspace for a single shop's experiment: its raw data source, settings and stage outputs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rebuy import schemas
from rebuy.functions.clock import HORIZON_DAYS, OBSERVATION_DAYS
from rebuy.learning.learners import CANDIDATE_LEARNERS, Learner
from rebuy.sources.incremental import AppendOnlyTable, KeyedTable
from rebuy.sources.stored import (
    CsvTable,
    GzippedCsvTable,
    ServingModel,
    StoredModel,
    StoredTable,
)


class WorkspaceError(ValueError):
    """Raised when a stage cannot run in the workspace's current state."""


class MissingSourceError(WorkspaceError):
    """Raised when the cleaned table must be built but the workspace has no raw data source."""


class InsufficientHistoryError(WorkspaceError):
    """Raised when the invoice lines yield no usable cutoff or the panel yields no usable fold."""


class WindowMismatchError(WorkspaceError):
    """Raised when the stored panel's window lengths differ from the settings."""


@dataclass(frozen=True)
class Settings:
    """Configuration for the panel and the backtest."""

    observation_days: int = OBSERVATION_DAYS
    horizon_days: int = HORIZON_DAYS
    embargo_days: int = 0
    min_train_cutoffs: int = 1
    learners: Sequence[Learner] = CANDIDATE_LEARNERS


class Workspace:
    """Output tables and models stored under one folder.

    ``source`` supplies the raw lines. It is only called when the cleaned table has to be built.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Callable[["Workspace"], DataFrame] | None = None,
        settings: Settings = Settings(),
    ):
        self.spark = spark
        self.folder = folder
        self.source = source
        self.settings = settings

        self.rejected_workbooks = CsvTable(
            spark, f"{folder}/rejected_workbooks", schemas.REJECTED_WORKBOOKS
        )
        self.accepted_records = StoredTable(
            spark, f"{folder}/accepted_records", schemas.RAW_LINES
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINED_RECORDS
        )
        self.cleaned_lines = KeyedTable(
            spark, f"{folder}/cleaned_lines", schemas.CLEAN_LINES, ["invoice_no"]
        )
        self.change_log = AppendOnlyTable(
            spark, f"{folder}/change_log", schemas.INVOICE_CHANGES, "invoice_no"
        )
        self.panel = GzippedCsvTable(spark, f"{folder}/panel", schemas.PANEL)
        self.predictions = GzippedCsvTable(
            spark, f"{folder}/predictions", schemas.PREDICTIONS
        )
        self.fold_metrics = CsvTable(
            spark, f"{folder}/fold_metrics", schemas.FOLD_METRICS
        )
        self.model_summary = CsvTable(
            spark, f"{folder}/model_summary", schemas.MODEL_SUMMARY
        )
        self.final_model = StoredModel(spark, f"{folder}/final_model")
        self.serving_model = ServingModel(spark, f"{folder}/serving_model")
        self.baseline_metrics = CsvTable(
            spark, f"{folder}/baseline_metrics", schemas.BASELINE_METRICS
        )
        self.baseline_summary = CsvTable(
            spark, f"{folder}/baseline_summary", schemas.BASELINE_SUMMARY
        )
        self.feature_importance = CsvTable(
            spark, f"{folder}/feature_importance", schemas.FEATURE_IMPORTANCE
        )
        self.segment_metrics = CsvTable(
            spark, f"{folder}/segment_metrics", schemas.SEGMENT_METRICS
        )

    def export(self, name: str, report: DataFrame) -> DataFrame:
        """Write an additional report as CSV and return the stored data."""
        return CsvTable(self.spark, f"{self.folder}/{name}", report.schema).write(
            report
        )
