"""Shared query inputs: cleaned lines, the panel, labelled scores and workspaces."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rebuy.learning.folds import materialize_by_cutoff
from rebuy.operators.calendar import Calendar, training_calendar
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.panel import build_panel
from rebuy.operators.scores import filter_labelled_scores
from rebuy.plans.ingest import import_workbooks
from rebuy.plans.workspace import Settings, Workspace
from rebuy.sources import folders
from rebuy.sources.tables import read_table, table_path
from rebuy.sources.workbooks import unpack_uploads


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the main shop's invoice lines without persisting them."""
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def load_lines_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    """Return the cleaned lines and their calendar of usable month-end cutoffs."""
    lines = cleaned_lines(spark, data_dir)
    return lines, training_calendar(lines)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel lazily for queries that read it once, so Spark can prune unused columns."""
    return build_panel(*load_lines_and_calendar(spark, data_dir))


def materialize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the panel to a scratch table for queries that read it repeatedly."""
    return materialize_by_cutoff(panel(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, labelled historical scores from external models."""
    return filter_labelled_scores(read_table(spark, data_dir, "score_history"))


def create_workspace(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Workspace:
    """Create an empty scratch workspace with the main shop's invoice lines as its source."""
    return Workspace(
        spark,
        folders.new_scratch_path(spark, "workspace"),
        partial(_read_shop_lines, data_dir),
        settings,
    )


def get_shop_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the main shop's workspace, used to share outputs between experiment stages.

    It is scoped to the Spark session and keyed by a fingerprint of the current input files.
    """
    return Workspace(
        spark,
        _stage_folder(spark, data_dir, "invoice_lines"),
        partial(_read_shop_lines, data_dir),
    )


def get_workbook_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return the shared workspace for uploaded workbooks, which are read as files from a folder."""
    return Workspace(
        spark,
        _stage_folder(spark, data_dir, "invoice_workbooks"),
        partial(_import_uploaded_lines, data_dir),
    )


def _stage_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{folders.get_scratch_root(spark)}/stages-{folders.fingerprint(spark, table_path(data_dir, table))}"


def _read_shop_lines(data_dir: str, workspace: Workspace) -> DataFrame:
    return read_table(workspace.spark, data_dir, "invoice_lines")


def _import_uploaded_lines(data_dir: str, workspace: Workspace) -> DataFrame:
    spark = workspace.spark
    files = unpack_uploads(
        read_table(spark, data_dir, "invoice_workbooks"),
        folders.new_scratch_path(spark, "uploads"),
    )
    return import_workbooks(workspace, files)
