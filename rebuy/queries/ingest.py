"""Queries that read, clean and correct invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from rebuy.operators.cleaning import audit_cleaning, derive_missing_measures
from rebuy.plans.ingest import (
    import_csv_records,
    import_workbooks,
    load_or_build_clean_lines,
    merge_changes,
)
from rebuy.queries import inputs
from rebuy.sources import workbooks
from rebuy.sources.tables import read_table


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first sheet of each uploaded workbook into typed rows, recording and skipping invalid files."""
    return import_workbooks(
        inputs.create_workspace(spark, data_dir),
        read_table(spark, data_dir, "invoice_workbooks"),
    )


def rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded workbooks that failed validation, with the rejection reason."""
    return workbooks.rejected_workbooks(
        workbooks.validate_workbooks(read_table(spark, data_dir, "invoice_workbooks"))
    )


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point-of-sale record with its status and, if valid, its typed values; quarantine bad records."""
    return import_csv_records(
        inputs.create_workspace(spark, data_dir),
        read_table(spark, data_dir, "invoice_exports"),
    )


def clean_workbooks(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Load the cleaned workbook lines, building them if no complete table exists or ``force`` is set."""
    return load_or_build_clean_lines(
        inputs.get_workbook_workspace(spark, data_dir), force
    )


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Load the main shop's cleaned lines, building them if no complete table exists or ``force`` is set."""
    return load_or_build_clean_lines(inputs.get_shop_workspace(spark, data_dir), force)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of dropped lines by reason, and the data quality issues that remain after cleaning."""
    return audit_cleaning(read_table(spark, data_dir, "invoice_lines"))


def derive_legacy_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the return flag and the gross and return measures to lines from a legacy cleaning job."""
    return derive_missing_measures(read_table(spark, data_dir, "legacy_lines"))


def merge_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late-arriving, corrected and voided invoices into the cleaned table and return it."""
    workspace = inputs.create_workspace(spark, data_dir)
    merge_changes(workspace, read_table(spark, data_dir, "invoice_changes"))
    return workspace.cleaned_lines.read()
