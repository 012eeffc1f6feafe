"""Cleaning stage: build the cleaned table from raw inputs and merge changes into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.changes import distinct_changes, highest_revisions, standing_lines
from rebuy.operators.cleaning import clean_lines
from rebuy.plans.workspace import MissingSourceError, Workspace
from rebuy.sources import csv_records, workbooks
from rebuy.sources.folders import materialize


def import_workbooks(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Read each workbook once, record the rejected files and return the raw lines of the valid ones."""
    sheet_rows = workbooks.extract_sheet_rows(files)
    workspace.rejected_workbooks.write(workbooks.rejected_workbooks(sheet_rows))
    return workbooks.parse_workbook_lines(sheet_rows)


def import_csv_records(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Write valid records as raw lines, quarantine bad records and return all records with their status."""
    is_bad = F.col("status").isin(*csv_records.BAD_STATUSES)
    parsed = materialize(
        csv_records.parse_records(records).withColumn(
            "raw_text", F.when(is_bad, F.col("raw_text"))
        )
    )
    workspace.accepted_records.write(parsed.filter(F.col("status") == "ok"))
    workspace.quarantine.write(parsed.filter(is_bad))
    return parsed.drop("file_name", "raw_text")


def load_or_build_clean_lines(workspace: Workspace, force: bool = False) -> DataFrame:
    """Load the cleaned table, building it from the workspace's source if it is missing or ``force`` is set."""
    if force or not workspace.cleaned_lines.exists():
        if workspace.source is None:
            raise MissingSourceError(
                f"{workspace.folder} needs a source of raw lines to build its cleaned table."
            )
        return workspace.cleaned_lines.write(clean_lines(workspace.source(workspace)))
    return workspace.cleaned_lines.read()


def merge_changes(workspace: Workspace, changes: DataFrame) -> None:
    """Apply invoice-level upserts and deletes to the cleaned table.

    Changes are appended to the change log first, then each affected invoice is rebuilt from its full log.
    Revisions may therefore arrive in parts, duplicated or out of order, and an interrupted merge is safe to retry.
    """
    if not workspace.cleaned_lines.exists():
        load_or_build_clean_lines(workspace)
    changed_keys = (
        workspace.change_log.append(distinct_changes(changes))
        .select("invoice_no")
        .distinct()
    )
    workspace.cleaned_lines.replace(
        standing_lines(workspace.change_log.read_keys(changed_keys)), keys=changed_keys
    )
    workspace.change_log.compact(highest_revisions)
