"""Streaming jobs that maintain the cleaned invoice lines table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rebuy.operators.cleaning import clean_lines
from rebuy.plans.ingest import load_or_build_clean_lines, merge_changes
from rebuy.plans.workspace import Workspace
from rebuy.schemas import CLEAN_LINES
from rebuy.streaming.jobs import StreamingJob


class CleanLines(StreamingJob):
    """Cleans incoming raw lines and appends them to a table. The file sink's log guarantees exactly-once writes."""

    def writer(self, raw_lines: DataFrame) -> DataStreamWriter:
        return (
            clean_lines(raw_lines)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/lines")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_LINES).parquet(f"{self.folder}/lines")


class InvoiceUpserts(StreamingJob):
    """Merges the change feed into a workspace's cleaned table. The merge is idempotent, so replays are safe."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.spark, f"{workspace.folder}/invoice_upserts")
        self.workspace = workspace
        load_or_build_clean_lines(workspace)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        return changes.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self.workspace.cleaned_lines.read()

    def _merge(self, changes: DataFrame, _batch_id: int) -> None:
        merge_changes(self.workspace, changes)
        self.workspace.cleaned_lines.compact()
