"""Shared streaming infrastructure: file sources, checkpointing and replay of stored tables.

None of the jobs uses a watermark. Invoices arrive weeks late and must still be counted, so results depend
only on which rows have arrived, never on arrival order or micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rebuy.sources import folders


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int = 1000
) -> DataFrame:
    """Stream the Parquet files under a folder, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    )
    return reader.parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core when starting a stream, unless the session sets a partition count.

    Spark cannot coalesce state partitions, so its default of 200 suits neither a laptop nor a large cluster.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


class StreamingJob(ABC):
    """Base class for resumable streaming jobs that store their output and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process all available data and then stop."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _configure_state_partitions(self.spark):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(
    job: StreamingJob, *tables: DataFrame, num_deliveries: int = 3, run_length: int = 64
) -> DataFrame:
    """Replay entire stored tables through a new job and return its result, as a backfill or a test run.

    Runs of ``run_length`` rows are assigned to deliveries round-robin, so most rows arrive late. The job stops
    after the first delivery and restarts from its checkpoint to process the rest.
    """
    spark = job.spark
    staging_dir = folders.new_scratch_path(spark, "replay")
    pending_dirs = [
        f"{staging_dir}/waiting-{table_index}" for table_index in range(len(tables))
    ]
    input_dirs = [
        folders.make_folder(spark, f"{staging_dir}/inbox-{table_index}")
        for table_index in range(len(tables))
    ]
    delivery_id = F.floor(F.monotonically_increasing_id() / run_length) % num_deliveries
    for table, pending_dir in zip(tables, pending_dirs):
        table.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            pending_dir
        )

    for delivery_ids in (range(1), range(1, num_deliveries)):
        streams = []
        for table, pending_dir, input_dir in zip(tables, pending_dirs, input_dirs):
            file_counts = [
                _deliver_files(
                    spark, f"{pending_dir}/delivery={i}", f"{input_dir}/delivery-{i}"
                )
                for i in delivery_ids
            ]
            streams.append(
                read_parquet_stream(
                    spark, input_dir, table.schema, max_files=max([1, *file_counts])
                )
            )
        job.catch_up(*streams)
    return job.result()


def _deliver_files(spark: SparkSession, source: str, target: str) -> int:
    files = folders.list_names(spark, source)
    if files:
        folders.move(spark, source, target)
    return len(files)
