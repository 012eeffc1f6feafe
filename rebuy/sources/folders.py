"""Hadoop FileSystem helpers and scratch storage for intermediate tables."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def archive_path(spark: SparkSession, path: str, archive_dir: str) -> None:
    """Move a file or directory into ``archive_dir`` under a unique name, so readers no longer pick it up."""
    move(
        spark,
        path,
        f"{make_folder(spark, archive_dir)}/{posixpath.basename(path)}-{uuid.uuid4().hex}",
    )


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the path, size and modification time of a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    hash_input = f"{status.getPath().toString()}#{size}-{status.getModificationTime()}"
    return uuid.uuid5(uuid.NAMESPACE_URL, hash_input).hex


def get_scratch_root(spark: SparkSession) -> str:
    """Return this session's scratch directory under ``spark.checkpoint.dir``. It is deleted on application exit."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = make_folder(
                spark,
                f"{checkpoint_dir or _default_scratch_dir(spark)}/rebuy-{uuid.uuid4().hex}",
            )
            fs, hadoop_path = _resolve_hadoop_path(spark, _run_folders[run_key])
            fs.deleteOnExit(hadoop_path)
    return f"{_run_folders[run_key]}/{spark._jsparkSession.sessionUUID()}"


def _default_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return sc.getCheckpointDir() or f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so iterative jobs can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning and has a known size.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "table"), partition_by
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` that writes to a new scratch directory, deleted when the block exits."""
    temp_dir = make_folder(spark, new_scratch_path(spark, "tables"))
    try:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*df.columns) if partition_by else reloaded_df


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized table, its row count and the count matching each condition, using a single job."""
    observation = Observation()
    metrics = [
        F.count_if(condition).alias(f"count_{i}")
        for i, condition in enumerate((F.lit(True), *conditions))
    ]
    return materialize(df.observe(observation, *metrics)), *observation.get.values()
