"""Versioned job outputs that cannot be corrupted by an interrupted write.

An output is a directory of numbered versions. Every write creates a new version, and only versions committed
with a ``_SUCCESS`` marker are read. A job can therefore overwrite a table it is reading, concurrent readers
keep a consistent view, and nothing is deleted. After each commit, uncommitted versions left by interrupted
writes are moved to an ``_unfinished`` directory next to the output. Each output assumes a single writer.
"""

import posixpath
from collections.abc import Iterator
from itertools import takewhile

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rebuy.schemas import MODEL_CARD, STRING
from rebuy.sources import folders

SUCCESS_MARKER = "_SUCCESS"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in the data, so quoted empty strings are not read as null.
_CSV_READ_OPTIONS = {"nullValue": "\x00", "mode": "FAILFAST"}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Gzip files are not splittable, so cap the number of rows per file.
GZIP_FILE_ROWS = 500_000


def save_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory. Defaults to Zstandard to save space, since old versions are retained."""
    rows.write.parquet(
        path,
        compression=rows.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        ),
    )


def save_csv(rows: DataFrame, path: str, **options: str | int) -> None:
    """Write CSV files with a header to a new directory."""
    rows.write.options(**_CSV_DIALECT, **options).csv(path)


def load_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read CSV files written by ``save_csv``, preserving values exactly."""
    has_string_columns = any(field.dataType == STRING for field in schema)
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, **_CSV_READ_OPTIONS, multiLine=has_string_columns)
        .csv(path)
    )


class StoredOutput:
    """Base class for an output stored as numbered version directories, such as ``v000003-full``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_finished: set[str] = set()

    def exists(self) -> bool:
        """Return whether any version is committed."""
        return any(self._finished())

    def is_current(self) -> bool:
        """Return whether the most recent write was committed. False if there is none or it was interrupted."""
        versions = self._started()
        return bool(versions) and self._is_finished(versions[-1])

    def is_built_after(self, source: "StoredOutput") -> bool:
        """Return whether this output and its upstream ``source`` are both current and this one is at least as recent."""
        return (
            self.is_current()
            and source.is_current()
            and self.finished_at() >= source.finished_at()
        )

    def finished_at(self) -> int:
        """Return the latest commit time in epoch milliseconds."""
        return folders.get_modification_time(
            self.spark, f"{self.latest_path()}/{SUCCESS_MARKER}"
        )

    def next_path(self, label: str = "full") -> str:
        """Return the path for the next version."""
        return f"{self.path}/v{self._next_number():06d}-{label}"

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        for version in self._finished():
            return version
        raise FileNotFoundError(f"No finished version in {self.path}")

    @staticmethod
    def _number(version: str) -> int:
        return int(version.rpartition("/v")[2].partition("-")[0])

    def _next_number(self) -> int:
        return max(map(self._number, self._started()), default=0) + 1

    def _started(self) -> list[str]:
        names = folders.list_names(self.spark, self.path)
        versions = [
            name
            for name in names
            if name[0] == "v" and name[1:].partition("-")[0].isdigit()
        ]
        return sorted((f"{self.path}/{name}" for name in versions), key=self._number)

    def _is_finished(self, version: str) -> bool:
        if version not in self._known_finished and folders.exists(
            self.spark, f"{version}/{SUCCESS_MARKER}"
        ):
            self._known_finished.add(version)
        return version in self._known_finished

    def _finished(self) -> Iterator[str]:
        """Iterate over committed versions, newest first, checking their success markers lazily."""
        return filter(self._is_finished, reversed(self._started()))

    def _layers(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot and the incremental versions committed after it."""
        incremental_paths = []
        for version in self._finished():
            if version.endswith("-full"):
                return version, incremental_paths
            incremental_paths.append(version)
        return None, incremental_paths

    def _mark_finished(self, version: str) -> None:
        folders.touch(self.spark, f"{version}/{SUCCESS_MARKER}")
        self._known_finished.add(version)
        parent, name = posixpath.split(self.path)
        for uncommitted_path in takewhile(
            lambda path: not self._is_finished(path), reversed(self._started()[:-1])
        ):
            folders.archive_path(
                self.spark,
                uncommitted_path,
                posixpath.join(parent, "_unfinished", name),
            )


class StoredModel(StoredOutput):
    """A versioned fitted pipeline, including its feature order and any scaling."""

    def write(self, model: PipelineModel) -> None:
        """Save a new version."""
        version = self.next_path()
        model.write().save(version)
        self._mark_finished(version)

    def read(self) -> PipelineModel:
        """Load the latest committed version."""
        return PipelineModel.load(self.latest_path())


class ServingModel(StoredOutput):
    """A fitted pipeline and the model card holding its threshold, committed together atomically."""

    def write(self, model: PipelineModel, card: DataFrame) -> None:
        """Save a new version."""
        version = self.next_path()
        model.write().save(f"{version}/model")
        save_csv(card.select(*MODEL_CARD.names), f"{version}/card")
        self._mark_finished(version)

    def read(self) -> PipelineModel:
        """Load the latest committed version."""
        return PipelineModel.load(f"{self.latest_path()}/model")

    def card(self) -> DataFrame:
        """Return the latest model card: one row with the model's name, training rows and threshold."""
        return load_csv(self.spark, MODEL_CARD, f"{self.latest_path()}/card")


class StoredTable(StoredOutput):
    """A table written as full snapshots, in Parquet unless a subclass overrides the format."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, projected to the schema's columns, and return the stored data."""
        return self._store(rows, "full")

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load(self.latest_path())

    def _store(self, rows: DataFrame, label: str) -> DataFrame:
        version = self.next_path(label)
        self._save(rows.select(*self.schema.names), version)
        self._mark_finished(version)
        return self._load(version)

    def _save(self, rows: DataFrame, version: str) -> None:
        save_parquet(rows, version)

    def _load(self, version: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version)


class CsvTable(StoredTable):
    """A table stored as CSV with a header, for outputs read by people and external tools."""

    def _save(self, rows: DataFrame, version: str) -> None:
        save_csv(rows, version)

    def _load(self, version: str) -> DataFrame:
        return load_csv(self.spark, self.schema, version)


class GzippedCsvTable(CsvTable):
    """A table stored as ``.csv.gz``, for outputs that scale with customer count. Also reads uncompressed versions."""

    def _save(self, rows: DataFrame, version: str) -> None:
        save_csv(rows, version, **_FAST_GZIP_OPTIONS, maxRecordsPerFile=GZIP_FILE_ROWS)
