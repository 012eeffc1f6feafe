"""Versioned tables that support appends and upserts without the full rewrite plain Parquet would need."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebuy.operators.joins import lookup_join
from rebuy.schemas import BOOLEAN, INT, build_schema
from rebuy.sources import folders
from rebuy.sources.stored import SUCCESS_MARKER, StoredTable
from rebuy.sources.tables import create_literal_df

# Compact a table after this many incremental writes to keep reads fast.
COMPACTION_INTERVAL = 32
# Number of hash buckets in an append-only table, which bounds the IN list of a key lookup.
NUM_BUCKETS = 4096


class AppendOnlyTable(StoredTable):
    """An append-only Parquet table with idempotent micro-batch writes.

    Rows are sorted by the ``time`` columns and then by a hash bucket of ``key``, so readers can use
    Parquet statistics to skip irrelevant time ranges and buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        time: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self._order = [*time, "bucket"]

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` unless ``batch_id`` is already committed, and return the stored batch."""
        if batch_id is None:
            return self._store(rows, "rows")
        batch_versions = [
            version
            for version in self._started()
            if version.endswith(f"-batch{batch_id}")
        ]
        batch_versions = list(filter(self._is_finished, batch_versions))
        return (
            self._load(batch_versions[0])
            if batch_versions
            else self._store(rows, f"batch{batch_id}")
        )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan().drop("bucket")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the distinct ``keys``, scanning only their buckets."""
        bucket_counts = dict(keys.groupBy(self._bucket()).count().collect())
        pruned_df = (
            self._scan()
            .filter(f"bucket IN ({', '.join(map(str, sorted(bucket_counts) or [-1]))})")
            .drop("bucket")
        )
        return lookup_join(
            pruned_df,
            keys,
            [self.key],
            "left_semi",
            lookup_rows=sum(bucket_counts.values()),
        )

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        min_appends: int = COMPACTION_INTERVAL,
    ) -> None:
        """Rewrite the table with ``merge_fn`` applied once at least ``min_appends`` appends have accumulated."""
        if len(self._layers()[1]) >= min_appends:
            self.write(
                merge_fn(self.read())
                .withColumn("bucket", self._bucket())
                .repartitionByRange(*self._order)
            )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(NUM_BUCKETS)).cast("int")

    def _scan(self) -> DataFrame:
        snapshot_path, append_paths = self._layers()
        return self.spark.read.schema(build_schema(self.schema, bucket=INT)).parquet(
            *filter(None, [snapshot_path, *append_paths])
        )

    def _save(self, rows: DataFrame, version: str) -> None:
        super()._save(
            rows.withColumn("bucket", self._bucket()).sortWithinPartitions(
                *self._order
            ),
            version,
        )


class KeyedTable(StoredTable):
    """A merge-on-read Parquet table that supports upserts and deletes by key.

    Each change is stored as a patch next to the latest snapshot, so write cost scales with the change
    rather than the table. For each key, readers see the rows from the latest patch containing that key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys, and delete any ``keys`` absent from ``rows``."""
        patch_df = rows.select(*self.schema.names, F.lit(True).alias("is_row"))
        if keys is not None:
            tombstones_df = keys.select(*self.key, F.lit(False).alias("is_row"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = self.next_path("patch")
        patch_df.withColumn("patch_no", F.lit(self._number(version))).write.parquet(
            version
        )
        self._mark_finished(version)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        snapshot_path, patch_paths = self._layers()
        if not patch_paths:
            return (
                self._load(snapshot_path)
                if snapshot_path
                else create_literal_df(self.spark, [], self.schema)
            )
        patches_df = self._load_patches(patch_paths)
        latest_patch_df = patches_df.groupBy(*self.key).agg(
            F.max("patch_no").alias("patch_no")
        )
        if len(patch_paths) > 1:
            patches_df = lookup_join(
                patches_df, latest_patch_df, [*self.key, "patch_no"], "left_semi"
            )
        current_df = patches_df.filter("is_row").select(*self.schema.names)
        if snapshot_path:
            current_df = current_df.unionByName(
                lookup_join(
                    self._load(snapshot_path), latest_patch_df, self.key, "left_anti"
                )
            )
        return current_df

    def rewritten_at(self) -> int:
        """Return the commit time of the latest snapshot in epoch milliseconds."""
        return folders.get_modification_time(
            self.spark, f"{self._layers()[0]}/{SUCCESS_MARKER}"
        )

    def changed_rows(self) -> DataFrame:
        """Return every row added, replaced or deleted by a patch since the latest snapshot."""
        snapshot_path, patch_paths = self._layers()
        patches_df = self._load_patches(patch_paths)
        changed_df = patches_df.filter("is_row").select(*self.schema.names)
        if snapshot_path:
            keys = patches_df.select(*self.key).distinct()
            changed_df = changed_df.unionByName(
                lookup_join(self._load(snapshot_path), keys, self.key, "left_semi")
            )
        return changed_df

    def compact(self, min_patches: int = COMPACTION_INTERVAL) -> None:
        """Merge the patches into a new snapshot once at least ``min_patches`` have accumulated."""
        if len(self._layers()[1]) >= min_patches:
            self.write(self.read())

    def _load_patches(self, patch_paths: list[str]) -> DataFrame:
        return self.spark.read.schema(
            build_schema(self.schema, is_row=BOOLEAN, patch_no=INT)
        ).parquet(*patch_paths)
