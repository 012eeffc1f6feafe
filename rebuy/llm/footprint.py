"""Session settings that reduce memory and disk usage across a chain of materialized steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    # By default, a step's shuffle files stay on disk until garbage collection finds them unreferenced.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each Arrow batch exist while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# For steps that write mostly hashes, where Parquet would build dictionaries only to discard them.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}
# For aggregations on nearly unique keys, which always miss the small first-level hash map.
HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


@contextmanager
def small_footprint(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the low-footprint settings and ``extra_settings``, skipping any already set on the session."""
    settings = {**_SETTINGS, **(extra_settings or {})}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
