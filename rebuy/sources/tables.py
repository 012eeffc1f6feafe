"""Helpers for reading input tables and building small DataFrames from driver-side settings or results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rebuy.schemas import HEADERS, INPUT_TABLES, RAW_LINES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from an external Parquet export that uses either the raw column names or the sheet headers.

    Values are cast to the raw schema, so IDs may be floats and timestamps strings. Failed casts become null.
    """
    export_df = spark.read.parquet(path).withColumnsRenamed(
        dict(zip(HEADERS, RAW_LINES.names))
    )
    return export_df.select(
        *(
            export_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in RAW_LINES
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow so the planner knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parse_partitions(df: DataFrame) -> int:
    """Return the partition count for repartitioning a scan when parsing costs far more than the shuffle."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
