"""Helpers for comparing Spark results with DuckDB or pandas, ignoring row order."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rebuy.schemas import INPUT_TABLES
from rebuy.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    float_columns = [name for name in df.columns if df[name].dtype.kind == "f"]
    exact_columns = [name for name in df.columns if name not in float_columns]
    df = df.reset_index(drop=True)
    sorted_index = (
        df.round(dict.fromkeys(float_columns, 6))
        .sort_values(exact_columns + float_columns)
        .index
    )
    return df.loc[sorted_index].reset_index(drop=True)


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas. A pandas DataFrame is returned unchanged."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pandas() if isinstance(data, pa.Table) else data


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, comparing numbers within ``tolerance``."""
    actual = to_pandas(actual)
    expected = to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(
        _sort_rows(actual),
        _sort_rows(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that rows, column types and null counts match the result of the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual, expected)
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
