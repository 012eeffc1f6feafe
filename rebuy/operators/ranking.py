"""Exact ranks and running totals for arbitrarily large or skewed groups.

A window partitioned only by the group key would send an entire cutoff, model or wholesale account to a
single task. Instead, rows are range-partitioned into *slices*. The small set of per-slice totals is
accumulated into offsets, so the row-level window never spans more than one slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.sources.folders import materialize


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into evenly sized slices and add ``slice_no``, non-decreasing along ``order_by``.

    Range boundaries are randomly sampled, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )


def assign_bounded_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Like ``assign_range_slices``, but cap each slice at ``max_rows`` rows. Slice numbers are not consecutive."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    slice_no = F.call_function("div", F.monotonically_increasing_id(), F.lit(max_rows))
    return materialize(sorted_df.withColumn("slice_no", slice_no))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. ``order_by`` should produce few ties.

    Each entry of ``sums`` adds ``<name>_before``, the sum over strictly preceding rows, and
    ``<name>_total``, the sum over the group. Each entry of ``maxima`` adds ``<name>_before``, the
    maximum over strictly preceding rows.
    """
    maxima = maxima or {}
    slice_key = [*by, "slice_no"]
    sliced = assign_range_slices(df, by, order_by)

    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
        .select(
            *slice_key,
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
            *(
                _zero_if_null(F.sum(name).over(preceding_slices)).alias(
                    f"{name}_before"
                )
                for name in sums
            ),
            *(
                F.max(name).over(preceding_slices).alias(f"{name}_before")
                for name in maxima
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        f"{name}_before": F.col(f"{name}_before")
        + _zero_if_null(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    } | {
        f"{name}_before": F.greatest(
            f"{name}_before", F.max(value).over(preceding_rows)
        )
        for name, value in maxima.items()
    }
    return sliced.join(offsets, slice_key).withColumns(running_cols).drop("slice_no")


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``rows_total``, the group size."""
    running_counts = with_running_totals(df, by, order_by, {"rows": F.lit(1)})
    return running_counts.withColumn("position", F.col("rows_before") + 1).drop(
        "rows_before"
    )


def ceil_percent_of(count: Column, percent: int) -> Column:
    """Return ``ceil(count * percent / 100)`` using exact integer arithmetic."""
    return F.call_function("div", count * percent + 99, F.lit(100))


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
