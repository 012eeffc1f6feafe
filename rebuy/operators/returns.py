"""Match returned units to their original sales in last-in, first-out (LIFO) order.

A customer's sales of a product form a stack that returns consume. One account may have more sales than fit
in a task, so transactions are split into slices and first matched within each slice. This leaves each slice
with unmatched returns followed by unmatched sales. Matching only their totals gives the units to allocate
between each pair of slices, and each pair is then resolved in its own task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.clock import full_days_between
from rebuy.operators.joins import lookup_join
from rebuy.operators.ranking import assign_bounded_slices
from rebuy.session import pickle_modules_by_value
from rebuy.sources.folders import materialize

pickle_modules_by_value(__name__)

# Maximum transactions per slice. A cross-slice match holds the rows of at most two slices.
SLICE_ROWS = 65_536

_MATCH_KEY = ["customer_id", "stock_code"]
_SORT_COLUMNS = ["booked_at", "is_return", "invoice_no"]
_MATCH_KEY_SCHEMA = "customer_id long, stock_code string"
# Timestamps are passed as strings, which sort in the same order and avoid pandas' limited timestamp range.
_MATCH_SCHEMA = (
    f"{_MATCH_KEY_SCHEMA}, slice_no long, is_return int, invoice_no string, booked_at string, units long, "
    "sale_invoice_no string, sold_at string"
)
_SLICE_MATCH_SCHEMA = f"{_MATCH_KEY_SCHEMA}, return_slice long, sale_slice long, width long, return_offset long, sale_offset long"


def match_returns(lines: DataFrame) -> DataFrame:
    """Emit the matched ``units`` per return and sale, plus a final row with a null sale for any unmatched units.

    Dated lines are grouped by invoice, customer and product into sales and returns, using their earliest timestamp.
    A return matches sales at or before its timestamp, latest first, and each unit is matched at most once.
    """
    units = F.when(F.col("is_return") == 1, F.col("return_quantity")).otherwise(
        F.col("gross_quantity")
    )
    valid_lines = lines.where(F.col("invoice_date").isNotNull() & (units > 0))
    return_keys = materialize(
        valid_lines.where("is_return = 1").select(*_MATCH_KEY).distinct()
    )
    transactions = (
        lookup_join(valid_lines, return_keys, _MATCH_KEY, "left_semi")
        .groupBy(*_MATCH_KEY, "is_return", "invoice_no")
        .agg(
            F.min("invoice_date").cast("string").alias("booked_at"),
            F.sum(units).alias("units"),
        )
    )
    sliced = assign_bounded_slices(transactions, _MATCH_KEY, _SORT_COLUMNS, SLICE_ROWS)
    local_matches = materialize(
        sliced.groupBy("slice_no").applyInPandas(_match_transactions, _MATCH_SCHEMA)
    )
    is_unmatched = F.col("sale_invoice_no").isNull()
    slice_pairs = _allocate_across_slices(local_matches.where(is_unmatched)).groupBy(
        "return_slice", "sale_slice"
    )

    lifo_window = Window.partitionBy(*_MATCH_KEY, "invoice_no").orderBy(
        F.desc("sold_at"), F.desc("sale_invoice_no")
    )
    return (
        local_matches.where(~is_unmatched)
        .unionByName(slice_pairs.applyInPandas(_match_transactions, _MATCH_SCHEMA))
        .withColumns(
            {
                name: F.col(name).cast("timestamp_ntz")
                for name in ("booked_at", "sold_at")
            }
        )
        .select(
            *_MATCH_KEY,
            F.col("invoice_no").alias("return_invoice_no"),
            F.row_number().over(lifo_window).alias("part_no"),
            F.col("booked_at").alias("returned_at"),
            "sale_invoice_no",
            "units",
            full_days_between(F.col("sold_at"), F.col("booked_at")).alias(
                "days_to_return"
            ),
        )
    )


def _allocate_across_slices(unmatched_df: DataFrame) -> DataFrame:
    """Allocate each transaction's unmatched units to slice pairs. Returns with no sale get ``sale_slice`` -1."""
    group_key = [*_MATCH_KEY, "slice_no", "is_return"]
    totals = unmatched_df.groupBy(*group_key).agg(F.sum("units").alias("units"))
    num_buckets = unmatched_df.count() // SLICE_ROWS + 1
    allocations = totals.groupBy(
        F.pmod(F.xxhash64(*_MATCH_KEY), F.lit(num_buckets))
    ).applyInPandas(_match_slice_totals, _SLICE_MATCH_SCHEMA)
    stacked_offsets = F.stack(
        F.lit(2),
        "return_slice",
        F.lit(1),
        "return_offset",
        "sale_slice",
        F.lit(0),
        "sale_offset",
    )
    unit_ranges = allocations.select(
        "*", stacked_offsets.alias("slice_no", "is_return", "low")
    )
    cumulative_units = F.sum("units").over(
        Window.partitionBy(*group_key).orderBy(*_SORT_COLUMNS)
    )
    return (
        unmatched_df.withColumn("reached", cumulative_units)
        .join(unit_ranges, group_key)
        .withColumn(
            "units",
            F.expr("least(reached, low + width) - greatest(reached - units, low)"),
        )
        .where("units > 0")
    )


def _match_lifo(
    transactions: pd.DataFrame, remaining: np.ndarray
) -> Iterator[Sequence[int]]:
    """Yield (return index, sale index, units) from sorted rows, iterating only over returns. Mutates ``remaining``."""
    group_ids = transactions.groupby(_MATCH_KEY, sort=False).ngroup().to_numpy()
    return_indices = np.flatnonzero(transactions["is_return"])
    stack, next_idx = [], 0
    for return_idx, group_start in zip(
        return_indices.tolist(),
        group_ids.searchsorted(group_ids[return_indices]).tolist(),
    ):
        if group_start >= next_idx:
            stack, next_idx = [], group_start
        stack.extend(range(next_idx, return_idx))
        next_idx = return_idx + 1
        while stack and remaining[return_idx]:
            units = min(remaining[return_idx], remaining[stack[-1]])
            remaining[[return_idx, stack[-1]]] -= units
            yield return_idx, stack[-1] if remaining[stack[-1]] else stack.pop(), units


def _match_transactions(transactions: pd.DataFrame) -> pd.DataFrame:
    """Return the LIFO matches, followed by each transaction's unmatched units with null sale columns."""
    transactions = transactions.sort_values([*_MATCH_KEY, *_SORT_COLUMNS])[
        [*_MATCH_KEY, "slice_no", *_SORT_COLUMNS, "units"]
    ]
    remaining = transactions["units"].to_numpy(copy=True)
    return_indices, sale_indices, units = (
        np.array(list(_match_lifo(transactions, remaining)), np.int64).reshape(-1, 3).T
    )
    unmatched_indices = np.flatnonzero(remaining)
    sales = transactions.reset_index(drop=True).reindex(
        np.append(sale_indices, np.full(len(unmatched_indices), -1))
    )
    return transactions.iloc[np.append(return_indices, unmatched_indices)].assign(
        units=np.append(units, remaining[unmatched_indices]),
        sale_invoice_no=sales["invoice_no"].to_numpy(object, na_value=None),
        sold_at=sales["booked_at"].to_numpy(object, na_value=None),
    )


def _match_slice_totals(totals: pd.DataFrame) -> pd.DataFrame:
    """Allocate each slice's unmatched returns to other slices' unmatched sales, with unit offsets in time order."""
    totals = totals.sort_values(
        [*_MATCH_KEY, "slice_no", "is_return"], ascending=[True, True, True, False]
    )
    total_units = totals["units"].to_numpy()
    slice_nos = totals["slice_no"].to_numpy()
    remaining = total_units.copy()
    allocations = [
        (
            return_idx,
            slice_nos[sale_idx],
            units,
            total_units[return_idx] - remaining[return_idx] - units,
            remaining[sale_idx],
        )
        for return_idx, sale_idx, units in _match_lifo(totals, remaining)
    ]
    unmatched_returns = np.flatnonzero(remaining * totals["is_return"])
    allocations += [
        (idx, -1, remaining[idx], total_units[idx] - remaining[idx], 0)
        for idx in unmatched_returns
    ]
    return_indices, *column_values = np.array(allocations, np.int64).reshape(-1, 5).T
    allocation_cols = dict(
        zip(("sale_slice", "width", "return_offset", "sale_offset"), column_values)
    )
    return (
        totals[_MATCH_KEY]
        .iloc[return_indices]
        .assign(return_slice=slice_nos[return_indices], **allocation_cols)
    )
