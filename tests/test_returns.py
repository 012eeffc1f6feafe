"""Test return-to-sale matching against a reference implementation with one LIFO stack per customer and product."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import GroupedData

from rebuy.operators.cleaning import clean_lines
from rebuy.operators.returns import match_returns
from rebuy.queries import features, inputs
from tests.builders import make_line, collect_sorted_rows, table


def _match_returns_lifo(lines_df) -> list[tuple]:
    transactions = defaultdict(list)
    for row in lines_df.dropna(subset="invoice_date").collect():
        if units := row.return_quantity or row.gross_quantity:
            transactions[
                row.customer_id, row.stock_code, row.is_return, row.invoice_no
            ].append((row.invoice_date, units))
    stacks, matches = defaultdict(list), []
    totals = [
        (min(entries)[0], *key[2:], key[:2], sum(units for _, units in entries))
        for key, entries in transactions.items()
    ]
    for invoiced_at, is_return, invoice_no, group_key, units in sorted(totals):
        stack, allocations = stacks[group_key], []
        while is_return and units:
            sale_no, sold_at, available = stack.pop() if stack else (None, None, units)
            allocated = min(available, units)
            allocations.append(
                (sale_no, allocated, sold_at and (invoiced_at - sold_at).days)
            )
            stack += [(sale_no, sold_at, available - allocated)] * (
                available > allocated
            )
            units -= allocated
        stack += [(invoice_no, invoiced_at, units)] * (units > 0)
        matches += [
            (*group_key, invoice_no, part_no, invoiced_at, *allocation)
            for part_no, allocation in enumerate(allocations, 1)
        ]
    return sorted(matches, key=repr)


def test_returns_match_latest_sales_first_and_keep_unmatched_quantity(spark):
    lines = [
        make_line("1", "2024-01-01", quantity=5),
        make_line("2", "2024-01-10", quantity=2),
        make_line("3", "9999-03-01"),
    ]
    lines += [
        make_line("C4", "2024-01-10", quantity=-3),
        make_line("C5", "2024-02-01 12:00", quantity=-6),
    ]
    first_return_at = datetime(2024, 1, 10)
    second_return_at = datetime(2024, 2, 1, 12)
    assert collect_sorted_rows(
        match_returns(clean_lines(table(spark, "invoice_lines", lines)))
    ) == [
        (1, "A", "C4", 1, first_return_at, "2", 2, 0),
        (1, "A", "C4", 2, first_return_at, "1", 1, 9),
        (1, "A", "C5", 1, second_return_at, "1", 4, 31),
        (1, "A", "C5", 2, second_return_at, None, 2, None),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_matches_reference_on_full_tables(spark, request, many_slices, tables):
    input_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        features.match_returns(spark, input_dir)
    ) == _match_returns_lifo(inputs.cleaned_lines(spark, input_dir))


def test_matches_reference_when_hot_key_spans_all_slices(spark, many_slices):
    rng = random.Random(1)
    return_flags = [
        rng.random() < rate
        for rate in (0.6, 0.2, 0.1, 0.5, 0.8, 0.3, 0.9, 0.9, 0.4)
        for _ in range(150)
    ]
    lines = [
        make_line(
            f"{'C' * is_return}{i}",
            f"{2000 + i // 60}-{i // 5 % 12 + 1:02}-01",
            quantity=rng.randint(1, 9),
        )
        for i, is_return in enumerate(return_flags)
    ]
    cleaned_df = clean_lines(table(spark, "invoice_lines", lines))
    assert collect_sorted_rows(match_returns(cleaned_df)) == _match_returns_lifo(
        cleaned_df
    )
    assert match_returns(cleaned_df.where("is_return = 0")).isEmpty()


def test_apply_in_pandas_group_size_is_bounded_with_few_partitions(spark, monkeypatch):
    max_group_sizes = []
    apply_in_pandas = GroupedData.applyInPandas

    def apply_in_pandas_spy(grouped_data, *args):
        max_group_sizes.append(
            max(group["count"] for group in grouped_data.count().collect())
        )
        return apply_in_pandas(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInPandas", apply_in_pandas_spy)
    monkeypatch.setattr("rebuy.operators.returns.SLICE_ROWS", 32)
    raw_df = spark.range(1500).selectExpr(
        "concat(if(pmod(hash(id), 5) < 2, 'C', ''), id) AS invoice_no",
        "'A' AS stock_code",
        "'' AS description",
        "id % 7 + 1 AS quantity",
        "timestamp_ntz '2024-01-01 10:00:00' + make_dt_interval(int(id % 331)) AS invoice_date",
        "1D AS unit_price",
        "if(id < 600, 1, id % 200 + 2) AS customer_id",
        "'' AS country",
    )
    cleaned_df = clean_lines(raw_df)
    assert collect_sorted_rows(match_returns(cleaned_df)) == _match_returns_lifo(
        cleaned_df
    )
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 64
