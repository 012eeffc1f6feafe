"""Test output persistence, reuse and failure recovery in the experiment stages."""

import time
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from rebuy.functions.customers import segment
from rebuy.learning.learners import Logistic
from rebuy.operators.panel import build_panel
from rebuy.plans.ingest import load_or_build_clean_lines, merge_changes
from rebuy.plans.workspace import Settings, Workspace
from rebuy.queries import inputs
from tests.builders import (
    FAST_LEARNERS,
    change_row,
    make_line,
    collect_sorted_rows,
    table,
)
from tests.compare import to_pandas

QUICK_SETTINGS = Settings(learners=FAST_LEARNERS, min_train_cutoffs=4)
LINES = [
    make_line(f"{customer}{month:02}", f"2024-{month:02}-10 09:00", customer)
    for customer in range(1, 7)
    for month in range(1, 11, customer)
]


def create_workspace(spark, workspace_dir, lines=LINES):
    raw_lines = table(spark, "invoice_lines", lines)
    return Workspace(
        spark, str(workspace_dir), lambda _: raw_lines, Settings(learners=[Logistic()])
    )


def simulate_interrupted_write(output):
    """Create a partially written output version containing dummy data."""
    version_dir = Path(output.next_path())
    version_dir.mkdir(parents=True)
    (version_dir / "part-00000.csv").write_text("customer_id,cutoff_date\n1,2000-01-")


def test_merge_handles_partial_duplicate_and_out_of_order_revisions(spark, tmp_path):
    workspace = create_workspace(
        spark,
        tmp_path,
        [
            make_line(invoice_no, None)
            for invoice_no in ("1", "1", "2", "3", "4", "4", "c5")
        ],
    )
    batches = [
        [
            change_row(1, 2, make_line(" 1", None, quantity=21)),
            change_row(2, 2, make_line("2", None), is_void=True),
        ],
        [
            change_row(3, 1, make_line("1", None, quantity=11)),
            change_row(4, 1, make_line("2", None)),
        ],
        [
            change_row(1, 2, make_line(" 1", None, quantity=21)),
            change_row(6, 2, make_line("1\t", None, quantity=21)),
        ],
        [
            change_row(7, 1, make_line("C5", None, quantity=-1)),
            change_row(5, 1, make_line("3", None, customer_id=None)),
        ]
        * 2,
    ]
    for changes in batches:
        merge_changes(workspace, table(spark, "invoice_changes", changes))
        simulate_interrupted_write(workspace.cleaned_lines)
    expected = [("1", 21), ("1", 21), ("4", 1), ("4", 1), ("C5", -1), ("c5", 1)]
    assert (
        collect_sorted_rows(
            load_or_build_clean_lines(workspace), "invoice_no", "quantity"
        )
        == expected
    )
