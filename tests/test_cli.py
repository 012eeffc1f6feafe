"""Tests for running pipeline stages, streaming jobs and queries from the CLI."""

from datetime import datetime

import pandas as pd
import pytest

from rebuy.cli import main
from rebuy.plans.workspace import Workspace
from rebuy.schemas import HEADERS
from rebuy.sources.tables import table_path
from rebuy.streaming.customers import CustomerState
from tests.builders import (
    NAN,
    change_row,
    make_line,
    collect_sorted_rows,
    table,
    build_workbook,
)


@pytest.mark.parametrize("source", ["--workbooks", "--csv"])
def test_clean_reads_input_directory(spark, tmp_path, source):
    rows = [
        list(HEADERS),
        ["C1", "A", "mug", "-2", "2024-01-02 03:04:05", "1.5", "7.0", "X"],
    ]
    input_dir = tmp_path / "shop files"
    input_dir.mkdir()
    (input_dir / "january 1.xlsx").write_bytes(build_workbook(rows))
    (input_dir / "january 1.csv").write_text("\r\n".join(map(",".join, rows)))
    main(["clean", str(tmp_path / "out"), source, str(input_dir)])
    cleaned_df = Workspace(spark, str(tmp_path / "out")).cleaned_lines.read()
    assert collect_sorted_rows(cleaned_df, "customer_id", "return_amount") == [(7, 3.0)]


def test_clean_casts_loosely_typed_parquet_export(spark, tmp_path):
    export_rows = [
        (536365, 85123, "mug", 6, "2024-03-10 02:30:00", 2.5, customer_id, "X")
        for customer_id in (17850.0, NAN)
    ]
    pd.DataFrame(export_rows, columns=HEADERS).to_parquet(tmp_path / "export.parquet")
    main(["clean", str(tmp_path / "out"), "--lines", str(tmp_path / "export.parquet")])
    cleaned_df = Workspace(spark, str(tmp_path / "out")).cleaned_lines.read()
    assert collect_sorted_rows(
        cleaned_df, "invoice_no", "invoice_date", "customer_id"
    ) == [("536365", datetime(2024, 3, 10, 2, 30), 17850)]


def test_downstream_stages_require_only_workspace(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="needs a source"):
        main(["panel", str(tmp_path)])
    main(["clean", str(tmp_path), "--lines", table_path(odd_dir, "invoice_lines")])
    main(["panel", str(tmp_path), "--observation-days", "30"])
    assert "customer_age_ratio" in capsys.readouterr().out
    assert max(
        collect_sorted_rows(Workspace(spark, str(tmp_path)).panel.read(), "recency")
    ) == (60,)
    with pytest.raises(SystemExit, match="30 days of history"):
        main(["forecast", str(tmp_path)])


def test_upsert_stream_applies_changes_to_workspace(spark, tmp_path):
    lines_dir, changes_dir, workspace_dir = (
        str(tmp_path / name) for name in ("lines", "inbox", "out")
    )
    table(
        spark, "invoice_lines", [make_line("1", None), make_line("2", None)]
    ).write.parquet(lines_dir)
    table(
        spark, "invoice_changes", [change_row(1, 1, make_line("1", None), is_void=True)]
    ).write.parquet(changes_dir)
    main(["clean", workspace_dir, "--lines", lines_dir])
    main(["stream", "invoice-upserts", workspace_dir, changes_dir])
    assert collect_sorted_rows(
        Workspace(spark, workspace_dir).cleaned_lines.read(), "invoice_no"
    ) == [("2",)]


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    for invoices in (["1", "2"], ["2"]):
        table(
            spark,
            "invoice_lines",
            [make_line(invoice_no, "2024-01-01") for invoice_no in invoices],
        ).write.mode("append").parquet(input_dir)
        main(["stream", "customer-state", job_dir, input_dir])
    assert collect_sorted_rows(
        CustomerState(spark, job_dir).result(), "line_count", "purchase_invoices"
    ) == [(3, 2)]


def test_query_writes_result_to_output_directory(spark, odd_dir, tmp_path):
    main(["query", "score_reliability", odd_dir, "--output", str(tmp_path / "out")])
    assert "brier_score" in spark.read.parquet(str(tmp_path / "out")).columns
