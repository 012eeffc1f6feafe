"""Check that streaming results do not depend on batching, arrival order, restarts or replayed batches."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from rebuy.functions.customers import segment
from rebuy.learning.inputs import MODEL_INPUTS
from rebuy.queries import ingest_sql, inputs, streams, streams_sql
from rebuy.schemas import RAW_LINES
from rebuy.sources.incremental import AppendOnlyTable, KeyedTable
from rebuy.sources.tables import read_table
from rebuy.streaming.alerts import LapseAlerts
from rebuy.streaming.customers import CustomerState, MonthEndRfm
from rebuy.streaming.jobs import read_parquet_stream, replay
from rebuy.streaming.lines import InvoiceUpserts
from rebuy.streaming.scores import SCORING_RESPONSES, ScoreConversions, ScoreRequests
from tests.brute_force import BalancedLogistic
from tests.builders import make_line, collect_sorted_rows, table
from tests.compare import assert_matches_sql, assert_same_rows, to_pandas


@pytest.mark.parametrize(
    ("job_type", "tables", "sql"),
    [
        (CustomerState, ["invoice_lines"], streams_sql.CUSTOMER_STATE),
        (MonthEndRfm, ["invoice_lines"], streams_sql.MONTH_END_RFM),
        (LapseAlerts, ["invoice_lines"], streams_sql.LAPSE_ALERTS),
        (
            ScoreConversions,
            ["customer_scores", "invoice_lines"],
            streams_sql.SCORE_CONVERSIONS,
        ),
    ],
    ids=["state", "rfm", "alerts", "conversions"],
)
def test_batch_replay_is_idempotent_after_post_compaction_crash(
    spark, odd_dir, tmp_path, monkeypatch, job_type, tables, sql
):
    compact_keyed = KeyedTable.compact
    compact_append_only = AppendOnlyTable.compact
    catch_up = job_type.catch_up
    compact_calls = []

    def compact_and_crash_once(keyed_table):
        compact_keyed(keyed_table, min_patches=1)
        compact_calls.append(keyed_table)
        if len(compact_calls) == 2:
            raise OSError("crash made up for the test")

    def catch_up_with_retry(job, *input_streams):
        try:
            catch_up(job, *input_streams)
        except StreamingQueryException:
            catch_up(job_type(spark, job.folder), *input_streams)

    monkeypatch.setattr(KeyedTable, "compact", compact_and_crash_once)
    monkeypatch.setattr(
        AppendOnlyTable,
        "compact",
        lambda self, condense: compact_append_only(self, condense, 1),
    )
    monkeypatch.setattr(job_type, "catch_up", catch_up_with_retry)
    source_dfs = [read_table(spark, odd_dir, name) for name in tables]
    result_df = replay(job_type(spark, str(tmp_path)), *source_dfs, run_length=1)
    assert len(compact_calls) == 4
    assert_matches_sql(result_df, sql, odd_dir)


def test_upsert_stream_compacts_patches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(KeyedTable.compact, "__defaults__", (3,))
    workspace = inputs.create_workspace(spark, odd_dir)
    merged_df = replay(
        InvoiceUpserts(workspace),
        read_table(spark, odd_dir, "invoice_changes"),
        run_length=1,
    )
    assert workspace.cleaned_lines.latest_path().endswith("v000005-full")
    assert_matches_sql(merged_df, ingest_sql.MERGED_LINES, odd_dir)


def test_lapse_alert_is_raised_on_event_time_then_closed_then_retracted(
    spark, tmp_path
):
    def process_batch(*lines):
        table(spark, "invoice_lines", lines).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job = LapseAlerts(spark, str(tmp_path / "job"))
        job.catch_up(read_parquet_stream(spark, str(tmp_path / "inbox"), RAW_LINES))
        return collect_sorted_rows(job.result())

    alert = (1, datetime(2024, 1, 1, 9), datetime(2024, 4, 1, 9))
    assert (
        process_batch(
            make_line("1", "2024-01-01 09:00"),
            make_line("C2", "2024-04-01 08:59", 2, -1),
        )
        == []
    )
    assert process_batch(make_line("C3", "2024-04-01 09:00", 2, -1)) == [(*alert, None)]
    assert process_batch(make_line("4", "2024-04-20 10:00")) == [
        (*alert, datetime(2024, 4, 20, 10))
    ]
    assert process_batch(make_line("5", "2024-04-01 09:00")) == []


@pytest.mark.parametrize(
    ("tables", "broadcast_rows"),
    [("data_dir", 10**6), ("odd_dir", 10**6), ("odd_dir", 50)],
)
def test_requests_are_scored_from_latest_panel_row_as_of_request_time(
    spark, request, monkeypatch, tables, broadcast_rows
):
    monkeypatch.setattr("rebuy.streaming.scores.BROADCAST_ROWS", broadcast_rows)
    input_dir = request.getfixturevalue(tables)
    panel_pdf = to_pandas(
        inputs.panel(spark, input_dir).withColumn("segment", segment())
    )
    panel_pdf["probability"] = BalancedLogistic(panel_pdf, MODEL_INPUTS).predict(
        panel_pdf
    )
    scores_by_customer = {
        customer_id: sorted(zip(rows.cutoff_date, rows.segment, rows.probability))
        for customer_id, rows in panel_pdf.groupby("customer_id")
    }
    expected = []
    for request_id, customer_id, requested_at in set(
        read_table(spark, input_dir, "scoring_requests").collect()
    ):
        as_of_scores = [
            score
            for score in scores_by_customer.get(customer_id, [])
            if score[0] <= requested_at.date()
        ]
        expected.append(
            (
                request_id,
                customer_id,
                *(as_of_scores[-1] if as_of_scores else [None] * 3),
            )
        )
    assert_same_rows(
        streams.stream_score_requests(spark, input_dir),
        pd.DataFrame(expected, columns=SCORING_RESPONSES.names),
        1e-8,
    )


def test_requests_get_null_probability_without_a_model(spark, panel, tmp_path):
    panel_row = panel.first()
    cutoff_timestamp = datetime.combine(panel_row.cutoff_date, datetime.min.time())
    requests_df = table(
        spark, "scoring_requests", [(1, panel_row.customer_id, cutoff_timestamp)] * 3
    )
    responses_df = replay(
        ScoreRequests(spark, str(tmp_path), panel, None), requests_df, run_length=1
    )
    assert collect_sorted_rows(
        responses_df, "request_id", "cutoff_date", "purchase_probability"
    ) == [(1, panel_row.cutoff_date, None)]
