"""Check that workbooks parse into typed invoice lines for any cell encoding and that invalid files are rejected."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rebuy.operators.cleaning import clean_lines
from rebuy.queries import ingest, inputs
from rebuy.schemas import HEADERS, RAW_LINES
from rebuy.sources.workbooks import (
    to_arrow_uri,
    CHUNK_BYTES,
    extract_sheet_rows,
    parse_workbook_lines,
)
from tests.builders import (
    generate_edge_case_tables,
    collect_sorted_rows,
    table,
    build_workbook,
    write_tables,
)
from tests.compare import assert_same_rows

HEADER_ROW = list(HEADERS)
PLAIN_ROW = ["1", "A", "mug", 2, "2024-01-02 03:04:05", 1.5, 7, "X"]
PLAIN_LINE = ("1", "A", "mug", 2, datetime(2024, 1, 2, 3, 4, 5), 1.5, 7, "X")


def read(spark, content, piece_bytes=CHUNK_BYTES):
    uploads_df = table(spark, "invoice_workbooks", [(1, "a.xlsx", content)])
    return {
        row.sheet_row: tuple(row)[2:]
        for row in parse_workbook_lines(
            extract_sheet_rows(uploads_df, piece_bytes)
        ).collect()
    }


def test_columns_resolve_to_leftmost_matching_header(spark):
    rows = [
        ["Remark", *reversed(HEADER_ROW), "Quantity"],
        ["seen", *reversed(PLAIN_ROW), 99],
    ]
    assert read(spark, build_workbook(rows)) == {2: PLAIN_LINE}


def test_cell_encodings_parse_to_same_values(spark):
    shared_strings = "<si><r><t>m</t></r><r><rPr><b/></rPr><t>ug</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    serial_date = (
        PLAIN_LINE[4] - timedelta(milliseconds=400) - datetime(1899, 12, 30)
    ) / timedelta(days=1)
    formula = ("str", "<f>B1</f><v>A</v>")
    rows = [
        HEADER_ROW,
        [1.0, formula, ("s", "<v>0</v>"), "2.0", serial_date, "1.5", "7.0", "X"],
        [
            ("n", "<v>1E0</v>"),
            "A",
            "mug",
            ("n", "<v>0.2E1</v>"),
            ("d", "<v>2024-01-02T03:04:05</v>"),
            1.5,
            7.0,
            "X",
        ],
    ]
    assert read(spark, build_workbook(rows, shared_strings)) == {
        2: PLAIN_LINE,
        3: PLAIN_LINE,
    }


def test_invalid_values_become_null_and_all_null_rows_are_skipped(spark):
    error_cell = ("e", "<v>#N/A</v>")
    rows = [
        HEADER_ROW,
        [" C1\t", "007", "", 2.5, "2024-02-30 00:00:00", "nan", 2**63, error_cell],
        [],
        [None, None, None, "see above", 1e30, "1e999", "guest", "", "beside the table"],
        [12.5, 2**62 + 1, None, -3, "2024-01-02", -0.5, 2**62 + 1],
    ]
    assert read(spark, build_workbook(rows)) == {
        2: (" C1\t", "007", None, None, None, None, None, None),
        5: ("12.5", str(2**62 + 1), None, -3, None, -0.5, 2**62 + 1, None),
    }


def test_edge_case_lines_round_trip(spark):
    def normalize_for_excel(row):
        values = [None if value == "" or value != value else value for value in row]
        values[4] = values[4] and values[4].replace(microsecond=0)
        return tuple(values)

    lines = [
        normalize_for_excel(row)
        for row in generate_edge_case_tables()["invoice_lines"][:500]
    ]
    rows = [
        [str(value) if isinstance(value, datetime) else value for value in row]
        for row in lines
    ]
    assert read(spark, build_workbook([HEADER_ROW, *rows])) == dict(enumerate(lines, 2))


@pytest.mark.parametrize(
    "restyle",
    [
        str,
        lambda xml: re.sub(r' r="\w+"', "", xml),
        lambda xml: re.sub(r"<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x="),
        lambda xml: xml.replace("&lt;row &gt;", "<![CDATA[<row >]]>"),
        lambda xml: xml.replace("</sheetData>", '</sheetData><rowBreaks count="0"/>'),
    ],
    ids=["plain", "no addresses", "prefixed", "verbatim text", "trailing parts"],
)
def test_parsed_rows_do_not_depend_on_chunk_size(spark, restyle):
    rows = [
        [i, ("s", "<v>0</v>"), "月 <row >" * i, *PLAIN_ROW[3:]] for i in range(2, 60)
    ]
    content = build_workbook([HEADER_ROW, *rows], "<si><t>A</t></si>", restyle)
    expected = {
        i: (str(i), "A", "月 <row >" * i, *PLAIN_LINE[3:]) for i in range(2, 60)
    }
    assert (
        read(spark, content, piece_bytes=50)
        == read(spark, content, piece_bytes=3000)
        == expected
    )


def test_large_workbook_is_read_in_parallel_or_fully_rejected(spark):
    rows = [HEADER_ROW, *[PLAIN_ROW] * 2000]
    # The last row of the second workbook is deliberately malformed.
    uploads = [
        (1, "a.xlsx", build_workbook(rows)),
        (2, "b.xlsx", build_workbook([*rows, [("n", "<v>unclosed")]])),
    ]
    lines_df = parse_workbook_lines(
        extract_sheet_rows(
            table(spark, "invoice_workbooks", uploads).repartition(8), piece_bytes=5000
        )
    )
    partition_sizes = collect_sorted_rows(
        lines_df.groupBy("workbook_id", F.spark_partition_id()).count(),
        "workbook_id",
        "count",
    )
    assert {workbook_id for workbook_id, _ in partition_sizes} == {1} and sum(
        count for _, count in partition_sizes
    ) == 2000
    assert max(count for _, count in partition_sizes) < 500


def test_invalid_files_are_reported_and_duplicate_files_are_kept(spark, tmp_path):
    valid_workbook = build_workbook([HEADER_ROW, PLAIN_ROW])
    # The corrupt files are synthetic test data.
    contents = [
        valid_workbook,
        valid_workbook,
        build_workbook([HEADER_ROW]),
        None,
        b"",
        b"not a zip",
        valid_workbook[:200],
    ]
    contents += [
        build_workbook([HEADER_ROW[:-1], PLAIN_ROW]),
        build_workbook([[], HEADER_ROW, PLAIN_ROW]),
    ]
    contents += [build_workbook([HEADER_ROW, PLAIN_ROW, [("n", "<v>unclosed")]])]
    data_dir = write_tables(
        tmp_path,
        invoice_workbooks=[
            (i, "../a.xlsx", content) for i, content in enumerate(contents)
        ],
    )

    assert collect_sorted_rows(ingest.read_workbooks(spark, data_dir)) == [
        (0, 2, *PLAIN_LINE),
        (1, 2, *PLAIN_LINE),
    ]
    rejected = collect_sorted_rows(
        ingest.rejected_workbooks(spark, data_dir), "workbook_id", "reason"
    )
    assert [
        (workbook_id, reason.split(":")[0]) for workbook_id, reason in rejected
    ] == [
        *[(workbook_id, "empty file") for workbook_id in (3, 4)],
        *[(workbook_id, "unreadable") for workbook_id in (5, 6)],
        *[(workbook_id, "missing headers") for workbook_id in (7, 8)],
        (9, "unreadable"),
    ]
    assert (
        collect_sorted_rows(ingest.clean_workbooks(spark, data_dir), *RAW_LINES.names)
        == [PLAIN_LINE] * 2
    )
    stored_rejections_df = inputs.get_workbook_workspace(
        spark, data_dir
    ).rejected_workbooks.read()
    assert collect_sorted_rows(stored_rejections_df, "file_name") == [
        ("../a.xlsx",)
    ] * len(rejected)


def test_listing_rejected_workbooks_does_not_extract_sheet_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rebuy.sources.workbooks.read_piece", None)
    uploads = [
        (1, "good.xlsx", build_workbook([HEADER_ROW, PLAIN_ROW])),
        (2, "empty.xlsx", None),
    ]
    rejected_df = ingest.rejected_workbooks(
        spark, write_tables(tmp_path, invoice_workbooks=uploads)
    )
    assert collect_sorted_rows(rejected_df) == [(2, "empty.xlsx", "empty file")]


def test_hadoop_paths_are_converted_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://bucket/shared folder/uploads")
        == "s3://bucket/shared%20folder/uploads"
    )
    assert to_arrow_uri("hdfs://host:8020/100%") == "hdfs://host:8020/100%25"


def test_directory_ingestion_matches_uploads_table(spark, data_dir):
    expected = clean_lines(ingest.read_workbooks(spark, data_dir)).toArrow()
    assert expected.num_rows > 1000
    assert_same_rows(ingest.clean_workbooks(spark, data_dir), expected)
    assert_same_rows(ingest.clean_workbooks(spark, data_dir, force=True), expected)
