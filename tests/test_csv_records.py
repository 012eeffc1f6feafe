"""Tests for strict parsing of point-of-sale CSV records and quarantining of malformed ones."""

import csv
from datetime import datetime

from rebuy.plans.ingest import import_csv_records
from rebuy.plans.workspace import Workspace
from rebuy.queries import ingest
from rebuy.sources.csv_records import parse_records
from rebuy.sources.tables import read_table
from tests.builders import collect_sorted_rows, table


def build_csv_record(
    description="mug", quantity="1", when="2024-01-02", price="1.5", customer="7"
):
    return f"1,A,{description},{quantity},{when},{price},{customer},X"


def create_exports_df(spark, raw_records):
    return table(
        spark,
        "invoice_exports",
        [(record_id, "till.csv", text) for record_id, text in enumerate(raw_records)],
    )


def parse(spark, raw_records):
    return (
        parse_records(create_exports_df(spark, raw_records))
        .orderBy("record_id")
        .collect()
    )


# The malformed records are synthetic test data.
RECORDS_BY_STATUS = {
    "bad_shape": [
        None,
        "",
        "1,A",
        build_csv_record() + ",",
        *(build_csv_record(text) for text in ('9"', '"a"b', '"a', ' "a"', '"a"b"')),
    ],
    "header": ["InvoiceNo,b,c,d,e,f,g,h", '"InvoiceNo",,,,,,,'],
    "bad_value": [
        *(
            build_csv_record(quantity=text)
            for text in ("two", "1.5", "+1", " 1", "1.", "1e3", "１", str(2**63), "1\n")
        ),
        *(build_csv_record(price=text) for text in ("nan", '"1,5"', ".5", "1e3", "1d")),
        *(
            build_csv_record(when=text)
            for text in (
                "2023-02-29",
                "2024-1-2",
                "2024-01-02 24:00",
                "2024-01-02T03:04",
            )
        ),
        *(
            build_csv_record(when=text)
            for text in ("0000-01-01", "2024-01-02 03:04:60")
        ),
        build_csv_record(customer="7.000000000000000000000001"),
    ],
    "ok": [
        ",,,,,,,",
        '"","","","","","","",""',
        "invoiceno,,,,,,,",
        build_csv_record(quantity=str(-(2**63))),
    ],
}


def test_assigns_parse_status_to_each_record(spark):
    expected = [
        (text, status)
        for status, raw_records in RECORDS_BY_STATUS.items()
        for text in raw_records
    ]
    parsed_rows = parse(spark, [text for text, _ in expected])
    assert [(row.raw_text, row.status) for row in parsed_rows] == expected
    assert all(set(row[4:]) == {None} for row in parsed_rows if row.status != "ok")


def test_casts_values_without_trimming_whitespace(spark):
    long_text = 'a "b", c\n' * 20_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    first, second = parse(
        spark,
        [
            f' C1 ,"""",{quoted},-02.0,2024-03-10 02:30,"0.125",{2**62 + 1}.00,""',
            build_csv_record(),
        ],
    )
    assert first[4:] == (
        " C1 ",
        '"',
        long_text,
        -2,
        datetime(2024, 3, 10, 2, 30),
        0.125,
        2**62 + 1,
        None,
    )
    assert second.invoice_date == datetime(2024, 1, 2)


def test_import_stores_valid_records_and_quarantines_malformed_ones(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    raw_records = [
        RECORDS_BY_STATUS["header"][0],
        build_csv_record(),
        build_csv_record(),
        "x",
        build_csv_record(price="?"),
    ]
    import_csv_records(workspace, create_exports_df(spark, raw_records))
    assert (
        collect_sorted_rows(
            workspace.accepted_records.read(), "invoice_no", "unit_price"
        )
        == [("1", 1.5)] * 2
    )
    assert collect_sorted_rows(workspace.quarantine.read()) == [
        (3, "till.csv", "x", "bad_shape"),
        (4, "till.csv", build_csv_record(price="?"), "bad_value"),
    ]


def test_parsed_sample_matches_stdlib_csv_reader(spark, data_dir):
    raw_text_by_id = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "invoice_exports"), "record_id", "raw_text"
        )
    )
    parsed_rows = ingest.read_csv_exports(spark, data_dir).collect()
    assert sorted(row.record_id for row in parsed_rows) == sorted(raw_text_by_id)
    converters = [str, str, str, float, datetime.fromisoformat, float, float, str]
    for row in parsed_rows:
        fields = next(csv.reader([raw_text_by_id[row.record_id] or ""]))
        assert (row.status == "bad_shape") == (len(fields) != 8)
        if row.status == "ok":
            assert list(row[2:]) == [
                convert(field) if field else None
                for convert, field in zip(converters, fields)
            ]
