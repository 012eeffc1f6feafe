"""Test data builders. All customers, invoices and scores are synthetic."""

import io
import random
import zipfile
from collections.abc import Callable
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rebuy.learning.learners import BoostingLearner, ForestLearner, Logistic
from rebuy.schemas import INPUT_TABLES
from rebuy.sources.tables import create_literal_df, table_path

NAN = float("nan")
# Small ensembles for tests that exercise the jobs rather than the models.
FAST_LEARNERS = (BoostingLearner(trees=4), ForestLearner(trees=10), Logistic())


def make_line(
    invoice_no, timestamp, customer_id=1, quantity=1, unit_price=5.0, stock_code="A"
) -> tuple:
    """Build a raw invoice line. ``timestamp`` is an ISO 8601 string."""
    return (
        invoice_no,
        stock_code,
        "item",
        quantity,
        timestamp and datetime.fromisoformat(timestamp),
        unit_price,
        customer_id,
        "X",
    )


def change_row(change_id, revision, raw_line, is_void=False) -> tuple:
    """Build a change feed row."""
    return change_id, revision, is_void, datetime(2030, 1, 1), *raw_line


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from tuples using the named input table's schema."""
    return create_literal_df(spark, rows, INPUT_TABLES[name])


def write_tables(folder, **tables) -> str:
    """Write tuples as Parquet input tables. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(folder), name),
        )
    return str(folder)


def _random_timestamp(rng: random.Random, days: int = 430) -> datetime:
    edge_case_offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(microseconds=-1),
        timedelta(hours=2, minutes=30),
    ]
    time_offset = rng.choice(
        [*edge_case_offsets, timedelta(seconds=rng.randrange(86400))]
    )
    return datetime(2023, 11, 1) + timedelta(days=rng.randrange(days)) + time_offset


def _random_edge_case_line(rng: random.Random, days: int = 430) -> tuple:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    invoice_no = rng.choice(["", "", "", "", "C", "c", "WC"]) + str(rng.randrange(90))
    return (
        maybe_replace(
            invoice_no,
            None,
            f" {invoice_no}\t",
            f"\N{NO-BREAK SPACE}{invoice_no}\N{EM SPACE}",
            "",
            "nan",
            "é",
            "𝄞",
        ),
        maybe_replace(rng.choice("AaBCDEFGH"), None, " A", "B\n"),
        maybe_replace("item", None, ""),
        maybe_replace(rng.choice([1, 2, 3, 12, -1, -2]), None, 0, 10**7),
        maybe_replace(_random_timestamp(rng, days), None),
        maybe_replace(rng.choice([0.1, 0.004, 1.25, 19.99]), None, NAN, 0.0, -1.0),
        maybe_replace(
            7 if rng.random() < 1 / 3 else int(rng.expovariate(1 / 60)), None, -5, 2**62
        ),
        maybe_replace("X", None),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate skewed input tables: one customer has a third of the lines and invoice numbers recur across months."""
    rng = random.Random(seed)

    def sample_with_duplicates(rows):
        return rng.sample(
            rows, counts=[rng.choice([1] * 9 + [3]) for _ in rows], k=len(rows)
        )

    def random_probability():
        edge_cases = [
            None,
            NAN,
            -0.1,
            1.5,
            0.0,
            -0.0,
            1.0,
            0.05,
            0.3,
            0.41,
            0.4099999999999999,
            0.5,
            0.49999999999999994,
        ]
        return rng.choice(
            [
                rng.choice(edge_cases),
                rng.random(),
                round(rng.random(), 1),
                0.7 + rng.random() * 1e-12,
            ]
        )

    def random_model_name():
        return rng.choice(
            ["agency_v2", "Agency_V2", "crm grade", "Prévu-Net", ' "odd",\nname\\ ', ""]
        )

    lines = sample_with_duplicates([_random_edge_case_line(rng) for _ in range(2500)])
    cutoffs = [
        date(2024, 3, 10),
        date(2024, 3, 31),
        date(2024, 4, 30),
        date(2024, 7, 31),
        date(2024, 12, 31),
    ]
    history = [
        (
            rng.randrange(40),
            rng.choice(cutoffs),
            rng.choice([0, 0, 1, 1, 1, None, 2]),
            random_model_name(),
            random_probability(),
        )
        for _ in range(1500)
    ]
    history += [
        (1, cutoff, target, "one class", 0.9)
        for cutoff, target in zip(cutoffs, [1, 1, 0])
    ]
    requests = [
        (row[6], row[4] + timedelta(days=rng.choice([0, 120, 45])))
        for row in lines[:400]
        if row[4]
    ]
    legacy_lines = [
        row for row in lines if None not in (row[0], row[1], row[5], row[6])
    ]
    changed_lines = [
        row
        for row in (_random_edge_case_line(rng, days=470) for _ in range(120))
        if row[0] is not None
    ]
    return {
        "invoice_lines": lines,
        "legacy_lines": [
            (*row, rng.choice([None, NAN, -3.5, 0.1, 0.2, 7.123456]))
            for row in legacy_lines
        ],
        "invoice_changes": sample_with_duplicates(
            [
                change_row(change_id, rng.randrange(2), row, rng.random() < 0.2)
                for change_id, row in enumerate(changed_lines)
            ]
        ),
        "score_history": sample_with_duplicates(history),
        "customer_scores": [
            (
                rng.randrange(80),
                rng.choice(cutoffs),
                random_model_name(),
                random_probability(),
                datetime(2024, 1, rng.randint(1, 2)),
            )
            for _ in range(2500)
        ],
        "scoring_requests": sample_with_duplicates(
            [(request_id, *request) for request_id, request in enumerate(requests)]
        ),
        "campaign_budgets": [
            (1, cutoffs[3], 1500.0, 100.0),
            (2, cutoffs[3], 1500.0, None),
            (3, cutoffs[2], 1e9, 5.0),
            (4, cutoffs[2], 70.0, NAN),
            (5, cutoffs[2], NAN, 5.0),
            (6, cutoffs[2], -1.0, None),
            (7, cutoffs[2], 10.0, 0.0),
            (8, None, 10.0, 1.0),
            (9, date(2030, 1, 1), 10.0, 1.0),
        ],
        "cutoff_plans": [
            (1, date(2024, 6, 30), None, None),
            (2, date(2024, 6, 30), 120, 90),
            (3, date(2024, 6, 30), 1, 1),
            (4, date(2024, 3, 10), 5000, 5000),
            (5, date(2024, 5, 5), 0, 90),
            (6, date(2024, 5, 5), 70, -1),
            (7, date(2030, 1, 1), 5000, 90),
            (8, None, 120, 90),
        ],
    }


def build_cell_xml(address: str, value) -> str:
    """Build a worksheet cell's XML from a string (stored inline), a number or a (cell type, raw XML) tuple."""
    if isinstance(value, str):
        value = ("inlineStr", f'<is><t xml:space="preserve">{escape(value)}</t></is>')
    cell_type, body = value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
    return f'<c r="{address}" t="{cell_type}">{body}</c>'


def build_workbook(
    rows: list[list],
    shared_strings_xml: str = "",
    transform_xml: Callable[[str], str] = str,
) -> bytes:
    """Build an XLSX file with ``rows`` in its first tab. That tab is stored as sheet2.xml; sheet1.xml is empty."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*targets):
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        elements = [
            template.format(i, relationships_ns, rel_type, target)
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def build_row_xml(row_number, values):
        cells = [
            build_cell_xml(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    rows_xml = "".join(
        build_row_xml(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    sheets_xml = '<sheet name="Lines" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": transform_xml(
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()
