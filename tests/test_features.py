"""Test edge cases in cleaning, the cutoff calendar, features and labels against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rebuy.functions.customers import segment
from rebuy.operators.calendar import (
    Calendar,
    Cutoff,
    Timeline,
    describe_month_ends,
    training_calendar,
)
from rebuy.operators.cleaning import clean_lines, derive_missing_measures
from rebuy.operators.panel import build_panel, build_snapshot
from rebuy.operators.requests import build_request_features
from rebuy.queries import features, features_sql, inputs
from rebuy.schemas import HEADERS, LONG, build_schema
from rebuy.sources.tables import create_literal_df
from tests.builders import (
    NAN,
    make_line,
    collect_sorted_rows,
    table,
    build_workbook,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

# The only cutoff is 2011-06-30: its observation window starts on 2011-03-02 and its label window ends on 2011-09-28.
BOUNDARY_LINES = [
    make_line("100", "2011-03-02 00:00", 1, 2),
    make_line("100", "2011-03-02 00:00", 1, 1, 10.0, "B"),
    make_line("101", "2011-04-30 10:00", 1, 4),
    make_line("102", "2011-06-30 00:00", 1, 3, 10.0, "C"),
    make_line(" C103 ", "2011-05-10 09:00", 1, -1),
    make_line("104", "2011-06-30 09:00", 1),
    make_line("C200", "2011-06-01 12:00", 2, -2),
    make_line("C201", "2011-07-15 12:00", 2, -1),
    make_line("300", "2011-03-31 12:00", 3, 1, 10.0, "B"),
    make_line("301", "2011-09-28 00:00", 3, 1, 10.0, "B"),
    make_line("400", "2011-06-10 08:00", 4, -3, 2.0),
    make_line("4C1", "2011-06-20 08:00", 4, 5, 2.0),
    make_line("4C2", "2011-07-20 08:00", 4, 1, 2.0),
    make_line("500", "2011-03-01 23:59", 5),
    make_line("501", "2011-07-01 10:00", 5),
    make_line("600", "2012-06-01 10:00", 6, 1, 0.0),
    make_line("700", "2010-06-01 10:00", None),
]
BOUNDARY_PANEL = {
    "customer_id": [1, 2, 3, 4],
    "cutoff_month": [6, 6, 6, 6],
    "recency": [0, 150, 90, 9],
    "frequency": [3, 0, 1, 1],
    "net_monetary": [65, -10, 10, 4],
    "gross_monetary": [70, 0, 10, 16],
    "gross_quantity": [10, 0, 1, 5],
    "unique_products": [3, 0, 1, 1],
    "avg_basket_size": [1.25, 1, 1, 1],
    "mean_quantity_per_invoice": [2.5, 0, 1, 2.5],
    "mean_spend_per_invoice": [17.5, 0, 10, 8],
    "diversity_score": [3 / 10.00001, 0, 1 / 1.00001, 1 / 5.00001],
    "purchase_interval_mean": [59.5, 120, 120, 120],
    "purchase_interval_std": [math.sqrt(0.5), 0, 0, 0],
    "recency_vs_cadence": [0, 150 / 121, 90 / 121, 9 / 121],
    "freq_last_60d": [2, 0, 0, 1],
    "freq_last_90d": [2, 0, 1, 1],
    "spend_last_60d": [50, 0, 0, 10],
    "spend_last_90d": [50, 0, 10, 10],
    "lifetime_days": [120, 120, 90, 9],
    "customer_age_ratio": [0, 150 / 121, 90 / 91, 0.9],
    "target": [1, 0, 1, 0],
}


@pytest.fixture
def cleaned(spark):
    return lambda rows: clean_lines(table(spark, "invoice_lines", rows))


def test_cleaning_trims_unicode_whitespace(cleaned):
    spaces = [
        chr(code)
        for code in range(0x3001)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    padded_codes = [
        padded
        for space in spaces
        for padded in (f"{space}C 1", f"C 1{space}", f"{space} C 1 {space}")
    ]
    assert set(
        collect_sorted_rows(
            cleaned([make_line(code, None) for code in padded_codes]),
            "invoice_no",
            "is_return",
        )
    ) == {("C 1", 1)}
    unchanged_codes = ["\N{ZERO WIDTH SPACE}C1", "c1", "~1~", "é"]
    assert collect_sorted_rows(
        cleaned([make_line(code, None) for code in unchanged_codes]), "invoice_no"
    ) == sorted(zip(unchanged_codes), key=repr)


def test_cleaning_drops_invalid_prices_and_keeps_null_quantities(cleaned):
    invalid_price_lines = [
        make_line("1", None, unit_price=price) for price in (None, NAN, 0.0, -1.0)
    ]
    lines = cleaned(
        [
            *invalid_price_lines,
            make_line(None, None, quantity=None),
            make_line("C1", None, quantity=None),
        ]
    )
    measures = ("gross_spend", "return_amount", "gross_quantity", "return_quantity")
    assert collect_sorted_rows(lines, "invoice_no", *measures) == [
        ("C1", 0.0, None, 0, None),
        ("nan", None, 0.0, None, 0),
    ]


def test_only_missing_measures_are_derived(spark):
    legacy_lines = table(
        spark, "legacy_lines", [(*make_line("1", None, quantity=-2), -9.0)]
    ).withColumns({"is_return": F.lit(1), "gross_spend": F.lit(4.0)})
    assert collect_sorted_rows(
        derive_missing_measures(legacy_lines),
        "gross_spend",
        "return_amount",
        "return_quantity",
    ) == [(4, 9, 2)]


def test_panel_handles_window_boundaries(cleaned):
    lines = cleaned(BOUNDARY_LINES)
    panel = (
        build_panel(lines, training_calendar(lines))
        .orderBy("customer_id")
        .toArrow()
        .to_pydict()
    )
    assert panel.pop("cutoff_date") == [date(2011, 6, 30)] * 4
    assert panel == {
        name: pytest.approx(values, rel=1e-12)
        for name, values in BOUNDARY_PANEL.items()
    }


def test_snapshot_requires_lines_in_observation_and_label_windows(cleaned):
    lines = cleaned(BOUNDARY_LINES)
    snapshot = build_snapshot(
        lines, date(2011, 6, 5), observation_days=10, horizon_days=15
    )
    assert collect_sorted_rows(
        snapshot, "customer_id", "recency", "lifetime_days", "purchase_interval_mean"
    ) == [(2, 40, 10, 10)]
    assert build_snapshot(lines, date(2011, 9, 28)).isEmpty()


def test_calendar_ends_at_last_fully_labelled_day(cleaned):
    calendar = Timeline.of(
        cleaned(
            [make_line("1", "2010-12-01 08:26"), make_line("2", "2011-12-09 12:50")]
        )
    ).month_ends()
    month_ends = [
        date(2011, month, day)
        for month, day in [(3, 31), (4, 30), (5, 31), (6, 30), (7, 31), (8, 31)]
    ]
    assert [cutoff.day for cutoff in calendar.cutoffs] == [
        *month_ends,
        date(2011, 9, 10),
    ]
    assert calendar.usable().cutoffs == []


def test_short_history_includes_final_cutoff(cleaned):
    calendar_df = describe_month_ends(
        cleaned(
            [
                make_line("1", "2024-01-01 10:00"),
                make_line("2", "2024-04-01"),
                make_line("3", None),
            ]
        )
    )
    assert collect_sorted_rows(calendar_df) == [
        (date(2024, 1, 2), datetime(2023, 9, 4), datetime(2024, 4, 1), 1, 1, True)
    ]
    assert describe_month_ends(cleaned([make_line("1", None)])).isEmpty()


def test_handles_outlier_dates_and_calendars_exceeding_one_bitmask(spark, tmp_path):
    lines = [
        make_line(
            f"{month}",
            f"{year}-{month:02}-15 10:00",
            month % 3,
            stock_code=f"{month % 5}",
        )
        for year in range(1966, 1974)
        for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            *lines,
            make_line("1", "1900-01-01"),
            make_line("1", "2199-12-31"),
        ],
    )
    assert_matches_sql(
        features.feature_panel(spark, data_dir), features_sql.FEATURE_PANEL, data_dir
    )
    assert_matches_sql(
        features.weekly_rfm_panel(spark, data_dir),
        features_sql.WEEKLY_RFM_PANEL,
        data_dir,
    )
    assert_matches_sql(
        features.cutoff_calendar(spark, data_dir),
        features_sql.CUTOFF_CALENDAR,
        data_dir,
    )


def test_lines_after_cutoff_do_not_leak_into_features(spark, odd_dir):
    lines = inputs.cleaned_lines(spark, odd_dir)
    calendar = Calendar(Timeline.of(lines), [Cutoff(date(2024, 5, 31))])
    lines_as_of_cutoff = lines.filter(
        "invoice_date <= TIMESTAMP_NTZ '2024-05-31 00:00:00'"
    )
    assert_same_rows(
        *(
            build_panel(df, calendar).drop("target")
            for df in (lines, lines_as_of_cutoff)
        )
    )


def test_all_shops_panel_merges_customer_with_colliding_invoice_numbers_and_padded_codes(
    spark, tmp_path
):
    workbook = build_workbook(
        [list(HEADERS), ["1", "B", "", 1, "2024-02-01 00:00:00", 10, 1]]
    )
    csv_records = [
        ",".join(HEADERS),
        "1,A,,1,2024-03-01,100,1,",
        "1,A,,two,2024-03-01,100,1,",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            make_line("1", "2024-01-01", unit_price=1.0),
            make_line("2", "2024-07-29"),
        ],
        invoice_workbooks=[(1, "a.xlsx", workbook), (2, "b.xlsx", None)],
        invoice_exports=[(i, "till.csv", text) for i, text in enumerate(csv_records)],
        legacy_lines=[
            (*make_line("1", "2024-04-01", stock_code="A "), 1000.0),
            (*make_line(" C1", "2024-04-02"), -0.5),
        ],
    )
    columns = ("cutoff_date", "frequency", "net_monetary", "unique_products", "target")
    assert collect_sorted_rows(features.all_shops_panel(spark, data_dir), *columns) == [
        (date(2024, 4, 30), 4, 1110.5, 2, 1)
    ]


def test_request_features_use_inclusive_window_and_count_distinct_invoices(
    spark, cleaned
):
    invoice_times = [
        "2024-01-01 12:00",
        "2024-04-30 12:00",
        "2024-08-28 12:00:00.000001",
    ]
    request_times = [
        "2024-01-01 11:59",
        "2024-04-30 12:00",
        "2024-08-28 12:00",
        "2024-08-28 12:00:00.000001",
        "2025-06-01",
    ]
    requests = table(
        spark,
        "scoring_requests",
        [(i, 1, datetime.fromisoformat(ts)) for i, ts in enumerate(request_times)],
    )
    request_features = build_request_features(
        requests, cleaned([make_line("1", ts) for ts in invoice_times])
    )
    assert collect_sorted_rows(
        request_features,
        "request_id",
        "observed_count",
        "recency",
        "frequency",
        "net_monetary",
    ) == [
        (0, 0, 150, 0, 0.0),
        (1, 2, 0, 1, 10.0),
        (2, 1, 120, 1, 5.0),
        (3, 1, 0, 1, 5.0),
        (4, 0, 150, 0, 0.0),
    ]


def test_request_features_preserve_precision_with_large_amounts_and_raise_on_overflow(
    spark, cleaned
):
    amounts = {
        "2020-01-01": [2e18, 5.0],
        "2021-01-01": [math.inf, 5.0],
        "2022-01-01": [3e40],
        "2023-01-01": [0.0001],
    }
    lines = [
        make_line("1", day, unit_price=price)
        for day, prices in amounts.items()
        for price in prices
    ]
    requests = table(
        spark,
        "scoring_requests",
        [(i, 1, datetime.fromisoformat(day)) for i, day in enumerate(amounts)],
    )
    actual = collect_sorted_rows(
        build_request_features(requests, cleaned(lines)), "request_id", "net_monetary"
    )
    assert actual == list(enumerate(map(sum, amounts.values())))
    with pytest.raises(Exception, match="too large to add up"):
        build_request_features(
            requests, cleaned([make_line("1", "2020-01-01", unit_price=1e300)])
        ).collect()


def test_segment_boundaries(spark):
    expected = {
        (0, 150): "New_or_One_Time",
        (1, 0): "New_or_One_Time",
        (2, 30): "Recently_Active",
        (2, 31): "Established",
        (2, 90): "Established",
        (2, 91): "Dormant",
        (None, None): "Established",
    }
    customers = create_literal_df(
        spark, expected, build_schema(frequency=LONG, recency=LONG)
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(customers.withColumn("segment", segment()))
    } == expected
