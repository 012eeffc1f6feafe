"""Queries for cutoffs, customer features and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.customers import NET_DECIMALS, segment
from rebuy.functions.lines import clean_code
from rebuy.operators import features, labels, panel, returns
from rebuy.operators.calendar import Timeline, describe_month_ends, training_calendar
from rebuy.operators.cleaning import clean_lines, combine_shops
from rebuy.operators.requests import build_request_features
from rebuy.plans import panel as panel_stage
from rebuy.plans.ingest import merge_changes
from rebuy.queries import inputs
from rebuy.schemas import PANEL_KEY, RAW_LINES
from rebuy.sources.csv_records import parse_records
from rebuy.sources.folders import materialize
from rebuy.sources.tables import read_table
from rebuy.sources.workbooks import extract_sheet_rows, parse_workbook_lines


def _select_window_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    customer_features = features.build_customer_features(
        *inputs.load_lines_and_calendar(spark, data_dir)
    )
    return customer_features.select(*PANEL_KEY.names, *columns)


def cutoff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate cutoffs with their observation and label windows, flagging whether both contain data."""
    return describe_month_ends(inputs.cleaned_lines(spark, data_dir))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the training panel: twenty features and the label per customer and cutoff."""
    return panel_stage.stored_panel(
        inputs.get_shop_workspace(spark, data_dir), force=True
    )


def legacy_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training panel from a legacy cleaned table that has only booked amounts."""
    lines = read_table(spark, data_dir, "legacy_lines")
    return panel.build_panel(
        lines, training_calendar(lines), money_decimals=NET_DECIMALS
    )


def all_shops_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training panel from the main shop, workbook uploads, point-of-sale records and legacy lines."""
    workbook_lines = parse_workbook_lines(
        extract_sheet_rows(read_table(spark, data_dir, "invoice_workbooks"))
    )
    pos_records = parse_records(read_table(spark, data_dir, "invoice_exports"))
    normalized_codes = {
        name: clean_code(F.col(name)) for name in ("invoice_no", "stock_code")
    }
    lines = combine_shops(
        {
            "main": inputs.cleaned_lines(spark, data_dir),
            "uploads": clean_lines(materialize(workbook_lines)),
            "tills": clean_lines(materialize(pos_records.select(*RAW_LINES.names))),
            "legacy": read_table(spark, data_dir, "legacy_lines").withColumns(
                normalized_codes
            ),
        }
    )
    return panel.build_panel(lines, training_calendar(lines))


def refresh_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, merge the invoice changes and refresh the panel incrementally."""
    workspace = inputs.create_workspace(spark, data_dir)
    panel_stage.stored_panel(workspace)
    merge_changes(workspace, read_table(spark, data_dir, "invoice_changes"))
    return panel_stage.refresh_panel(workspace)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value, quantity and distinct products per customer and cutoff."""
    columns = (
        "recency",
        "frequency",
        "net_monetary",
        "gross_monetary",
        "gross_quantity",
        "unique_products",
    )
    return _select_window_features(spark, data_dir, *columns)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice averages and product diversity per customer and cutoff."""
    columns = (
        "avg_basket_size",
        "mean_quantity_per_invoice",
        "mean_spend_per_invoice",
        "diversity_score",
    )
    return _select_window_features(spark, data_dir, "invoice_count", *columns)


def tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's tenure within the observation window and their recency-to-tenure ratio."""
    columns = (
        "first_purchase_at",
        "last_purchase_at",
        "lifetime_days",
        "customer_age_ratio",
    )
    return _select_window_features(spark, data_dir, *columns)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchase invoices per customer and observation window, with days since the previous purchase."""
    return features.compute_purchase_gaps(
        *inputs.load_lines_and_calendar(spark, data_dir)
    )


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase interval statistics and recency relative to their mean interval."""
    columns = (
        "gap_count",
        "purchase_interval_mean",
        "purchase_interval_std",
        "recency_vs_cadence",
    )
    return _select_window_features(spark, data_dir, *columns)


def trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 60- and 90-day purchase counts and spend per customer and cutoff."""
    return _select_window_features(
        spark,
        data_dir,
        "freq_last_60d",
        "freq_last_90d",
        "spend_last_60d",
        "spend_last_90d",
    )


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return totals and the ratio of returns to gross spend per customer and cutoff."""
    columns = (
        "return_invoices",
        "return_amount",
        "return_quantity",
        "gross_monetary",
        "return_ratio",
    )
    return _select_window_features(spark, data_dir, *columns)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned unit to the customer's latest unreturned purchase of that product (LIFO)."""
    return returns.match_returns(inputs.cleaned_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a marketing segment to each customer at each cutoff."""
    return _select_window_features(spark, data_dir, "frequency", "recency").withColumn(
        "segment", segment()
    )


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each customer observed before a cutoff repurchases within 90 days of it."""
    lines, calendar = inputs.load_lines_and_calendar(spark, data_dir)
    return calendar.with_dates(labels.build_repurchase_labels(lines, calendar)).select(
        *PANEL_KEY.names, "target"
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per cutoff who are labelled negative because the label uses a stricter return filter."""
    return labels.count_label_conflicts(
        *inputs.load_lines_and_calendar(spark, data_dir)
    )


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to next purchase and labels for four horizons; labels with incomplete windows are null."""
    return labels.build_horizon_labels(*inputs.load_lines_and_calendar(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by segment and days since cutoff (Kaplan-Meier)."""
    return labels.compute_repurchase_survival(
        *inputs.load_lines_and_calendar(spark, data_dir)
    )


def cohort_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day repeat rate and mean time to repeat per monthly acquisition cohort."""
    return labels.compute_cohort_repeat_rates(inputs.cleaned_lines(spark, data_dir))


def planned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled snapshots at analyst-defined cutoffs, each with its own observation window and horizon."""
    return panel.build_planned_snapshots(
        inputs.cleaned_lines(spark, data_dir),
        read_table(spark, data_dir, "cutoff_plans"),
    )


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current, unlabelled features for scoring each active customer."""
    return panel.build_current_features(inputs.cleaned_lines(spark, data_dir))


def weekly_rfm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled RFM panel for weekly campaigns, with a cutoff every Monday."""
    lines = inputs.cleaned_lines(spark, data_dir)
    weekly_panel = panel.build_panel(lines, Timeline.of(lines).mondays().usable())
    return weekly_panel.select(
        *PANEL_KEY.names,
        "recency",
        "frequency",
        "net_monetary",
        "unique_products",
        "target"
    )


def request_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features as of each scoring request's timestamp."""
    return build_request_features(
        read_table(spark, data_dir, "scoring_requests"),
        inputs.cleaned_lines(spark, data_dir),
    )
