"""Schemas for all input and output tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LINES = build_schema(
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=LONG,
    invoice_date=TIMESTAMP_NTZ,
    unit_price=DOUBLE,
    customer_id=LONG,
    country=STRING,
)
# Header names of the RAW_LINES columns in workbooks and CSV files.
HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
LEGACY_LINES = build_schema(RAW_LINES, total_spend=DOUBLE)
CLEAN_LINES = build_schema(
    RAW_LINES,
    is_return=INT,
    total_spend=DOUBLE,
    line_amount=DOUBLE,
    gross_spend=DOUBLE,
    return_amount=DOUBLE,
    gross_quantity=LONG,
    return_quantity=LONG,
)
INVOICE_CHANGES = build_schema(
    build_schema(
        change_id=LONG, revision=INT, is_void=BOOLEAN, received_at=TIMESTAMP_NTZ
    ),
    RAW_LINES,
)
WORKBOOK_UPLOADS = build_schema(workbook_id=LONG, file_name=STRING, content=BINARY)
REJECTED_WORKBOOKS = build_schema(file_name=STRING, reason=STRING)
CSV_RECORDS = build_schema(record_id=LONG, file_name=STRING, raw_text=STRING)
QUARANTINED_RECORDS = build_schema(CSV_RECORDS, status=STRING)
CUTOFF_PLANS = build_schema(
    plan_id=LONG, cutoff_date=DATE, observation_days=INT, horizon_days=INT
)
CAMPAIGN_BUDGETS = build_schema(
    budget_id=LONG, cutoff_date=DATE, total_budget=DOUBLE, customer_limit=DOUBLE
)
SCORING_REQUESTS = build_schema(
    request_id=LONG, customer_id=LONG, requested_at=TIMESTAMP_NTZ
)

PANEL_KEY = build_schema(customer_id=LONG, cutoff_date=DATE)
FEATURES = build_schema(
    cutoff_month=INT,
    recency=LONG,
    frequency=LONG,
    net_monetary=DOUBLE,
    gross_monetary=DOUBLE,
    gross_quantity=LONG,
    unique_products=LONG,
    avg_basket_size=DOUBLE,
    mean_quantity_per_invoice=DOUBLE,
    mean_spend_per_invoice=DOUBLE,
    diversity_score=DOUBLE,
    purchase_interval_mean=DOUBLE,
    purchase_interval_std=DOUBLE,
    recency_vs_cadence=DOUBLE,
    freq_last_60d=LONG,
    freq_last_90d=LONG,
    spend_last_60d=DOUBLE,
    spend_last_90d=DOUBLE,
    lifetime_days=LONG,
    customer_age_ratio=DOUBLE,
)
PANEL = build_schema(PANEL_KEY, FEATURES, target=INT)

LABELLED_SCORES = build_schema(
    PANEL_KEY, target=INT, model=STRING, purchase_probability=DOUBLE
)
CUSTOMER_SCORES = build_schema(
    PANEL_KEY, model=STRING, purchase_probability=DOUBLE, scored_at=TIMESTAMP_NTZ
)
PREDICTIONS = build_schema(LABELLED_SCORES, selected_threshold=DOUBLE, prediction=INT)
FORECAST = build_schema(
    PANEL_KEY,
    segment=STRING,
    purchase_probability=DOUBLE,
    selected_threshold=DOUBLE,
    prediction=INT,
)

DECISION_METRICS = build_schema(
    macro_f1=DOUBLE,
    balanced_accuracy=DOUBLE,
    recall_class_0=DOUBLE,
    recall_class_1=DOUBLE,
    precision_class_1=DOUBLE,
)
FOLD_METRICS = build_schema(
    build_schema(
        model=STRING,
        test_cutoff=DATE,
        train_cutoffs=LONG,
        train_customers=LONG,
        test_customers=LONG,
        target_rate=DOUBLE,
        train_selected_threshold=DOUBLE,
        train_macro_f1_at_threshold=DOUBLE,
        auc=DOUBLE,
    ),
    DECISION_METRICS,
    precision_top_10pct=DOUBLE,
    lift_top_10pct=DOUBLE,
)
MODEL_SUMMARY = build_schema(
    model=STRING,
    folds=LONG,
    mean_auc=DOUBLE,
    std_auc=DOUBLE,
    mean_macro_f1=DOUBLE,
    std_macro_f1=DOUBLE,
    mean_balanced_accuracy=DOUBLE,
    mean_recall_class_0=DOUBLE,
    mean_recall_class_1=DOUBLE,
    mean_lift_top_10pct=DOUBLE,
    is_best=BOOLEAN,
)
BASELINE_METRICS = build_schema(
    build_schema(baseline=STRING, cutoff_date=DATE, customers=LONG, target_rate=DOUBLE),
    DECISION_METRICS,
)
BASELINE_SUMMARY = build_schema(
    baseline=STRING,
    folds=LONG,
    **{f"mean_{name}": DOUBLE for name in DECISION_METRICS.names},
    place=INT,
)
FEATURE_IMPORTANCE = build_schema(
    feature=STRING, model=STRING, importance=DOUBLE, place=INT
)
SEGMENT_METRICS = build_schema(
    build_schema(model=STRING, segment=STRING, customers=LONG, target_rate=DOUBLE),
    DECISION_METRICS,
    avg_purchase_probability=DOUBLE,
)
HOLDOUT_REPORT = build_schema(
    model=STRING,
    train_cutoffs=LONG,
    test_cutoff=DATE,
    test_customers=LONG,
    target_rate=DOUBLE,
    auc=DOUBLE,
    f1_default_0_50=DOUBLE,
    macro_f1_default_0_50=DOUBLE,
    balanced_accuracy_0_50=DOUBLE,
    selected_macro_f1=DOUBLE,
    selected_threshold=DOUBLE,
    selected_balanced_accuracy=DOUBLE,
    recall_class_0=DOUBLE,
    recall_class_1=DOUBLE,
    precision_top_10pct=DOUBLE,
    lift_top_10pct=DOUBLE,
    precision_top_20pct=DOUBLE,
    lift_top_20pct=DOUBLE,
)
MODEL_CARD = build_schema(model=STRING, train_customers=LONG, selected_threshold=DOUBLE)
PROMOTION = build_schema(
    role=STRING,
    model=STRING,
    test_cutoff=DATE,
    train_customers=LONG,
    test_customers=LONG,
    selected_threshold=DOUBLE,
    auc=DOUBLE,
    macro_f1=DOUBLE,
    is_serving=BOOLEAN,
)
SCORE_REASONS = build_schema(
    customer_id=LONG,
    feature=STRING,
    feature_value=DOUBLE,
    contribution=DOUBLE,
    purchase_probability=DOUBLE,
    place=INT,
)

INPUT_TABLES = {
    "invoice_lines": RAW_LINES,
    "invoice_workbooks": WORKBOOK_UPLOADS,
    "invoice_exports": CSV_RECORDS,
    "invoice_changes": INVOICE_CHANGES,
    "legacy_lines": LEGACY_LINES,
    "score_history": LABELLED_SCORES,
    "customer_scores": CUSTOMER_SCORES,
    "scoring_requests": SCORING_REQUESTS,
    "cutoff_plans": CUTOFF_PLANS,
    "campaign_budgets": CAMPAIGN_BUDGETS,
}
