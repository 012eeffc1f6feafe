"""Profile the panel before training: customer turnover and feature correlation, predictive power and drift."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.evaluation import roc_auc
from rebuy.operators.ranking import ceil_percent_of, with_running_totals
from rebuy.schemas import DOUBLE, STRING, build_schema
from rebuy.sources.tables import create_literal_df

# Round feature values to this many decimals before comparing, so floating-point noise does not break ties.
COMPARISON_DECIMALS = 6
DRIFT_BINS = 10
# Pseudocount added to every drift bin to keep the logarithm finite for empty bins.
DRIFT_SMOOTHING = 0.5


def profile_cutoffs(labelled_df: DataFrame) -> DataFrame:
    """Compute customer count, repurchase rate and turnover per cutoff from labelled rows with a ``cutoff_no``."""
    previous_cutoff_no = F.lag("cutoff_no").over(
        Window.partitionBy("customer_id").orderBy("cutoff_no")
    )
    cutoff_stats = (
        labelled_df.withColumn("stayed", previous_cutoff_no == F.col("cutoff_no") - 1)
        .groupBy("cutoff_date")
        .agg(
            F.count("*").alias("customers"),
            F.sum("target").alias("buyers"),
            F.avg("target").alias("target_rate"),
            F.count_if(F.col("frequency") == 0).alias("no_purchase_customers"),
            F.count_if("stayed").alias("stayed"),
        )
    )
    previous_customers = F.lag("customers", default=0).over(
        Window.orderBy("cutoff_date")
    )
    turnover = {
        "entered_customers": F.col("customers") - F.col("stayed"),
        "left_customers": previous_customers - F.col("stayed"),
    }
    return cutoff_stats.withColumns(turnover).drop("stayed")


def compute_correlations(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations from one distributed Gram matrix; null for constant columns."""
    names = sorted(columns)
    correlations = dict.fromkeys(combinations(range(len(names)), 2))
    sample = panel.select(*names).take(2)
    if len(sample) == 2:
        # Shift each column by one of its own values so that a constant column becomes exactly 0.
        shifted = panel.select(
            *((F.col(name) - sample[0][name]).alias(name) for name in names)
        )
        vectors = VectorAssembler(inputCols=names, outputCol="values").transform(
            shifted
        )
        matrix = Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
        correlations = {
            pair: None if math.isnan(matrix[pair]) else float(matrix[pair])
            for pair in correlations
        }
    rows = [
        (names[left], names[right], value)
        for (left, right), value in correlations.items()
    ]
    return create_literal_df(
        panel.sparkSession,
        rows,
        build_schema(feature_a=STRING, feature_b=STRING, correlation=DOUBLE),
    )


def _unpivot_features(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    double_cols = {name for name, dtype in panel.dtypes if dtype == "double"}
    value_cols = [
        (
            F.round(name, COMPARISON_DECIMALS)
            if name in double_cols
            else F.col(name).cast("double")
        ).alias(name)
        for name in features
    ]
    id_cols = ["cutoff_date", "target"]
    return panel.select(*id_cols, *value_cols).unpivot(
        id_cols, list(features), "feature", "value"
    )


def compute_feature_auc(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute univariate ROC AUC per feature and cutoff. An AUC below 0.5 means low values predict a purchase."""
    return roc_auc(
        _unpivot_features(panel, features), ["cutoff_date", "feature"], "value"
    ).drop("positives", "negatives")


def compute_feature_drift(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the population stability index per feature and later cutoff, using the first cutoff's exact deciles."""
    baseline_date = F.lit(panel.agg(F.min("cutoff_date")).first()[0]).cast("date")
    is_baseline = F.col("cutoff_date") == baseline_date
    edges = _compute_decile_edges(
        _unpivot_features(panel.filter(is_baseline), features)
    )
    # Safe to broadcast: there is only one row per requested feature.
    binned = _unpivot_features(panel, features).join(F.broadcast(edges), "feature")
    bin_index = sum(
        F.when(F.get("edges", i) < F.col("value"), 1).otherwise(0)
        for i in range(DRIFT_BINS - 1)
    )

    num_bins = F.col("bins")
    smoothed_count = F.count("*") + DRIFT_SMOOTHING * num_bins
    shares = [
        (F.count_if(F.col("bin") == i) + DRIFT_SMOOTHING) / smoothed_count
        for i in range(DRIFT_BINS)
    ]
    terms = F.zip_with(
        "shares",
        "first_shares",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        binned.select(
            "cutoff_date",
            "feature",
            (F.size("edges") + 1).alias("bins"),
            bin_index.alias("bin"),
        )
        .groupBy("cutoff_date", "feature", "bins")
        .agg(F.slice(F.array(*shares), 1, num_bins).alias("shares"))
        .withColumn(
            "first_shares",
            F.first("shares").over(
                Window.partitionBy("feature").orderBy("cutoff_date")
            ),
        )
        .filter(~is_baseline)
        .select("cutoff_date", "feature", "bins", psi.alias("stability_index"))
    )


def _compute_decile_edges(feature_values: DataFrame) -> DataFrame:
    """Return the distinct values at the nine decile positions of each feature."""
    value_counts = feature_values.groupBy("feature", "value").agg(
        F.count("*").alias("rows")
    )
    ranked = with_running_totals(
        value_counts, ["feature"], ["value"], {"rows": F.col("rows")}
    )
    positions = F.array(
        *(
            ceil_percent_of(F.col("rows_total"), 100 * i // DRIFT_BINS)
            for i in range(1, DRIFT_BINS)
        )
    )
    is_edge = F.exists(
        positions,
        lambda position: (position - F.col("rows_before")).between(1, F.col("rows")),
    )
    return (
        ranked.filter(is_edge)
        .groupBy("feature")
        .agg(F.collect_list("value").alias("edges"))
    )
