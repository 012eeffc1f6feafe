"""DuckDB SQL reference implementations of ``rebuy.queries.profiles``."""

from rebuy.learning.inputs import MODEL_INPUTS
from rebuy.queries.features_sql import PANEL_CTES
from rebuy.schemas import DECISION_METRICS, FEATURES

MACRO_F1 = "list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])"
METRICS = f"""{MACRO_F1} AS macro_f1,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
       coalesce(tn / nullif(tn + fp, 0), 0) AS recall_class_0,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_class_1,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_class_1"""
# Rank-sum (Mann-Whitney) formula for AUC; requires a ``mid_rank`` column.
RANK_SUM_AUC = """(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
       / nullif(sum(target) * sum(1 - target), 0)"""


def confusion_counts_sql(prediction_expr: str) -> str:
    """Return SQL for the four confusion matrix counts of a boolean prediction expression."""
    return f"""count(*) FILTER (({prediction_expr}) AND target = 1) AS tp,
           count(*) FILTER (({prediction_expr}) AND target = 0) AS fp,
           count(*) FILTER (NOT ({prediction_expr}) AND target = 1) AS fn,
           count(*) FILTER (NOT ({prediction_expr}) AND target = 0) AS tn"""


def mid_rank_sql(partition_by: str, order_by: str) -> str:
    """Return SQL that ranks rows within a partition, assigning ties their average rank."""
    window = f"(PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2 AS mid_rank"


def _build_unpivot_cte(columns, value_template: str = "{}::DOUBLE") -> str:
    values = ", ".join(value_template.format(name) for name in columns)
    return f"""
long_form AS (
    SELECT customer_id, cutoff_date, target, unnest({list(columns)}) AS feature, unnest([{values}]) AS value FROM panel
)"""


BASELINE_RULE_CTES = f"""{PANEL_CTES},
ruled AS (
    SELECT customer_id, cutoff_date, target,
           row_number() OVER (PARTITION BY cutoff_date ORDER BY recency, customer_id)
               / count(*) OVER (PARTITION BY cutoff_date) AS recency_rank,
           (freq_last_90d > 0)::INT AS active_last_90d,
           (freq_last_60d > 0)::INT AS active_last_60d,
           (recency <= 60)::INT AS recency_lte_60,
           (frequency >= 2)::INT AS frequency_gte_2,
           (recency_rank <= 0.35e0)::INT AS top_35pct_by_recency
    FROM panel
),
verdicts AS (
    SELECT customer_id, cutoff_date, target,
           unnest(['Active_Last_90D', 'Active_Last_60D', 'Recency_LTE_60', 'Frequency_GTE_2',
                   'Top_35pct_By_Recency']) AS baseline,
           unnest([active_last_90d, active_last_60d, recency_lte_60, frequency_gte_2, top_35pct_by_recency]) AS verdict
    FROM ruled
)"""

BASELINE_RULES = f"WITH {BASELINE_RULE_CTES} SELECT * FROM ruled"

BASELINE_METRICS = f"""
WITH {BASELINE_RULE_CTES}
SELECT baseline, cutoff_date, customers, target_rate, {METRICS}
FROM (SELECT baseline, cutoff_date, count(*) AS customers, avg(target) AS target_rate, {confusion_counts_sql("verdict = 1")}
      FROM verdicts GROUP BY baseline, cutoff_date)
"""

BASELINE_SUMMARY = f"""
SELECT baseline, count(*) AS folds, {", ".join(f"avg({name}) AS mean_{name}" for name in DECISION_METRICS.names)},
       (row_number() OVER (ORDER BY round(avg(macro_f1), 11) DESC, baseline))::INT AS place
FROM ({BASELINE_METRICS}) GROUP BY baseline
"""

_CUTOFF_TRANSITION_CTES = """
steps AS (
    SELECT lag(cutoff_date) OVER (ORDER BY cutoff_date) AS from_cutoff, cutoff_date AS to_cutoff
    FROM (SELECT DISTINCT cutoff_date FROM panel)
),
moves AS (
    SELECT to_cutoff, coalesce(earlier.from_cutoff, later.from_cutoff) AS from_cutoff,
           coalesce(earlier.segment, 'Absent') AS from_segment, coalesce(later.segment, 'Absent') AS to_segment,
           later.target, later.frequency
    FROM (FROM panel JOIN steps ON cutoff_date = from_cutoff) AS earlier
    FULL JOIN (FROM panel JOIN steps ON cutoff_date = to_cutoff) AS later USING (customer_id, to_cutoff)
)"""

CUTOFF_PROFILE = f"""
WITH {PANEL_CTES}, {_CUTOFF_TRANSITION_CTES}
SELECT to_cutoff AS cutoff_date, count(target) AS customers, sum(target)::BIGINT AS buyers, avg(target) AS target_rate,
       count(*) FILTER (frequency = 0) AS no_purchase_customers,
       count(*) FILTER (from_segment = 'Absent') AS entered_customers,
       count(*) FILTER (to_segment = 'Absent') AS left_customers
FROM moves GROUP BY to_cutoff
"""

SEGMENT_TRANSITIONS = f"""
WITH {PANEL_CTES}, {_CUTOFF_TRANSITION_CTES}
SELECT from_cutoff, to_cutoff, from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cutoff, from_segment) AS share, avg(target) AS target_rate
FROM moves WHERE from_cutoff IS NOT NULL GROUP BY from_cutoff, to_cutoff, from_segment, to_segment
"""

WALK_FORWARD_FOLDS = f"""
WITH {PANEL_CTES},
tests AS (
    SELECT unnest([0, 90]) AS embargo_days, *
    FROM (SELECT cutoff_date AS test_cutoff, count(*) AS test_customers FROM panel GROUP BY cutoff_date)
)
SELECT embargo_days, test_cutoff, count(DISTINCT cutoff_date) AS train_cutoffs, count(*) AS train_customers,
       sum(target)::BIGINT AS train_buyers, test_customers,
       count(*) / nullif(2 * sum(1 - target), 0) AS weight_class_0,
       count(*) / nullif(2 * sum(target), 0) AS weight_class_1,
       count(*) FILTER (cutoff_date + 90 > test_cutoff) AS lookahead_rows
FROM tests JOIN panel ON cutoff_date < test_cutoff AND cutoff_date + embargo_days <= test_cutoff
GROUP BY embargo_days, test_cutoff, test_customers
"""

_SCALER_STATISTICS = ", ".join(
    f"avg({name}) AS {name}_centre, if(min({name}) = max({name}), 1, stddev_pop({name})) AS {name}_deviation"
    for name in MODEL_INPUTS
)
STANDARDIZED_INPUTS = f"""
WITH {PANEL_CTES},
folds AS (
    SELECT test_cutoff, {_SCALER_STATISTICS}
    FROM (SELECT DISTINCT cutoff_date AS test_cutoff FROM panel) JOIN panel ON cutoff_date < test_cutoff
    GROUP BY test_cutoff
)
SELECT test_cutoff, customer_id, cutoff_date, cutoff_date = test_cutoff AS is_test, target,
       {", ".join(f"({name} - {name}_centre) / {name}_deviation AS {name}" for name in MODEL_INPUTS)}
FROM folds JOIN panel ON cutoff_date <= test_cutoff
"""

FEATURE_CORRELATIONS = f"""
WITH {PANEL_CTES}, {_build_unpivot_cte([*FEATURES.names, "target"])}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM long_form AS a JOIN long_form AS b USING (customer_id, cutoff_date)
WHERE a.feature < b.feature GROUP BY feature_a, feature_b
"""

_ROUND_TEMPLATE = "round({}::DOUBLE, 6)"

FEATURE_AUC = f"""
WITH {PANEL_CTES}, {_build_unpivot_cte(FEATURES.names, _ROUND_TEMPLATE)}
SELECT cutoff_date, feature, {RANK_SUM_AUC} AS auc
FROM (SELECT *, {mid_rank_sql("cutoff_date, feature", "value")} FROM long_form) GROUP BY cutoff_date, feature
"""

FEATURE_DRIFT = f"""
WITH {PANEL_CTES}, {_build_unpivot_cte([name for name in MODEL_INPUTS if name != "cutoff_month"], _ROUND_TEMPLATE)},
deciles AS (
    SELECT feature, list_distinct([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM long_form
          WHERE cutoff_date = (SELECT min(cutoff_date) FROM panel) GROUP BY feature)
),
binned AS (
    SELECT cutoff_date, feature, (len(edges) + 1)::INT AS bins, len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM long_form JOIN deciles USING (feature)
),
shares AS (
    SELECT cutoff_date, feature, bins, bin, (coalesce(bin_rows, 0) + 0.5) / (all_rows + 0.5 * bins) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin
          FROM (SELECT cutoff_date, feature, bins, count(*) AS all_rows FROM binned GROUP BY ALL))
    LEFT JOIN (SELECT cutoff_date, feature, bin, count(*) AS bin_rows FROM binned GROUP BY ALL)
         USING (cutoff_date, feature, bin)
)
SELECT later.cutoff_date, feature, later.bins,
       sum((later.share - earliest.share) * ln(later.share / earliest.share)) AS stability_index
FROM shares AS later JOIN shares AS earliest USING (feature, bin)
WHERE earliest.cutoff_date = (SELECT min(cutoff_date) FROM panel) AND later.cutoff_date > earliest.cutoff_date
GROUP BY ALL
"""
