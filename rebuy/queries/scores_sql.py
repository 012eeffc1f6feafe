"""DuckDB SQL reference implementations of ``rebuy.queries.scores``, evaluating every row at every threshold."""

from rebuy.queries.features_sql import PANEL_CTES, IS_REPURCHASE
from rebuy.queries.ingest_sql import CLEAN_CTES
from rebuy.queries.profiles_sql import (
    MACRO_F1,
    METRICS,
    RANK_SUM_AUC,
    BASELINE_RULE_CTES,
    confusion_counts_sql,
    mid_rank_sql,
)

CONFUSION_AT_DEFAULT = confusion_counts_sql("purchase_probability >= 0.5")
CONFUSION_AT_THRESHOLD = confusion_counts_sql("purchase_probability >= threshold")

SCORE_CTES = """
scores AS (
    SELECT * FROM score_history
    WHERE target IN (0, 1) AND purchase_probability BETWEEN 0 AND 1 AND NOT isnan(purchase_probability)
),
gridded AS (
    SELECT *, if(grid_index = 90, 0.95e0, grid_index * ((0.95e0 - 0.05e0) / 90) + 0.05e0) AS threshold
    FROM (SELECT *, unnest(range(91))::INT AS grid_index FROM scores)
)"""

_TUNING_CTES = f"""{SCORE_CTES},
training_curves AS (
    SELECT *, {MACRO_F1} AS score, max({MACRO_F1}) OVER (PARTITION BY model, test_cutoff) AS highest
    FROM (SELECT model, test_cutoff, threshold, count(DISTINCT cutoff_date) AS train_cutoffs,
                 count(*) AS train_customers, {CONFUSION_AT_THRESHOLD}
          FROM gridded JOIN (SELECT DISTINCT model, cutoff_date AS test_cutoff FROM scores) USING (model)
          WHERE cutoff_date < test_cutoff GROUP BY model, test_cutoff, threshold)
),
tuned AS (
    SELECT model, test_cutoff AS cutoff_date, train_cutoffs, train_customers,
           min(threshold) AS selected_threshold, arg_min(score, threshold) AS train_macro_f1
    FROM training_curves WHERE score >= highest - 1e-12 GROUP BY ALL
),
predictions AS (
    SELECT scores.*, selected_threshold, (purchase_probability >= selected_threshold)::INT AS prediction
    FROM scores JOIN tuned USING (model, cutoff_date)
)"""

BINARY_METRICS = f"""
WITH {SCORE_CTES}
SELECT *, {METRICS} FROM (SELECT model, cutoff_date, {CONFUSION_AT_DEFAULT} FROM scores GROUP BY model, cutoff_date)
"""

ROC_AUC = f"""
WITH {SCORE_CTES}
SELECT model, cutoff_date, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives,
       {RANK_SUM_AUC} AS auc
FROM (SELECT *, {mid_rank_sql("model, cutoff_date", "purchase_probability")} FROM scores) GROUP BY model, cutoff_date
"""

THRESHOLD_CURVE = f"""
WITH {SCORE_CTES}
SELECT *, {METRICS} FROM (SELECT model, grid_index, threshold, {CONFUSION_AT_THRESHOLD} FROM gridded GROUP BY ALL)
"""

TUNED_THRESHOLDS = f"""
WITH {_TUNING_CTES}
SELECT model, cutoff_date AS test_cutoff, train_customers, selected_threshold, train_macro_f1 FROM tuned
"""

THRESHOLD_PREDICTIONS = f"WITH {_TUNING_CTES} SELECT * FROM predictions"

TOP_FRACTION_LIFT = f"""
WITH {SCORE_CTES},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY model, cutoff_date) AS size,
           row_number() OVER (PARTITION BY model, cutoff_date
                              ORDER BY purchase_probability DESC, customer_id DESC, target DESC) AS place
    FROM scores
)
SELECT model, cutoff_date, top_percent, count(*) FILTER (on_top) AS top_rows,
       avg(target) FILTER (on_top) AS precision_top,
       coalesce(precision_top / nullif(avg(target), 0), 0) AS lift_top,
       coalesce(sum(target) FILTER (on_top) / nullif(sum(target), 0), 0) AS buyers_reached
FROM (SELECT *, place <= ceil(size * top_percent / 100) AS on_top
      FROM (SELECT *, unnest(range(10, 101, 10))::INT AS top_percent FROM placed))
GROUP BY model, cutoff_date, top_percent
"""

FOLD_METRICS = f"""
WITH {_TUNING_CTES}
SELECT model, cutoff_date AS test_cutoff, train_cutoffs, train_customers, test_customers, target_rate,
       selected_threshold AS train_selected_threshold, train_macro_f1 AS train_macro_f1_at_threshold, auc, {METRICS},
       precision_top AS precision_top_10pct, lift_top AS lift_top_10pct
FROM (SELECT model, cutoff_date, count(*) AS test_customers, avg(target) AS target_rate, {confusion_counts_sql("prediction = 1")}
      FROM predictions GROUP BY model, cutoff_date)
JOIN tuned USING (model, cutoff_date)
JOIN ({ROC_AUC}) USING (model, cutoff_date)
JOIN ({TOP_FRACTION_LIFT}) USING (model, cutoff_date)
WHERE top_percent = 10
"""

MODEL_SUMMARY = f"""
SELECT model, count(*) AS folds, avg(auc) AS mean_auc, stddev_samp(auc) AS std_auc,
       avg(macro_f1) AS mean_macro_f1, stddev_samp(macro_f1) AS std_macro_f1,
       avg(balanced_accuracy) AS mean_balanced_accuracy, avg(recall_class_0) AS mean_recall_class_0,
       avg(recall_class_1) AS mean_recall_class_1, avg(lift_top_10pct) AS mean_lift_top_10pct,
       row_number() OVER (ORDER BY avg(macro_f1) DESC, model) = 1 AS is_best
FROM ({FOLD_METRICS}) GROUP BY model
"""

SCORE_RELIABILITY = f"""
WITH {SCORE_CTES}
SELECT model, len([edge FOR edge IN range(1, 10) IF edge / 10 <= purchase_probability])::INT AS band,
       count(*) AS scored_rows, avg(purchase_probability) AS avg_purchase_probability, avg(target) AS target_rate,
       avg((purchase_probability - target) ** 2) AS brier_score
FROM scores GROUP BY model, band
"""

_LATEST_SCORE_CTES = """
latest AS (
    SELECT customer_id, cutoff_date, model, purchase_probability FROM customer_scores
    WHERE purchase_probability BETWEEN 0 AND 1 AND NOT isnan(purchase_probability)
    QUALIFY row_number() OVER (PARTITION BY customer_id, cutoff_date, model
                               ORDER BY scored_at DESC, purchase_probability DESC) = 1
)"""

_LABEL_CTES = f"""{_LATEST_SCORE_CTES},
labelled AS (
    SELECT *, if(cutoff_date + 90 <= (SELECT max(invoice_date) FROM lines),
                 EXISTS (FROM lines WHERE lines.customer_id = latest.customer_id AND {IS_REPURCHASE}
                         AND invoice_date > cutoff_date AND invoice_date <= cutoff_date + 90)::INT, NULL) AS target
    FROM latest
)"""

LABELLED_SCORES = f"WITH {CLEAN_CTES}, {_LABEL_CTES} SELECT * FROM labelled"

CUSTOMER_SCORECARD = f"""
WITH {CLEAN_CTES}, {_LABEL_CTES}
SELECT customer_id, cutoff_date, max(target) AS actual_target,
       max(purchase_probability) FILTER (model = 'agency_v2') AS agency_v2_prob,
       max(purchase_probability) FILTER (model = 'crm grade') AS crm_grade_prob,
       max(purchase_probability) FILTER (model = 'Prévu-Net') AS prevu_net_prob
FROM labelled GROUP BY customer_id, cutoff_date
"""

OUTSIDE_SCORE_SEGMENTS = f"""
WITH {PANEL_CTES}, {_LABEL_CTES},
best AS (
    SELECT model FROM (SELECT model, cutoff_date, {CONFUSION_AT_DEFAULT} FROM labelled WHERE target IS NOT NULL GROUP BY ALL)
    GROUP BY model ORDER BY avg({MACRO_F1}) DESC, model LIMIT 1
),
segmented AS (
    SELECT labelled.*, coalesce(segment, 'Established') AS segment
    FROM labelled JOIN best USING (model) LEFT JOIN panel USING (customer_id, cutoff_date)
    WHERE labelled.target IS NOT NULL
)
SELECT model, segment, customers, target_rate, {METRICS}, avg_purchase_probability
FROM (SELECT model, segment, count(*) AS customers, avg(target) AS target_rate, {CONFUSION_AT_DEFAULT},
             avg(purchase_probability) AS avg_purchase_probability
      FROM segmented GROUP BY model, segment)
"""

MODELS_VERSUS_BASELINES = f"""
WITH {BASELINE_RULE_CTES}, {_LATEST_SCORE_CTES},
compared AS (FROM latest JOIN verdicts USING (customer_id, cutoff_date)),
by_model AS (
    SELECT *, {MACRO_F1} AS model_f1
    FROM (SELECT model, baseline, cutoff_date, count(*) AS size, {CONFUSION_AT_DEFAULT} FROM compared GROUP BY ALL)
),
by_rule AS (
    SELECT *, {MACRO_F1} AS rule_f1
    FROM (SELECT model, baseline, cutoff_date, {confusion_counts_sql("verdict = 1")} FROM compared GROUP BY ALL)
)
SELECT model, baseline, count(*) AS folds, sum(size)::BIGINT AS compared_rows, avg(model_f1) AS model_macro_f1,
       avg(rule_f1) AS baseline_macro_f1, count(*) FILTER (model_f1 - rule_f1 > 1e-12) AS folds_won
FROM by_model JOIN by_rule USING (model, baseline, cutoff_date) GROUP BY model, baseline
"""

CAMPAIGN_TARGET_LIST = f"""
WITH {_LATEST_SCORE_CTES}
SELECT model, cutoff_date, customer_id, purchase_probability,
       row_number() OVER (PARTITION BY model, cutoff_date ORDER BY purchase_probability DESC, customer_id DESC) AS place
FROM latest QUALIFY place <= ceil(count(*) OVER (PARTITION BY model, cutoff_date) / 10)
"""
