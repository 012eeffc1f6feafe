"""DuckDB SQL batch queries that compute the final results of ``rebuy.queries.streams`` from the full tables."""

from rebuy.queries.features_sql import IS_PURCHASE, IS_REPURCHASE, build_feature_ctes
from rebuy.queries.ingest_sql import CLEAN_CTES
from rebuy.queries.profiles_sql import MACRO_F1
from rebuy.queries.scores_sql import (
    CONFUSION_AT_DEFAULT,
    CONFUSION_AT_THRESHOLD,
    SCORE_CTES,
)

CUSTOMER_STATE = f"""
WITH {CLEAN_CTES}
SELECT customer_id, count(*) AS line_count, count(DISTINCT invoice_no) FILTER ({IS_PURCHASE}) AS purchase_invoices,
       min(invoice_date) FILTER ({IS_PURCHASE}) AS first_purchase_at,
       max(invoice_date) FILTER ({IS_PURCHASE}) AS last_purchase_at,
       coalesce(sum(gross_spend), 0) AS gross_monetary, coalesce(sum(return_amount), 0) AS return_amount
FROM lines WHERE invoice_date IS NOT NULL GROUP BY customer_id
"""

MONTH_END_RFM = f"""
WITH {CLEAN_CTES},
cutoffs AS (
    SELECT DISTINCT last_day(day) AS cutoff_date, 120 AS observation_days, 90 AS horizon_days
    FROM (SELECT unnest(range(min(invoice_date), max(invoice_date) + INTERVAL 121 DAY, INTERVAL 1 DAY)) AS day
          FROM lines)
),
{build_feature_ctes()}
SELECT customer_id, cutoff_date, recency, frequency, net_monetary, segment FROM panel
"""

LAPSE_ALERTS = f"""
WITH {CLEAN_CTES}
SELECT * FROM (
    SELECT customer_id, invoice_date AS last_purchase_at, invoice_date + INTERVAL 91 DAY AS lapsed_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS came_back_at
    FROM (SELECT DISTINCT customer_id, invoice_date FROM lines WHERE {IS_PURCHASE} AND invoice_date IS NOT NULL)
)
WHERE lapsed_at <= (SELECT max(invoice_date) FROM lines) AND (came_back_at IS NULL OR came_back_at > lapsed_at)
"""

SCORE_CONVERSIONS = f"""
WITH {CLEAN_CTES}
SELECT customer_id, cutoff_date, min(invoice_date) AS first_purchase_at, sum(total_spend) AS horizon_spend
FROM (SELECT DISTINCT customer_id, cutoff_date FROM customer_scores) JOIN lines USING (customer_id)
WHERE {IS_REPURCHASE} AND invoice_date > cutoff_date AND invoice_date <= cutoff_date + 90
GROUP BY customer_id, cutoff_date
"""

SCORE_MONITOR = f"""
WITH {SCORE_CTES},
best AS (
    SELECT model, cutoff_date, min(threshold) AS best_threshold, max(score) AS best_macro_f1
    FROM (SELECT *, {MACRO_F1} AS score
          FROM (SELECT model, cutoff_date, threshold, {CONFUSION_AT_THRESHOLD} FROM gridded GROUP BY ALL)
          QUALIFY score >= max(score) OVER (PARTITION BY model, cutoff_date) - 1e-12)
    GROUP BY model, cutoff_date
)
SELECT model, cutoff_date, scored_rows, target_rate, {MACRO_F1} AS macro_f1, best_threshold, best_macro_f1
FROM (SELECT model, cutoff_date, count(*) AS scored_rows, avg(target) AS target_rate, {CONFUSION_AT_DEFAULT}
      FROM scores GROUP BY model, cutoff_date)
JOIN best USING (model, cutoff_date)
"""
