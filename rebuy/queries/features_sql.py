"""DuckDB SQL reference implementation of ``rebuy.queries.features``, using range joins on timestamps."""

from rebuy.queries.ingest_sql import CLEAN_CTES, LEGACY_CTES, MERGE_CTES
from rebuy.schemas import FEATURES, PANEL

IS_PURCHASE = "quantity > 0 AND is_return = 0"
IS_REPURCHASE = "quantity > 0 AND NOT contains(invoice_no, 'C')"
SEGMENT = """CASE WHEN frequency <= 1 THEN 'New_or_One_Time' WHEN recency <= 30 THEN 'Recently_Active'
                  WHEN recency > 90 THEN 'Dormant' ELSE 'Established' END"""
_PANEL_COLUMNS = ", ".join(PANEL.names)

_DAY_CTES = """
covered AS (
    SELECT min(invoice_date)::DATE + 120 AS first_day, max(invoice_date)::DATE - 90 AS final_day FROM lines
),
covered_days AS (
    SELECT unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS cutoff_date FROM covered
)"""

_MONTH_END_CTES = f"""{_DAY_CTES},
candidates AS (
    SELECT cutoff_date, 120 AS observation_days, 90 AS horizon_days
    FROM (SELECT cutoff_date FROM covered_days WHERE cutoff_date = last_day(cutoff_date)
          UNION SELECT final_day FROM covered WHERE final_day IS NOT NULL)
)"""

_USABLE_CUTOFF_CTES = """
cutoffs AS (
    SELECT * FROM candidates
    WHERE EXISTS (FROM lines WHERE invoice_date > cutoff_date AND invoice_date <= cutoff_date + horizon_days)
)"""


def build_feature_ctes(money_decimals: int = 10) -> str:
    """Build CTEs that derive ``panel`` (features, intermediate columns and label) from ``lines`` and ``cutoffs``."""

    def round_money(expr: str) -> str:
        return f"round(coalesce({expr}, 0), {money_decimals})"

    return f"""
observed AS (
    SELECT *, {IS_PURCHASE} AS purchase, date_sub('day', invoice_date, cutoff_date::TIMESTAMP) AS age
    FROM lines JOIN cutoffs ON invoice_date BETWEEN cutoff_date - observation_days AND cutoff_date
),
gaps AS (
    SELECT customer_id, cutoff_date, observation_days, horizon_days, invoice_no,
           min(invoice_date) AS invoice_time,
           date_sub('day', lag(min(invoice_date)) OVER (
               PARTITION BY customer_id, cutoff_date, observation_days, horizon_days
               ORDER BY min(invoice_date), invoice_no), min(invoice_date)) AS days_between
    FROM observed WHERE purchase
    GROUP BY customer_id, cutoff_date, observation_days, horizon_days, invoice_no
),
rhythm AS (
    SELECT customer_id, cutoff_date, observation_days, horizon_days,
           count(days_between) AS gaps, avg(days_between) AS gap_mean, stddev_samp(days_between) AS gap_std
    FROM gaps GROUP BY ALL
),
totals AS (
    SELECT customer_id, cutoff_date, observation_days, horizon_days,
           count(*) AS line_count,
           count(DISTINCT invoice_no) AS invoice_count,
           coalesce(min(age) FILTER (purchase), observation_days + 30) AS recency,
           coalesce(max(age) FILTER (purchase), observation_days) AS lifetime_days,
           coalesce(min(invoice_date) FILTER (purchase), cutoff_date - observation_days) AS first_purchase_at,
           coalesce(max(invoice_date) FILTER (purchase), cutoff_date - observation_days) AS last_purchase_at,
           count(DISTINCT invoice_no) FILTER (purchase) AS frequency,
           count(DISTINCT stock_code) FILTER (purchase) AS unique_products,
           round(coalesce(sum(total_spend), 0), 4) + 0 AS net_monetary,
           {round_money("sum(gross_spend)")} AS gross_monetary,
           coalesce(sum(gross_quantity), 0)::BIGINT AS gross_quantity,
           count(DISTINCT invoice_no) FILTER (purchase AND age <= 60) AS freq_last_60d,
           count(DISTINCT invoice_no) FILTER (purchase AND age <= 90) AS freq_last_90d,
           {round_money("sum(total_spend) FILTER (purchase AND age <= 60)")} AS spend_last_60d,
           {round_money("sum(total_spend) FILTER (purchase AND age <= 90)")} AS spend_last_90d,
           count(DISTINCT invoice_no) FILTER (is_return = 1) AS return_invoices,
           {round_money("sum(return_amount)")} AS return_amount,
           coalesce(sum(return_quantity), 0)::BIGINT AS return_quantity
    FROM observed GROUP BY customer_id, cutoff_date, observation_days, horizon_days
),
panel AS (
    SELECT totals.*,
           month(cutoff_date)::INT AS cutoff_month,
           line_count / invoice_count AS avg_basket_size,
           gross_quantity / invoice_count AS mean_quantity_per_invoice,
           gross_monetary / invoice_count AS mean_spend_per_invoice,
           unique_products / (gross_quantity + 1e-5) AS diversity_score,
           coalesce(gaps, 0) AS gap_count,
           coalesce(gap_mean, observation_days) AS purchase_interval_mean,
           coalesce(gap_std, 0) AS purchase_interval_std,
           recency / (purchase_interval_mean + 1) AS recency_vs_cadence,
           recency / (lifetime_days + 1) AS customer_age_ratio,
           return_amount / nullif(gross_monetary, 0) AS return_ratio,
           {SEGMENT} AS segment,
           EXISTS (FROM lines WHERE lines.customer_id = totals.customer_id AND {IS_REPURCHASE}
                   AND invoice_date > cutoff_date AND invoice_date <= cutoff_date + horizon_days)::INT AS target
    FROM totals LEFT JOIN rhythm USING (customer_id, cutoff_date, observation_days, horizon_days)
)"""


PANEL_CTES = (
    f"{CLEAN_CTES}, {_MONTH_END_CTES}, {_USABLE_CUTOFF_CTES}, {build_feature_ctes()}"
)


def _build_panel_query(columns: str) -> str:
    return f"WITH {PANEL_CTES} SELECT customer_id, cutoff_date, {columns} FROM panel"


FEATURE_PANEL = f"WITH {PANEL_CTES} SELECT {_PANEL_COLUMNS} FROM panel"
REPURCHASE_LABELS = _build_panel_query("target")
RFM_FEATURES = _build_panel_query(
    "recency, frequency, net_monetary, gross_monetary, gross_quantity, unique_products"
)
BASKET_FEATURES = _build_panel_query(
    "invoice_count, avg_basket_size, mean_quantity_per_invoice, mean_spend_per_invoice, diversity_score"
)
TENURE_FEATURES = _build_panel_query(
    "first_purchase_at, last_purchase_at, lifetime_days, customer_age_ratio"
)
PURCHASE_CADENCE = _build_panel_query(
    "gap_count, purchase_interval_mean, purchase_interval_std, recency_vs_cadence"
)
TRAILING_ACTIVITY = _build_panel_query(
    "freq_last_60d, freq_last_90d, spend_last_60d, spend_last_90d"
)
CUSTOMER_RETURNS = _build_panel_query(
    "return_invoices, return_amount, return_quantity, gross_monetary, return_ratio"
)
CUSTOMER_SEGMENTS = _build_panel_query("frequency, recency, segment")

PURCHASE_GAPS = f"WITH {PANEL_CTES} SELECT customer_id, cutoff_date, invoice_no, invoice_time, days_between FROM gaps"

CUTOFF_CALENDAR = f"""
WITH {CLEAN_CTES}, {_MONTH_END_CTES}
SELECT *, observed_count > 0 AND future_count > 0 AS usable
FROM (
    SELECT cutoff_date,
           (cutoff_date - 120)::TIMESTAMP AS observation_start,
           (cutoff_date + 90)::TIMESTAMP AS label_end,
           (SELECT count(*) FROM lines WHERE invoice_date BETWEEN cutoff_date - 120 AND cutoff_date) AS observed_count,
           (SELECT count(*) FROM lines
            WHERE invoice_date > cutoff_date AND invoice_date <= cutoff_date + 90) AS future_count
    FROM candidates
)
"""

LEGACY_FEATURE_PANEL = f"""
WITH {LEGACY_CTES}, {_MONTH_END_CTES}, {_USABLE_CUTOFF_CTES}, {build_feature_ctes(money_decimals=4)}
SELECT {_PANEL_COLUMNS} FROM panel
"""

REFRESHED_PANEL = f"""
SELECT refreshed.*, earlier.target IS NULL AS is_new
FROM (WITH {MERGE_CTES}, {_MONTH_END_CTES}, {_USABLE_CUTOFF_CTES}, {build_feature_ctes()}
      SELECT {_PANEL_COLUMNS} FROM panel) AS refreshed
LEFT JOIN ({REPURCHASE_LABELS}) AS earlier USING (customer_id, cutoff_date)
"""

PLANNED_SNAPSHOTS = f"""
WITH {CLEAN_CTES},
plans AS (
    SELECT plan_id, cutoff_date,
           coalesce(observation_days, 120) AS observation_days, coalesce(horizon_days, 90) AS horizon_days
    FROM cutoff_plans
),
candidates AS (SELECT DISTINCT * EXCLUDE (plan_id) FROM plans WHERE observation_days >= 1 AND horizon_days >= 1),
{_USABLE_CUTOFF_CTES}, {build_feature_ctes()}
SELECT plan_id, {_PANEL_COLUMNS} FROM panel JOIN plans USING (cutoff_date, observation_days, horizon_days)
"""

CURRENT_FEATURES = f"""
WITH {CLEAN_CTES},
cutoffs AS (SELECT max(invoice_date)::DATE + 1 AS cutoff_date, 120 AS observation_days, 90 AS horizon_days FROM lines),
{build_feature_ctes()}
SELECT customer_id, cutoff_date, {", ".join(FEATURES.names)} FROM panel
"""

WEEKLY_RFM_PANEL = f"""
WITH {CLEAN_CTES}, {_DAY_CTES},
candidates AS (
    SELECT cutoff_date, 120 AS observation_days, 90 AS horizon_days FROM covered_days WHERE isodow(cutoff_date) = 1
),
{_USABLE_CUTOFF_CTES}, {build_feature_ctes()}
SELECT customer_id, cutoff_date, recency, frequency, net_monetary, unique_products, target FROM panel
"""

LABEL_CONFLICTS = f"""
WITH {PANEL_CTES}
SELECT cutoff_date, count(*) AS customers, sum(target)::BIGINT AS buyers,
       count(spend) FILTER (target = 0) AS missed_buyers, coalesce(sum(spend) FILTER (target = 0), 0) AS missed_spend
FROM (SELECT cutoff_date, target,
             (SELECT sum(total_spend) FROM lines WHERE lines.customer_id = panel.customer_id AND {IS_PURCHASE}
              AND invoice_date > cutoff_date AND invoice_date <= cutoff_date + 90) AS spend
      FROM panel)
GROUP BY cutoff_date
"""

_HORIZON_TARGETS = ", ".join(
    f"""if(cutoff_date + {days} <= (SELECT max(invoice_date) FROM lines),
           coalesce(next_purchase_at <= cutoff_date + {days}, false)::INT, NULL) AS target_{days}d"""
    for days in (30, 60, 90, 180)
)
HORIZON_LABELS = f"""
WITH {PANEL_CTES},
upcoming AS (
    SELECT customer_id, cutoff_date,
           (SELECT min(invoice_date) FROM lines WHERE lines.customer_id = panel.customer_id
            AND invoice_date > cutoff_date AND {IS_REPURCHASE}) AS next_purchase_at
    FROM panel
)
SELECT *, date_sub('day', cutoff_date::TIMESTAMP, next_purchase_at) AS days_to_next_purchase, {_HORIZON_TARGETS}
FROM upcoming
"""

REPURCHASE_SURVIVAL = f"""
WITH {PANEL_CTES},
endings AS (
    SELECT segment, next_at IS NOT NULL AS bought,
           date_sub('day', cutoff_date::TIMESTAMP, coalesce(next_at, (SELECT max(invoice_date) FROM lines))) AS ends_on
    FROM (SELECT *, (SELECT min(invoice_date) FROM lines WHERE lines.customer_id = panel.customer_id
                     AND invoice_date > cutoff_date AND {IS_REPURCHASE}) AS next_at FROM panel)
),
days AS (
    SELECT segment, day_no, count(*) AS at_risk, count(*) FILTER (bought AND day_no = ends_on) AS buyers,
           count(*) FILTER (NOT bought AND day_no = ends_on) AS censored
    FROM (SELECT *, unnest(generate_series(0, ends_on)) AS day_no FROM endings) GROUP BY ALL
)
SELECT *, 1 - product(1 - buyers / at_risk) OVER (PARTITION BY segment ORDER BY day_no) AS repurchased_share FROM days
"""

COHORT_REPEAT_RATES = f"""
WITH {CLEAN_CTES},
invoices AS (
    SELECT customer_id, min(invoice_date) AS invoice_time,
           min(min(invoice_date)) OVER (PARTITION BY customer_id) AS first_at
    FROM lines WHERE {IS_PURCHASE} AND invoice_date IS NOT NULL GROUP BY customer_id, invoice_no
),
customers AS (
    SELECT customer_id, first_at, min(invoice_time) FILTER (invoice_time > first_at) AS second_at,
           first_at + INTERVAL 90 DAY <= (SELECT max(invoice_date) FROM lines) AS mature
    FROM invoices GROUP BY customer_id, first_at
)
SELECT date_trunc('month', first_at)::DATE AS cohort_month,
       count(*) AS customers,
       count(*) FILTER (mature) AS mature_customers,
       count(*) FILTER (repeated) AS repeat_customers,
       repeat_customers / nullif(mature_customers, 0) AS repeat_rate,
       avg(date_sub('day', first_at, second_at)) FILTER (repeated) AS mean_days_to_repeat
FROM (SELECT *, mature AND second_at <= first_at + INTERVAL 90 DAY AS repeated FROM customers)
GROUP BY cohort_month
"""

REQUEST_TIME_FEATURES = f"""
WITH {CLEAN_CTES}
SELECT *, {SEGMENT} AS segment
FROM (
    SELECT request_id, requests.customer_id, requested_at,
           count(invoice_date) AS observed_count,
           coalesce(date_sub('day', max(invoice_date) FILTER ({IS_PURCHASE}), requested_at), 150) AS recency,
           count(DISTINCT invoice_no) FILTER ({IS_PURCHASE}) AS frequency,
           round(coalesce(sum(total_spend), 0), 4) + 0 AS net_monetary
    FROM (SELECT DISTINCT * FROM scoring_requests) AS requests
    LEFT JOIN lines ON lines.customer_id = requests.customer_id
                   AND invoice_date BETWEEN requested_at - INTERVAL 120 DAY AND requested_at
    GROUP BY request_id, requests.customer_id, requested_at
)
"""
