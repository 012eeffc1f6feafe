"""DuckDB SQL reference implementation of ``rebuy.queries.ingest``. ``*_CTES`` are shared ``WITH`` clauses."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_RAW_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _clean_lines_sql(source: str) -> str:
    return f"""
    SELECT *,
           starts_with(invoice_no, 'C')::INT AS is_return,
           quantity * unit_price AS total_spend,
           abs(quantity * unit_price) AS line_amount,
           if(is_return = 0, line_amount, 0) AS gross_spend,
           if(is_return = 1, line_amount, 0) AS return_amount,
           CASE WHEN is_return = 1 THEN 0 WHEN quantity < 0 THEN 0 ELSE quantity END AS gross_quantity,
           if(is_return = 1, abs(quantity), 0) AS return_quantity
    FROM (
        SELECT coalesce({_trim_sql("invoice_no")}, 'nan') AS invoice_no,
               coalesce({_trim_sql("stock_code")}, 'nan') AS stock_code,
               description, quantity, invoice_date, unit_price, customer_id, country
        FROM {source}
        WHERE customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)
    )"""


CLEAN_CTES = f"lines AS ({_clean_lines_sql('invoice_lines')})"

LEGACY_CTES = """
lines AS (
    SELECT *,
           starts_with(invoice_no, 'C')::INT AS is_return,
           abs(quantity) AS abs_quantity,
           if(is_return = 0, total_spend, 0) AS gross_spend,
           if(is_return = 1, abs(total_spend), 0) AS return_amount,
           CASE WHEN is_return = 1 THEN 0 WHEN quantity < 0 THEN 0 ELSE quantity END AS gross_quantity,
           if(is_return = 1, abs(quantity), 0) AS return_quantity
    FROM (SELECT * REPLACE (if(isnan(total_spend), NULL, total_spend) AS total_spend) FROM legacy_lines)
)"""

MERGE_CTES = f"""
feed AS (SELECT DISTINCT * REPLACE ({_trim_sql("invoice_no")} AS invoice_no) FROM invoice_changes),
standing AS (SELECT * FROM feed QUALIFY revision = max(revision) OVER (PARTITION BY invoice_no) AND NOT is_void),
lines AS (
    SELECT * FROM ({_clean_lines_sql("invoice_lines")}) WHERE invoice_no NOT IN (SELECT invoice_no FROM feed)
    UNION ALL {_clean_lines_sql("standing")}
)"""

CLEANED_LINES = f"WITH {CLEAN_CTES} SELECT * FROM lines"
LEGACY_MEASURES = f"WITH {LEGACY_CTES} SELECT * FROM lines"
MERGED_LINES = f"WITH {MERGE_CTES} SELECT * FROM lines"

CLEANING_AUDIT = f"""
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN unit_price IS NULL OR isnan(unit_price) THEN 'no_price'
            WHEN unit_price <= 0 THEN 'price_not_positive'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count,
       count(*) - count(DISTINCT ({_RAW_COLUMNS})) AS repeated_lines,
       count(*) FILTER (invoice_no IS NULL OR stock_code IS NULL) AS missing_code_lines,
       count(*) FILTER (quantity IS NULL) AS missing_quantity_lines,
       count(*) FILTER (returned) AS return_lines,
       count(*) FILTER (returned AND quantity > 0 OR NOT returned AND quantity < 0) AS wrong_sign_lines,
       count(*) FILTER (NOT returned AND contains(invoice_no, 'C')) AS inner_c_lines
FROM (SELECT *, coalesce(starts_with({_trim_sql("invoice_no")}, 'C'), false) AS returned FROM invoice_lines)
GROUP BY invoice_month, outcome
"""
