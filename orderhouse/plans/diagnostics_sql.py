"""DuckDB SQL equivalents of the queries in ``plans.diagnostics``."""

from orderhouse.plans import terms_sql as t
from orderhouse.plans.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_RATES,
    CHECKED_ORDERS,
    VALID_ORDERS,
)

_BLOCKED_ORDERS = f"FROM ({CHECKED_ORDERS}) WHERE reason = 'missing_exchange_rate'"

BATCH_REJECTION_SUMMARY = f"""
WITH orders AS ({CHECKED_ORDERS})
SELECT *, count(*) AS rejected_rows
FROM (SELECT true AS customer_check, reason AS rejection_reason FROM orders
      UNION ALL SELECT false, if(reason = 'customer_not_found', faults[2], reason) FROM orders)
WHERE rejection_reason IS NOT NULL GROUP BY ALL
"""

ORDER_FAULT_COMBINATIONS = f"""
SELECT if(reason IS NULL, 'none', array_to_string(o.faults, ',')) AS faults,
       count(*) AS order_rows, min(row_no) AS first_row_no
FROM ({CHECKED_ORDERS}) o GROUP BY 1
"""

DAILY_QUALITY_GATE = f"""
WITH reasons AS (SELECT order_day, reason, count(*) AS n FROM ({CHECKED_ORDERS}) GROUP BY ALL),
days AS (
    SELECT order_day, CAST(sum(n) AS BIGINT) AS order_rows,
           CAST(sum(if(reason IS NULL, 0, n)) AS BIGINT) AS rejected_rows,
           first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
    FROM reasons GROUP BY order_day)
SELECT order_day, order_rows, rejected_rows, rejected_rows / order_rows AS reject_share, top_reason,
       (SELECT sum(e.rejected_rows) / sum(e.order_rows) FROM days e
        WHERE d.order_day - e.order_day BETWEEN 1 AND 7) AS trailing_share,
       5 * rejected_rows > order_rows AS breached
FROM days d
"""

LATE_ORDER_ARRIVALS = f"""
WITH dated AS (SELECT row_no, {t.day("order_date")} AS order_day FROM raw_orders),
delays AS (
    SELECT CAST(max(order_day) OVER (ORDER BY row_no) - order_day AS INT) AS days_late
    FROM dated WHERE order_day IS NOT NULL)
SELECT days_late, count(*) AS order_rows,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS covered_share
FROM delays GROUP BY days_late
"""

ORDER_CHANGE_PREVIEW = f"""
WITH offered AS (
    SELECT DISTINCT id AS order_id, true AS in_source FROM ({CHECKED_ORDERS}) WHERE id IS NOT NULL)
SELECT order_id,
       CASE WHEN in_source IS NULL THEN 'not_in_source'
            WHEN v.order_id IS NULL THEN if(f.order_id IS NULL, 'rejected', 'stale')
            WHEN f.order_id IS NULL THEN 'insert'
            ELSE if(v IS NOT DISTINCT FROM f, 'unchanged', 'update') END AS action,
       f.usd_amount AS stored_usd, v.usd_amount AS incoming_usd
FROM offered LEFT JOIN ({VALID_ORDERS}) v USING (order_id) FULL JOIN fct_orders f USING (order_id)
"""

CUSTOMER_CHANGE_PREVIEW = f"""
SELECT customer_id,
       CASE WHEN d.customer_id IS NULL THEN 'insert' WHEN c.customer_id IS NULL THEN 'not_in_source'
            ELSE if(c IS NOT DISTINCT FROM d, 'unchanged', 'update') END AS action,
       CASE WHEN action = 'update' THEN concat_ws(',',
           if(c.full_name IS DISTINCT FROM d.full_name, 'full_name', NULL),
           if(c.email IS DISTINCT FROM d.email, 'email', NULL),
           if(c.phone IS DISTINCT FROM d.phone, 'phone', NULL),
           if(c.signup_date IS DISTINCT FROM d.signup_date, 'signup_date', NULL))
       END AS changed_columns,
       (c.signup_date < d.signup_date) IS TRUE AS signup_moves_back
FROM ({CLEAN_CUSTOMERS}) c FULL JOIN dim_customers d USING (customer_id)
"""

MISSING_RATE_IMPACT = f"""
SELECT order_day AS rate_date, code AS currency_key, count(*) AS blocked_orders,
       count(DISTINCT buyer) AS customers, sum(amount) AS blocked_amount,
       bool_or(late.rate IS NOT NULL) AS has_late_rate
FROM ({_BLOCKED_ORDERS})
LEFT JOIN ({t.latest_rates_sql("late_rates")}) late
    ON late.rate_date = order_day AND late.currency_key = code
GROUP BY order_day, code
"""

RATE_GAP_SPANS = f"""
WITH rates AS ({CLEAN_RATES}),
calendar AS (
    SELECT currency_key, CAST(unnest(generate_series((SELECT min(rate_date) FROM rates),
        (SELECT max(rate_date) FROM rates), INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM (SELECT DISTINCT currency_key FROM rates WHERE currency_key <> 'USD')),
orders AS (
    SELECT {t.normalize_code("currency")} AS currency_key, {t.day("order_date")} AS rate_date, count(*) AS n
    FROM raw_orders GROUP BY 1, 2),
holes AS (
    SELECT *, rate_date - CAST(row_number() OVER (PARTITION BY currency_key ORDER BY rate_date)
                               AS INT) AS island
    FROM calendar ANTI JOIN rates USING (currency_key, rate_date)
    LEFT JOIN orders USING (currency_key, rate_date))
SELECT currency_key, min(rate_date) AS gap_start, max(rate_date) AS gap_end,
       CAST(count(*) AS INT) AS gap_days,
       max(rate_date) = (SELECT max(rate_date) FROM rates) AS still_open,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS order_rows
FROM holes GROUP BY currency_key, island
"""

FALLBACK_RATE_PREVIEW = f"""
SELECT id AS order_id, order_day AS order_date, code AS currency, rate_date,
       r.rate AS fallback_rate, {t.usd("amount", "r.rate")} AS usd_amount
FROM ({_BLOCKED_ORDERS})
LEFT JOIN ({CLEAN_RATES}) r
    ON currency_key = code AND rate_date BETWEEN order_day - 7 AND order_day - 1
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rate_date DESC) = 1
"""
