"""DuckDB SQL equivalents of the ``plans.cleaning`` queries."""

from orderhouse.plans import terms_sql as t

_REGISTRATIONS = f"""
SELECT *, {t.parse_truncated_id("customer_id")} AS id, {t.parse_timestamp("signup_date")} AS signup_at
FROM raw_customers
"""

_LATEST_REGISTRATIONS = f"""
FROM ({_REGISTRATIONS}) WHERE id IS NOT NULL AND signup_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY signup_at DESC, row_no DESC) = 1
"""

CLEAN_CUSTOMERS = rf"""
SELECT id AS customer_id, full_name,
       coalesce(nullif(lower({t.strip_whitespace("email")}), ''), 'unknown@domain.com') AS email,
       nullif(regexp_replace(phone, '\P{{Nd}}', '', 'g'), '') AS phone,
       CAST(signup_at AS DATE) AS signup_date
FROM ({_LATEST_REGISTRATIONS})
"""

DISCARDED_CUSTOMER_ROWS = f"""
SELECT r.row_no, r.id AS customer_id,
       CASE WHEN r.id IS NULL THEN 'invalid_id' WHEN r.signup_at IS NULL THEN 'invalid_signup'
            ELSE 'superseded' END AS reason,
       kept.row_no AS kept_row_no
FROM ({_REGISTRATIONS}) r LEFT JOIN ({_LATEST_REGISTRATIONS}) kept USING (id)
WHERE r.row_no IS DISTINCT FROM kept.row_no
"""

CLEAN_RATES = f"SELECT * EXCLUDE (row_no) FROM ({t.usable_rates('exchange_rates')})"

DUPLICATE_RATE_GUARD = f"""
SELECT rate_date, currency_key, count(*) AS row_count, min(rate) AS min_rate, max(rate) AS max_rate
FROM ({t.usable_rates("(FROM exchange_rates UNION ALL FROM late_rates)")})
GROUP BY ALL HAVING count(*) > 1
"""


def build_checked_orders_sql(raw_rates: str = "exchange_rates") -> str:
    """Build SQL for raw orders with parsed values, failed rules (``faults``) and first failure."""
    return f"""
    WITH parsed AS (
        SELECT *, {t.parse_exact_id("order_id")} AS id, {t.parse_exact_id("customer_id")} AS buyer,
               {t.day("order_date")} AS order_day, {t.number("total_amount")} AS amount,
               {t.normalize_code("currency")} AS code
        FROM raw_orders),
    checked AS (
        SELECT parsed.*, if(code = 'USD', 1.0, r.rate) AS rate, list_filter([
            if(order_id IS NULL, 'missing_order_id', NULL),
            if(order_id IS NOT NULL AND id IS NULL, 'invalid_order_id', NULL),
            if(count(id) OVER (PARTITION BY id) > 1, 'duplicate_order_id', NULL),
            if(buyer IS NULL, 'missing_or_invalid_customer_id', NULL),
            if(buyer IS NOT NULL AND c.customer_id IS NULL, 'customer_not_found', NULL),
            if(order_day IS NULL, 'invalid_order_date', NULL),
            if(coalesce(amount, 0) <= 0, 'invalid_or_nonpositive_amount', NULL),
            if(code IS NULL, 'missing_currency', NULL),
            if(order_day IS NOT NULL AND code <> 'USD' AND r.rate IS NULL,
               'missing_exchange_rate', NULL)], lambda fault: fault IS NOT NULL) AS faults
        FROM parsed
        LEFT JOIN ({CLEAN_CUSTOMERS}) c ON c.customer_id = buyer
        LEFT JOIN ({t.latest_rates_sql(raw_rates)}) r ON rate_date = order_day AND currency_key = code)
    SELECT *, faults[1] AS reason FROM checked
    """


CHECKED_ORDERS = build_checked_orders_sql()

CLASSIFY_ORDERS = f"""
SELECT row_no, order_id, customer_id, order_date, total_amount, currency, status,
       reason AS rejection_reason
FROM ({CHECKED_ORDERS})
"""

VALID_ORDERS = f"""
SELECT id AS order_id, buyer AS customer_id, order_day AS order_date, amount AS total_amount,
       code AS currency, status, rate AS exchange_rate_used, {t.usd("amount", "rate")} AS usd_amount
FROM ({CHECKED_ORDERS}) WHERE reason IS NULL
"""

REJECTED_ORDERS = f"""
SELECT * EXCLUDE (row_no) FROM ({CLASSIFY_ORDERS}) WHERE rejection_reason IS NOT NULL
"""
