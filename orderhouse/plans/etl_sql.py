"""DuckDB SQL equivalents of the queries in ``plans.etl``."""

from orderhouse.plans import terms_sql as t
from orderhouse.plans.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CHECKED_ORDERS,
    REJECTED_ORDERS,
    VALID_ORDERS,
)

_REJECT_COUNT = f"(SELECT count(reason) FROM ({CHECKED_ORDERS}))"
_STORED_REJECT_COUNT = "(SELECT count(*) FROM etl_quarantine)"
_STORED_SUCCESS_COUNT = "(SELECT count(*) FROM etl_run_log WHERE status = 'success')"
_UPSERTED_DIMENSION = t.upsert_sql("dim_customers", CLEAN_CUSTOMERS, "customer_id")
UPSERTED_FACT = t.upsert_sql("fct_orders", VALID_ORDERS, "order_id")


def _totals(
    dim_sql: str, fact_sql: str, reject_count_sql: str, success_count_sql: str
) -> str:
    return f"""
    SELECT (SELECT count(*) FROM ({dim_sql})) AS dim_rows, count(*) AS fact_rows,
           {reject_count_sql} AS quarantine_rows, CAST({success_count_sql} AS BIGINT) AS successful_runs,
           {t.money_sum("usd_amount")} AS usd_total
    FROM ({fact_sql})
    """


ETL_FIRST_RUN = f"""
SELECT 'run-1' AS run_id, 'success' AS status,
       (SELECT count(*) FROM raw_customers) AS source_customers, count(*) AS source_orders,
       (SELECT count(*) FROM ({CLEAN_CUSTOMERS})) AS customers_upserted,
       count(*) - count(reason) AS orders_upserted, count(reason) AS rejected_orders
FROM ({CHECKED_ORDERS})
"""

ETL_REPLAY = f"""
SELECT 'run-' || n AS run_id, dim_rows, fact_rows, n * quarantine_rows AS quarantine_rows,
       n * successful_runs AS successful_runs, usd_total
FROM (SELECT unnest([1, 2]) AS n, * FROM ({_totals(CLEAN_CUSTOMERS, VALID_ORDERS, _REJECT_COUNT, "1")}))
"""

ETL_INCREMENTAL_RUN = f"""
SELECT f.*, email, signup_date
FROM ({UPSERTED_FACT}) f LEFT JOIN ({_UPSERTED_DIMENSION}) USING (customer_id)
"""

ETL_RESTART_AFTER_STOP = f"""
SELECT unnest(['before', 'stopped']) AS stage, *
FROM ({_totals("FROM dim_customers", "FROM fct_orders", _STORED_REJECT_COUNT, _STORED_SUCCESS_COUNT)})
UNION ALL
SELECT 'restarted', * REPLACE (quarantine_rows + {_REJECT_COUNT} AS quarantine_rows)
FROM ({_totals(_UPSERTED_DIMENSION, UPSERTED_FACT, _STORED_REJECT_COUNT, f"{_STORED_SUCCESS_COUNT} + 1")})
"""

ETL_LATE_RATES_RERUN = f"""
SELECT id AS order_id, order_day AS order_date, code AS currency, late.rate AS exchange_rate_used,
       {t.usd("amount", "late.rate")} AS usd_amount, CAST(1 AS BIGINT) AS quarantine_rows
FROM ({CHECKED_ORDERS})
JOIN ({t.latest_rates_sql("late_rates")}) late ON rate_date = order_day AND currency_key = code
WHERE reason = 'missing_exchange_rate'
"""

QUARANTINE_APPEND = f"""
SELECT 'run-1' AS run_id, 'order' AS record_type, order_id AS record_key, rejection_reason,
       CAST(to_json(struct_pack(order_id, customer_id, order_date, total_amount, currency, status,
                                rejection_reason)) AS VARCHAR) AS record_json,
       customer_id AS raw_customer_id, order_date AS raw_order_date,
       total_amount AS raw_total_amount, currency AS raw_currency, status AS raw_status
FROM ({REJECTED_ORDERS})
"""
