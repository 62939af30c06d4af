"""DuckDB SQL equivalents of ``plans.streams``, computed as a single batch over all rows."""

from orderhouse.plans import terms_sql as t
from orderhouse.plans.cleaning_sql import CLEAN_CUSTOMERS, CHECKED_ORDERS
from orderhouse.plans.etl_sql import UPSERTED_FACT
from orderhouse.plans.loading_sql import LATEST_STAGED_ORDERS, UPSERT_ORDERS_WITH_BATCH
from orderhouse.plans.reporting_sql import LIFETIME_VALUE_AFTER_UPSERT

STREAM_ORDER_ETL = f"""
SELECT row_no, reason AS rejection_reason, if(reason IS NULL, id, NULL) AS order_id,
       if(reason IS NULL, {t.usd("amount", "rate")}, NULL) AS usd_amount
FROM ({CHECKED_ORDERS})
"""

STREAM_CUSTOMER_DIMENSION = CLEAN_CUSTOMERS

STREAM_FACT_UPSERT = UPSERT_ORDERS_WITH_BATCH

SHARED_WAREHOUSE_CYCLE = f"""
SELECT f.* REPLACE (coalesce(rate, exchange_rate_used) AS exchange_rate_used,
                    coalesce({t.usd("total_amount", "rate")}, usd_amount) AS usd_amount),
       rate IS NOT NULL AS restated
FROM ({t.upsert_sql(f"({UPSERTED_FACT})", LATEST_STAGED_ORDERS, "order_id")}) f
LEFT JOIN ({t.latest_rates_sql("late_rates")})
    ON rate_date = order_date AND currency_key = {t.normalize_code("currency")}
   AND currency_key <> 'USD' AND rate <> exchange_rate_used
"""

STREAM_LIFETIME_VALUE = f"""
SELECT * EXCLUDE (full_name, customer_cohort) FROM ({LIFETIME_VALUE_AFTER_UPSERT})
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_date, currency, count(*) AS order_count,
       count(*) FILTER (status = 'COMPLETED') AS completed_orders,
       {t.money_sum("if(status = 'COMPLETED', usd_amount, 0)")} AS revenue_usd
FROM fct_orders GROUP BY ALL
"""

STREAM_LATE_RATE_MATCH = f"""
SELECT o.row_no, order_day AS order_date, code AS currency, late.rate AS late_rate,
       {t.usd("amount", "late.rate")} AS usd_amount
FROM ({CHECKED_ORDERS}) o
LEFT JOIN ({t.latest_rates_sql("late_rates")}) late ON rate_date = order_day AND currency_key = code
WHERE amount > 0 AND list_contains(faults, 'missing_exchange_rate')
"""

STREAM_QUARANTINE_MONITOR = """
SELECT to_timestamp(week_no * 604800) AS period_start, rejection_reason,
       count(*) AS rejected_rows, max(created_at) AS last_seen
FROM (SELECT *, floor(epoch(created_at) / 604800) - unnest([0, 1, 2, 3]) AS week_no
      FROM etl_quarantine)
GROUP BY ALL
"""
