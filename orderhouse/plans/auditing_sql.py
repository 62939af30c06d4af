"""DuckDB SQL equivalents of the ``plans.auditing`` queries that fit in a single statement."""

from orderhouse.plans import terms_sql as t

WAREHOUSE_INVENTORY = " UNION ALL ".join(f"""
    SELECT table_name, column_name, ordinal_position AS column_no,
           replace(split_part(lower(c.data_type), ' ', 1), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table}) AS row_count
    FROM information_schema.columns c WHERE table_name = '{table}'
    """ for table in ("dim_customers", "fct_orders", "etl_quarantine", "etl_run_log"))

RUN_HISTORY = """
SELECT row_number() OVER (ORDER BY started_at DESC, run_id) AS run_no, * FROM etl_run_log
"""

RUNS_BY_STATUS = "SELECT status, count(*) AS run_count FROM etl_run_log GROUP BY ALL"

QUARANTINE_BY_REASON = """
SELECT rejection_reason, count(*) AS rejected_rows FROM etl_quarantine GROUP BY ALL
"""

QUARANTINE_BY_RUN = (
    "SELECT run_id, count(*) AS rejected_rows FROM etl_quarantine GROUP BY ALL"
)

QUARANTINE_BACKLOG = f"""
SELECT order_id, count(*) AS rejected_rows, count(DISTINCT run_id) AS run_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       arg_max(rejection_reason, quarantine_id) AS last_reason,
       order_id IN (SELECT order_id FROM fct_orders) AS loaded
FROM (SELECT *, {t.parse_exact_id("record_key")} AS order_id FROM etl_quarantine)
WHERE record_type = 'order' AND order_id IS NOT NULL GROUP BY order_id
"""

RUN_LOG_RECONCILIATION = f"""
SELECT run_id, status, rejected_orders AS logged_rejects,
       coalesce(rejected_rows, 0) AS quarantine_rows,
       CASE WHEN log.run_id IS NULL THEN 'unlogged_run'
            WHEN status <> 'success' THEN if(quarantine_rows > 0, 'rows_without_success', 'ok')
            WHEN coalesce(rejected_orders, 0) <> quarantine_rows THEN 'reject_count_differs'
            WHEN coalesce(source_orders, 0) <> coalesce(orders_upserted, 0) + quarantine_rows
                THEN 'unbalanced'
            ELSE 'ok' END AS verdict
FROM etl_run_log log FULL JOIN ({QUARANTINE_BY_RUN}) USING (run_id)
"""

CHECK_ORPHAN_ORDERS = """
SELECT order_id, customer_id FROM fct_orders ANTI JOIN dim_customers USING (customer_id)
"""

CHECK_AMOUNTS = """
SELECT order_id, total_amount, usd_amount FROM fct_orders WHERE least(total_amount, usd_amount) <= 0
"""

CHECK_USD_CONVERSION = """
SELECT order_id, total_amount, exchange_rate_used, usd_amount FROM fct_orders
WHERE total_amount * exchange_rate_used - usd_amount NOT BETWEEN -0.01 AND 0.01
"""

VALIDATE_WAREHOUSE = t.finding_counts_sql(
    orphan_orders=CHECK_ORPHAN_ORDERS,
    duplicate_customer_ids="SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1",
    duplicate_order_ids="SELECT order_id FROM fct_orders GROUP BY 1 HAVING count(*) > 1",
    invalid_order_amounts=CHECK_AMOUNTS,
    invalid_usd_calculations=CHECK_USD_CONVERSION,
    quarantine_runs=QUARANTINE_BY_RUN,
)

FACT_RATE_AUDIT = f"""
SELECT order_id, order_date, currency, exchange_rate_used,
       if(code = 'USD', 1.0, rate) AS expected_rate,
       if(expected_rate IS NULL, 'no_rate', 'rate_differs') AS finding
FROM (SELECT *, {t.normalize_code("currency")} AS code FROM fct_orders)
LEFT JOIN ({t.latest_rates_sql("exchange_rates")}) ON rate_date = order_date AND currency_key = code
WHERE expected_rate IS NULL OR abs(exchange_rate_used - expected_rate) > 1e-9 * expected_rate
"""
