"""DuckDB SQL equivalents of the queries in ``plans.loading``."""

from orderhouse.plans import terms_sql as t

_ORDER_BY_LATEST = "ORDER BY batch_no DESC, row_no DESC"
_REQUIRED_COLUMNS = (
    "order_id, customer_id, order_date, total_amount, currency, exchange_rate_used, usd_amount"
).split(", ")
_IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS)


def _latest_rows_sql(
    table: str, key: str, condition: str, exclude: str = "row_no, batch_no"
) -> str:
    return f"""
    SELECT * EXCLUDE ({exclude}) FROM {table} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} {_ORDER_BY_LATEST}) = 1
    """


UPSERT_CUSTOMERS = t.upsert_sql(
    "dim_customers",
    _latest_rows_sql("staged_customers", "customer_id", "customer_id IS NOT NULL"),
    "customer_id",
)

LATEST_STAGED_ORDERS = _latest_rows_sql("staged_orders", "order_id", _IS_COMPLETE)

UPSERT_ORDERS_WITH_BATCH = t.upsert_sql(
    "fct_orders",
    _latest_rows_sql("staged_orders", "order_id", _IS_COMPLETE, "row_no"),
    "order_id",
)

UPSERT_ORDERS = f"SELECT * EXCLUDE (batch_no) FROM ({UPSERT_ORDERS_WITH_BATCH})"

# The recursive CTE tracks loaded batches to determine which customers the next batch can reference.
WAREHOUSE_LOAD = f"""
WITH RECURSIVE batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step,
           count(*) FILTER (NOT is_order) AS customers, count(*) FILTER (is_order) AS orders,
           bool_and(complete) AS complete
    FROM (SELECT batch_no, false AS is_order, customer_id IS NOT NULL AS complete
          FROM staged_customers
          UNION ALL SELECT batch_no, true, {_IS_COMPLETE} FROM staged_orders)
    GROUP BY batch_no),
needs AS (
    SELECT batch_no, list(DISTINCT coalesce(suppliers, [])) AS supplier_sets
    FROM staged_orders ANTI JOIN dim_customers USING (customer_id)
    LEFT JOIN (SELECT customer_id, list(batch_no) AS suppliers FROM staged_customers GROUP BY ALL)
        USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY batch_no),
series AS (
    SELECT CAST(0 AS BIGINT) AS step, CAST(NULL AS VARCHAR) AS error_kind,
           CAST([] AS INT[]) AS loaded
    UNION ALL
    SELECT step, kind, if(kind IS NULL, known, loaded)
    FROM (SELECT b.step, loaded, list_append(loaded, batch_no) AS known,
                 CASE WHEN len(list_filter(supplier_sets,
                                           lambda s: NOT list_has_any(s, known))) > 0
                      THEN 'missing_customers' WHEN NOT complete THEN 'null_value' END AS kind
          FROM series JOIN batches b ON b.step = series.step + 1 LEFT JOIN needs USING (batch_no)))
SELECT batch_no, if(error_kind IS NULL, 'success', 'failed') AS status, error_kind,
       customers AS source_customers, orders AS source_orders,
       if(error_kind IS NULL, customers, 0) AS customers_upserted,
       if(error_kind IS NULL, orders, 0) AS orders_upserted
FROM series JOIN batches USING (step)
"""

_IN_LOADED_BATCH = "batch_no IN (FROM loaded_batches)"
_LOADED_ORDERS = _latest_rows_sql("staged_orders", "order_id", _IN_LOADED_BATCH)
_LOADED_CUSTOMERS = _latest_rows_sql(
    "staged_customers", "customer_id", _IN_LOADED_BATCH
)

WAREHOUSE_LOAD_RESUME = f"""
WITH loaded_batches AS (SELECT batch_no FROM ({WAREHOUSE_LOAD}) WHERE status = 'success')
SELECT f.*, email
FROM ({t.upsert_sql("fct_orders", _LOADED_ORDERS, "order_id")}) f
LEFT JOIN ({t.upsert_sql("dim_customers", _LOADED_CUSTOMERS, "customer_id")}) USING (customer_id)
"""

LOAD_ORPHAN_GUARD = """
SELECT customer_id, count(*) AS order_rows, min(batch_no) AS first_batch
FROM staged_orders
ANTI JOIN dim_customers USING (customer_id) ANTI JOIN staged_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

LOAD_CONSTRAINT_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, batch_no, '{column}' AS column_name, count(*) AS null_rows,
           min(row_no) AS first_row_no
    FROM {table} WHERE {column} IS NULL GROUP BY batch_no
    """
    for table, columns in (
        ("staged_customers", ["customer_id"]),
        ("staged_orders", _REQUIRED_COLUMNS),
    )
    for column in columns
)

QUARANTINE_REPLAY = rf"""
WITH newest AS (
    FROM (SELECT *, {t.parse_exact_id("record_key")} AS order_id FROM etl_quarantine)
    ANTI JOIN fct_orders USING (order_id)
    WHERE record_type = 'order' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY quarantine_id DESC) = 1),
payloads AS (
    SELECT order_id, if(json_valid(record_json),
                        regexp_replace(record_json, '":\s*NaN', '": null', 'g'), NULL) AS payload
    FROM newest WHERE rejection_reason <> 'duplicate_order_id'),
orders AS (
    SELECT order_id, {t.parse_exact_id("(payload ->> 'customer_id')")} AS customer_id,
           {t.day("(payload ->> 'order_date')")} AS order_date,
           {t.number("(payload ->> 'total_amount')")} AS total_amount,
           {t.normalize_code("(payload ->> 'currency')")} AS currency, payload ->> 'status' AS status
    FROM payloads)
SELECT orders.*, if(currency = 'USD', 1.0, coalesce(late.rate, feed.rate)) AS exchange_rate_used,
       {t.usd("total_amount", "exchange_rate_used")} AS usd_amount
FROM orders SEMI JOIN dim_customers USING (customer_id)
LEFT JOIN ({t.latest_rates_sql("late_rates")}) late
    ON late.rate_date = order_date AND late.currency_key = currency
LEFT JOIN ({t.latest_rates_sql("exchange_rates")}) feed
    ON feed.rate_date = order_date AND feed.currency_key = currency
WHERE order_date IS NOT NULL AND total_amount > 0 AND exchange_rate_used IS NOT NULL
"""

RESTATE_USD_AMOUNTS = f"""
SELECT order_id, exchange_rate_used AS old_rate, rate AS new_rate, usd_amount AS old_usd,
       {t.usd("total_amount", "rate")} AS new_usd
FROM fct_orders JOIN ({t.latest_rates_sql("late_rates")})
    ON rate_date = order_date AND currency_key = {t.normalize_code("currency")}
WHERE currency_key <> 'USD' AND rate <> exchange_rate_used
"""
