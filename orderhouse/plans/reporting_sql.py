"""DuckDB SQL equivalents of the exact queries in ``plans.reporting``."""

from orderhouse.plans import terms_sql as t
from orderhouse.plans.cleaning_sql import CLEAN_CUSTOMERS, VALID_ORDERS
from orderhouse.plans.loading_sql import UPSERT_ORDERS

_COMPLETED_ORDERS = "(FROM fct_orders WHERE status = 'COMPLETED')"
_LTV_COLUMN = "historical_lifetime_value_usd"
_ORDER_BY_LTV_DESC = f"ORDER BY {_LTV_COLUMN} DESC, customer_id"


def _lifetime_value_sql(customers_sql: str, orders_sql: str) -> str:
    return f"""
    SELECT customer_id, full_name, count(order_id) AS completed_orders,
           {t.money_sum("usd_amount")} AS {_LTV_COLUMN},
           left(CAST(signup_date AS VARCHAR), 7) AS customer_cohort
    FROM ({customers_sql}) LEFT JOIN (FROM ({orders_sql}) WHERE status = 'COMPLETED') USING (customer_id)
    GROUP BY ALL
    """


CUSTOMER_LIFETIME_VALUE = _lifetime_value_sql("FROM dim_customers", "FROM fct_orders")

SOURCE_TO_LIFETIME_VALUE = _lifetime_value_sql(CLEAN_CUSTOMERS, VALID_ORDERS)

LIFETIME_VALUE_AFTER_UPSERT = _lifetime_value_sql("FROM dim_customers", UPSERT_ORDERS)

LIFETIME_VALUE_CSV = f"""
SELECT row_number() OVER ({_ORDER_BY_LTV_DESC}) AS record_no,
       * REPLACE (nullif(full_name, '') AS full_name)
FROM ({CUSTOMER_LIFETIME_VALUE})
"""

LIFETIME_VALUE_REFRESH = f"""
SELECT customer_id, a.completed_orders AS old_orders, b.completed_orders AS new_orders,
       a.{_LTV_COLUMN} AS old_value_usd, b.{_LTV_COLUMN} AS new_value_usd
FROM ({CUSTOMER_LIFETIME_VALUE}) a JOIN ({LIFETIME_VALUE_AFTER_UPSERT}) b USING (customer_id)
WHERE old_orders <> new_orders OR old_value_usd <> new_value_usd
"""

RUNNING_LIFETIME_VALUE = f"""
SELECT order_id, customer_id, order_date, row_number() OVER history AS purchase_no,
       {t.money_sum("usd_amount", "OVER history")} AS running_value_usd,
       CAST(order_date - lag(order_date) OVER history AS INT) AS days_since_previous
FROM {_COMPLETED_ORDERS} WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_ORDER_EXTRACT = """
SELECT customer_id, full_name, signup_date, order_id, order_date, status, usd_amount
FROM dim_customers LEFT JOIN fct_orders USING (customer_id)
"""

COHORT_VALUE_SUMMARY = f"""
SELECT customer_cohort, count(*) AS customers, count(*) FILTER (v.completed_orders > 0) AS buyers,
       CAST(sum(v.completed_orders) AS BIGINT) AS completed_orders,
       {t.money_sum(_LTV_COLUMN)} AS total_usd, avg({_LTV_COLUMN}) AS mean_usd, median({_LTV_COLUMN}) AS median_usd
FROM ({CUSTOMER_LIFETIME_VALUE}) v GROUP BY customer_cohort
"""

COHORT_RETENTION_CURVE = f"""
WITH grid AS (
    SELECT customer_id, signup_date, unnest(generate_series(0,
        datediff('month', signup_date, (SELECT max(order_date) FROM fct_orders)))) AS month_no
    FROM dim_customers),
orders AS (
    SELECT customer_id, usd_amount, datediff('month', signup_date, order_date) AS month_no
    FROM {_COMPLETED_ORDERS} JOIN dim_customers USING (customer_id)),
months AS (
    SELECT left(CAST(signup_date AS VARCHAR), 7) AS customer_cohort,
           CAST(month_no AS INT) AS month_no, count(DISTINCT grid.customer_id) AS cohort_size,
           count(DISTINCT orders.customer_id) AS active_customers,
           {t.money_sum("usd_amount")} AS revenue_usd
    FROM grid LEFT JOIN orders USING (customer_id, month_no) GROUP BY ALL)
SELECT *, sum(revenue_usd) OVER (PARTITION BY customer_cohort ORDER BY month_no) / cohort_size
              AS cumulative_usd_per_customer
FROM months
"""

TOP_CUSTOMERS_PER_COHORT = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY customer_cohort {_ORDER_BY_LTV_DESC}) AS INT) AS cohort_rank
FROM ({CUSTOMER_LIFETIME_VALUE}) WHERE completed_orders > 0 QUALIFY cohort_rank <= 10
"""

CUSTOMER_VALUE_DECILES = f"""
WITH placed AS (
    SELECT {_LTV_COLUMN} AS usd,
           CAST(1 + 10 * (row_number() OVER ({_ORDER_BY_LTV_DESC}) - 1) // count(*) OVER () AS INT)
               AS decile
    FROM ({CUSTOMER_LIFETIME_VALUE})),
deciles AS (
    SELECT decile, count(*) AS customers, min(usd) AS min_usd, max(usd) AS max_usd,
           {t.money_sum("usd")} AS total_usd
    FROM placed GROUP BY decile)
SELECT *, {t.money_sum("total_usd", "OVER (ORDER BY decile)")}
              / nullif({t.money_sum("total_usd", "OVER ()")}, 0) AS cumulative_share
FROM deciles
"""


def _rfm_score_sql(order_by_worst_first: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by_worst_first}) - 1) // count(*) OVER () AS INT)"


CUSTOMER_RFM_SCORES = f"""
SELECT *, {_rfm_score_sql("recency_days DESC")} AS recency_score,
       {_rfm_score_sql("completed_orders")} AS frequency_score, {_rfm_score_sql("value_usd")} AS value_score
FROM (SELECT customer_id,
             CAST((SELECT max(order_date) FROM fct_orders) - max(order_date) AS INT) recency_days,
             count(*) AS completed_orders, {t.money_sum("usd_amount")} AS value_usd
      FROM {_COMPLETED_ORDERS} GROUP BY customer_id)
"""

REVENUE_BY_MONTH_AND_CURRENCY = f"""
SELECT ['month_currency', 'month', 'currency', 'total'][grouping(order_month, currency) + 1] grain,
       order_month, currency, count(*) AS completed_orders, count(DISTINCT customer_id) AS buyers,
       {t.money_sum("usd_amount")} AS revenue_usd
FROM (SELECT *, left(CAST(order_date AS VARCHAR), 7) AS order_month FROM {_COMPLETED_ORDERS})
GROUP BY CUBE (order_month, currency) HAVING count(*) > 0
"""
