"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.profiling``."""

from string import ascii_lowercase, ascii_uppercase

from orderhouse.plans import terms_sql as t

PROFILE_DUPLICATE_CUSTOMERS = """
FROM (SELECT customer_id, count(*) AS row_count, min(signup_date) AS first_signup,
             max(signup_date) AS latest_signup
      FROM raw_customers GROUP BY ALL)
WHERE row_count > 1
"""

PROFILE_INCOMPLETE_CUSTOMERS = """
FROM raw_customers
WHERE (customer_id IS NOT NULL AND signup_date IS NOT NULL
       AND regexp_matches(email, '[^ ]') AND regexp_matches(phone, '[^ ]')) IS NOT TRUE
"""

PROFILE_BAD_AMOUNTS = (
    f"FROM raw_orders WHERE {t.parse_leading_number('total_amount')} <= 0"
)

PROFILE_INCOMPLETE_ORDERS = """
FROM raw_orders
WHERE (order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
       AND regexp_matches(currency, '[^ ]')) IS NOT TRUE
"""

PROFILE_ORPHAN_ORDERS = "FROM raw_orders ANTI JOIN raw_customers USING (customer_id)"

PROFILE_DUPLICATE_RATES = f"""
SELECT rate_date,
       translate(trim(currency, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS currency_key,
       count(*) AS row_count
FROM exchange_rates GROUP BY ALL HAVING row_count > 1
"""

PROFILE_BAD_RATES = (
    f"FROM exchange_rates WHERE {t.parse_leading_number('rate_to_usd')} <= 0"
)

PROFILE_SOURCES = t.finding_counts_sql(
    duplicate_customers=PROFILE_DUPLICATE_CUSTOMERS,
    incomplete_customers=PROFILE_INCOMPLETE_CUSTOMERS,
    bad_amounts=PROFILE_BAD_AMOUNTS,
    incomplete_orders=PROFILE_INCOMPLETE_ORDERS,
    orphan_orders=PROFILE_ORPHAN_ORDERS,
    duplicate_rates=PROFILE_DUPLICATE_RATES,
    bad_rates=PROFILE_BAD_RATES,
)
