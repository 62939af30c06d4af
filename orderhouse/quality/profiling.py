"""Profiling checks on the raw sources, run before any cleaning.

The checks compare raw strings, so they are less precise than the cleaning rules: ``7`` and
``007`` differ, only spaces count as blank, and ``12abc`` is accepted as an amount.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.parsing import leading_number
from orderhouse.operators.joins import lookup_join
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.schemas import Table
from orderhouse.scratch import Materializer, materialize
from orderhouse.sources.raw import Sources


def source_findings(
    sources: Sources, store: Materializer = materialize
) -> dict[str, DataFrame]:
    """Return findings keyed by check name. The three order checks share one scan of the orders."""
    orders = lookup_join(
        sources.orders, _registered(sources.customers), ["customer_id"]
    )
    is_orphan = F.isnull("_registered")
    flagged = store(
        orders.filter(_has_bad_amount() | _is_incomplete_order() | is_orphan)
    )
    invalid_orders = flagged.select(sources.orders.columns)
    return {
        "duplicate_customers": duplicate_customers(sources.customers),
        "incomplete_customers": incomplete_customers(sources.customers),
        "bad_amounts": bad_amounts(invalid_orders),
        "incomplete_orders": incomplete_orders(invalid_orders),
        "orphan_orders": flagged.filter(is_orphan).select(invalid_orders.columns),
        "duplicate_rates": duplicate_rates(sources.rates),
        "bad_rates": bad_rates(sources.rates),
    }


def duplicate_customers(raw_customers: DataFrame) -> DataFrame:
    customer_stats = raw_customers.groupBy("customer_id").agg(
        F.count("*").alias("row_count"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("latest_signup"),
    )
    return customer_stats.filter(F.col("row_count") > 1)


def incomplete_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.filter(
        F.isnull("customer_id")
        | F.isnull("signup_date")
        | _is_blank("email")
        | _is_blank("phone")
    )


def bad_amounts(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.filter(_has_bad_amount())


def incomplete_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.filter(_is_incomplete_order())


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return orders whose raw ``customer_id`` is null or matches no customer record."""
    customer_ids = _registered(raw_customers)
    return lookup_join(raw_orders, customer_ids, ["customer_id"], "left_anti").select(
        raw_orders.columns
    )


def duplicate_rates(raw_rates: DataFrame) -> DataFrame:
    """Find duplicate (date, currency) keys, whether or not their rates are usable."""
    currency_key = F.translate(
        F.trim("currency"), string.ascii_lowercase, string.ascii_uppercase
    )
    keyed_rates = raw_rates.withColumn("currency_key", currency_key)
    return find_duplicate_keys(keyed_rates, ["rate_date", "currency_key"], "row_count")


def bad_rates(raw_rates: DataFrame) -> DataFrame:
    return raw_rates.filter(leading_number(F.col("rate_to_usd")) <= 0)


def compute_text_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute control totals per text column for reconciling a copy with its source."""
    totals = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) == "").alias("empty_count"),
            F.zeroifnull(F.sum(F.length(name))).alias("total_chars"),
        )
        for name in table.text_columns(df)
    ]
    totals_df = df.agg(F.array(*totals).alias("totals"))
    return totals_df.select(F.lit(table.name).alias("source_table"), F.inline("totals"))


def _registered(raw_customers: DataFrame) -> DataFrame:
    customer_ids = materialize(raw_customers.select("customer_id").distinct())
    return customer_ids.withColumn("_registered", F.lit(True))


def _has_bad_amount() -> Column:
    return leading_number(F.col("total_amount")) <= 0


def _is_incomplete_order() -> Column:
    has_null_field = (
        F.isnull("order_id") | F.isnull("customer_id") | F.isnull("order_date")
    )
    return has_null_field | _is_blank("currency")


def _is_blank(column: str) -> Column:
    return F.isnull(column) | (F.trim(column) == "")
