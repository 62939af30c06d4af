"""Warehouse data quality checks that validate stored rows without relying on declared constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.rates import join_rate
from orderhouse.functions.money import effective_rate
from orderhouse.functions.parsing import currency_code
from orderhouse.functions.rules import first_match
from orderhouse.operators.joins import lookup_join, union_all
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.quality.audit import count_rejects_by_run
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderhouse.scratch import Materializer, materialize

USD_TOLERANCE = 0.01
RELATIVE_RATE_TOLERANCE = 1e-9


def warehouse_findings(
    dimension: DataFrame,
    fact: DataFrame,
    quarantine: DataFrame,
    store: Materializer = materialize,
) -> dict[str, DataFrame]:
    """Return the results of all checks by name. ``quarantine_runs`` is informational only.

    Fact rows with invalid amounts are materialized in one scan. The other checks read only key columns.
    """
    amounts = fact.select(
        "order_id", "total_amount", "exchange_rate_used", "usd_amount"
    )
    invalid_amounts = store(amounts.filter(_is_nonpositive() | _has_conversion_error()))
    return {
        "orphan_orders": orphan_orders(fact, dimension),
        "duplicate_customer_ids": find_duplicate_keys(dimension, DIM_CUSTOMERS.key),
        "duplicate_order_ids": find_duplicate_keys(fact, FCT_ORDERS.key),
        "invalid_order_amounts": find_nonpositive_amounts(invalid_amounts),
        "invalid_usd_calculations": find_conversion_errors(invalid_amounts),
        "quarantine_runs": count_rejects_by_run(quarantine),
    }


def orphan_orders(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    return lookup_join(fact, dimension, ["customer_id"], "left_anti").select(
        "order_id", "customer_id"
    )


def duplicate_keys(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the duplicate keys of the dimension and fact tables in one DataFrame."""
    return union_all(
        find_duplicate_keys(df, table.key).select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).alias("key_value"),
            "n",
        )
        for table, df in ((DIM_CUSTOMERS, dimension), (FCT_ORDERS, fact))
    )


def find_nonpositive_amounts(fact: DataFrame) -> DataFrame:
    return fact.select("order_id", "total_amount", "usd_amount").filter(
        _is_nonpositive()
    )


def find_conversion_errors(fact: DataFrame) -> DataFrame:
    amounts = fact.select(
        "order_id", "total_amount", "exchange_rate_used", "usd_amount"
    )
    return amounts.filter(_has_conversion_error())


def find_rate_mismatches(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Return fact rows whose date and currency have a missing or different rate in ``rates``."""
    normalized_orders = fact.withColumn("_code", currency_code(F.col("currency")))
    expected_rate = effective_rate(F.col("_code"), F.col("_listed"))
    is_mismatch = (
        F.abs(F.col("exchange_rate_used") - expected_rate)
        > expected_rate * RELATIVE_RATE_TOLERANCE
    )
    finding = first_match(
        {"no_rate": expected_rate.isNull(), "rate_differs": is_mismatch}
    )
    return (
        join_rate(normalized_orders, rates, "order_date", "_code", "_listed")
        .select(
            "order_id",
            "order_date",
            "currency",
            "exchange_rate_used",
            expected_rate.alias("expected_rate"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def _is_nonpositive() -> Column:
    return (F.col("total_amount") <= 0) | (F.col("usd_amount") <= 0)


def _has_conversion_error() -> Column:
    error = F.col("total_amount") * F.col("exchange_rate_used") - F.col("usd_amount")
    return F.abs(error) > USD_TOLERANCE
