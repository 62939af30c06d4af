"""Correct the fact table for late-arriving exchange rates and customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import (
    DUPLICATE_ORDER_ID,
    REASON_COLUMN,
    classify_orders,
)
from orderhouse.cleaning.rates import join_rate
from orderhouse.functions.money import BASE_CURRENCY, to_usd
from orderhouse.functions.parsing import currency_code
from orderhouse.operators.joins import anti_join
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE
from orderhouse.scratch import materialize
from orderhouse.warehouse.quarantine import parse_payload, get_quarantined_orders
from orderhouse.warehouse.runs import logged_run
from orderhouse.warehouse.store import Warehouse


def replay_quarantine(
    warehouse: Warehouse, rates: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load and return the quarantined orders that now pass validation, as a logged run.

    The quarantine is an audit trail and is left unchanged. Its payloads are raw, so
    ``date_formats`` must match the formats of the runs that wrote them.
    """
    with logged_run(warehouse) as (draft, run):
        tables = map(draft.read, (QUARANTINE, FCT_ORDERS, DIM_CUSTOMERS))
        recovered = materialize(find_recoverable_orders(*tables, rates, date_formats))
        draft.upsert(FCT_ORDERS, recovered)
        run.source_orders = run.orders_upserted = recovered.count()
    return recovered


def find_recoverable_orders(
    quarantine: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return orders not yet loaded whose latest payload is valid with current customers and rates.

    Orders last rejected as duplicates are skipped, since the correct copy cannot be determined.
    """
    latest = get_latest_per_key(
        get_quarantined_orders(quarantine), ["order_id"], ["quarantine_id"]
    )
    retryable = latest.filter(F.col(REASON_COLUMN) != DUPLICATE_ORDER_ID)
    payloads = anti_join(retryable, facts, ["order_id"]).select(
        F.col("order_id").cast("string").alias("_key"),
        F.inline(F.array(parse_payload(F.col("record_json")))),
    )
    raw = payloads.withColumn("order_id", F.col("_key")).drop("_key", "_end")
    no_duplicates = facts.filter(F.lit(False))
    return classify_orders(
        raw, rates, customers, no_duplicates, date_formats=date_formats
    ).valid()


def restate_amounts(warehouse: Warehouse, corrected_rates: DataFrame) -> DataFrame:
    """Recompute USD amounts for existing orders whose rate was corrected, as a logged run.

    Returns each restated order with its old and new rate and USD amount.
    """
    with logged_run(warehouse) as (draft, run):
        restated = materialize(
            compute_restatements(draft.read(FCT_ORDERS), corrected_rates)
        )
        new_values = {
            "exchange_rate_used": F.col("new_rate"),
            "usd_amount": F.col("new_usd"),
        }
        draft.upsert(
            FCT_ORDERS, restated.withColumns(new_values).select(*FCT_ORDERS.columns)
        )
        run.source_orders = run.orders_upserted = restated.count()
    return restated.select(
        "order_id",
        F.col("exchange_rate_used").alias("old_rate"),
        "new_rate",
        F.col("usd_amount").alias("old_usd"),
        "new_usd",
    )


def compute_restatements(facts: DataFrame, corrected_rates: DataFrame) -> DataFrame:
    """Return facts whose daily exchange rate has changed, adding ``new_rate`` and ``new_usd``."""
    foreign_rates = corrected_rates.filter(F.col("currency_key") != BASE_CURRENCY)
    with_currency_code = facts.withColumn("_code", currency_code(F.col("currency")))
    return (
        join_rate(
            with_currency_code,
            foreign_rates,
            "order_date",
            "_code",
            "new_rate",
            "inner",
        )
        .filter(F.col("new_rate") != F.col("exchange_rate_used"))
        .withColumn("new_usd", to_usd(F.col("total_amount"), F.col("new_rate")))
        .drop("_code")
    )
