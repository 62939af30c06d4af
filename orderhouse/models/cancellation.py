"""Predict cancellation risk from order amount and cancellation rates by customer and currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.concurrency import run_concurrently
from orderhouse.functions.rules import first_match
from orderhouse.models.linear import fit_probability, is_held_out
from orderhouse.operators.joins import lookup_join
from orderhouse.reports.lifetime_value import COMPLETED
from orderhouse.scratch import materialize

CANCELLED = "CANCELLED"
PENDING = "PENDING"
# Smoothing pseudo-count that shrinks rates based on few orders toward the base rate.
_PRIOR_ORDERS = 8


def cancellation_risks(fact: DataFrame) -> DataFrame:
    """Score settled and pending orders, training on the settled orders outside the holdout set."""
    is_pending = F.col("status") == PENDING
    subset = first_match(
        {"pending": is_pending, "test": is_held_out(F.col("order_id"))}
    )
    orders_df = fact.filter(
        F.col("status").isin(COMPLETED, CANCELLED, PENDING)
    ).withColumns(
        {
            "subset": subset.otherwise("train"),
            "cancelled": F.when(~is_pending, F.col("status") == CANCELLED),
        }
    )
    by_customer_df, by_currency_df = run_concurrently(
        fact.sparkSession,
        lambda: _aggregate_cancellations(orders_df, "customer_id"),
        lambda: _aggregate_cancellations(orders_df, "currency"),
    )
    num_settled, num_cancelled = by_currency_df.agg(
        F.sum("currency_orders"), F.sum("currency_cancels")
    ).first()
    base_rate = ((num_cancelled or 0) + 1) / ((num_settled or 0) + 2)

    features = [
        _smoothed_log_odds("customer_id", base_rate, leave_out=_is_training()),
        _smoothed_log_odds("currency", base_rate, leave_out=F.lit(False)),
        F.log1p(F.abs("usd_amount")),
    ]
    enriched_df = lookup_join(
        lookup_join(orders_df, by_currency_df, ["currency"]),
        by_customer_df,
        ["customer_id"],
    )
    risk = fit_probability(
        enriched_df.filter(_is_training()), features, F.col("cancelled")
    )
    return enriched_df.select(
        "order_id", "subset", "cancelled", risk.alias("cancel_probability")
    )


def _is_training() -> Column:
    return F.col("subset") == "train"


def _aggregate_cancellations(orders_df: DataFrame, key: str) -> DataFrame:
    """Count training orders and cancellations, grouped by ``key``."""
    counts = [
        F.count("*").alias(f"{key}_orders"),
        F.count_if("cancelled").alias(f"{key}_cancels"),
    ]
    return materialize(orders_df.filter(_is_training()).groupBy(key).agg(*counts))


def _smoothed_log_odds(key: str, base_rate: float, leave_out: Column) -> Column:
    """Return smoothed cancellation log-odds, excluding the current order if ``leave_out`` is true.

    Customers have so few orders that omitting this leave-one-out step would leak training labels.
    """
    own_order = leave_out.cast("int")
    own_cancel = (leave_out & F.col("cancelled")).cast("int")
    cancel_count = (
        F.zeroifnull(f"{key}_cancels") - own_cancel + _PRIOR_ORDERS * base_rate
    )
    order_count = F.zeroifnull(f"{key}_orders") - own_order + _PRIOR_ORDERS
    return F.log(cancel_count / (order_count - cancel_count))
