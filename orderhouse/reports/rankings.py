"""Exact customer deciles and quintile scores, computed without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.money import cents, cents_to_dollars
from orderhouse.operators.running import with_rank
from orderhouse.reports.lifetime_value import (
    LTV_COLUMN,
    compute_buyer_totals,
    compute_customer_totals,
    latest_order_date,
)
from orderhouse.scratch import materialize

DECILES = 10
MAX_RFM_SCORE = 5


def compute_value_deciles(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize customer deciles by descending LTV, with their cumulative share of total value.

    Tied customers are interchangeable here, so each distinct value is ranked once and its customers
    are allocated to the deciles that its rank range overlaps.
    """
    customer_count = max(dimension.count(), 1)
    value = F.col(LTV_COLUMN)
    start_rank = F.col("ahead")
    histogram = compute_customer_totals(dimension, fact).groupBy(LTV_COLUMN).count()
    ranked = with_rank(histogram, -value, F.col("count"), "ahead")
    end_rank = start_rank + F.col("count")

    def get_decile(rank: Column) -> Column:
        return _integer_divide(rank * DECILES, customer_count).cast("int") + 1

    def get_first_rank(decile: Column) -> Column:
        return _integer_divide(
            (decile.cast("bigint") - 1) * customer_count + DECILES - 1, DECILES
        )

    decile = F.col("decile")
    overlap = F.least(end_rank, get_first_rank(decile + 1)) - F.greatest(
        start_rank, get_first_rank(decile)
    )
    deciles = (
        ranked.withColumn(
            "decile",
            F.explode(F.sequence(get_decile(start_rank), get_decile(end_rank - 1))),
        )
        .filter(overlap > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap).alias("customers"),
            F.min(value).alias("min_usd"),
            F.max(value).alias("max_usd"),
            cents_to_dollars(F.sum(cents(value) * overlap)).alias("total_usd"),
        )
    )
    total_cents = F.sum(cents(F.col("total_usd")))
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.try_divide(
        total_cents.over(cumulative_window), total_cents.over(full_window)
    )
    return deciles.withColumn("cumulative_share", cumulative_share)


def compute_rfm_metrics(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each buyer's recency in days, frequency and monetary value from completed orders."""
    return compute_buyer_totals(orders).select(
        "customer_id",
        F.datediff(as_of_date, "last_order_date").alias("recency_days"),
        "completed_orders",
        cents_to_dollars(F.col("value_cents")).alias("value_usd"),
    )


def compute_rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on each RFM metric, based on the fraction of buyers ranked lower.

    Only the score thresholds are collected (at most 15 values). Buyers are compared against them,
    which avoids a skewed join on a metric with many ties.
    """
    buyers = materialize(compute_rfm_metrics(fact, latest_order_date(fact)))
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("completed_orders").cast("double"),
        "value_score": F.col("value_usd"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    quintile = (
        _integer_divide(F.col("worse") * MAX_RFM_SCORE, max(buyers.count(), 1)) + 1
    )
    thresholds = (
        with_rank(histogram, F.col("merit"), F.col("count"), "worse", ["measure"])
        .groupBy("measure", quintile.alias("score"))
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for metric, score, threshold in sorted(thresholds):
        scores[metric] = F.when(metrics[metric] >= threshold, score).otherwise(
            scores[metric]
        )
    return buyers.withColumns(scores)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
