"""Revenue, order value and buyer metrics over time for completed orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.dates import month_label, month_start
from orderhouse.functions.money import cents, cents_to_dollars, sum_usd
from orderhouse.functions.sketches import distinct_sketch
from orderhouse.reports.lifetime_value import is_completed

# Indexed by the cube's grouping ID.
_GRAINS = ["month_currency", "month", "currency", "total"]
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_ROLLING_WINDOW_DAYS = 30


def build_revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue by month and currency, with all subtotals."""
    month = month_start(F.col("order_date")).alias("month")
    # Pre-aggregate per buyer, because the cube expands each input row into four.
    buyer_totals = (
        fact.filter(is_completed())
        .groupBy(month, "currency", "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(cents(F.col("usd_amount"))).alias("cents"),
        )
    )
    return (
        buyer_totals.cube("month", "currency")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("orders").alias("completed_orders"),
            F.count_distinct("customer_id").alias("buyers"),
            cents_to_dollars(F.sum("cents")).alias("revenue_usd"),
        )
        .withColumn("order_month", month_label(F.col("month")))
        .select(
            "grain",
            "order_month",
            "currency",
            "completed_orders",
            "buyers",
            "revenue_usd",
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and completed revenue by day and currency, for batch or streaming input."""
    return orders.groupBy("order_date", "currency").agg(
        F.count("*").alias("order_count"),
        F.count_if(is_completed()).alias("completed_orders"),
        sum_usd(F.when(is_completed(), F.col("usd_amount"))).alias("revenue_usd"),
    )


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order values, using one sketch per month."""
    estimates = F.percentile_approx(
        "usd_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        fact.filter(is_completed())
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.count("*").alias("completed_orders"), estimates.alias("estimates"))
        .select(
            month_label(F.col("month")).alias("order_month"),
            "completed_orders",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_active_buyers(fact: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyer counts.

    Orders are pre-aggregated into daily HLL sketches, so the windows process at most one row per day.
    """
    daily_sketches = (
        fact.filter(is_completed())
        .groupBy("order_date")
        .agg(
            F.count("*").alias("completed_orders"),
            distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )
    cumulative_window = Window.orderBy("day_no")
    rolling_window = cumulative_window.rangeBetween(1 - _ROLLING_WINDOW_DAYS, 0)
    return daily_sketches.withColumn("day_no", F.unix_date("order_date")).select(
        "order_date",
        "completed_orders",
        F.hll_sketch_estimate("buyers").alias("buyers_day"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(rolling_window)).alias(
            "buyers_30_days"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )
