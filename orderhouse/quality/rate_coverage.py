"""Find gaps in the exchange rate feed, count the orders they block and preview fallback rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.cleaning.rates import RATE_KEY
from orderhouse.functions.money import BASE_CURRENCY, to_usd
from orderhouse.functions.parsing import currency_code, instant_day
from orderhouse.operators.joins import lookup_join
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.scratch import materialize

MAX_FALLBACK_DAYS = 7


def summarize_blocked_orders(
    blocked_orders: DataFrame, late_rates: DataFrame
) -> DataFrame:
    """Aggregate blocked orders, customers and amounts per missing rate, flagging late arrivals."""
    keyed_orders = blocked_orders.withColumnsRenamed(
        dict(zip(("order_date", "currency"), RATE_KEY))
    )
    blocked_totals = keyed_orders.groupBy(*RATE_KEY).agg(
        F.count("*").alias("blocked_orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("blocked_amount"),
    )
    late_rate_keys = late_rates.select(
        *RATE_KEY, F.lit(True).alias("has_late_rate")
    ).distinct()
    return blocked_totals.join(late_rate_keys, list(RATE_KEY), "left").fillna(
        False, "has_late_rate"
    )


def find_rate_gaps(rates: DataFrame) -> DataFrame:
    """Find date ranges with no rate for each foreign currency, within the feed's overall range."""
    rate_keys = materialize(rates.select(*RATE_KEY).distinct())
    feed_start = rate_keys.agg(F.min("rate_date")).scalar()
    feed_end = rate_keys.agg(F.max("rate_date")).scalar()
    non_base_keys = rate_keys.filter(F.col("currency_key") != BASE_CURRENCY)
    # Add a sentinel row on the day before the feed starts so leading gaps need no special case.
    sentinels = (
        non_base_keys.select("currency_key")
        .distinct()
        .withColumn("rate_date", feed_start - 1)
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency_key").orderBy("rate_date")
    )
    return (
        non_base_keys.unionByName(sentinels)
        .withColumn("next_quote", next_rate_date)
        .select(
            "currency_key",
            (F.col("rate_date") + 1).alias("gap_start"),
            F.coalesce(F.col("next_quote") - 1, feed_end).alias("gap_end"),
            (F.datediff("gap_end", "gap_start") + 1).alias("gap_days"),
            F.col("next_quote").isNull().alias("still_open"),
        )
        .filter(F.col("gap_days") > 0)
    )


def count_orders_in_rate_gaps(
    rates: DataFrame, raw_orders: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Count the raw order rows, valid or not, in each gap returned by ``find_rate_gaps``."""
    gaps = find_rate_gaps(rates)
    order_date = instant_day(F.col("order_date"), date_formats)
    join_keys = raw_orders.select(order_date, currency_code(F.col("currency")))
    daily_counts = (
        drop_null_rows(join_keys.toDF(*RATE_KEY), RATE_KEY).groupBy(*RATE_KEY).count()
    )
    return (
        gaps.withColumn("rate_date", F.explode(F.sequence("gap_start", "gap_end")))
        .join(daily_counts, list(RATE_KEY), "left")
        .groupBy(gaps.columns)
        .agg(F.zeroifnull(F.sum("count")).alias("order_rows"))
    )


def with_fallback_rates(
    blocked_orders: DataFrame, rates: DataFrame, lookback_days: int = MAX_FALLBACK_DAYS
) -> DataFrame:
    """Convert blocked orders at the latest rate in the preceding ``lookback_days``, or null if none.

    Each rate is exploded over the dates that follow it, turning the as-of join into an equi-join.
    """
    fallback_dates = F.sequence(
        F.col("rate_date") + 1, F.col("rate_date") + lookback_days
    )
    candidate_rates = rates.select(
        F.explode(fallback_dates).alias("order_date"),
        F.col("currency_key").alias("currency"),
        "rate_date",
        F.col("rate").alias("fallback_rate"),
    )
    join_keys = ["order_date", "currency"]
    fallback_rates = get_latest_per_key(candidate_rates, join_keys, ["rate_date"])
    usd_amount = to_usd(F.col("total_amount"), F.col("fallback_rate"))
    return lookup_join(blocked_orders, fallback_rates, join_keys).select(
        "order_id",
        *join_keys,
        "rate_date",
        "fallback_rate",
        usd_amount.alias("usd_amount")
    )
