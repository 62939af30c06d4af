"""Predict each buyer's repeat purchase probability and spend over the next six months.

The fact table is split at a cutoff one horizon before its last order date. Orders up to the cutoff
provide the features; later orders provide the labels. Holdout labels are excluded from training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.money import sum_usd
from orderhouse.models.linear import fit_mean, fit_probability, is_held_out
from orderhouse.reports.lifetime_value import is_completed
from orderhouse.scratch import materialize

HORIZON_DAYS = 180
_RECENT_DAYS = 180
# Slope at which the logistic distribution best approximates the standard normal.
_NORMAL_SLOPE = 1.702
# Upper bound on log values, so that exp() does not overflow a double.
_MAX_LOG = 700.0


def build_buyer_histories(
    fact: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row per buyer as of the cutoff, with features up to it and labels after it."""
    (last_day,) = fact.agg(F.unix_date(F.max("order_date"))).first()
    age_days = F.lit((last_day or 0) - horizon_days) - F.unix_date("order_date")
    is_observed = age_days >= 0
    usd = F.col("usd_amount")
    histories_df = (
        fact.filter(is_completed())
        .groupBy("customer_id")
        .agg(
            F.count_if(is_observed).alias("orders"),
            F.count_if(is_observed & (age_days < _RECENT_DAYS)).alias("recent_orders"),
            F.min(F.when(is_observed, age_days)).alias("days_idle"),
            F.max(F.when(is_observed, age_days)).alias("days_known"),
            F.avg(F.when(is_observed, F.log1p(F.greatest(usd, F.lit(0.0))))).alias(
                "log_basket"
            ),
            F.bool_or(~is_observed).alias("bought_again"),
            sum_usd(F.when(~is_observed, usd)).alias("actual_usd"),
        )
        .filter(F.col("orders") > 0)
    )
    return materialize(
        histories_df.withColumn("held_out", is_held_out(F.col("customer_id")))
    )


def repeat_probabilities(
    fact: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's probability of another completed order, with the actual outcome."""
    buyers_df = build_buyer_histories(fact, horizon_days)
    repeat_prob = _fit_repeat_probability(buyers_df.filter(~F.col("held_out")))
    return buyers_df.select(
        "customer_id",
        "held_out",
        "bought_again",
        repeat_prob.alias("repeat_probability"),
    )


def spending_forecasts(fact: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each buyer's predicted and actual spend over the horizon."""
    buyers_df = build_buyer_histories(fact, horizon_days)
    train_df = buyers_df.filter(~F.col("held_out"))
    median = _fit_median_spending(train_df, _fit_repeat_probability(train_df))
    return buyers_df.select(
        "customer_id", "held_out", "actual_usd", median.alias("predicted_usd")
    )


def buyer_outlook(fact: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Train on the latest horizon and predict repeat probability and spend for the next one."""
    train_df = build_buyer_histories(fact, horizon_days)
    repeat_prob = _fit_repeat_probability(train_df)
    return build_buyer_histories(fact, horizon_days=0).select(
        "customer_id",
        repeat_prob.alias("repeat_probability"),
        _fit_median_spending(train_df, repeat_prob).alias("predicted_usd"),
    )


def _fit_median_spending(train_df: DataFrame, repeat_prob: Column) -> Column:
    """Estimate median spend, since the median minimizes absolute error.

    Spend is modelled as zero with probability 1 - p, and log-normal otherwise. The median is 0 for
    p <= 0.5, and otherwise the log-normal quantile at 1 - 1/(2p), whose odds are 2p - 1.
    """
    log_spend, rmse = fit_mean(
        train_df.filter(F.col("actual_usd") > 0),
        [*_purchase_frequency_features(), F.col("log_basket")],
        F.log("actual_usd"),
    )
    odds = 2 * repeat_prob - 1
    log_median = log_spend + F.log(odds) * (rmse / _NORMAL_SLOPE)
    return F.when(odds > 0, F.exp(F.least(log_median, F.lit(_MAX_LOG)))).otherwise(0.0)


def _fit_repeat_probability(train_df: DataFrame) -> Column:
    return fit_probability(
        train_df, _purchase_frequency_features(), F.col("bought_again")
    )


def _purchase_frequency_features() -> list[Column]:
    # Estimate the orders missed while inactive from the buyer's historical order rate. Adding
    # 30 days smooths the rate for short histories.
    active_days = F.col("days_known") - F.col("days_idle") + 30
    missed_orders = F.col("days_idle") * F.col("orders") / active_days
    features = ["orders", "recent_orders", "days_idle", "days_known", missed_orders]
    return [F.log1p(feature) for feature in features]
