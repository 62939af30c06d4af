"""Detect shop databases that are unreadable or have stale orders or exchange rates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.rates import usable_rates
from orderhouse.functions.parsing import instant_day
from orderhouse.functions.rules import first_match
from orderhouse.sources.shops import DATE_FORMATS, DB_ID, ShopExtract

ALLOWED_LAG_DAYS = 3


def check_shop_freshness(
    shops: ShopExtract, check_day: date, max_lag_days: int = ALLOWED_LAG_DAYS
) -> DataFrame:
    """Return each database's latest order and rate dates and freshness as of ``check_day``.

    Any order with a parseable date counts, even if otherwise invalid; only usable rates count.
    A latest date is stale if it is null or more than ``max_lag_days`` before ``check_day``.
    """
    as_of_date = F.lit(check_day.isoformat()).cast("date")
    formats = F.col(DATE_FORMATS)

    def get_latest_date(date_column: str, alias: str) -> Column:
        return F.max(
            F.when(F.col(date_column) <= as_of_date, F.col(date_column))
        ).alias(alias)

    def is_stale(date_column: str) -> Column:
        return F.isnull(date_column) | (F.col(date_column) < as_of_date - max_lag_days)

    parsed_orders = shops.sources.orders.withColumn(
        "day", instant_day(F.col("order_date"), formats)
    )
    undated_count = F.count_if(F.isnull("day")).alias("undated")
    order_stats = parsed_orders.groupBy(DB_ID).agg(
        get_latest_date("day", "latest_order_day"), undated_count
    )
    rates_by_db = usable_rates(shops.sources.rates, formats).groupBy(DB_ID)
    verdict = first_match(
        {
            "unreadable": F.isnotnull("read_error"),
            "orders_stale": is_stale("latest_order_day"),
            "rates_stale": is_stale("latest_rate_day"),
        }
    )
    return (
        shops.summaries.join(order_stats, DB_ID, "left")
        .join(
            rates_by_db.agg(get_latest_date("rate_date", "latest_rate_day")),
            DB_ID,
            "left",
        )
        .select(
            DB_ID,
            "latest_order_day",
            "latest_rate_day",
            F.when(F.isnull("read_error"), F.zeroifnull("undated")).alias(
                "undated_orders"
            ),
            verdict.otherwise("fresh").alias("verdict"),
        )
    )
