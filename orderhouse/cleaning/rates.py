"""Build and join the daily exchange-rate lookup, keyed by date and currency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.errors import DuplicateRatesError
from orderhouse.functions.parsing import (
    DateFormats,
    currency_code,
    instant_day,
    positive_number,
)
from orderhouse.operators.joins import (
    broadcast_if_small,
    clear_partitioning,
    union_all,
    anti_join,
)
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.schemas import EXCHANGE_RATES, ROW_NO
from orderhouse.sources.raw import conform_to_raw_schema

RATE_KEY = ("rate_date", "currency_key")
RATE_COLUMNS = (*RATE_KEY, "rate")
_FIXED_ROW_BYTES = 64
_MAX_CONFLICT_EXAMPLES = 5


def usable_rates(raw_rates: DataFrame, date_formats: DateFormats = ()) -> DataFrame:
    """Return typed rows with a date, a currency and a positive rate, without deduplicating."""
    parsed_df = conform_to_raw_schema(raw_rates, EXCHANGE_RATES).withColumns(
        {
            "rate_date": instant_day(F.col("rate_date"), date_formats),
            "currency_key": currency_code(F.col("currency")),
            "rate": positive_number(F.col("rate_to_usd")),
        }
    )
    return drop_null_rows(parsed_df, RATE_COLUMNS)


def clean_rates(raw_rates: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return one rate per date and currency.

    Eagerly raises ``DuplicateRatesError`` on duplicate keys, even if their rates are equal.
    Duplicates indicate a broken feed, and deduplicating would hide the problem.
    """
    rates = usable_rates(raw_rates, date_formats).select(*RATE_COLUMNS)
    _validate_and_estimate_size(rates)
    return rates


def rate_lookup(raw_rates: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Like ``clean_rates``, but for joins: broadcast if small enough, otherwise shuffle."""
    rates = usable_rates(raw_rates, date_formats).select(*RATE_COLUMNS)
    return broadcast_if_small(rates, _validate_and_estimate_size(rates))


def _validate_and_estimate_size(rates: DataFrame) -> int:
    """Raise on duplicate keys; otherwise return the estimated size of the rates in bytes."""
    row_bytes = F.octet_length("currency_key") + _FIXED_ROW_BYTES
    key_counts = rates.groupBy(*RATE_KEY).count()
    conflict_count, size_bytes = key_counts.agg(
        F.count_if(F.col("count") > 1), F.sum(row_bytes)
    ).first()
    if conflict_count:
        conflicting_keys = (
            find_rate_conflicts(rates)
            .orderBy(*RATE_KEY)
            .select(F.concat_ws(" ", *RATE_KEY))
        )
        raise DuplicateRatesError(
            conflict_count,
            [key for (key,) in conflicting_keys.take(_MAX_CONFLICT_EXAMPLES)],
        )
    return size_bytes or 0


def find_rate_conflicts(rates: DataFrame) -> DataFrame:
    """Return duplicate rate keys with their row count and minimum and maximum rate."""
    key_stats = rates.groupBy(*RATE_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def latest_rates(*raw_feeds: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the latest rate per key, by feed order then row number, to apply corrections."""
    all_rates = union_all(
        usable_rates(feed, date_formats).select(
            *RATE_COLUMNS, ROW_NO, F.lit(i).alias("feed")
        )
        for i, feed in enumerate(raw_feeds)
    )
    return get_latest_per_key(all_rates, RATE_KEY, ["feed", ROW_NO]).drop("feed")


def fill_rate_gaps(
    raw_rates: DataFrame, late_rates: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Backfill each missing key with one late-arriving rate, leaving existing rates unchanged."""
    latest_late_rates = latest_rates(late_rates, date_formats=date_formats)
    backfill_df = anti_join(
        latest_late_rates, usable_rates(raw_rates, date_formats), RATE_KEY
    )
    backfill_df = backfill_df.withColumnsRenamed(
        {"currency_key": "currency", "rate": "rate_to_usd"}
    )
    return conform_to_raw_schema(raw_rates, EXCHANGE_RATES).unionByName(
        conform_to_raw_schema(backfill_df, EXCHANGE_RATES), allowMissingColumns=True
    )


def join_rate(
    df: DataFrame,
    rates: DataFrame,
    date_col: str,
    currency_col: str,
    rate_col: str,
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``rate_col`` by joining on exact date and currency. Rates are never forward-filled."""
    lookup_df = rates.select(*within, *RATE_COLUMNS).toDF(
        *within, date_col, currency_col, rate_col
    )
    return df.join(
        clear_partitioning(lookup_df), [*within, date_col, currency_col], how
    )
