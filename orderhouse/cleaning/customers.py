"""Clean and deduplicate raw registrations into one row per customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.contacts import normalize_email, normalize_phone
from orderhouse.functions.parsing import DateFormats, instant, truncated_id, utc_day
from orderhouse.functions.rules import first_match
from orderhouse.operators.joins import lookup_join
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.schemas import RAW_CUSTOMERS, ROW_NO
from orderhouse.scratch import materialize
from orderhouse.sources.raw import conform_to_raw_schema


def clean_customers(
    raw_customers: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build the customer dimension: the latest registration per id, with normalized contacts.

    Rows without a parseable id or signup date are dropped. Extra columns pass through.
    """
    return get_latest_registrations(raw_customers, date_formats).drop(
        "signup_at", ROW_NO
    )


def get_latest_registrations(
    raw_customers: DataFrame, date_formats: DateFormats = (), within: Sequence[str] = ()
) -> DataFrame:
    """Like ``clean_customers``, but keep the ordering columns ``signup_at`` and ``row_no``.

    Without ``row_no``, ties on the signup timestamp are broken by the other columns, so the result
    never depends on partitioning. ``within`` lists the columns that identify separate sources.
    """
    valid_df = _get_valid_registrations(raw_customers, date_formats)
    tiebreakers = [ROW_NO] if ROW_NO in valid_df.columns else valid_df.columns
    return get_latest_per_key(
        valid_df, [*within, "customer_id"], ["signup_at", *tiebreakers]
    ).withColumns(
        {
            "email": normalize_email(F.col("email")),
            "phone": normalize_phone(F.col("phone")),
            "signup_date": utc_day(F.col("signup_at")),
        }
    )


def customer_ids(
    raw_customers: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the ids ``clean_customers`` keeps, without the cost of finding their latest rows."""
    return (
        _get_valid_registrations(raw_customers, date_formats)
        .select("customer_id")
        .distinct()
    )


def get_discarded_registrations(
    raw_customers: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the rows dropped by cleaning, with the reason and any superseding row number."""
    parsed_df = _parse_registrations(raw_customers, date_formats)
    registrations = materialize(parsed_df.select(ROW_NO, "customer_id", "signup_at"))
    latest_df = get_latest_per_key(
        registrations.dropna(), ["customer_id"], ["signup_at", ROW_NO]
    )
    latest_df = latest_df.select("customer_id", F.col(ROW_NO).alias("kept_row_no"))
    reason = first_match(
        {
            "invalid_id": F.col("customer_id").isNull(),
            "invalid_signup": F.col("signup_at").isNull(),
        }
    ).otherwise("superseded")
    return (
        lookup_join(registrations, latest_df, ["customer_id"])
        .filter(~F.col(ROW_NO).eqNullSafe(F.col("kept_row_no")))
        .select(ROW_NO, "customer_id", reason.alias("reason"), "kept_row_no")
    )


def _get_valid_registrations(
    raw_customers: DataFrame, date_formats: DateFormats
) -> DataFrame:
    return drop_null_rows(
        _parse_registrations(raw_customers, date_formats), ["customer_id", "signup_at"]
    )


def _parse_registrations(
    raw_customers: DataFrame, date_formats: DateFormats
) -> DataFrame:
    return conform_to_raw_schema(raw_customers, RAW_CUSTOMERS).withColumns(
        {
            "customer_id": truncated_id(F.col("customer_id")),
            "signup_at": instant(F.col("signup_date"), date_formats),
        }
    )
