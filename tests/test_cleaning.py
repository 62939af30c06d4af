"""Test customer cleaning, exchange rate lookup and order validation. Invalid rows are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from orderhouse import classify_orders, clean_customers, clean_rates
from orderhouse.cleaning.orders import get_rejection_rules, report_rejections
from orderhouse.cleaning.snapshot import classify_snapshot
from orderhouse.errors import DuplicateRatesError, MissingColumnsError
from orderhouse.schemas import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS
from tests.builders import DAY, make_df, raw_order, make_raw_rate, registration, sources
from tests.support import rows_of


def classify_inputs(spark, orders, rates=(), customers=("1",)):
    return classify_snapshot(
        sources(spark, map(registration, customers), orders, rates)
    )


def get_rejection_reasons(orders) -> list[str | None]:
    return [
        reason for _, reason in rows_of(orders.labelled(), "row_no", "rejection_reason")
    ]


def test_deduplication_takes_all_values_from_latest_registration(spark):
    raw = [
        registration(
            "1", full_name="New", email=" N@Example.TEST ", signup_date="2023-03-01"
        ),
        registration("01", full_name="Old", phone="555 0100", signup_date="2023-01-01"),
        registration("2", full_name="Evening", signup_date="2023-02-01T20:00:00"),
        registration("2.5", full_name="Morning", signup_date="2023-02-01T08:00:00"),
        registration("3", full_name="First", signup_date="2023-02-02"),
        registration(
            "3",
            full_name="Last",
            phone="(1) 2",
            signup_date="2023-02-01T19:00:00-05:00",
        ),
        registration("3", full_name="Undated", signup_date="soon"),
        registration("guest"),
    ]
    assert rows_of(clean_customers(make_df(spark, RAW_CUSTOMERS, raw))) == [
        (1, "New", "n@example.test", None, date(2023, 3, 1)),
        (2, "Evening", "unknown@domain.com", None, date(2023, 2, 1)),
        (3, "Last", "unknown@domain.com", "12", date(2023, 2, 2)),
    ]


def test_tie_breaking_without_row_numbers_is_order_independent(spark):
    raw = [registration("1", full_name=name) for name in "BCA"]
    for rows in (raw, raw[::-1]):
        cleaned = clean_customers(make_df(spark, RAW_CUSTOMERS, rows).drop("row_no"))
        assert rows_of(cleaned, "full_name") == [("C",)]


def test_rejection_reasons_follow_rule_precedence(spark):
    row = raw_order(
        None, customer_id="1.5", order_date="2023-02-30", total_amount="0", currency=" "
    )
    fixes = [
        {},
        {"order_id": ""},
        {"order_id": "7"},
        {"order_id": "11"},
        {"order_id": "12", "customer_id": "99"},
        {"order_id": "13", "customer_id": "1.0"},
        {"order_id": "14", "order_date": str(DAY)},
        {"order_id": "15", "total_amount": "5"},
        {"order_id": "16", "currency": "JPY"},
        {"order_id": "17", "currency": "usd"},
        {"order_id": "007"},
    ]
    orders = classify_inputs(spark, [row := row | fix for fix in fixes])
    assert get_rejection_reasons(orders) == [
        *get_rejection_rules(),
        None,
        "duplicate_order_id",
    ]
    assert orders.valid().count() == 1
    assert orders.rejected().count() == 10


def test_null_and_malformed_ids_are_not_flagged_as_duplicates(spark, caplog):
    orders = classify_inputs(spark, map(raw_order, [None, None, "x", "x"]))
    assert report_rejections(orders.labelled()) == {
        "invalid_order_id": 2,
        "missing_order_id": 2,
    }
    assert "4 order rows rejected" in caplog.text


def test_conversion_uses_rate_for_exact_utc_date(spark):
    rates = [
        make_raw_rate("EUR", "1.1"),
        make_raw_rate(" eur", "2", "2023-01-02"),
        make_raw_rate("USD", "3"),
    ]
    raw = [
        raw_order("1", total_amount="100", currency="EUR"),
        raw_order("2", currency="\teur\n", order_date="2023-01-01T23:30:00-05:00"),
        raw_order("3", currency="EUR", order_date="2023-01-03"),
        raw_order("4", total_amount="0.004", status=None),
    ]
    orders = classify_inputs(spark, raw, rates)
    assert rows_of(orders.valid()) == [
        (1, 1, DAY, 100.0, "EUR", "COMPLETED", 1.1, 110.0),
        (2, 1, date(2023, 1, 2), 10.0, "EUR", "COMPLETED", 2.0, 20.0),
        (4, 1, DAY, 0.004, "USD", None, 1.0, 0.0),
    ]
    assert rows_of(orders.rejected()) == [
        ("3", "1", "2023-01-03", "10", "EUR", "COMPLETED", "missing_exchange_rate")
    ]


def test_omitted_customer_table_skips_check_but_empty_table_rejects_all(spark):
    empty_rates = clean_rates(make_df(spark, EXCHANGE_RATES))
    assert get_rejection_reasons(
        classify_orders(make_df(spark, RAW_ORDERS, [raw_order("1")]), empty_rates)
    ) == [None]
    assert get_rejection_reasons(
        classify_inputs(spark, [raw_order("1")], customers=())
    ) == ["customer_not_found"]


def test_accepts_typed_sources_with_extra_columns_and_no_status(spark):
    order_timestamp = datetime(2023, 1, 1, 2, tzinfo=UTC)
    raw = spark.createDataFrame(
        [
            (1.0, 1, order_timestamp, 1e7, "EUR", "web"),
            (float("nan"), 1, order_timestamp, 1.0, "EUR", "shop"),
        ],
        "order_id double, customer_id int, order_date timestamp, total_amount double, "
        "currency string, `sales.channel` string",
    )
    rates = spark.createDataFrame(
        [(DAY, "EUR", 1.5)], "date date, currency string, rate_to_usd double"
    )
    orders = classify_orders(raw, clean_rates(rates))
    assert rows_of(orders.valid()) == [(1, 1, DAY, 1e7, "EUR", "web", 1.5, 1.5e7)]
    assert rows_of(orders.rejected(), "rejection_reason") == [("missing_order_id",)]


def test_identical_duplicate_rates_raise_error_listing_five_keys(spark):
    days = [f"2023-01-0{n}" for n in range(1, 8)]
    rates = [
        make_raw_rate(code, "1.1", day) for day in days for code in ("EUR", " eur ")
    ]
    with pytest.raises(
        DuplicateRatesError, match="Duplicate exchange-rate keys"
    ) as exc_info:
        classify_inputs(spark, [raw_order("1")], rates)
    assert exc_info.value.conflicting_keys == 7
    assert str(exc_info.value).count("EUR") == 5


def test_invalid_rates_do_not_cause_key_conflicts(spark):
    rates = [make_raw_rate("EUR", rate) for rate in ("1.1", "-1", "0", "NaN", None)]
    assert rows_of(clean_rates(make_df(spark, EXCHANGE_RATES, rates))) == [
        (DAY, "EUR", 1.1)
    ]


@pytest.mark.parametrize(
    ("source", "table", "column"),
    [
        ("customers", "raw_customers", "phone"),
        ("orders", "raw_orders", "currency"),
        ("rates", "exchange_rates", "rate_to_usd"),
    ],
)
def test_required_column_check_is_case_sensitive(spark, source, table, column):
    empty_sources = sources(spark)
    renamed = (
        getattr(empty_sources, source)
        .drop(column)
        .withColumn(column.upper(), F.lit(""))
    )
    with pytest.raises(MissingColumnsError, match=rf"{table} .* \['{column}'\]"):
        classify_snapshot(empty_sources._replace(**{source: renamed}))
