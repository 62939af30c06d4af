"""Queries that clean and classify the source snapshot."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.cleaning import customers, orders, rates
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.schemas import (
    EXCHANGE_RATES,
    FCT_ORDERS,
    LATE_RATES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
)


def clean_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the customer dimension from raw registrations, keeping the latest row per id."""
    inputs = Inputs(spark, data_dir)
    return customers.clean_customers(inputs.read(RAW_CUSTOMERS), inputs.date_formats)


def discarded_customer_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the registrations dropped by cleaning, with the reason. They are not quarantined."""
    inputs = Inputs(spark, data_dir)
    return customers.get_discarded_registrations(
        inputs.read(RAW_CUSTOMERS), inputs.date_formats
    )


def clean_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the valid exchange rates by date and currency. Fails on duplicate keys."""
    inputs = Inputs(spark, data_dir)
    return rates.clean_rates(inputs.read(EXCHANGE_RATES), inputs.date_formats)


def duplicate_rate_guard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate rate keys that would fail a run if late rates were appended to the feed."""
    return rates.find_rate_conflicts(
        Inputs(spark, data_dir).usable_rates(EXCHANGE_RATES, LATE_RATES)
    )


def classify_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label each raw order with the first validation rule it fails, and log counts per reason."""
    labelled_df = orders.observe_rejections(
        Inputs(spark, data_dir).classified_orders().labelled()
    )
    return RAW_ORDERS.with_columns(rejection_reason="string").project(labelled_df)


def valid_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return orders that pass validation, typed and converted to USD at the order date's rate."""
    return FCT_ORDERS.project(Inputs(spark, data_dir).classified_orders().valid())


def rejected_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return invalid orders in raw form with the rejection reason, to send back to the source."""
    return Inputs(spark, data_dir).classified_orders().rejected()
