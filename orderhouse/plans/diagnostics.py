"""Diagnostic queries that preview and explain an ETL run on the current snapshot."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.cleaning.customers import clean_customers
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality import previews, rate_coverage, rejections
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    LATE_RATES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
)


def batch_rejection_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rejected orders by reason, with and without the customer existence check."""
    return rejections.summarize_rejections(Inputs(spark, data_dir).classified_orders())


def order_fault_combinations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count raw orders by combination of rule violations. Duplicate rates are allowed."""
    orders = Inputs(spark, data_dir).classified_orders(allow_duplicate_rates=True)
    return rejections.count_violation_combinations(orders)


def daily_quality_gate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the rejection rate per order date and flag dates above 20%."""
    return rejections.check_daily_rejection_rate(
        Inputs(spark, data_dir).classified_orders()
    )


def late_order_arrivals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure order arrival delays to size the lookback window of an incremental extract."""
    inputs = Inputs(spark, data_dir)
    return rejections.compute_arrival_delays(
        inputs.read(RAW_ORDERS), inputs.date_formats
    )


def order_change_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview whether the next run would insert, update, keep or reject each order."""
    inputs = Inputs(spark, data_dir)
    return previews.order_changes(inputs.classified_orders(), inputs.read(FCT_ORDERS))


def customer_change_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the customer attributes the next run would overwrite (SCD Type 1, no history)."""
    inputs = Inputs(spark, data_dir)
    raw_customers, dim_customers = inputs.read_all(RAW_CUSTOMERS, DIM_CUSTOMERS)
    return previews.preview_customer_changes(
        clean_customers(raw_customers, inputs.date_formats), dim_customers
    )


def missing_rate_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List missing daily rates with the count and total amount of the orders each one blocks."""
    inputs = Inputs(spark, data_dir)
    blocked_orders = inputs.classified_orders().lacking_rate()
    return rate_coverage.summarize_blocked_orders(
        blocked_orders, inputs.usable_rates(LATE_RATES)
    )


def rate_gap_spans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List gaps in the rate feed, including ongoing ones, with the raw order count for each."""
    inputs = Inputs(spark, data_dir)
    rates = inputs.usable_rates(EXCHANGE_RATES)
    return rate_coverage.count_orders_in_rate_gaps(
        rates, inputs.read(RAW_ORDERS), inputs.date_formats
    )


def fallback_rate_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview orders recoverable by forward-filling rates up to 7 days. No job applies this."""
    inputs = Inputs(spark, data_dir)
    blocked_orders = inputs.classified_orders().lacking_rate()
    return rate_coverage.with_fallback_rates(
        blocked_orders, inputs.usable_rates(EXCHANGE_RATES)
    )
