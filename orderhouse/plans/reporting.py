"""Customer lifetime value (LTV) and revenue reports. Only ``COMPLETED`` orders count as revenue."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.cleaning.snapshot import clean_snapshot
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.reports import (
    cohorts,
    export,
    lifetime_value,
    rankings,
    refresh,
    revenue,
)
from orderhouse.reports.linked_accounts import find_linked_accounts
from orderhouse.schemas import (
    STAGING_ORDER_COLUMNS,
    DIM_CUSTOMERS,
    FCT_ORDERS,
    STAGED_ORDERS,
)
from orderhouse.scratch import create_scratch_path
from orderhouse.warehouse.staged import get_latest_complete_rows


def customer_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each customer's completed order count, USD LTV and signup month, highest LTV first."""
    return lifetime_value.lifetime_value_report(
        *_read_dimension_and_fact(spark, data_dir)
    )


def source_to_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the LTV report directly from the raw sources, without a warehouse."""
    inputs = Inputs(spark, data_dir)
    customers, orders = clean_snapshot(inputs.sources(), inputs.date_formats)
    return lifetime_value.lifetime_value_report(
        customers, FCT_ORDERS.project(orders.valid())
    )


def lifetime_value_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export the LTV report as sorted CSV and read it back."""
    path = f"{output_dir or create_scratch_path(spark)}/lifetime_value.csv"
    export.export_report(*_read_dimension_and_fact(spark, data_dir), path)
    return export.read_export(spark, path)


def lifetime_value_refresh(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert staged orders, refresh the stored LTV report, and return the changed customers."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(DIM_CUSTOMERS, FCT_ORDERS)
    refresh.rebuild_report(warehouse)
    orders = get_latest_complete_rows(inputs.read(STAGED_ORDERS), FCT_ORDERS).drop(
        *STAGING_ORDER_COLUMNS
    )
    return refresh.upsert_and_refresh(warehouse, orders)


def running_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each completed order with the customer's cumulative LTV, including that order."""
    return lifetime_value.compute_running_ltv(Inputs(spark, data_dir).read(FCT_ORDERS))


def customer_order_extract(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Denormalize customers and orders into one table, including customers with no orders."""
    return lifetime_value.join_customer_orders(
        *_read_dimension_and_fact(spark, data_dir)
    )


def cohort_value_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return customer and buyer counts and total, mean and median LTV per monthly signup cohort."""
    return cohorts.summarize_cohorts(*_read_dimension_and_fact(spark, data_dir))


def cohort_retention_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute retention and value per customer over time for each monthly signup cohort."""
    return cohorts.compute_retention_curve(*_read_dimension_and_fact(spark, data_dir))


def top_customers_per_cohort(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 10 buyers by LTV in each monthly signup cohort."""
    return cohorts.get_top_customers(*_read_dimension_and_fact(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each customer decile's share of total LTV."""
    return rankings.compute_value_deciles(*_read_dimension_and_fact(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rankings.compute_rfm_scores(Inputs(spark, data_dir).read(FCT_ORDERS))


def linked_customer_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group accounts transitively linked by a shared email or phone, with each group's LTV."""
    return find_linked_accounts(*_read_dimension_and_fact(spark, data_dir))


def revenue_by_month_and_currency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate completed orders, buyers and revenue by month and currency, with cube totals."""
    return revenue.build_revenue_cube(Inputs(spark, data_dir).read(FCT_ORDERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of completed order values."""
    return revenue.estimate_order_value_quantiles(
        Inputs(spark, data_dir).read(FCT_ORDERS)
    )


def approx_active_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyer counts."""
    return revenue.estimate_active_buyers(Inputs(spark, data_dir).read(FCT_ORDERS))


def _read_dimension_and_fact(spark: SparkSession, data_dir: DataDir) -> list[DataFrame]:
    return Inputs(spark, data_dir).read_all(DIM_CUSTOMERS, FCT_ORDERS)
