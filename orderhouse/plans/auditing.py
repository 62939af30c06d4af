"""Queries that inspect, validate and audit the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality import audit, findings, inspection, outliers, validation
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    QUARANTINE,
    RUN_LOG,
    WAREHOUSE_TABLES,
)
from orderhouse.scratch import create_scratch_path


def warehouse_inventory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each warehouse table's columns, types and row count, and flag missing tables."""
    inputs = Inputs(spark, data_dir)
    tables = {
        t.name: inputs.read_as_stored(t) if inputs.has(t) else None
        for t in WAREHOUSE_TABLES
    }
    return inspection.describe_tables(spark, tables)


def inspect_warehouse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the latest runs and the first rows of the quarantine, dimension and fact tables."""
    return inspection.preview_warehouse(
        *Inputs(spark, data_dir).read_all(*WAREHOUSE_TABLES)
    )


def run_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every logged run with its counts and error, newest first."""
    return audit.get_run_history(Inputs(spark, data_dir).read(RUN_LOG))


def runs_by_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count logged runs by status."""
    return audit.count_runs_by_status(Inputs(spark, data_dir).read(RUN_LOG))


def quarantine_by_reason(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count quarantined rows by rejection reason across all runs, most frequent first."""
    return audit.count_rejects_by_reason(Inputs(spark, data_dir).read(QUARANTINE))


def quarantine_by_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count quarantined rows by run."""
    return audit.count_rejects_by_run(Inputs(spark, data_dir).read(QUARANTINE))


def quarantine_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each rejected order's history across all runs and whether it was ever loaded."""
    return audit.get_quarantine_backlog(
        *Inputs(spark, data_dir).read_all(QUARANTINE, FCT_ORDERS)
    )


def run_log_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each run's logged counts add up and match its quarantined rows."""
    return audit.reconcile_runs(*Inputs(spark, data_dir).read_all(RUN_LOG, QUARANTINE))


def validate_warehouse(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run all six checks, write their findings to ``output_dir``, and return the counts."""
    tables = Inputs(spark, data_dir).read_all(DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE)
    check_results = validation.warehouse_findings(*tables)
    return findings.write_findings(
        check_results, output_dir or create_scratch_path(spark)
    )


def check_orphan_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored orders whose customer is missing from the customer dimension."""
    return validation.orphan_orders(
        *Inputs(spark, data_dir).read_all(FCT_ORDERS, DIM_CUSTOMERS)
    )


def check_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored orders with a non-positive original or USD amount."""
    return validation.find_nonpositive_amounts(Inputs(spark, data_dir).read(FCT_ORDERS))


def check_usd_conversion(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored orders whose USD amount differs from amount times rate by more than a cent."""
    return validation.find_conversion_errors(Inputs(spark, data_dir).read(FCT_ORDERS))


def fact_rate_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stored orders whose exchange rate is missing from the feed or differs from it."""
    inputs = Inputs(spark, data_dir)
    return validation.find_rate_mismatches(
        inputs.read(FCT_ORDERS), inputs.latest_rates(EXCHANGE_RATES)
    )


def amount_outlier_limits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute outlier bounds for amounts in each currency, to catch misplaced decimal points."""
    return outliers.compute_outlier_bounds(Inputs(spark, data_dir).read(FCT_ORDERS))
