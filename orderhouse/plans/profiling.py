"""Queries that profile the raw sources before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.joins import union_all
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality import estimates, findings, profiling
from orderhouse.schemas import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS, SOURCE_TABLES
from orderhouse.scratch import create_scratch_path


def profile_sources(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run all seven quality checks, write their findings to ``output_dir``, and return counts."""
    check_results = profiling.source_findings(Inputs(spark, data_dir).sources())
    return findings.write_findings(
        check_results, output_dir or create_scratch_path(spark)
    )


def profile_duplicate_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate raw customer IDs, with the min and max signup date string for each."""
    return profiling.duplicate_customers(Inputs(spark, data_dir).read(RAW_CUSTOMERS))


def profile_incomplete_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw customers missing an ID, signup date, email or phone."""
    return profiling.incomplete_customers(Inputs(spark, data_dir).read(RAW_CUSTOMERS))


def profile_bad_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw orders whose amount does not start with a positive number."""
    return profiling.bad_amounts(Inputs(spark, data_dir).read(RAW_ORDERS))


def profile_incomplete_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw orders missing an order ID, customer ID, date or currency."""
    return profiling.incomplete_orders(Inputs(spark, data_dir).read(RAW_ORDERS))


def profile_orphan_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw orders whose customer ID string matches no raw customer."""
    return profiling.orphan_orders(
        *Inputs(spark, data_dir).read_all(RAW_ORDERS, RAW_CUSTOMERS)
    )


def profile_duplicate_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate (date string, currency) keys in the rate feed."""
    return profiling.duplicate_rates(Inputs(spark, data_dir).read(EXCHANGE_RATES))


def profile_bad_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw rates that do not start with a positive number."""
    return profiling.bad_rates(Inputs(spark, data_dir).read(EXCHANGE_RATES))


def approx_source_cardinality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count populated values and estimate cardinality per raw column, in one pass per source."""
    return union_all(
        estimates.estimate_column_cardinalities(df, table.text_columns(df)).select(
            F.lit(table.name).alias("source_table"), "*"
        )
        for table, df in zip(SOURCE_TABLES, Inputs(spark, data_dir).sources())
    )


def approx_frequent_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find frequent order and customer IDs, which are likely placeholders or shared accounts."""
    raw_orders = Inputs(spark, data_dir).read(RAW_ORDERS)
    return estimates.estimate_frequent_values(raw_orders, ["order_id", "customer_id"])
