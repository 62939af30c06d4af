"""Queries that validate staged batches, or apply loads and repairs to a scratch warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.joins import lookup_join, union_all
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    LATE_RATES,
    QUARANTINE,
    RUN_LOG,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    Table,
)
from orderhouse.warehouse import repairs, staged
from orderhouse.warehouse.runs import RunStopped

_STOPPED_BATCH = 3


def warehouse_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load each staged batch atomically, in order, and return the result of each load."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(DIM_CUSTOMERS, FCT_ORDERS)
    staged.load_batches(warehouse, *inputs.read_all(STAGED_CUSTOMERS, STAGED_ORDERS))
    return staged.get_batch_results(warehouse.read(RUN_LOG))


def warehouse_load_resume(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Abort the load during the third batch, resume, and return facts with customer emails."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(DIM_CUSTOMERS, FCT_ORDERS)
    staged_dfs = inputs.read_all(STAGED_CUSTOMERS, STAGED_ORDERS)
    stop_batch = max(
        staged.list_pending_batches(warehouse, *staged_dfs)[:_STOPPED_BATCH],
        default=None,
    )
    with suppress(RunStopped):
        staged.load_batches(warehouse, *staged_dfs, stop_in=stop_batch)
    staged.load_batches(warehouse, *staged_dfs)

    snapshot = warehouse.snapshot()
    emails = snapshot.read(DIM_CUSTOMERS).select("customer_id", "email")
    joined = lookup_join(snapshot.read(FCT_ORDERS), emails, ["customer_id"])
    return joined.select(*FCT_ORDERS.columns, "email")


def upsert_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert all staged customers and return the resulting dimension table."""
    return _upsert_staged_table(
        Inputs(spark, data_dir), DIM_CUSTOMERS, STAGED_CUSTOMERS
    )


def upsert_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert staged orders that have all required fields and return the resulting fact table."""
    return _upsert_staged_table(Inputs(spark, data_dir), FCT_ORDERS, STAGED_ORDERS)


def load_orphan_guard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find customer IDs in staged orders that are missing from both the dimension and staging."""
    dfs = Inputs(spark, data_dir).read_all(
        STAGED_ORDERS, STAGED_CUSTOMERS, DIM_CUSTOMERS
    )
    return staged.find_missing_customers(*dfs)


def load_constraint_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count NOT NULL constraint violations by staged batch and column."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        staged.count_required_nulls(inputs.read(source), target).select(
            F.lit(source.name).alias("source_table"), "*"
        )
        for source, target in (
            (STAGED_CUSTOMERS, DIM_CUSTOMERS),
            (STAGED_ORDERS, FCT_ORDERS),
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load and return quarantined orders whose missing customer or rate is now available."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE)
    rates = inputs.latest_rates(EXCHANGE_RATES, LATE_RATES)
    return repairs.replay_quarantine(warehouse, rates, inputs.date_formats)


def restate_usd_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Restate stored orders at corrected rates and return their old and new USD amounts."""
    inputs = Inputs(spark, data_dir)
    corrected_rates = inputs.latest_rates(LATE_RATES)
    return repairs.restate_amounts(inputs.writable_copy(FCT_ORDERS), corrected_rates)


def _upsert_staged_table(inputs: Inputs, target: Table, source: Table) -> DataFrame:
    warehouse = inputs.writable_copy(target)
    staged.merge_staged_batches(warehouse, target, inputs.read(source))
    return warehouse.read(target)
