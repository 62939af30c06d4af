"""Backfills that replay stored tables through a streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import REASON_COLUMN
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.reports.refresh import CUSTOMER_VALUES
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    LATE_RATES,
    QUARANTINE,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    ROW_NO,
    STAGED_ORDERS,
    WAREHOUSE_TABLES,
)
from orderhouse.scratch import create_scratch_path
from orderhouse.streaming import (
    customers,
    late_rates,
    order_changes,
    raw_orders,
    totals,
)
from orderhouse.streaming.feeds import replay_as_stream
from orderhouse.warehouse.etl import run_etl
from orderhouse.warehouse.repairs import restate_amounts
from orderhouse.warehouse.store import Warehouse


def stream_order_etl(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify and load a stream of raw orders, returning both loaded and rejected rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    sources = inputs.sources()
    job = partial(
        raw_orders.keep_fact_and_quarantine,
        warehouse,
        raw_customers=sources.customers,
        raw_rates=sources.rates,
        date_formats=inputs.date_formats,
    )
    replay_as_stream(job, (RAW_ORDERS, sources.orders))
    snapshot = warehouse.snapshot()
    rejects = raw_orders.get_streamed_rejects(snapshot.read(QUARANTINE)).select(
        ROW_NO, REASON_COLUMN
    )
    facts = raw_orders.get_streamed_facts(snapshot).select(
        ROW_NO, "order_id", "usd_amount"
    )
    return rejects.unionByName(facts, allowMissingColumns=True)


def stream_customer_dimension(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the cleaned customer dimension from a stream of raw customer records."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(customers.keep_dimension, warehouse, date_formats=inputs.date_formats)
    replay_as_stream(job, (RAW_CUSTOMERS, inputs.read(RAW_CUSTOMERS)))
    return warehouse.read(DIM_CUSTOMERS)


def stream_fact_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert streamed staged orders and return each fact row with the batch that last changed it."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(FCT_ORDERS)
    changes = inputs.read(STAGED_ORDERS)
    replay_as_stream(
        partial(order_changes.keep_fact, warehouse), (STAGED_ORDERS, changes)
    )
    versions = warehouse.read(order_changes.ORDER_VERSIONS).drop(ROW_NO)
    return warehouse.read(FCT_ORDERS).join(versions, "order_id", "left")


def shared_warehouse_cycle(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run batch ETL, stream changes, restate amounts, redeliver the changes and return the facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(*WAREHOUSE_TABLES)
    changes = inputs.read(STAGED_ORDERS)
    job = partial(order_changes.keep_fact, warehouse)
    input_dir = create_scratch_path(spark)

    run_etl(
        spark, inputs.sources(), warehouse.root.uri, date_formats=inputs.date_formats
    )
    replay_as_stream(job, (STAGED_ORDERS, changes), inbox=input_dir)
    restated = restate_amounts(warehouse, inputs.latest_rates(LATE_RATES))
    replay_as_stream(job, (STAGED_ORDERS, changes), inbox=input_dir)

    facts = warehouse.read(FCT_ORDERS).join(restated, "order_id", "left")
    return facts.select(*FCT_ORDERS.columns, F.isnotnull("new_rate").alias("restated"))


def stream_lifetime_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update each customer's completed order count and lifetime value from streamed staged orders."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(DIM_CUSTOMERS, FCT_ORDERS)
    changes = inputs.read(STAGED_ORDERS)
    replay_as_stream(
        partial(order_changes.keep_lifetime_values, warehouse), (STAGED_ORDERS, changes)
    )
    return warehouse.read(CUSTOMER_VALUES).drop("value_cents")


def stream_daily_revenue(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate streamed facts into order counts and completed revenue per day and currency."""
    spark = totals.create_aggregation_session(spark)
    facts = Inputs(spark, data_dir).read(FCT_ORDERS)
    warehouse = Warehouse.temporary(spark)
    replay_as_stream(partial(totals.keep_daily_revenue, warehouse), (FCT_ORDERS, facts))
    return warehouse.read(totals.DAILY_REVENUE)


def stream_late_rate_match(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return streamed orders missing a rate, converted to USD where a late-arriving rate matches."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    orders, raw_late_rates, raw_rates = inputs.read_all(
        RAW_ORDERS, LATE_RATES, EXCHANGE_RATES
    )
    job = partial(
        late_rates.keep_waiting_orders,
        warehouse,
        raw_rates=raw_rates,
        date_formats=inputs.date_formats,
    )
    replay_as_stream(job, (RAW_ORDERS, orders), (LATE_RATES, raw_late_rates))
    return warehouse.read(late_rates.PENDING_ORDERS).drop("total_amount")


def stream_quarantine_monitor(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count streamed quarantine rows per rejection reason over four-week sliding windows."""
    spark = totals.create_aggregation_session(spark)
    rejects = Inputs(spark, data_dir).read(QUARANTINE)
    warehouse = Warehouse.temporary(spark)
    replay_as_stream(
        partial(totals.keep_rejects_per_period, warehouse), (QUARANTINE, rejects)
    )
    return warehouse.read(totals.REJECTS_PER_PERIOD)
