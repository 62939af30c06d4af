"""End-to-end ETL scenarios, each run against a scratch warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.cleaning.rates import fill_rate_gaps
from orderhouse.operators.joins import hash_lookup_join, union_all, anti_join
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality.inspection import compute_warehouse_totals
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    LATE_RATES,
    QUARANTINE,
    RUN_LOG,
    WAREHOUSE_TABLES,
)
from orderhouse.scratch import materialize
from orderhouse.warehouse.etl import run_etl
from orderhouse.warehouse.quarantine import (
    append_rejects,
    get_max_quarantine_id,
    get_quarantined_orders,
)
from orderhouse.warehouse.runs import RunStopped, WriteListener, carry_on, stop_run
from orderhouse.warehouse.store import Snapshot, Warehouse

FIRST_RUN = "run-1"
SECOND_RUN = "run-2"


def etl_first_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the snapshot into a new warehouse and return the run's log row."""
    snapshot = _run_and_snapshot(
        Warehouse.temporary(spark), Inputs(spark, data_dir), FIRST_RUN
    )
    return snapshot.read(RUN_LOG).drop("started_at", "finished_at", "error_message")


def etl_incremental_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert the snapshot into a warehouse copy and return facts with customer attributes."""
    inputs = Inputs(spark, data_dir)
    snapshot = _run_and_snapshot(inputs.writable_copy(*WAREHOUSE_TABLES), inputs)
    customers = snapshot.read(DIM_CUSTOMERS).select(
        "customer_id", "email", "signup_date"
    )
    joined = hash_lookup_join(snapshot.read(FCT_ORDERS), customers, ["customer_id"])
    return joined.select(*FCT_ORDERS.columns, "email", "signup_date")


def etl_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the snapshot twice and return totals after each run. Only the audit tables grow."""
    warehouse = Warehouse.temporary(spark)
    inputs = Inputs(spark, data_dir)
    snapshots = {
        run_id: _run_and_snapshot(warehouse, inputs, run_id)
        for run_id in (FIRST_RUN, SECOND_RUN)
    }
    return _union_snapshot_totals("run_id", snapshots)


def etl_restart_after_stop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Abort a run after its first write, rerun, and return the published totals at each stage."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.writable_copy(*WAREHOUSE_TABLES)
    snapshots = {"before": warehouse.snapshot()}
    with suppress(RunStopped):
        _run_and_snapshot(warehouse, inputs, on_written=stop_run)
    snapshots["stopped"] = warehouse.snapshot()
    snapshots["restarted"] = _run_and_snapshot(warehouse, inputs)
    return _union_snapshot_totals("stage", snapshots)


def etl_late_rates_rerun(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the ETL before and after backfilling missing rates, and return the recovered orders."""
    warehouse = Warehouse.temporary(spark)
    inputs = Inputs(spark, data_dir)
    filled_rates = fill_rate_gaps(
        *inputs.read_all(EXCHANGE_RATES, LATE_RATES), inputs.date_formats
    )
    before = _run_and_snapshot(warehouse, inputs, FIRST_RUN)
    after = _run_and_snapshot(
        warehouse, inputs, SECOND_RUN, rates=materialize(filled_rates)
    )

    recovered_orders = anti_join(
        after.read(FCT_ORDERS), before.read(FCT_ORDERS), FCT_ORDERS.key
    )
    rejection_counts = (
        get_quarantined_orders(after.read(QUARANTINE)).groupBy("order_id").count()
    )
    return recovered_orders.join(rejection_counts, "order_id", "left").select(
        "order_id",
        "order_date",
        "currency",
        "exchange_rate_used",
        "usd_amount",
        F.zeroifnull("count").alias("quarantine_rows"),
    )


def quarantine_append(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine the rejected orders and return the new rows with their JSON fields extracted."""
    inputs = Inputs(spark, data_dir)
    draft = inputs.writable_copy(QUARANTINE).draft()
    is_new = F.col("quarantine_id") > get_max_quarantine_id(draft)
    append_rejects(draft, inputs.classified_orders().rejected(), FIRST_RUN)
    draft.publish()

    fields = ("customer_id", "order_date", "total_amount", "currency", "status")
    raw_values = F.json_tuple("record_json", *fields).alias(
        *(f"raw_{name}" for name in fields)
    )
    appended = draft.read(QUARANTINE).filter(is_new)
    return appended.select("*", raw_values).drop("quarantine_id", "created_at")


def _run_and_snapshot(
    warehouse: Warehouse,
    inputs: Inputs,
    run_id: str | None = None,
    on_written: WriteListener = carry_on,
    **source_overrides: DataFrame,
) -> Snapshot:
    run_etl(
        warehouse.spark,
        inputs.sources()._replace(**source_overrides),
        warehouse.root.uri,
        run_id=run_id,
        date_formats=inputs.date_formats,
        on_written=on_written,
    )
    return warehouse.snapshot()


def _union_snapshot_totals(label: str, snapshots: dict[str, Snapshot]) -> DataFrame:
    return union_all(
        compute_warehouse_totals(snapshot).select(F.lit(name).alias(label), "*")
        for name, snapshot in snapshots.items()
    )
