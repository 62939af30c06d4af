"""Audit reports on past ETL runs, built from the run log and the quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import REASON_COLUMN
from orderhouse.functions.parsing import utc_day
from orderhouse.functions.rules import first_match
from orderhouse.operators.running import with_preceding_aggregates
from orderhouse.warehouse.quarantine import get_quarantined_orders
from orderhouse.warehouse.runs import SUCCESS

WINDOW_DURATION = "28 days"
SLIDE_DURATION = "7 days"


def get_run_history(run_log: DataFrame) -> DataFrame:
    """Return all runs numbered by start time, most recent first."""
    numbered = with_preceding_aggregates(
        run_log,
        {"_newer": (F.sum, F.lit(1).cast("bigint"))},
        blocks=[-F.unix_date(utc_day(F.col("started_at")))],
        order=[F.desc("started_at"), F.col("run_id")],
    )
    run_no = F.zeroifnull("_newer") + 1
    return numbered.select(run_no.alias("run_no"), *run_log.columns).orderBy("run_no")


def count_runs_by_status(run_log: DataFrame) -> DataFrame:
    return run_log.groupBy("status").agg(F.count("*").alias("run_count"))


def count_rejects_by_run(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("run_id").agg(F.count("*").alias("rejected_rows"))


def count_rejects_by_reason(quarantine: DataFrame) -> DataFrame:
    """Count rejects by reason, most frequent first. An order counts once per run that rejected it."""
    counts = quarantine.groupBy(REASON_COLUMN).agg(F.count("*").alias("rejected_rows"))
    return counts.orderBy(F.desc("rejected_rows"), REASON_COLUMN)


def rejects_per_period(quarantine: DataFrame) -> DataFrame:
    """Count rejects by reason in four-week windows sliding weekly, on batch or streaming input."""
    return (
        quarantine.groupBy(
            F.window("created_at", WINDOW_DURATION, SLIDE_DURATION), REASON_COLUMN
        )
        .agg(
            F.count("*").alias("rejected_rows"), F.max("created_at").alias("last_seen")
        )
        .select(
            F.col("window.start").alias("period_start"),
            REASON_COLUMN,
            "rejected_rows",
            "last_seen",
        )
    )


def reconcile_runs(run_log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Reconcile logged counts with quarantine rows and return a verdict per run in either table."""
    succeeded = F.col("status") == SUCCESS
    actual_rejects = F.zeroifnull("rejected_rows")
    logged_rejects = F.zeroifnull("rejected_orders")
    unaccounted = (
        F.zeroifnull("source_orders") - F.zeroifnull("orders_upserted") - logged_rejects
    )
    verdict = first_match(
        {
            "unlogged_run": F.col("status").isNull(),
            "rows_without_success": ~succeeded & (actual_rejects > 0),
            "reject_count_differs": succeeded & (logged_rejects != actual_rejects),
            "unbalanced": succeeded & (unaccounted != 0),
        }
    ).otherwise("ok")
    return run_log.join(count_rejects_by_run(quarantine), "run_id", "full").select(
        "run_id",
        "status",
        F.col("rejected_orders").alias("logged_rejects"),
        actual_rejects.alias("quarantine_rows"),
        verdict.alias("verdict"),
    )


def get_quarantine_backlog(quarantine: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Summarize each quarantined order's rejection history and whether it is in the fact table."""
    rejection_history = (
        get_quarantined_orders(quarantine)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.max_by(REASON_COLUMN, "quarantine_id").alias("last_reason"),
        )
    )
    loaded_orders = fct_orders.select("order_id", F.lit(True).alias("loaded"))
    return rejection_history.join(loaded_orders, "order_id", "left").fillna(
        False, "loaded"
    )
