"""Load typed rows that an upstream system stages in numbered batches."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.errors import DataError
from orderhouse.operators.joins import anti_join
from orderhouse.operators.keys import get_latest_per_key, upsert
from orderhouse.operators.nulls import all_not_null
from orderhouse.schemas import STAGING_ORDER_COLUMNS, ROW_NO, RUN_LOG, Table
from orderhouse.warehouse.constraints import find_unknown_customers
from orderhouse.warehouse.loader import Batch, load
from orderhouse.warehouse.runs import (
    SUCCESS,
    carry_on,
    extract_data_error_kind,
    stop_run,
)
from orderhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_BATCH_RUN_ID_PATTERN = r"\Abatch-(-?\d+)-[0-9a-f]{32}\z"


def load_batches(
    warehouse: Warehouse,
    staged_customers: DataFrame,
    staged_orders: DataFrame,
    *,
    stop_in: int | None = None,
) -> None:
    """Load, in ascending order, each batch not yet logged as loaded or rejected.

    A rejected batch is logged and skipped. It is never retried, because it would overwrite later
    batches; its corrected rows need a new batch number. Any other error stops processing, and the
    next call resumes from the interrupted batch.

    ``stop_in`` is for testing failure recovery: that batch is aborted after its first write.
    """
    for batch_no in list_pending_batches(warehouse, staged_customers, staged_orders):
        in_batch = F.col("batch_no") == batch_no
        batch = Batch(
            staged_customers.filter(in_batch),
            staged_orders.filter(in_batch),
            sequence=STAGING_ORDER_COLUMNS,
        )
        on_written = stop_run if batch_no == stop_in else carry_on
        try:
            load(warehouse, batch, f"batch-{batch_no}-{uuid.uuid4().hex}", on_written)
        except DataError as error:
            log.warning("Batch %d refused: %s", batch_no, error)


def list_pending_batches(
    warehouse: Warehouse, staged_customers: DataFrame, staged_orders: DataFrame
) -> list[int]:
    """Return the sorted numbers of staged batches that have been neither loaded nor rejected."""
    staged_batches = staged_customers.select("batch_no").union(
        staged_orders.select("batch_no")
    )
    batch_results = get_batch_results(warehouse.read(RUN_LOG))
    pending = anti_join(staged_batches.distinct(), batch_results, ["batch_no"])
    return sorted(row["batch_no"] for row in pending.collect())


def get_batch_results(run_log: DataFrame) -> DataFrame:
    """Return the loaded and rejected batches with their error kind and row counts."""
    attempts = run_log.filter(F.col("run_id").rlike(_BATCH_RUN_ID_PATTERN)).select(
        F.regexp_extract("run_id", _BATCH_RUN_ID_PATTERN, 1)
        .try_cast("int")
        .alias("batch_no"),
        "status",
        extract_data_error_kind(F.col("error_message")).alias("error_kind"),
        "source_customers",
        "source_orders",
        "customers_upserted",
        "orders_upserted",
    )
    return attempts.filter(
        (F.col("status") == SUCCESS) | F.col("error_kind").isNotNull()
    )


def get_latest_complete_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the latest staged row per key, ignoring rows with nulls in required columns."""
    return get_latest_per_key(
        staged.filter(all_not_null(table.not_null)), table.key, STAGING_ORDER_COLUMNS
    )


def merge_staged_batches(warehouse: Warehouse, table: Table, staged: DataFrame) -> None:
    """Upsert all batches at once with a full table rewrite, skipping incomplete rows.

    Use when the staged data is a sizable fraction of the table. Customer references are not checked.
    """
    draft = warehouse.draft()
    incoming = get_latest_complete_rows(staged, table).drop(*STAGING_ORDER_COLUMNS)
    draft.overwrite(table, upsert(draft.read(table), incoming, table.key))
    draft.publish()


def find_missing_customers(
    staged_orders: DataFrame, staged_customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the unknown customers that would cause a combined load of all batches to fail."""
    referenced = staged_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_rows"), F.min("batch_no").alias("first_batch")
    )
    return referenced.join(
        find_unknown_customers(staged_orders, staged_customers, dimension),
        "customer_id",
    )


def count_required_nulls(staged: DataFrame, table: Table) -> DataFrame:
    """Count nulls per batch and required column, and report the first affected row number."""
    null_columns = F.array(
        *(F.when(F.col(name).isNull(), name) for name in table.not_null)
    )
    return (
        staged.filter(~all_not_null(table.not_null))
        .withColumn("column_name", F.explode(F.array_compact(null_columns)))
        .groupBy("batch_no", "column_name")
        .agg(F.count("*").alias("null_rows"), F.min(ROW_NO).alias("first_row_no"))
    )
