"""Maintain the fact table and derived customer lifetime values from a stream of staged orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.cleaning.orders import REASON_COLUMN
from orderhouse.concurrency import run_concurrently
from orderhouse.errors import NullValueError
from orderhouse.operators.joins import anti_join
from orderhouse.operators.nulls import all_not_null
from orderhouse.reports.refresh import (
    CUSTOMER_VALUES,
    compute_report_changes,
    rebuild_report,
)
from orderhouse.schemas import STAGING_ORDER_COLUMNS, FCT_ORDERS, ROW_NO, Table
from orderhouse.scratch import Materializer
from orderhouse.streaming.sink import (
    micro_batch_run_id,
    filter_newer_versions,
    build_warehouse_sink,
)
from orderhouse.warehouse.quarantine import append_rejects
from orderhouse.warehouse.staged import get_latest_complete_rows
from orderhouse.warehouse.store import Draft, Warehouse

STAGED_ORDER_RECORD = "staged_order"
# The latest version applied to each order. Stored separately from the fact table so that
# redelivered rows are still detected even if another job writes to that table.
ORDER_VERSIONS = Table(
    "order_versions",
    {"order_id": "bigint", "batch_no": "int", ROW_NO: "bigint"},
    key=FCT_ORDERS.key,
)
QUARANTINED_ROWS = Table("set_aside_rows", {ROW_NO: "bigint"}, key=(ROW_NO,))


def keep_fact(warehouse: Warehouse, staged_orders: DataFrame) -> DataStreamWriter:
    """Upsert the latest version of each order, and quarantine each incomplete row exactly once."""

    def process_batch(draft: Draft, batch_df: DataFrame, store: Materializer) -> None:
        run_concurrently(
            draft.spark,
            lambda: _apply_changes(draft, _get_latest_changes(draft, batch_df, store)),
            lambda: _quarantine_incomplete_rows(draft, batch_df, store),
        )

    return build_warehouse_sink(
        staged_orders, warehouse, "order_changes", process_batch
    )


def keep_lifetime_values(
    warehouse: Warehouse, staged_orders: DataFrame
) -> DataStreamWriter:
    """Keep the fact table and the stored report in sync, rewriting only the changed customers.

    Use this instead of ``keep_fact``. Incomplete rows are ignored. If another job has changed the
    dimension or fact table, call ``rebuild_report`` before restarting the stream.
    """
    if not warehouse.snapshot().has(CUSTOMER_VALUES):
        rebuild_report(warehouse)

    def process_batch(draft: Draft, batch_df: DataFrame, store: Materializer) -> None:
        updates = _get_latest_changes(draft, batch_df, store)
        prev_snapshot = warehouse.snapshot()

        def refresh_report() -> None:
            report_changes = compute_report_changes(prev_snapshot, updates, store)
            draft.upsert(CUSTOMER_VALUES, CUSTOMER_VALUES.known_columns(report_changes))

        run_concurrently(
            draft.spark, refresh_report, lambda: _apply_changes(draft, updates)
        )

    return build_warehouse_sink(
        staged_orders, warehouse, "lifetime_values", process_batch
    )


def _get_latest_changes(
    draft: Draft, batch_df: DataFrame, store: Materializer
) -> DataFrame:
    latest = store(get_latest_complete_rows(batch_df, FCT_ORDERS))
    return store(
        filter_newer_versions(draft, ORDER_VERSIONS, latest, *STAGING_ORDER_COLUMNS)
    )


def _apply_changes(draft: Draft, updates: DataFrame) -> None:
    versions = ORDER_VERSIONS.known_columns(updates)
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(FCT_ORDERS, FCT_ORDERS.known_columns(updates)),
        lambda: draft.upsert(ORDER_VERSIONS, versions, all_changed=True),
    )


def _quarantine_incomplete_rows(
    draft: Draft, batch_df: DataFrame, store: Materializer
) -> None:
    incomplete = store(batch_df.filter(~all_not_null(FCT_ORDERS.not_null)).distinct())
    existing = draft.read(QUARANTINED_ROWS, matching=incomplete.select(ROW_NO))
    rejects = anti_join(incomplete, existing, [ROW_NO]).withColumn(
        REASON_COLUMN, F.lit(NullValueError.kind)
    )
    if append_rejects(draft, rejects, micro_batch_run_id(), STAGED_ORDER_RECORD):
        draft.upsert(QUARANTINED_ROWS, incomplete.select(ROW_NO))
