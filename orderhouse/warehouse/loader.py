"""Validate, write, and publish a prepared batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.concurrency import run_concurrently
from orderhouse.functions.parsing import exact_id
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, Table
from orderhouse.scratch import ScratchDir
from orderhouse.warehouse.constraints import validate_batch, check_unique_keys
from orderhouse.warehouse.quarantine import append_rejects
from orderhouse.warehouse.runs import Run, WriteListener, carry_on, logged_run
from orderhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class Batch:
    """Typed dimension and fact rows, plus raw rejected rows with their rejection reason.

    ``sequence`` names extra ordering columns used to keep the latest row per key. Without it,
    duplicate keys raise an error. ``source_counts`` holds the raw customer and order counts
    before preparation; if omitted, the run log uses the batch's own row counts.
    """

    customers: DataFrame
    orders: DataFrame
    rejected: DataFrame | None = None
    sequence: Sequence[str] = ()
    source_counts: tuple[int, int] | None = None


def load(
    warehouse: Warehouse,
    batch: Batch,
    run_id: str | None = None,
    on_written: WriteListener = carry_on,
    started_at: datetime | None = None,
) -> Run:
    """Atomically upsert a batch and quarantine its rejected rows as one logged run.

    All incoming rows are counted and validated before deduplication. Pass ``started_at`` to
    include the batch's preparation time in the run log.
    """
    spark = warehouse.spark
    with ScratchDir(spark) as scratch, logged_run(warehouse, run_id, started_at) as (
        draft,
        run,
    ):
        customers = _cast_to_schema(batch.customers, DIM_CUSTOMERS)
        orders = _cast_to_schema(batch.orders, FCT_ORDERS)

        def record_counts() -> None:
            count_rejects = (
                (lambda: 0) if batch.rejected is None else batch.rejected.count
            )
            counts = run_concurrently(
                spark, customers.count, orders.count, count_rejects
            )
            run.customers_upserted, run.orders_upserted, run.rejected_orders = counts
            batch_counts = counts[0], counts[1] + counts[2]
            run.source_customers, run.source_orders = (
                batch.source_counts or batch_counts
            )

        def check_constraints() -> None:
            validate_batch(customers, orders, draft.read(DIM_CUSTOMERS))
            if not batch.sequence:
                check_unique_keys(customers, DIM_CUSTOMERS)
                check_unique_keys(orders, FCT_ORDERS)

        def upsert_table(table: Table, df: DataFrame) -> None:
            if batch.sequence:
                df = get_latest_per_key(df, table.key, batch.sequence).drop(
                    *batch.sequence
                )
            draft.upsert(table, scratch.store(df))
            on_written(table)

        run_concurrently(spark, record_counts, check_constraints)
        run_concurrently(
            spark,
            partial(upsert_table, DIM_CUSTOMERS, customers),
            partial(upsert_table, FCT_ORDERS, orders),
        )
        if run.rejected_orders:
            append_rejects(draft, batch.rejected, run.run_id)
    return run


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table's types. NaN and values that cannot be cast become null."""

    def cast_column(name: str, target_type: str) -> Column:
        if target_type == "bigint":
            return exact_id(F.col(name).cast("string"))
        value = F.col(name).try_cast(target_type)
        return F.nanvl(value, F.lit(None)) if target_type == "double" else value

    dtypes = dict(table.require_columns(df).dtypes)
    return df.withColumns(
        {
            name: cast_column(name, target_type)
            for name, target_type in table.columns.items()
            if name in dtypes
            and (target_type != dtypes[name] or target_type == "double")
        }
    )
