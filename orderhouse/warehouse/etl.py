"""End-to-end ETL job: extract, clean, classify, and load as one logged run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.cleaning.customers import clean_customers
from orderhouse.cleaning.orders import (
    REASON_COLUMN,
    ClassifiedOrders,
    classify_orders,
    find_duplicate_order_ids,
    report_rejections,
)
from orderhouse.cleaning.rates import rate_lookup
from orderhouse.concurrency import run_concurrently
from orderhouse.operators.routing import Route, write_routes
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, Table
from orderhouse.scratch import ScratchDir
from orderhouse.sources.extract import extract
from orderhouse.sources.files import spread
from orderhouse.sources.raw import Sources
from orderhouse.warehouse.constraints import check_not_null
from orderhouse.warehouse.quarantine import append_entries, build_entry_columns
from orderhouse.warehouse.runs import Run, WriteListener, carry_on, logged_run
from orderhouse.warehouse.store import Warehouse


def run_etl(
    spark: SparkSession,
    source: str | Sources,
    warehouse_path: str,
    *,
    run_id: str | None = None,
    date_formats: Sequence[str] = (),
    jdbc_options: Mapping | None = None,
    on_written: WriteListener = carry_on,
) -> Run:
    """Load a source snapshot into a new or existing warehouse at ``warehouse_path``.

    Cleaned customers and valid orders are upserted by key, so a rerun rewrites neither table.
    Rejected orders, including all without a matching customer, are appended to the quarantine. The
    tables are published atomically with the run log row. A failure at any stage publishes only a
    ``failed`` log row, and the exception is re-raised.

    ``source`` is either a location supported by ``extract`` or the three raw tables.
    """
    with ScratchDir(spark) as scratch, logged_run(
        Warehouse(spark, warehouse_path), run_id
    ) as (draft, run):
        if not isinstance(source, Sources):
            source = extract(
                spark, str(source), jdbc_options=jdbc_options, store=scratch.store
            )

        def count_sources() -> None:
            counts = run_concurrently(
                spark, source.customers.count, source.orders.count
            )
            run.source_customers, run.source_orders = counts

        rates, customers, duplicate_ids, _ = run_concurrently(
            spark,
            lambda: rate_lookup(source.rates, date_formats),
            lambda: scratch.store(clean_customers(source.customers, date_formats)),
            lambda: scratch.store(find_duplicate_order_ids(source.orders)),
            count_sources,
        )

        def upsert_table(table: Table, df: DataFrame) -> int:
            *_, row_count = run_concurrently(
                spark,
                lambda: check_not_null(df, table),
                lambda: draft.upsert(table, df),
                df.count,
            )
            on_written(table)
            return row_count

        def route_orders() -> list[DataFrame]:
            orders = classify_orders(
                spread(source.orders),
                rates,
                customers,
                duplicate_ids,
                date_formats=date_formats,
                store=scratch.store,
            )
            routes = build_order_routes(orders, run.run_id)
            return list(
                write_routes(orders.rows, routes, (scratch / "orders").uri).values()
            )

        run.customers_upserted, (facts, rejects) = run_concurrently(
            spark, lambda: upsert_table(DIM_CUSTOMERS, customers), route_orders
        )
        # Write the large tables after the dimension, so an already failed run doesn't rewrite them.
        run.orders_upserted, run.rejected_orders, _ = run_concurrently(
            spark,
            lambda: upsert_table(FCT_ORDERS, facts),
            lambda: append_entries(draft, scratch.store(rejects)),
            lambda: report_rejections(rejects),
        )
    return run


def build_order_routes(orders: ClassifiedOrders, run_id: str) -> dict[str, Route]:
    """Build routes that split orders into valid facts and quarantine entries in a single pass."""
    is_valid = F.col(REASON_COLUMN).isNull()
    FCT_ORDERS.check_fit(list(orders.fact_values()))
    return {
        "facts": Route(is_valid, orders.fact_values()),
        "rejects": Route(~is_valid, build_entry_columns(orders.raw_columns, run_id)),
    }
