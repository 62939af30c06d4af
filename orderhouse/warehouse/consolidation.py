"""Consolidate multiple shop databases into one warehouse, logging each as a separate run."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.customers import get_latest_registrations
from orderhouse.cleaning.orders import (
    REASON_COLUMN,
    classify_orders,
    find_duplicate_order_ids,
)
from orderhouse.cleaning.rates import RATE_COLUMNS, RATE_KEY, usable_rates
from orderhouse.concurrency import run_concurrently
from orderhouse.errors import DuplicateRatesError, UnknownColumnsError
from orderhouse.operators.joins import lookup_join
from orderhouse.operators.keys import get_latest_per_key, find_duplicate_keys
from orderhouse.operators.routing import Route, write_routes
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    RAW_ORDERS,
    RUN_LOG,
    WAREHOUSE_TABLES,
)
from orderhouse.scratch import ScratchDir, Materializer
from orderhouse.sources.shops import DATE_FORMATS, DB_ID, read_shops
from orderhouse.warehouse.quarantine import append_entries, build_entry_columns
from orderhouse.warehouse.runs import FAILED, MAX_ERROR_LENGTH, SUCCESS, now
from orderhouse.warehouse.store import Draft, Warehouse


def consolidate(warehouse: Warehouse, databases: DataFrame) -> None:
    """Load all databases at once, equivalent to one run per database in ascending ``db_id`` order.

    Duplicate checks, customer and rate lookups, and date formats are scoped to each database.
    When databases share a key, the highest ``db_id`` wins. A database that is unreadable, has extra
    customer or order columns, or has duplicate rates is skipped and logged as failed. Each database
    gets a run log row whose run id ends in its ``db_id``. All changes are published atomically.
    """
    spark = warehouse.spark
    draft = warehouse.draft()
    started_at = now()
    run_id = F.concat(F.lit(f"{uuid.uuid4()}-db"), DB_ID)
    date_formats = F.col(DATE_FORMATS)
    with ScratchDir(spark) as scratch:
        store = scratch.store
        summaries, raw = read_shops(databases, scratch)
        rates, customers, duplicate_ids = run_concurrently(
            spark,
            lambda: store(
                usable_rates(raw.rates, date_formats).select(DB_ID, *RATE_COLUMNS)
            ),
            lambda: store(
                get_latest_registrations(raw.customers, date_formats, [DB_ID])
            ),
            lambda: store(find_duplicate_order_ids(raw.orders, [DB_ID])),
        )
        db_results = store(_with_error_message(summaries, rates))
        valid_dbs = db_results.filter(F.isnull("error_message")).select(
            DB_ID, "has_status"
        )
        customers = lookup_join(customers, valid_dbs, [DB_ID], "left_semi")

        orders = classify_orders(
            lookup_join(raw.orders, valid_dbs, [DB_ID], "inner"),
            rates,
            customers,
            duplicate_ids,
            date_formats=date_formats,
            within=[DB_ID],
        )
        entry_columns = build_entry_columns(RAW_ORDERS.text_columns(raw.orders), run_id)
        routes = {
            "facts": Route(F.isnull(REASON_COLUMN), orders.fact_values()),
            "rejects": Route(F.isnotnull(REASON_COLUMN), entry_columns),
        }
        facts, rejects = write_routes(
            orders.rows, routes, (scratch / "orders").uri
        ).values()

        latest = DIM_CUSTOMERS.project(
            get_latest_per_key(customers, DIM_CUSTOMERS.key, [DB_ID])
        )
        run_concurrently(
            spark,
            lambda: draft.upsert(DIM_CUSTOMERS, store(latest)),
            lambda: _upsert_facts(draft, facts, store),
            lambda: append_entries(draft, store(rejects)),
        )
        metadata = {
            "run_id": run_id,
            "started_at": F.lit(started_at),
            "finished_at": F.lit(now()),
        }
        log_rows = _with_counts(db_results, customers, facts).withColumns(metadata)
        draft.append(RUN_LOG, RUN_LOG.project(log_rows))
    for table in WAREHOUSE_TABLES:
        draft.create(table)
    draft.publish()


def _with_error_message(summaries: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``error_message``, which is null for databases that can be loaded."""

    def format_error(kind: str, message: str, detail: Column) -> Column:
        return F.concat(F.lit(f"[{kind}] {message} "), detail)

    first_key = F.min(F.concat_ws(" ", *RATE_KEY)).alias("rate_key")
    conflicts = (
        find_duplicate_keys(rates, [DB_ID, *RATE_KEY]).groupBy(DB_ID).agg(first_key)
    )
    extras = F.when(F.size("extra_columns") > 0, F.array_join("extra_columns", ", "))
    error = F.coalesce(
        "read_error",
        format_error(
            DuplicateRatesError.kind,
            "Duplicate exchange-rate keys, from",
            F.col("rate_key"),
        ),
        format_error(
            UnknownColumnsError.kind, "The warehouse has no place for columns:", extras
        ),
    )
    with_conflicts = summaries.join(conflicts, DB_ID, "left")
    return with_conflicts.withColumn(
        "error_message", F.substring(error, 1, MAX_ERROR_LENGTH)
    )


def _upsert_facts(draft: Draft, facts: DataFrame, store: Materializer) -> None:
    """Upsert the latest version of each order.

    The status comes from the order's last database with a status column. If there is none, the
    existing status is kept.
    """
    key = list(FCT_ORDERS.key)
    value_columns = [name for name in FCT_ORDERS.not_null if name not in key]
    latest = facts.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), DB_ID).alias("latest"),
        F.max_by(F.struct("status"), F.when(F.col("has_status"), F.col(DB_ID))).alias(
            "given"
        ),
    )
    existing = draft.read(FCT_ORDERS, matching=facts.select(key)).select(*key, "status")
    status = F.coalesce("given", F.struct("status"))["status"].alias("status")
    merged = latest.join(existing, key, "left").select(*key, "latest.*", status)
    draft.upsert(FCT_ORDERS, store(merged))


def _with_counts(
    results: DataFrame, customers: DataFrame, facts: DataFrame
) -> DataFrame:
    for name, df in (("customers_upserted", customers), ("orders_upserted", facts)):
        results = results.join(
            df.groupBy(DB_ID).agg(F.count("*").alias(name)), DB_ID, "left"
        )
    is_loaded = F.isnull("error_message")
    rejected = F.col("source_orders") - F.col("orders_upserted")
    return results.fillna(0).withColumns(
        {
            "status": F.when(is_loaded, SUCCESS).otherwise(FAILED),
            "rejected_orders": F.when(is_loaded, rejected).otherwise(0),
        }
    )
