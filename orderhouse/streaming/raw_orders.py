"""Apply the order validation rules to a stream, with the same result as a single batch run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.cleaning.customers import customer_ids
from orderhouse.cleaning.orders import (
    DUPLICATE_ORDER_ID,
    REASON_COLUMN,
    classify_orders,
)
from orderhouse.cleaning.rates import rate_lookup
from orderhouse.concurrency import run_concurrently
from orderhouse.functions.parsing import exact_id
from orderhouse.operators.joins import sparse_semi_join, anti_join
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.schemas import FCT_ORDERS, QUARANTINE, RAW_ORDERS, ROW_NO, Table
from orderhouse.scratch import Materializer, materialize
from orderhouse.streaming.sink import micro_batch_run_id, build_warehouse_sink
from orderhouse.warehouse.quarantine import (
    ORDER_RECORD,
    append_rejects,
    build_entry_columns,
)
from orderhouse.warehouse.store import Draft, Snapshot, Warehouse

_PARSED_ID_COLUMN = "parsed_id"
# State table with one row per order id seen. Until the id is ``repeated``, it also stores the raw
# row, which must be quarantined if a duplicate arrives, and the run that quarantined it, if any.
RECEIVED_ORDERS = Table(
    "received_orders",
    {_PARSED_ID_COLUMN: "bigint", "repeated": "boolean", "run_id": "string"}
    | RAW_ORDERS.columns,
    key=(_PARSED_ID_COLUMN,),
)


def keep_fact_and_quarantine(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_rates: DataFrame,
    *,
    date_formats: Sequence[str] = (),
) -> DataStreamWriter:
    """Route streamed raw orders to the fact table or quarantine, using static customers and rates.

    When an id recurs, its earlier row also becomes a duplicate: it is deleted from the fact table,
    or its rejection reason is updated. Payloads include ``row_no``. Duplicate rates raise before
    the stream starts.
    """
    rates, customers = run_concurrently(
        warehouse.spark,
        lambda: rate_lookup(raw_rates, date_formats),
        lambda: materialize(customer_ids(raw_customers, date_formats)),
    )

    def process_batch(draft: Draft, batch_df: DataFrame, store: Materializer) -> None:
        run_id = micro_batch_run_id()
        new_orders = batch_df.withColumn(_PARSED_ID_COLUMN, exact_id(F.col("order_id")))
        ids = store(new_orders.select(_PARSED_ID_COLUMN)).dropna()
        state = draft.read_partitions(RECEIVED_ORDERS, ids)
        duplicate_keys = store(
            find_duplicate_keys(
                ids.union(state.select(_PARSED_ID_COLUMN)), [_PARSED_ID_COLUMN]
            ).select(_PARSED_ID_COLUMN)
        )
        existing = store(sparse_semi_join(state, duplicate_keys))
        duplicate_ids = duplicate_keys.toDF("order_id")
        orders = classify_orders(
            new_orders,
            rates,
            customers,
            duplicate_ids,
            date_formats=date_formats,
            store=store,
        ).stored(store)

        invalidated = existing.filter("NOT repeated").withColumn(
            REASON_COLUMN, F.lit(DUPLICATE_ORDER_ID)
        )
        retracted = invalidated.filter(F.col("run_id").isNull())
        is_rejected = F.col(REASON_COLUMN).isNotNull()

        def update_fact() -> None:
            delete_keys = retracted.select(F.col(_PARSED_ID_COLUMN).alias("order_id"))
            draft.upsert(
                FCT_ORDERS, FCT_ORDERS.known_columns(orders.valid()), delete_keys
            )

        def update_quarantine() -> None:
            _update_rejection_reasons(
                draft, invalidated.filter(F.col("run_id").isNotNull()), store
            )
            rejected = orders.labelled().filter(is_rejected).drop(_PARSED_ID_COLUMN)
            append_rejects(
                draft, rejected.union(retracted.select(rejected.columns)), run_id
            )

        def update_state() -> None:
            unique_orders = orders.labelled().filter(
                ~F.col(REASON_COLUMN).eqNullSafe(DUPLICATE_ORDER_ID)
            )
            state_columns = {
                "repeated": F.lit(False),
                "run_id": F.when(is_rejected, run_id),
            }
            first_seen = (
                unique_orders.dropna(subset=_PARSED_ID_COLUMN)
                .withColumns(state_columns)
                .drop(REASON_COLUMN)
            )
            new_duplicates = anti_join(
                duplicate_keys, existing.filter("repeated"), [_PARSED_ID_COLUMN]
            )
            new_duplicates = store(new_duplicates).withColumn("repeated", F.lit(True))
            state_updates = first_seen.unionByName(
                new_duplicates, allowMissingColumns=True
            )
            draft.upsert(RECEIVED_ORDERS, state_updates, all_changed=True)

        run_concurrently(draft.spark, update_fact, update_quarantine, update_state)

    return build_warehouse_sink(raw_orders, warehouse, "raw_orders", process_batch)


def get_streamed_facts(snapshot: Snapshot) -> DataFrame:
    """Return the fact rows loaded by the stream, each with its source ``row_no``."""
    loaded = snapshot.read(RECEIVED_ORDERS).filter("NOT repeated AND run_id IS NULL")
    row_numbers = loaded.select(F.col(_PARSED_ID_COLUMN).alias("order_id"), ROW_NO)
    return snapshot.read(FCT_ORDERS).join(row_numbers, "order_id")


def get_streamed_rejects(quarantine: DataFrame) -> DataFrame:
    """Return the quarantine rows written by the stream, each with its payload's ``row_no``."""
    row_no = F.get_json_object("record_json", f"$.{ROW_NO}").try_cast("bigint")
    orders = quarantine.filter(F.col("record_type") == ORDER_RECORD)
    return orders.withColumn(ROW_NO, row_no).dropna(subset=ROW_NO)


def _update_rejection_reasons(
    draft: Draft, invalidated: DataFrame, store: Materializer
) -> None:
    """Update the reason on rows quarantined by earlier micro-batches, preserving their ids."""
    if invalidated.isEmpty():
        return
    entries = get_streamed_rejects(draft.read_partitions(QUARANTINE, invalidated))
    existing = entries.select("run_id", ROW_NO, "quarantine_id", "created_at")
    entry_columns = build_entry_columns(list(RAW_ORDERS.columns), F.col("run_id"))
    del entry_columns["created_at"]
    updates = invalidated.join(existing, ["run_id", ROW_NO]).withColumns(entry_columns)
    draft.upsert(QUARANTINE, store(QUARANTINE.known_columns(updates)), all_changed=True)
