"""Maintain the customer dimension from a stream of raw registrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.cleaning.customers import get_latest_registrations
from orderhouse.concurrency import run_concurrently
from orderhouse.schemas import DIM_CUSTOMERS, ROW_NO, Table
from orderhouse.scratch import Materializer
from orderhouse.streaming.sink import filter_newer_versions, build_warehouse_sink
from orderhouse.warehouse.store import Draft, Warehouse

# The latest streamed version per customer, so that an older row arriving late cannot overwrite it.
CUSTOMER_VERSIONS = Table(
    "customer_versions",
    {"customer_id": "bigint", "signup_at": "timestamp", ROW_NO: "bigint"},
    key=DIM_CUSTOMERS.key,
)


def keep_dimension(
    warehouse: Warehouse, registrations: DataFrame, *, date_formats: Sequence[str] = ()
) -> DataStreamWriter:
    """Clean and upsert each customer's latest registration, regardless of arrival order."""

    def process_batch(draft: Draft, batch_df: DataFrame, store: Materializer) -> None:
        latest = store(get_latest_registrations(batch_df, date_formats))
        updates = store(
            filter_newer_versions(draft, CUSTOMER_VERSIONS, latest, "signup_at", ROW_NO)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(DIM_CUSTOMERS, DIM_CUSTOMERS.known_columns(updates)),
            lambda: draft.upsert(
                CUSTOMER_VERSIONS, CUSTOMER_VERSIONS.known_columns(updates)
            ),
        )

    return build_warehouse_sink(
        registrations, warehouse, "registrations", process_batch
    )
