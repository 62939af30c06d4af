"""Incremental refresh of the stored lifetime value report, without re-aggregating the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.money import cents, cents_to_dollars
from orderhouse.reports.lifetime_value import (
    LTV_COLUMN,
    compute_customer_totals,
    is_completed,
)
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, Table
from orderhouse.scratch import Materializer, materialize
from orderhouse.warehouse.store import Snapshot, Warehouse

# value_cents is unrounded so that repeated incremental refreshes do not drift from a full rebuild.
CUSTOMER_VALUES = Table(
    "customer_values",
    {
        "customer_id": "bigint",
        "completed_orders": "bigint",
        LTV_COLUMN: "double",
        "value_cents": "double",
    },
    key=("customer_id",),
)


def rebuild_report(warehouse: Warehouse) -> None:
    """Fully rebuild the stored report from the dimension and fact tables."""
    draft = warehouse.draft()
    totals = compute_customer_totals(draft.read(DIM_CUSTOMERS), draft.read(FCT_ORDERS))
    draft.overwrite(CUSTOMER_VALUES, totals.select(*CUSTOMER_VALUES.columns))
    draft.publish()


def upsert_and_refresh(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Upsert orders, refresh the stored report and return the customers whose totals changed."""
    draft = warehouse.draft()
    orders = materialize(orders)
    changes = compute_report_changes(draft, orders, materialize)
    draft.upsert(FCT_ORDERS, orders)
    draft.upsert(CUSTOMER_VALUES, changes.select(*CUSTOMER_VALUES.columns))
    draft.publish()
    return changes.select(
        "customer_id",
        "old_orders",
        F.col("completed_orders").alias("new_orders"),
        "old_value_usd",
        F.col(LTV_COLUMN).alias("new_value_usd"),
    ).filter("old_orders <> new_orders OR old_value_usd <> new_value_usd")


def compute_report_changes(
    snapshot: Snapshot, orders: DataFrame, store: Materializer
) -> DataFrame:
    """Return old and new totals for report rows affected by upserting the materialized ``orders``.

    Each order's new version is added and its existing version, which may belong to a different
    customer, is subtracted.
    """
    existing_orders = snapshot.read(FCT_ORDERS, matching=orders.select("order_id"))
    deltas = store(
        _compute_order_deltas(orders, 1)
        .unionByName(_compute_order_deltas(existing_orders, -1))
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("more_orders"), F.sum("cents").alias("more_cents"))
        .filter("more_orders <> 0 OR more_cents <> 0")
    )
    new_cents = F.col("value_cents") + F.col("more_cents")
    return store(
        snapshot.read(CUSTOMER_VALUES, matching=deltas.select("customer_id"))
        .join(deltas, "customer_id")
        .select(
            "customer_id",
            (F.col("completed_orders") + F.col("more_orders")).alias(
                "completed_orders"
            ),
            cents_to_dollars(new_cents).alias(LTV_COLUMN),
            new_cents.alias("value_cents"),
            F.col("completed_orders").alias("old_orders"),
            F.col(LTV_COLUMN).alias("old_value_usd"),
        )
    )


def _compute_order_deltas(orders: DataFrame, sign: int) -> DataFrame:
    signed_cents = sign * cents(F.col("usd_amount"))
    return orders.filter(is_completed()).select(
        "customer_id", F.lit(sign).alias("orders"), signed_cents.alias("cents")
    )
