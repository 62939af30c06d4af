"""Dry-run previews of the changes the next ETL run would make."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import REASON_COLUMN, ClassifiedOrders
from orderhouse.functions.rules import all_matches, first_match
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS


def order_changes(orders: ClassifiedOrders, fct_orders: DataFrame) -> DataFrame:
    """Return the upsert action for each order ID in the source snapshot or the fact table.

    ``stale`` needs attention: the source row is rejected, so the existing fact row is not updated.
    """
    typed_orders = drop_null_rows(orders.typed(), ["order_id"])
    value_columns = [
        c
        for c in FCT_ORDERS.columns
        if c in typed_orders.columns and c not in FCT_ORDERS.key
    ]
    is_valid = F.col(REASON_COLUMN).isNull()
    source = typed_orders.select(
        "order_id",
        is_valid.alias("valid"),
        F.when(is_valid, F.struct(*value_columns)).alias("new"),
    )
    target = fct_orders.select("order_id", F.struct(*value_columns).alias("old"))
    valid = F.col("valid")
    new = F.col("new")
    old = F.col("old")
    action = first_match(
        {
            "not_in_source": valid.isNull(),
            "rejected": ~valid & old.isNull(),
            "stale": ~valid,
            "insert": old.isNull(),
            "unchanged": new.eqNullSafe(old),
        }
    ).otherwise("update")
    return (
        get_latest_per_key(source, ["order_id"], ["valid"])
        .join(target, "order_id", "full")
        .select(
            "order_id",
            action.alias("action"),
            old["usd_amount"].alias("stored_usd"),
            new["usd_amount"].alias("incoming_usd"),
        )
    )


def preview_customer_changes(
    customers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Return the upsert action for each customer and the columns an update would change."""
    value_columns = [
        name for name in DIM_CUSTOMERS.columns if name not in DIM_CUSTOMERS.key
    ]
    source = customers.select("customer_id", F.struct(*value_columns).alias("new"))
    target = dim_customers.select("customer_id", F.struct(*value_columns).alias("old"))
    new, old = F.col("new"), F.col("old")
    action = first_match(
        {
            "insert": old.isNull(),
            "not_in_source": new.isNull(),
            "unchanged": new.eqNullSafe(old),
        }
    ).otherwise("update")
    changed_columns = all_matches(
        {name: ~new[name].eqNullSafe(old[name]) for name in value_columns}
    )
    has_earlier_signup = F.coalesce(
        new["signup_date"] < old["signup_date"], F.lit(False)
    )
    return source.join(target, "customer_id", "full").select(
        "customer_id",
        action.alias("action"),
        F.when(action == "update", changed_columns).alias("changed_columns"),
        has_earlier_signup.alias("signup_moves_back"),
    )
