"""Constraint checks for incoming rows. Parquet enforces no constraints, so every load runs them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.concurrency import run_concurrently
from orderhouse.errors import MissingCustomersError, NullValueError, DuplicateKeyError
from orderhouse.operators.joins import union_all
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.operators.nulls import all_not_null
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, Table

_MAX_REPORTED_KEYS = 20


def validate_batch(
    customers: DataFrame, orders: DataFrame, *existing_customers: DataFrame
) -> None:
    """Raise if an order references an unknown customer or a required value is null.

    Unknown customers take precedence. Only incoming rows are checked, so violations in existing
    rows never block a load.
    """
    run_concurrently(
        orders.sparkSession,
        partial(_check_customers_exist, orders, customers, *existing_customers),
        partial(check_not_null, customers, DIM_CUSTOMERS),
        partial(check_not_null, orders, FCT_ORDERS),
    )


def check_not_null(rows: DataFrame, table: Table) -> None:
    """Raise if a required column contains nulls.

    The filter is pushed down to Parquet, so column statistics let it skip files without nulls.
    """
    count_exprs = (F.count_if(F.isnull(name)).alias(name) for name in table.not_null)
    null_counts = (
        rows.filter(~all_not_null(table.not_null)).agg(*count_exprs).first().asDict()
    )
    if violations := {name: count for name, count in null_counts.items() if count}:
        raise NullValueError(table.name, violations)


def check_unique_keys(rows: DataFrame, table: Table) -> None:
    if (
        duplicates := find_duplicate_keys(rows, table.key)
        .orderBy(*table.key)
        .take(_MAX_REPORTED_KEYS)
    ):
        raise DuplicateKeyError(table.name, (row[0] for row in duplicates))


def find_unknown_customers(orders: DataFrame, *known: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` values in ``orders`` missing from every ``known`` table.

    Uses a single aggregation for any number of tables and is not affected by key skew.
    """
    tagged_ids = union_all(
        df.select("customer_id", F.lit(df is not orders).alias("known"))
        for df in (orders, *known)
    )
    per_customer = (
        tagged_ids.dropna()
        .groupBy("customer_id")
        .agg(F.bool_or("known").alias("known"))
    )
    return per_customer.filter(~F.col("known")).select("customer_id")


def _check_customers_exist(orders: DataFrame, *known: DataFrame) -> None:
    if (
        missing := find_unknown_customers(orders, *known)
        .orderBy("customer_id")
        .take(_MAX_REPORTED_KEYS)
    ):
        raise MissingCustomersError(row["customer_id"] for row in missing)
