"""Test data builders. All names, addresses and numbers in the tests are synthetic."""

import sqlite3
from contextlib import closing
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderhouse import Sources
from orderhouse.schemas import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS, Table

DAY = date(2023, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def registration(customer_id, **values) -> dict:
    return {
        "customer_id": customer_id,
        "full_name": "Ada",
        "signup_date": "2022-06-01",
    } | values


def raw_order(order_id, **values) -> dict:
    defaults = {
        "customer_id": "1",
        "order_date": str(DAY),
        "total_amount": "10",
        "currency": "USD",
    }
    return {"order_id": order_id, **defaults, "status": "COMPLETED"} | values


def make_raw_rate(currency, rate, day=str(DAY), **values) -> dict:
    return {"rate_date": day, "currency": currency, "rate_to_usd": rate} | values


def customer(customer_id, **values) -> dict:
    return {"customer_id": customer_id, "full_name": "Ada", "signup_date": DAY} | values


def order(order_id, customer_id=1, usd=10.0, **values) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": DAY,
        "total_amount": usd,
        "currency": "USD",
        "status": "COMPLETED",
        "exchange_rate_used": 1.0,
        "usd_amount": usd,
    } | values


def make_shop_database(
    db_id, customers=(), orders=(), rates=(), date_formats=None, then=""
) -> dict:
    """Build a ``source_databases`` row. ``then`` is SQL to run after the database is populated."""
    views = {
        "vw_raw_customers": (RAW_CUSTOMERS, customers),
        "vw_raw_orders": (RAW_ORDERS, orders),
        "vw_exchange_rates": (EXCHANGE_RATES, rates),
    }
    with closing(sqlite3.connect(":memory:")) as conn:
        for view, (table, rows) in views.items():
            _, *columns = table.columns
            conn.execute(f"CREATE TABLE {table.name} ({', '.join(columns)})")
            insert_sql = (
                f"INSERT INTO {table.name} VALUES ({', '.join('?' * len(columns))})"
            )
            conn.executemany(
                insert_sql, [[row.get(name) for name in columns] for row in rows]
            )
            conn.execute(f"CREATE VIEW {view} AS SELECT * FROM {table.name}")
        conn.executescript(
            f"ALTER TABLE exchange_rates RENAME rate_date TO date; {then}"
        )
        return {
            "db_id": db_id,
            "date_formats": date_formats,
            "content": conn.serialize(),
        }


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing fields are null, except ``row_no``, which counts from 1."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [{"row_no": n} | row for n, row in enumerate(rows, 1)], schema
    )


def make_df(spark: SparkSession, table: Table, rows=()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, list(rows)))


def sources(spark: SparkSession, customers=(), orders=(), rates=()) -> Sources:
    return Sources(
        make_df(spark, RAW_CUSTOMERS, customers),
        make_df(spark, RAW_ORDERS, orders),
        make_df(spark, EXCHANGE_RATES, rates),
    )


def write_parquet(path: Path, table: Table, rows=()) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, list(rows)), path)
