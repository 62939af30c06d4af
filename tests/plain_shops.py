"""Reference implementation: read shop databases sequentially and validate orders in DuckDB."""

import re
import sqlite3
from contextlib import closing, suppress
from datetime import date, datetime
from decimal import Decimal

import duckdb

from orderhouse.functions.parsing import SUPPORTED_DATE_FORMATS
from orderhouse.plans import terms_sql
from orderhouse.plans.cleaning_sql import CLEAN_CUSTOMERS, CHECKED_ORDERS, VALID_ORDERS
from orderhouse.schemas import SOURCE_TABLES
from orderhouse.sources.extract import SOURCE_VIEWS
from tests.builders import make_arrow_table

USABLE_RATES = terms_sql.usable_rates("exchange_rates")
FRESHNESS_METRICS = f"""
SELECT max(order_day) FILTER (order_day <= '2026-01-01'),
       (SELECT max(rate_date) FROM ({USABLE_RATES}) WHERE rate_date <= '2026-01-01'),
       count(*) - count(order_day)
FROM ({CHECKED_ORDERS})
"""
RATE_CONFLICTS = f"""
SELECT 1 FROM ({USABLE_RATES}) GROUP BY rate_date, currency_key HAVING count(*) > 1
"""


def plain_freshness(database: dict) -> tuple:
    conn, _ = _open(database)
    if conn is None:
        return database["db_id"], None, None, None, "unreadable"
    *latest_dates, undated_count = conn.sql(FRESHNESS_METRICS).fetchall()[0]
    checks = zip(("orders_stale", "rates_stale"), latest_dates)
    stale_statuses = (
        status for status, day in checks if not day or day < date(2025, 12, 29)
    )
    return (
        database["db_id"],
        *latest_dates,
        undated_count,
        next(stale_statuses, "fresh"),
    )


def reference_facts(databases: list[dict]) -> list[tuple]:
    customers, facts = {}, {}
    for conn, column_sets in map(_open, databases):
        if conn is None or conn.sql(RATE_CONFLICTS).fetchall():
            continue
        if any(
            columns - table.columns.keys()
            for columns, table in zip(column_sets[:2], SOURCE_TABLES)
        ):
            continue
        for row in conn.sql(CLEAN_CUSTOMERS).to_arrow_table().to_pylist():
            customers[row["customer_id"]] = (
                row["full_name"],
                row["email"],
                row["signup_date"],
            )
        for row in conn.sql(VALID_ORDERS).to_arrow_table().to_pylist():
            if "status" not in column_sets[1]:
                row["status"] = facts.get(row["order_id"], row)["status"]
            facts[row["order_id"]] = row
    return [(*row.values(), *customers[row["customer_id"]]) for row in facts.values()]


def _open(database: dict) -> tuple[duckdb.DuckDBPyConnection | None, list[set[str]]]:
    """Load the SQLite source views into DuckDB as raw tables with ISO dates.

    Return the connection (``None`` if the database is unreadable) and each view's column names.
    """
    conn, column_sets = duckdb.connect(), []
    conn.sql("SET TimeZone = 'UTC'")
    with closing(sqlite3.connect(":memory:")) as sqlite_conn, suppress(sqlite3.Error):
        sqlite_conn.deserialize(database["content"] or b"none")
        for table in SOURCE_TABLES:
            cursor = sqlite_conn.execute(f"SELECT * FROM {SOURCE_VIEWS[table.name]}")
            columns = [
                re.sub("^date$", "rate_date", name) for name, *_ in cursor.description
            ]
            if table.columns.keys() - {*columns, *table.optional}:
                return None, column_sets
            rows = [dict(zip(columns, map(_to_string, row))) for row in cursor]
            (date_col,) = (name for name in table.columns if name.endswith("_date"))
            iso_rows = [
                row
                | {
                    date_col: _to_iso_date(
                        row[date_col], database["date_formats"] or []
                    )
                }
                for row in rows
            ]
            conn.register(table.name, make_arrow_table(table, iso_rows))
            column_sets.append(set(columns))
        return conn, column_sets
    return None, column_sets


def _to_string(value: object) -> str | None:
    if isinstance(value, float):
        digits = f"{Decimal(repr(value)):f}"
        return None if "Infinity" in digits else digits + ".0" * ("." not in digits)
    return str(value) if isinstance(value, str | int) else None


def _to_iso_date(text: str | None, formats: list[str]) -> str | None:
    directives = {
        "yyyy": "%Y",
        "MM": "%m",
        "dd": "%d",
        "HH": "%H",
        "mm": "%M",
        "ss": "%S",
    }
    for fmt in filter(SUPPORTED_DATE_FORMATS.__contains__, formats):
        if re.sub("[0-9]", "#", (text or "").strip()) == re.sub(r"\w", "#", fmt):
            with suppress(ValueError):
                pattern = re.sub(
                    "|".join(directives), lambda match: directives[match[0]], fmt
                )
                return datetime.strptime(text.strip(), pattern).isoformat()
    return text
