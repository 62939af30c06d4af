"""Tests for multi-shop databases: extraction, freshness checks and consolidation."""

import json
import re
from contextlib import suppress
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from orderhouse import Batch, Warehouse, extract, load, run_etl
from orderhouse.errors import DataError
from orderhouse.functions.parsing import SUPPORTED_DATE_FORMATS, instant
from orderhouse.plans.shops import etl_from_databases, source_freshness
from orderhouse.quality.freshness import check_shop_freshness
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    QUARANTINE,
    RUN_LOG,
    SOURCE_DATABASES,
)
from orderhouse.scratch import ScratchDir
from orderhouse.sources.shops import read_shops
from orderhouse.warehouse.consolidation import consolidate
from tests.builders import (
    customer,
    make_df,
    order,
    raw_order,
    make_raw_rate,
    registration,
    make_shop_database,
)
from tests.plain_shops import reference_facts, plain_freshness
from tests.support import assert_same_rows, rows_of

DROP_STATUS_SQL = "ALTER TABLE raw_orders DROP status"


def read(spark, databases):
    return read_shops(make_df(spark, SOURCE_DATABASES, databases), ScratchDir(spark))


def build_invalid_databases(first_id: int) -> list[dict]:
    """Build database records that are each corrupt or invalid in a different way."""
    valid_content = make_shop_database(
        0, [registration("9")], map(raw_order, range(1_000))
    )["content"]
    contents = [
        None,
        b"",
        b"no database",
        valid_content[:-100],
        valid_content[: len(valid_content) // 2],
    ]
    for statement in (
        "DROP VIEW vw_exchange_rates",
        "DROP TABLE raw_orders",
        "ALTER TABLE raw_customers RENAME email TO Email",
        "INSERT INTO exchange_rates VALUES (CAST(x'ff' AS TEXT), 'EUR', 1)",
    ):
        contents.append(
            make_shop_database(0, orders=[raw_order(1)], then=statement)["content"]
        )
    return [
        {"db_id": n, "content": content} for n, content in enumerate(contents, first_id)
    ]


def test_dates_are_parsed_with_first_matching_format(spark):
    day_first = [None, "d/M/yy", "dd/MM/yyyy", "MM/dd/yyyy"]
    cases = [
        (" 03/04/2025\xa0", day_first, datetime(2025, 4, 3)),
        ("03/04/2025", day_first[::-1], datetime(2025, 3, 4)),
        ("04/30/2025", day_first, datetime(2025, 4, 30)),
        ("2025-04-03T23:00:00-02:00", None, datetime(2025, 4, 4, 1)),
        ("00010101", ["yyyyMMdd"], datetime(1, 1, 1)),
        (
            "31.12.2025 23:59:59",
            ["dd.MM.yyyy HH:mm:ss"],
            datetime(2025, 12, 31, 23, 59, 59),
        ),
    ]
    for text in (
        None,
        "3/4/25",
        "30/02/2025",
        "01/01/0000",
        "03/04/2025 x",
        "٠٣/04/2025",
    ):
        cases.append((text, day_first, None))
    for text in ("31.12.2025 24:00:00", "31x12x2025 10:00:00"):
        cases.append((text, ["dd.MM.yyyy HH:mm:ss"], None))
    df = spark.createDataFrame(
        [case[:2] for case in cases], "text string, formats array<string>"
    )
    parsed = (
        df.select(instant(F.col("text"), F.col("formats"))).toArrow()[0].to_pylist()
    )
    assert parsed == [
        expected and expected.replace(tzinfo=UTC) for *_, expected in cases
    ]


def test_sqlite_values_are_read_as_strings(spark):
    values = [" 07", -7, 7.0, 0.00081, 1e22, 1.5e-7, b"blob", float("inf"), None]
    database = make_shop_database(
        1, orders=[raw_order(v, total_amount=2**62) for v in values]
    )
    orders = rows_of(
        read(spark, [database]).sources.orders, "row_no", "order_id", "total_amount"
    )
    expected_ids = [
        " 07",
        "-7",
        "7.0",
        "0.00081",
        f"{10**22}.0",
        "0.00000015",
        None,
        None,
        None,
    ]
    assert orders == [
        (n, order_id, str(2**62)) for n, order_id in enumerate(expected_ids, 1)
    ]


def test_freshness_check_classifies_each_shop(spark):
    def make_shop(db_id, order_dates, rate_dates):
        orders = [raw_order(None, order_date=day) for day in order_dates]
        rates = [make_raw_rate("EUR", 1, day) for day in rate_dates] + [
            make_raw_rate("EUR", 0, 20260101)
        ]
        return make_shop_database(db_id, [], orders, rates, ["yyyyMMdd"])

    databases = [
        make_shop(1, [20251229, 20260102, "soon", None], ["2026-01-01"] * 2),
        make_shop(2, [20251228], []),
        make_shop(3, [20260101], [20251228]),
        make_shop(4, [], [20260101]),
        *build_invalid_databases(10),
    ]
    results = rows_of(check_shop_freshness(read(spark, databases), date(2026, 1, 1)))
    assert results[:4] == [
        (1, date(2025, 12, 29), date(2026, 1, 1), 2, "fresh"),
        (2, date(2025, 12, 28), None, 0, "orders_stale"),
        (3, date(2026, 1, 1), date(2025, 12, 28), 0, "rates_stale"),
        (4, None, date(2026, 1, 1), 0, "orders_stale"),
    ]
    assert results[4:] == [(n, None, None, None, "unreadable") for n in range(10, 19)]


def test_shops_are_validated_independently_and_later_shop_takes_precedence(
    spark, warehouse
):
    existing_orders = make_df(spark, FCT_ORDERS, [order(7, status="REFUNDED")])
    load(
        warehouse,
        Batch(make_df(spark, DIM_CUSTOMERS, [customer(1)]), existing_orders),
        "earlier",
    )
    base_customers = [registration(1)]
    eur_order = raw_order(2, currency="EUR")
    updated_customers = [*base_customers, registration(1, full_name=None)]
    order_changes = [raw_order(key, total_amount=3) for key in (1, 5, 7)]
    order_changes += [eur_order, raw_order(6, customer_id=2)]
    databases = [
        make_shop_database(
            1,
            [*base_customers, registration(2)],
            [raw_order(1), eur_order],
            [make_raw_rate("EUR", 2)],
        ),
        make_shop_database(2, updated_customers, order_changes, then=DROP_STATUS_SQL),
        make_shop_database(
            3, base_customers, [raw_order(8)], [make_raw_rate("GBP", 1)] * 2
        ),
        make_shop_database(
            4, base_customers, [raw_order(9)], then="ALTER TABLE raw_orders ADD tip"
        ),
        *build_invalid_databases(10),
    ]
    consolidate(warehouse, make_df(spark, SOURCE_DATABASES, databases))

    assert rows_of(warehouse.read(FCT_ORDERS), "order_id", "status", "usd_amount") == [
        (1, "COMPLETED", 3.0),
        (2, "COMPLETED", 20.0),
        (5, None, 3.0),
        (7, "REFUNDED", 3.0),
    ]
    names = rows_of(warehouse.read(DIM_CUSTOMERS), "customer_id", "full_name")
    assert names == [(1, None), (2, "Ada")]
    runs = warehouse.read(RUN_LOG).filter("run_id <> 'earlier'").collect()
    runs_by_shop = {int(run.run_id.rpartition("db")[2]): run for run in runs}
    assert [runs_by_shop[n][3:9] for n in (1, 2, 3, 4)] == [
        ("success", 2, 2, 2, 2, 0),
        ("success", 2, 5, 1, 3, 2),
        ("failed", 1, 1, 0, 0, 0),
        ("failed", 1, 1, 0, 0, 0),
    ]
    assert (
        "GBP" in runs_by_shop[3].error_message
        and "tip" in runs_by_shop[4].error_message
    )
    assert all(
        runs_by_shop[n].error_message.startswith("Unreadable") for n in range(10, 19)
    )
    rejects = warehouse.read(QUARANTINE).orderBy("record_key").collect()
    assert {reject.run_id for reject in rejects} == {runs_by_shop[2].run_id}
    reasons = [json.loads(reject.record_json)["rejection_reason"] for reject in rejects]
    assert reasons == ["missing_exchange_rate", "customer_not_found"]


def test_consolidation_matches_sequential_etl_runs(spark, warehouse, data_root):
    source_table = pq.read_table(data_root / "sf0.001/source_databases.parquet")
    databases = source_table.sort_by("db_id").to_pylist()[:4]
    consolidate(warehouse, make_df(spark, SOURCE_DATABASES, databases))
    successful_runs = rows_of(
        warehouse.read(RUN_LOG).filter("status = 'success'"), "run_id"
    )
    consolidated_ids = {
        int(re.search(r"\d+$", run_id)[0]) for (run_id,) in successful_runs
    }

    sequential_warehouse = Warehouse.temporary(spark)
    sequential_ids = set()
    for database in databases:
        with suppress(DataError, FileNotFoundError, PythonException):
            snapshot = extract(spark, make_df(spark, SOURCE_DATABASES, [database]))
            formats = [
                f for f in database["date_formats"] or [] if f in SUPPORTED_DATE_FORMATS
            ]
            run_etl(
                spark, snapshot, sequential_warehouse.root.uri, date_formats=formats
            )
            sequential_ids.add(database["db_id"])
    assert consolidated_ids == sequential_ids and len(sequential_ids) > 1
    for table in (DIM_CUSTOMERS, FCT_ORDERS):
        assert rows_of(warehouse.read(table)) == rows_of(
            sequential_warehouse.read(table)
        )


def test_sample_database_results_match_reference_implementation(spark, data_root):
    data_dir = data_root / "sf0.01"
    databases = (
        pq.read_table(data_dir / "source_databases.parquet")
        .sort_by("db_id")
        .to_pylist()
    )
    assert rows_of(source_freshness(spark, data_dir)) == list(
        map(plain_freshness, databases)
    )
    assert_same_rows(
        rows_of(etl_from_databases(spark, data_dir)), reference_facts(databases)
    )
