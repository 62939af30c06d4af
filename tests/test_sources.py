"""Tests for file, SQLite and JDBC sources. The edge-case strings are synthetic test data."""

import sqlite3
import uuid
from contextlib import closing, suppress
from itertools import product
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orderhouse import clean_customers, extract, run_etl
from orderhouse.errors import MissingColumnsError, MissingSplitColumnError
from orderhouse.plans.inputs import Inputs
from orderhouse.schemas import (
    EXCHANGE_RATES,
    FCT_ORDERS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    SOURCE_TABLES,
    Table,
)
from orderhouse.session import with_settings
from orderhouse.sources.extract import SOURCE_VIEWS, with_retries
from orderhouse.sources.files import read_table, table_path, write_files
from orderhouse.sources.jdbc import read_jdbc_view
from orderhouse.sources.sqlite import database_files, read_view
from tests.builders import make_df, raw_order, make_raw_rate, registration, sources
from tests.support import rows_of

SHOP_SETUP_SQL = """
CREATE TABLE people (customer_id, full_name, email, phone, signup_date);
CREATE TABLE sales (order_id, customer_id, order_date, total_amount, currency);
CREATE TABLE quotes (date, currency, rate_to_usd);
CREATE VIEW vw_raw_customers AS SELECT * FROM people;
CREATE VIEW vw_raw_orders AS SELECT * FROM sales;
CREATE VIEW vw_exchange_rates AS SELECT * FROM quotes;
INSERT INTO people VALUES (1, 'Zed', NULL, 5550100, '2023-01-01');
INSERT INTO people VALUES ('1', 'Abe', '', NULL, '2023-01-01');
INSERT INTO sales VALUES (1, 1.0, '2023-01-01', 0.1 + 0.2, 'EUR'), ('x', 1, NULL, 'n/a', NULL);
INSERT INTO quotes VALUES ('2023-01-01', 'EUR', 2);
"""


def create_database(path, script: str = SHOP_SETUP_SQL):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return path


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_file_round_trip_preserves_strings(spark, tmp_path, file_format):
    fragments = [
        "",
        " ",
        "\t",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\x00",
        "#",
        "007",
        "é🛒",
        chr(0xFEFF),
    ]
    values = [
        None,
        "null",
        "\\N",
        "x" * 100_000,
        *map("".join, product(fragments, repeat=3)),
    ]
    rows = [
        dict.fromkeys(["customer_id", "email", "signup_date"], value)
        for value in values
    ]
    original_df = make_df(spark, RAW_CUSTOMERS, rows)
    write_files(
        original_df, table_path(tmp_path, "raw_customers", file_format), file_format
    )
    assert rows_of(read_table(spark, tmp_path, RAW_CUSTOMERS)) == rows_of(original_df)


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    csv_text = "rate_to_usd,note,currency,date\r\n01.10,,EUR,2023-01-01\r\n"
    (tmp_path / "exchange_rates.csv").write_bytes(csv_text.encode("utf-8-sig"))
    rates = read_table(spark, tmp_path, EXCHANGE_RATES)
    assert rows_of(rates, "rate_date", "rate_to_usd", "note") == [
        ("2023-01-01", "01.10", None)
    ]


def test_missing_json_fields_are_read_as_null(spark, tmp_path):
    lines = '\n{"currency": "EUR"}\n{"date": "2023-01-01", "rate_to_usd": 1.10}\n'
    (tmp_path / "exchange_rates.json").write_text(lines)
    rates = read_table(spark, tmp_path, EXCHANGE_RATES)
    values = rows_of(rates, "rate_date", "currency", "rate_to_usd")
    assert values == [(None, "EUR", None), ("2023-01-01", None, "1.10")]


def test_json_records_may_have_different_field_names(spark, tmp_path):
    (tmp_path / "exchange_rates.json").write_text(
        '{"date": "2023-01-01", "currency": "EUR", "rate_to_usd": "1"}\n'
        '{"rate_date": "2023-01-02", "currency": "EUR", "rate_to_usd": "2", "provider": "bank"}\n'
    )
    rates = read_table(spark, tmp_path, EXCHANGE_RATES)
    assert rows_of(rates, "rate_date", "provider") == [
        ("2023-01-01", None),
        ("2023-01-02", "bank"),
    ]


def test_parquet_files_may_have_different_optional_columns(spark, tmp_path):
    orders = make_df(spark, RAW_ORDERS, [raw_order("1")])
    for df in (orders.drop("status"), orders, orders.drop("status")):
        df.write.parquet(str(tmp_path / "raw_orders.parquet"), mode="append")
    assert rows_of(read_table(spark, tmp_path, RAW_ORDERS), "status")[-1] == (
        "COMPLETED",
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_deduplication_without_row_numbers_keeps_last_row_of_last_file(
    spark, tmp_path, file_format
):
    names = [f"{n:04d}" for n in reversed(range(1_000))]
    df = make_df(
        spark, RAW_CUSTOMERS, [registration("1", full_name=name) for name in names]
    )
    partitioned_df = (
        df.repartitionByRange(3, "row_no").sortWithinPartitions("row_no").drop("row_no")
    )
    write_files(
        partitioned_df,
        table_path(tmp_path / "a b", "raw_customers", file_format),
        file_format,
    )

    small_split_session = with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "10k"}
    )
    loaded_df = read_table(small_split_session, tmp_path / "a b", RAW_CUSTOMERS)
    assert [name for _, name in rows_of(loaded_df, "row_no", "full_name")] == names
    assert rows_of(clean_customers(loaded_df), "full_name") == [(names[-1],)]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_missing_columns_error_lists_columns(spark, tmp_path, file_format):
    rates = make_df(spark, EXCHANGE_RATES, [make_raw_rate("EUR", "1")])
    invalid_df = rates.drop("rate_to_usd").withColumnRenamed("currency", "Currency")
    write_files(
        invalid_df, table_path(tmp_path, "exchange_rates", file_format), file_format
    )
    with pytest.raises(
        MissingColumnsError, match=r"exchange_rates .*'currency', 'rate_to_usd'"
    ):
        read_table(spark, tmp_path, EXCHANGE_RATES)


@pytest.mark.parametrize("name", ["folder", "shop.db"])
def test_missing_source_raises_and_is_not_created(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        extract(spark, str(tmp_path / name))
    assert not (tmp_path / name).exists()


def test_etl_run_leaves_sqlite_file_unchanged(spark, warehouse, tmp_path):
    path = create_database(tmp_path / "my shop.db")
    original_bytes = path.read_bytes()
    run = run_etl(spark, str(path), warehouse.root.uri)
    assert (run.customers_upserted, run.orders_upserted, run.rejected_orders) == (
        1,
        1,
        1,
    )
    assert rows_of(warehouse.read(FCT_ORDERS), "total_amount", "usd_amount") == [
        (0.1 + 0.2, 0.6)
    ]
    assert path.read_bytes() == original_bytes


def test_sqlite_files_may_have_different_optional_columns(spark, tmp_path):
    create_database(tmp_path / "a.db")
    create_database(
        tmp_path / "b.db",
        f"{SHOP_SETUP_SQL} ALTER TABLE sales ADD status DEFAULT 'COMPLETED';",
    )
    pattern = str(tmp_path / "*.db")
    for orders in (
        extract(spark, pattern).orders,
        Inputs(spark, pattern).read(RAW_ORDERS),
    ):
        assert rows_of(orders, "status") == [(None,)] * 2 + [("COMPLETED",)] * 2


def test_missing_columns_error_identifies_sqlite_file(spark, tmp_path):
    create_database(tmp_path / "a.db")
    create_database(
        tmp_path / "b.db", f"{SHOP_SETUP_SQL} ALTER TABLE sales DROP currency;"
    )
    with pytest.raises(
        MissingColumnsError, match=r"b\.db is missing columns: \['currency'\]"
    ):
        extract(spark, str(tmp_path / "*.db"))


def test_sqlite_files_are_read_in_parallel_preserving_row_order(spark, tmp_path):
    sql_template = """
    CREATE TABLE t AS
    WITH RECURSIVE c(n) AS (SELECT {0} UNION ALL SELECT n + 1 FROM c LIMIT 25001) SELECT n FROM c
    """
    files = [
        create_database(tmp_path / f"{n}.db", sql_template.format(n * 25001))
        for n in range(2)
    ]
    df = read_view(database_files(spark, str(tmp_path / "*.db")), "t", Table("t", {}))
    assert df.rdd.getNumPartitions() == len(files)
    assert [text for _, text in rows_of(df)] == [str(n) for n in range(50002)]


def test_deduplication_keeps_last_sqlite_row_on_tie(spark, tmp_path):
    customers = extract(spark, str(create_database(tmp_path / "shop.db"))).customers
    assert rows_of(clean_customers(customers), "full_name") == [("Abe",)]


@pytest.fixture
def database_url(spark, tmp_path):
    # Derby is bundled with Spark. In-memory mode runs inside the test JVM and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def write_jdbc_table(df, url: str, table_name: str) -> None:
    df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, table_name)


def test_jdbc_reads_are_range_partitioned(spark, database_url):
    source_dfs = sources(
        spark, [registration("1")], [raw_order(f"0{n}") for n in range(40)]
    )
    for table, df in zip(SOURCE_TABLES, source_dfs):
        write_jdbc_table(df, database_url, SOURCE_VIEWS[table.name])

    partitioned_df = read_jdbc_view(
        spark, database_url, "vw_raw_orders", {"numPartitions": "4"}
    )
    assert partitioned_df.rdd.getNumPartitions() == 4
    assert list(map(rows_of, extract(spark, database_url))) == list(
        map(rows_of, source_dfs)
    )


def test_single_partition_jdbc_read_requires_opt_in(spark, database_url):
    write_jdbc_table(spark.range(40).toDF("ticket"), database_url, "tickets")

    def get_partition_sizes(**options) -> list[int]:
        df = read_jdbc_view(spark, database_url, "tickets", options)
        return [size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count())]

    for options in ({}, {"partitionColumn": "tikcet"}):
        with pytest.raises(MissingSplitColumnError):
            get_partition_sizes(**options)
    assert get_partition_sizes(numPartitions=1) == [40]
    range_options = {"partitionColumn": "ticket", "lowerBound": 0, "upperBound": 20}
    assert get_partition_sizes(
        numPartitions=2, tickets=range_options, other={"numPartitions": 9}
    ) == [10, 30]


def test_extract_succeeds_when_file_appears_on_retry(spark, tmp_path, monkeypatch):
    staged_path = create_database(tmp_path / "ready.db")
    path = tmp_path / "shop.db"

    def link_source_file(_seconds):
        with suppress(FileExistsError):
            path.hardlink_to(staged_path)

    monkeypatch.setattr(
        "orderhouse.sources.extract.time", SimpleNamespace(sleep=link_source_file)
    )
    assert extract(spark, str(path)).orders.count() == 2


@pytest.mark.parametrize(
    ("error", "failures", "attempts"),
    [(OSError(), 2, 3), (OSError(), 3, 3), (MissingColumnsError("t", "c"), 1, 1)],
)
def test_retries_stop_after_three_attempts_or_on_data_error(error, failures, attempts):
    mock_read = Mock(side_effect=[error] * failures + ["rows"])
    if attempts > failures:
        assert with_retries(mock_read) == "rows"
    else:
        with pytest.raises(type(error)):
            with_retries(mock_read)
    assert mock_read.call_count == attempts
