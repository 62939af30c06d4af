"""Tests for warehouse loads and full ETL runs: committed data, validation errors and logging."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from orderhouse import Batch, errors, lifetime_value_report, load, run_etl
from orderhouse.plans.reporting import customer_lifetime_value, source_to_lifetime_value
from orderhouse.quality.inspection import compute_warehouse_totals
from orderhouse.quality.validation import duplicate_keys
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    QUARANTINE,
    RUN_LOG,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    WAREHOUSE_TABLES,
)
from orderhouse.warehouse.quarantine import append_rejects
from orderhouse.warehouse.runs import RunStopped, stop_run
from orderhouse.warehouse.staged import (
    get_batch_results,
    load_batches,
    merge_staged_batches,
    list_pending_batches,
)
from tests.builders import (
    customer,
    make_df,
    order,
    raw_order,
    make_raw_rate,
    registration,
    sources,
)
from tests.support import rows_of

COUNT_COLUMNS = list(RUN_LOG.columns)[4:9]


def batch(spark, customers=(), orders=(), **options) -> Batch:
    dfs = make_df(spark, DIM_CUSTOMERS, customers), make_df(spark, FCT_ORDERS, orders)
    return Batch(*dfs, **options)


def get_row_counts(warehouse) -> tuple:
    """Return the dimension, fact and quarantine row counts and the number of successful runs."""
    return tuple(compute_warehouse_totals(warehouse.snapshot()).first())[:4]


@pytest.fixture
def snapshot(spark):
    orders = [
        raw_order("1"),
        raw_order("2", currency="JPY", status="Zoë"),
        raw_order(None),
    ]
    return sources(spark, [registration("1"), registration("1")], orders)


def test_load_is_idempotent_except_for_audit_tables(spark, warehouse):
    rejected_df = spark.sql(
        "SELECT 2 AS order_id, 'missing_exchange_rate' AS rejection_reason"
    )
    for run_id in ("first", "second"):
        load(
            warehouse,
            batch(spark, [customer(1)], [order(1)], rejected=rejected_df),
            run_id,
        )
    assert get_row_counts(warehouse) == (1, 1, 2, 2)
    assert rows_of(warehouse.read(RUN_LOG), *COUNT_COLUMNS) == [(1, 2, 1, 1, 1)] * 2
    quarantined = rows_of(
        warehouse.read(QUARANTINE), "quarantine_id", "run_id", "record_key"
    )
    assert quarantined == [(1, "first", "2"), (2, "second", "2")]


@pytest.mark.parametrize(
    ("orders", "error"),
    [
        ([order(1, 404), order(None)], errors.MissingCustomersError),
        ([order(1, order_date=None)], errors.NullValueError),
        ([order(1, usd=float("nan"))], errors.NullValueError),
        ([order(1), order(1, usd=2.0)], errors.DuplicateKeyError),
    ],
)
def test_invalid_batch_only_logs_failed_run(spark, warehouse, orders, error):
    with pytest.raises(error):
        load(warehouse, batch(spark, [customer(1)], orders))
    assert get_row_counts(warehouse) == (0, 0, 0, 0)
    (log_row,) = rows_of(
        warehouse.read(RUN_LOG), "status", *COUNT_COLUMNS, "error_message"
    )
    assert log_row[:-1] == ("failed", 1, len(orders), 0, 0, 0)
    assert log_row[-1].startswith(f"[{error.kind}]")


@pytest.mark.parametrize(
    ("column", "error"),
    [("order_id", errors.NullValueError), ("tip", errors.UnknownColumnsError)],
)
def test_load_rejects_fractional_keys_and_unknown_columns(
    spark, warehouse, column, error
):
    valid = batch(spark, [customer(1)], [order(1)])
    with pytest.raises(error, match=column):
        load(
            warehouse,
            Batch(valid.customers, valid.orders.withColumn(column, F.lit(1.5))),
        )


def test_null_status_overwrites_but_missing_column_does_not(spark, warehouse):
    load(warehouse, batch(spark, [customer(1)], [order(1), order(2), order(3)]))
    load(warehouse, batch(spark, orders=[order(1, status=None)]))
    repriced = batch(spark, orders=[order(2, usd=7.0), order(4)])
    load(warehouse, Batch(repriced.customers, repriced.orders.drop("status")))
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id", "status", "usd_amount") == [
        (1, None, 10.0),
        (2, "COMPLETED", 7.0),
        (3, "COMPLETED", 10.0),
        (4, None, 10.0),
    ]


def test_merge_without_status_column_preserves_existing_status(spark, warehouse):
    load(warehouse, batch(spark, [customer(1)], [order(1), order(2)]))
    staged_df = make_df(
        spark, STAGED_ORDERS, [order(key, usd=5.0, batch_no=1) for key in (2, 3)]
    )
    merge_staged_batches(warehouse, FCT_ORDERS, staged_df.drop("status"))
    fact_rows = rows_of(warehouse.read(FCT_ORDERS), "order_id", "status", "usd_amount")
    assert fact_rows == [(1, "COMPLETED", 10.0), (2, "COMPLETED", 5.0), (3, None, 5.0)]


def test_detects_duplicate_keys_including_nulls_in_both_tables(spark):
    tables = batch(
        spark, map(customer, [1, 1, 1, 2]), map(order, [1, 7, 7, None, None])
    )
    assert rows_of(duplicate_keys(tables.customers, tables.orders)) == [
        ("dim_customers", 1, 3),
        ("fct_orders", None, 2),
        ("fct_orders", 7, 2),
    ]


def test_load_logs_provided_start_time_and_source_counts(spark, warehouse):
    input_batch = replace(batch(spark, [customer(1)], [order(1)]), source_counts=(4, 9))
    start = datetime(2024, 5, 6, 7, 8, tzinfo=UTC)
    load(warehouse, input_batch, started_at=start)
    assert rows_of(warehouse.read(RUN_LOG), "started_at", *COUNT_COLUMNS) == [
        (start, 4, 9, 1, 1, 0)
    ]


def test_quarantine_ids_are_contiguous_across_appends(spark, warehouse):
    skewed_df = spark.range(3_000, numPartitions=40).filter("id % 7 < id / 500")
    rejected_df = skewed_df.selectExpr("id AS order_id", "'r' AS rejection_reason")
    draft = warehouse.draft()
    count_a, count_b = (
        append_rejects(draft, rejected_df, run_id) for run_id in ("a", "b")
    )
    assert count_a == count_b == rejected_df.count()
    expected = list(enumerate(["a"] * count_a + ["b"] * count_b, 1))
    assert rows_of(draft.read(QUARANTINE), "quarantine_id", "run_id") == expected
    assert len(draft.folders(QUARANTINE)) == 2


def test_duplicate_run_id_raises_and_preserves_run_log(spark, warehouse):
    load(warehouse, batch(spark), "once")
    with pytest.raises(ValueError, match="used before"):
        load(warehouse, batch(spark, [customer(1)]), "once")
    assert rows_of(warehouse.read(RUN_LOG), "run_id", "status") == [("once", "success")]


def test_interrupted_load_resumes_without_retrying_rejected_batch(spark, warehouse):
    customers = [customer(1, batch_no=1), customer(2, batch_no=3)]
    orders = [order(1, batch_no=1), order(2, 2, batch_no=2), order(1, 2, batch_no=4)]
    staged_dfs = make_df(spark, STAGED_CUSTOMERS, customers), make_df(
        spark, STAGED_ORDERS, orders
    )
    with pytest.raises(RunStopped):
        load_batches(warehouse, *staged_dfs, stop_in=4)
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id", "customer_id") == [(1, 1)]
    assert list_pending_batches(warehouse, *staged_dfs) == [4]

    load_batches(warehouse, *staged_dfs)
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id", "customer_id") == [(1, 2)]
    batch_results = rows_of(
        get_batch_results(warehouse.read(RUN_LOG)), "batch_no", "error_kind"
    )
    assert batch_results == [(1, None), (2, "missing_customers"), (3, None), (4, None)]
    assert warehouse.read(RUN_LOG).count() == 5


def test_etl_writes_all_four_tables(spark, warehouse, snapshot):
    run = run_etl(spark, snapshot, warehouse.root.uri)
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
    assert rows_of(warehouse.read(RUN_LOG)) == [
        (run.run_id, run.started_at, run.finished_at, "success", 2, 3, 1, 1, 2, None)
    ]
    no_id_row, no_rate_row = warehouse.read(QUARANTINE).orderBy("record_key").collect()
    assert no_id_row.created_at == no_rate_row.created_at
    assert no_id_row.quarantine_id != no_rate_row.quarantine_id
    assert json.loads(no_id_row.record_json) == raw_order(
        None, rejection_reason="missing_order_id"
    )
    assert "Zoë" in no_rate_row.record_json


@pytest.mark.parametrize(
    "last_table", [DIM_CUSTOMERS, FCT_ORDERS], ids=lambda table: table.name
)
def test_failure_after_any_write_commits_no_data(
    spark, warehouse, snapshot, last_table
):
    def inject_failure(written_table):
        if written_table == last_table:
            raise OSError("disk full " * 500)

    with pytest.raises(OSError, match="disk full"):
        run_etl(spark, snapshot, warehouse.root.uri, on_written=inject_failure)
    assert get_row_counts(warehouse) == (0, 0, 0, 0)
    assert warehouse.unused_folders()
    (entry,) = warehouse.read(RUN_LOG).collect()
    assert (entry.status, entry.source_orders, len(entry.error_message)) == (
        "failed",
        3,
        2_000,
    )


def test_failures_before_load_are_logged(spark, warehouse, snapshot, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_customers"):
        run_etl(spark, str(tmp_path / "nowhere"), warehouse.root.uri)
    conflicting = snapshot._replace(
        rates=sources(spark, rates=[make_raw_rate("EUR", "1")] * 2).rates
    )
    with pytest.raises(errors.DuplicateRatesError):
        run_etl(spark, conflicting, warehouse.root.uri, on_written=stop_run)
    assert rows_of(warehouse.read(RUN_LOG), "status", "source_orders") == [
        ("failed", 0),
        ("failed", 3),
    ]


def test_subsequent_run_upserts_without_deleting(spark, warehouse):
    existing_orders = [order(1, status="PENDING"), order(2, 2), order(3)]
    load(warehouse, batch(spark, [customer(1), customer(2)], existing_orders))
    orders = [
        raw_order("1", total_amount="5"),
        raw_order("2", customer_id="2", total_amount="5"),
    ]
    updates = sources(spark, [registration("1", signup_date="1999-01-01")], orders)
    run_etl(
        spark,
        updates._replace(orders=updates.orders.drop("status")),
        warehouse.root.uri,
    )

    fact_df = warehouse.read(FCT_ORDERS)
    assert rows_of(fact_df, "order_id", "status", "usd_amount") == [
        (1, "PENDING", 5.0),
        (2, "COMPLETED", 10.0),
        (3, "COMPLETED", 10.0),
    ]
    assert rows_of(warehouse.read(QUARANTINE), "rejection_reason") == [
        ("customer_not_found",)
    ]
    assert lifetime_value_report(warehouse.read(DIM_CUSTOMERS), fact_df).collect() == [
        (1, "Ada", 1, 10.0, "1999-01"),
        (2, "Ada", 1, 10.0, "2023-01"),
    ]


def test_etl_preserves_extreme_values(spark, warehouse):
    extreme_order = raw_order(
        str(2**63 - 1), order_date="0001-01-01", total_amount="1e300"
    )
    signup = registration("1", signup_date="1582-10-10T12:00:00")
    run_etl(spark, sources(spark, [signup], [extreme_order]), warehouse.root.uri)
    fact_df = warehouse.read(FCT_ORDERS)
    dim_df = warehouse.read(DIM_CUSTOMERS)
    assert rows_of(fact_df, "order_id", "order_date") == [(2**63 - 1, date.min)]
    assert rows_of(lifetime_value_report(dim_df, fact_df)) == [
        (1, "Ada", 1, 1e300, "1582-10")
    ]


def test_ltv_report_from_warehouse_matches_report_from_sources(
    spark, warehouse, data_root
):
    source_path = str(data_root / "sf0.01")
    run = run_etl(spark, source_path, warehouse.root.uri)
    assert run.orders_upserted + run.rejected_orders == run.source_orders > 0
    report = customer_lifetime_value(spark, warehouse.root.uri).collect()
    assert report == source_to_lifetime_value(spark, source_path).collect()
    assert report == sorted(
        report, key=lambda r: (-r.historical_lifetime_value_usd, r.customer_id)
    )
