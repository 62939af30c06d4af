"""Tests for streaming jobs: incremental processing, restarts and crash recovery."""

import json
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from orderhouse import Batch, Warehouse, load, run_etl, schemas
from orderhouse.cleaning.rates import clean_rates
from orderhouse.errors import DuplicateRatesError
from orderhouse.reports.refresh import CUSTOMER_VALUES
from orderhouse.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    LATE_RATES,
    QUARANTINE,
    RAW_ORDERS,
)
from orderhouse.streaming import (
    customers,
    late_rates,
    order_changes,
    raw_orders,
    totals,
)
from orderhouse.streaming.feeds import read_feed
from orderhouse.warehouse.repairs import restate_amounts
from orderhouse.warehouse.store import Draft
from tests.builders import (
    customer,
    make_df,
    order,
    raw_order,
    make_raw_rate,
    registration,
    sources,
    write_parquet,
)
from tests.support import rows_of


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a factory for runners that write rows to each input stream and run a job once."""

    def make_runner(job, *tables):
        def run_batch(*batches):
            for table, rows in zip(tables, batches):
                input_dir = tmp_path / table.name
                write_parquet(
                    input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
                )
            streams = [
                read_feed(spark, str(tmp_path / table.name), table) for table in tables
            ]
            job(warehouse, *streams).trigger(
                availableNow=True
            ).start().awaitTermination()

        return run_batch

    return make_runner


@pytest.fixture
def deliver_orders(spark, feed):
    static_sources = sources(spark, [registration("1")])
    job = partial(
        raw_orders.keep_fact_and_quarantine,
        raw_customers=static_sources.customers,
        raw_rates=static_sources.rates,
    )
    return feed(job, RAW_ORDERS)


def corrupt_all_files(warehouse: Warehouse) -> None:
    """Corrupt the existing Parquet data files so that a job fails if it reads any of them."""
    for file in Path(urlparse(warehouse.root.uri).path).rglob("part-*.parquet"):
        file.write_bytes(b"made up, and no Parquet")


def test_duplicate_order_id_removes_earlier_row_from_fact_table(
    warehouse, deliver_orders
):
    run_batch = deliver_orders
    run_batch(
        [
            raw_order("07", total_amount=" 1.50"),
            raw_order("8", currency=""),
            raw_order("9"),
        ]
    )
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id") == [(7,), (9,)]

    run_batch([raw_order("7", row_no=4), raw_order("8.0", row_no=5)])
    run_batch([raw_order("7", row_no=6)])
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id") == [(9,)]
    rejects = (
        raw_orders.get_streamed_rejects(warehouse.read(QUARANTINE))
        .orderBy("row_no")
        .collect()
    )
    assert [reject.row_no for reject in rejects] == [1, 2, 4, 5, 6]
    assert sorted(reject.quarantine_id for reject in rejects) == [1, 2, 3, 4, 5]
    assert {reject.rejection_reason for reject in rejects} == {"duplicate_order_id"}
    assert json.loads(rejects[0].record_json) == raw_order(
        "07", total_amount=" 1.50", rejection_reason="duplicate_order_id", row_no=1
    )
    assert warehouse.read(raw_orders.RECEIVED_ORDERS).count() == 3


def test_batch_runs_and_order_stream_share_quarantine_table(
    spark, warehouse, deliver_orders
):
    snapshot = sources(spark, [registration("1")], map(raw_order, ["1", None, "x"]))
    run_etl(spark, snapshot, warehouse.root.uri)
    deliver_orders([raw_order("2"), raw_order("3", currency=None)])
    deliver_orders([raw_order("3", row_no=3)])
    run_etl(spark, snapshot, warehouse.root.uri)
    assert rows_of(warehouse.read(QUARANTINE), "quarantine_id") == [
        (n,) for n in range(1, 7)
    ]
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id") == [(1,), (2,)]


def test_replayed_order_does_not_revert_restatement(spark, warehouse, feed):
    run_batch = feed(order_changes.keep_fact, schemas.STAGED_ORDERS)
    row = order(1, currency="EUR", batch_no=1)
    run_batch([row])
    restate_amounts(
        warehouse, clean_rates(sources(spark, rates=[make_raw_rate("EUR", "2")]).rates)
    )
    run_batch([row])
    assert rows_of(warehouse.read(FCT_ORDERS), "usd_amount") == [(20.0,)]


def test_micro_batches_prune_partitions_between_their_keys(
    spark, warehouse, feed, deliver_orders
):
    middle_ids = [n * 2**20 for n in (1, 2, 3)]
    boundary_ids = [0, 2**53]
    initial_dfs = make_df(spark, DIM_CUSTOMERS, map(customer, middle_ids)), make_df(
        spark, FCT_ORDERS
    )
    load(warehouse, Batch(*initial_dfs))
    run_change_batch = feed(order_changes.keep_lifetime_values, schemas.STAGED_ORDERS)
    run_registration_batch = feed(customers.keep_dimension, schemas.RAW_CUSTOMERS)
    for ids in (middle_ids, boundary_ids):
        deliver_orders([raw_order(str(key)) for key in ids])
        run_change_batch([order(key, key, batch_no=1) for key in ids])
        run_registration_batch([registration(str(key)) for key in ids])
        keys_df = spark.createDataFrame([(key,) for key in ids], "order_id long")
        assert rows_of(
            warehouse.snapshot().read(FCT_ORDERS, keys_df), "customer_id"
        ) == rows_of(keys_df)
        corrupt_all_files(warehouse)


def test_late_rates_prune_month_partitions_between_their_dates(spark, warehouse, feed):
    job = partial(
        late_rates.keep_waiting_orders,
        raw_rates=sources(spark).rates,
        date_formats=["dd/MM/yyyy"],
    )
    run_batch = feed(job, RAW_ORDERS, LATE_RATES)
    for days in ([date(2023, 6, 15)], [date(2023, 1, 2), date(2023, 12, 3)]):
        date_strings = [day.strftime("%d/%m/%Y") for day in days]
        orders = [
            raw_order("1", currency="EUR", order_date=text) for text in date_strings
        ]
        run_batch(orders, [make_raw_rate("EUR", "2", text) for text in date_strings])
        keys_df = spark.createDataFrame([(day,) for day in days], "order_date date")
        pending_df = warehouse.snapshot().read(late_rates.PENDING_ORDERS, keys_df)
        assert rows_of(pending_df, "order_date", "usd_amount") == [
            (day, 20.0) for day in days
        ]
        corrupt_all_files(warehouse)


def test_duplicate_rates_prevent_order_stream_from_starting(spark, warehouse, tmp_path):
    static_sources = sources(spark, rates=[make_raw_rate("EUR", "1")] * 2)
    stream = read_feed(spark, str(tmp_path), RAW_ORDERS)
    with pytest.raises(DuplicateRatesError):
        raw_orders.keep_fact_and_quarantine(
            warehouse, stream, static_sources.customers, static_sources.rates
        )


def test_older_registration_does_not_overwrite_newer(warehouse, feed):
    run_batch = feed(customers.keep_dimension, schemas.RAW_CUSTOMERS)
    noon = "2022-06-01 12:00:00"
    run_batch(
        [
            registration("1", signup_date=noon),
            registration("2", row_no=9),
            registration("3"),
        ]
    )
    run_batch(
        [registration(key, full_name="Later", row_no=4 + int(key)) for key in "123"]
    )
    names = rows_of(warehouse.read(DIM_CUSTOMERS), "customer_id", "full_name")
    assert names == [(1, "Ada"), (2, "Ada"), (3, "Later")]


def test_replayed_and_stale_order_updates_are_ignored(warehouse, feed):
    run_batch = feed(order_changes.keep_fact, schemas.STAGED_ORDERS)
    latest_order = order(1, status=None, batch_no=2, row_no=1)
    incomplete_order = order(1, currency=None, batch_no=3, row_no=9)
    run_batch([latest_order, incomplete_order])
    run_batch(
        [
            order(1, batch_no=1, row_no=5),
            latest_order,
            incomplete_order,
            incomplete_order,
        ]
    )
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id", "status") == [(1, None)]
    (reject,) = warehouse.read(QUARANTINE).collect()
    assert (reject.record_type, reject.rejection_reason) == (
        "staged_order",
        "null_value",
    )
    assert json.loads(reject.record_json)["row_no"] == 9


def test_lifetime_values_reflect_reassigned_and_refunded_orders(spark, warehouse, feed):
    existing_orders = make_df(spark, FCT_ORDERS, [order(1), order(2, usd=0.1)])
    load(
        warehouse,
        Batch(
            make_df(spark, DIM_CUSTOMERS, [customer(1), customer(2)]), existing_orders
        ),
    )
    run_batch = feed(order_changes.keep_lifetime_values, schemas.STAGED_ORDERS)

    def read_lifetime_values():
        return rows_of(warehouse.read(CUSTOMER_VALUES).drop("value_cents"))

    reassigned_order = order(1, 2, usd=4.0, batch_no=2, row_no=7)
    run_batch([reassigned_order, order(3, 404, batch_no=2, row_no=8)])
    assert read_lifetime_values() == [(1, 1, 0.1), (2, 1, 4.0)]
    run_batch(
        [
            order(1, batch_no=1),
            order(2, status="REFUNDED", batch_no=1),
            reassigned_order,
        ]
    )
    assert read_lifetime_values() == [(1, 0, 0.0), (2, 1, 4.0)]


def test_pending_orders_are_converted_with_late_and_corrected_rates(
    spark, warehouse, feed
):
    job = partial(late_rates.keep_waiting_orders, raw_rates=sources(spark).rates)
    run_batch = feed(job, RAW_ORDERS, LATE_RATES)

    def read_usd_amounts():
        return rows_of(
            warehouse.read(late_rates.PENDING_ORDERS), "row_no", "usd_amount"
        )

    run_batch(
        [raw_order("1", currency="EUR"), raw_order("2")],
        [make_raw_rate("GBP", "3", row_no=1)],
    )
    assert read_usd_amounts() == [(1, None)]
    run_batch(
        [raw_order("3", currency="GBP", row_no=3)],
        [make_raw_rate("EUR", "2", row_no=5)],
    )
    assert read_usd_amounts() == [(1, 20.0), (3, 30.0)]
    run_batch(
        [], [make_raw_rate("EUR", "9", row_no=4), make_raw_rate("GBP", "4", row_no=6)]
    )
    assert read_usd_amounts() == [(1, 20.0), (3, 40.0)]


def test_rejects_arriving_years_late_are_counted(warehouse, feed):
    run_batch = feed(totals.keep_rejects_per_period, QUARANTINE)
    for year in (2020, 2024, 2020):
        run_batch(
            [{"rejection_reason": "r", "created_at": datetime(year, 1, 2, tzinfo=UTC)}]
        )
    counts = rows_of(
        warehouse.read(totals.REJECTS_PER_PERIOD), "period_start", "rejected_rows"
    )
    assert [count for _, count in counts] == [2] * 4 + [1] * 4
    assert counts[3][0] == datetime(2020, 1, 2, tzinfo=UTC)


def test_checkpoint_out_of_sync_with_warehouse_is_rejected(warehouse, feed):
    draft = warehouse.draft()
    draft.progress["daily_revenue"] = 5
    draft.publish()
    with pytest.raises(StreamingQueryException, match="batch 0 after batch 5"):
        feed(totals.keep_daily_revenue, FCT_ORDERS)([order(1)])


@pytest.mark.parametrize("published", [False, True])
def test_rows_are_counted_exactly_once_on_crash_before_or_after_publish(
    spark, warehouse, feed, monkeypatch, published
):
    static_sources = sources(spark, [registration("1")])
    original_publish = Draft.publish
    load_orders = partial(
        raw_orders.keep_fact_and_quarantine,
        raw_customers=static_sources.customers,
        raw_rates=static_sources.rates,
    )

    def simulate_crash(draft):
        if published:
            original_publish(draft)
        raise OSError("power cut")

    for run_batch, first_row, second_row in (
        (feed(totals.keep_daily_revenue, FCT_ORDERS), order(1), order(2)),
        (feed(load_orders, RAW_ORDERS), raw_order("1"), raw_order("2", row_no=2)),
    ):
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(Draft, "publish", simulate_crash)
            run_batch([first_row])
        run_batch([second_row])
    daily_revenue = warehouse.read(totals.DAILY_REVENUE)
    assert rows_of(daily_revenue, "order_count", "revenue_usd") == [(2, 20.0)]
    assert rows_of(warehouse.read(FCT_ORDERS), "order_id") == [(1,), (2,)]
