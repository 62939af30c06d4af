"""Test shuffle, sort and write behaviour when tables are too large to broadcast."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderhouse import Warehouse, run_etl
from orderhouse.operators.routing import Route, write_routes
from orderhouse.plans.etl import etl_incremental_run
from orderhouse.plans.etl_sql import ETL_INCREMENTAL_RUN
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE, RAW_ORDERS, Table
from orderhouse.scratch import materialize, create_scratch_path
from orderhouse.session import with_settings
from orderhouse.streaming.feeds import read_feed
from orderhouse.streaming.raw_orders import keep_fact_and_quarantine
from orderhouse.warehouse.partitioning import Partitioning
from orderhouse.warehouse.runs import RunStopped, stop_run
from tests.builders import raw_order, registration, sources, write_parquet
from tests.support import assert_matches_sql, rows_of

ITEMS = Table("items", {"id": "bigint", "label": "string"}, key=("id",))
ROW_COUNT = 4_000
TEXT_BYTES = ROW_COUNT * 1_024


@pytest.fixture
def large(spark):
    return with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def measured(spark):
    """Measure shuffle write bytes and peak stage memory for the jobs run in the block.

    The yielded metrics are populated when the block exits.
    """
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.memory = max(stage.peakExecutionMemory() for stage in stages)


def generate_incompressible_text(version: str):
    """Return a column with 1 KiB of synthetic text per ``id`` that resists shuffle compression."""
    return F.concat(
        *(F.sha2(F.concat(F.lit(f"{version}{n} "), "id"), 512) for n in range(8))
    )


def items(spark, start: int, end: int, version: str):
    ids = spark.range(start, end, numPartitions=2)
    return materialize(ids.withColumn("label", generate_incompressible_text(version)))


def create_large_payload_orders(spark):
    """Create valid raw orders for customer 1 with a large payload in the status column."""
    defaults = {name: F.lit(value) for name, value in raw_order("").items()}
    overrides = {
        "row_no": F.col("id"),
        "order_id": F.col("id").cast("string"),
        "status": generate_incompressible_text(""),
    }
    df = spark.range(ROW_COUNT, numPartitions=spark.sparkContext.defaultParallelism)
    return materialize(RAW_ORDERS.project(df.withColumns(defaults | overrides)))


def test_upsert_does_not_shuffle_unchanged_rows(large, tmp_path):
    draft = Warehouse(large, str(tmp_path), Partitioning(5, 1_000)).draft()
    existing = items(large, 0, ROW_COUNT, "old")
    updates = items(large, 0, ROW_COUNT + 200, "new")
    updates = updates.filter("id % 100 = 0")
    deletes = large.range(1, 3)
    draft.upsert(ITEMS, existing)
    with measured(large) as metrics:
        draft.upsert(ITEMS, updates, deletes)
    expected = dict(rows_of(existing.filter("id NOT IN (1, 2)")) + rows_of(updates))
    assert rows_of(draft.read(ITEMS)) == sorted(expected.items())
    assert metrics.shuffled < TEXT_BYTES / 10


def test_upsert_of_unclustered_rows_writes_one_file_per_partition(large, tmp_path):
    draft = Warehouse(large, str(tmp_path), Partitioning(13, 1)).draft()
    draft.upsert(
        ITEMS, large.range(260, numPartitions=20).withColumn("label", F.lit("a"))
    )
    assert len(draft.read(ITEMS).inputFiles()) == 13


def test_micro_batch_shuffles_only_ids_of_existing_orders(large, tmp_path):
    warehouse = Warehouse.temporary(large)
    inbox = tmp_path / "inbox"
    static_sources = sources(large, [registration("1")])
    create_large_payload_orders(large).write.parquet(str(inbox / "first"))
    stream = read_feed(large, str(inbox), RAW_ORDERS)
    writer = keep_fact_and_quarantine(
        warehouse, stream, static_sources.customers, static_sources.rates
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    write_parquet(
        inbox / "second.parquet", RAW_ORDERS, [raw_order("7", row_no=ROW_COUNT)]
    )
    with measured(large) as metrics:
        writer.trigger(availableNow=True).start().awaitTermination()
    assert warehouse.read(FCT_ORDERS).count() == ROW_COUNT - 1
    assert rows_of(warehouse.read(QUARANTINE), "record_key") == [("7",), ("7",)]
    assert metrics.shuffled < TEXT_BYTES / 5


def test_etl_does_not_shuffle_orders_of_known_customer(large):
    customer_id = F.expr(
        "CASE row_no WHEN 5 THEN '404' WHEN 6 THEN NULL ELSE customer_id END"
    )
    orders = create_large_payload_orders(large).withColumn("customer_id", customer_id)
    snapshot = sources(large, map(registration, "12"))._replace(orders=orders)
    warehouse = Warehouse.temporary(large)
    with measured(large) as metrics:
        run_etl(large, snapshot, warehouse.root.uri)
    assert warehouse.read(FCT_ORDERS).count() == ROW_COUNT - 2
    assert rows_of(warehouse.read(QUARANTINE), "record_key", "rejection_reason") == [
        ("5", "customer_not_found"),
        ("6", "missing_or_invalid_customer_id"),
    ]
    assert metrics.shuffled < TEXT_BYTES / 10


def test_etl_stopped_after_dimension_writes_no_further_tables(spark, warehouse):
    snapshot = sources(spark, [registration("1")], map(raw_order, ["1", None]))
    with pytest.raises(RunStopped, match=DIM_CUSTOMERS.name):
        run_etl(spark, snapshot, warehouse.root.uri, on_written=stop_run)
    (orphaned_folder,) = warehouse.unused_folders()
    assert f"/{DIM_CUSTOMERS.name}/" in orphaned_folder


def test_upsert_of_nearly_all_rows_does_not_shuffle_replaced_rows(large):
    existing = items(large, 0, ROW_COUNT, "old")
    updates = items(large, 10, ROW_COUNT + 10, "old")
    duplicates = large.createDataFrame([(3, "twice"), (20, "twice")], ITEMS.ddl)
    source_path = create_scratch_path(large)
    draft = Warehouse.temporary(large).draft()
    existing.union(duplicates).write.parquet(source_path, mode="append")
    draft.adopt(ITEMS, source_path)
    with measured(large) as metrics:
        draft.upsert(ITEMS, updates)
    expected = existing.union(duplicates).filter("id < 10").union(updates)
    assert rows_of(draft.read(ITEMS)) == rows_of(expected)
    assert metrics.shuffled < TEXT_BYTES / 10


def test_fact_customer_join_uses_shuffled_hash_join_without_sort(
    large, data_root, capsys
):
    result = etl_incremental_run(large, data_root / "sf0.001")
    assert_matches_sql(result, ETL_INCREMENTAL_RUN, data_root / "sf0.001")
    result.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_routing_does_not_buffer_rows_in_memory(spark, tmp_path):
    id_col = F.col("id")
    routes = {
        "even": Route(id_col % 2 == 0, {"same": id_col}),
        "low": Route(id_col < 3, {"negated": -id_col}),
    }
    with measured(spark) as metrics:
        even_df, low_df = write_routes(
            spark.range(6), routes, str(tmp_path / "routes")
        ).values()
    assert rows_of(even_df) == [(0,), (2,), (4,)] and rows_of(low_df) == [
        (-2,),
        (-1,),
        (0,),
    ]
    assert metrics.memory == 0
