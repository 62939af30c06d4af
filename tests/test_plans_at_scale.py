"""Tests for physical plan properties that only matter at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orderhouse import Sources, Warehouse, run_etl
from orderhouse.cleaning.orders import ClassifiedOrders
from orderhouse.cleaning.snapshot import classify_snapshot
from orderhouse.operators.routing import route_rows
from orderhouse.plans import cleaning, diagnostics, reporting
from orderhouse.plans.inputs import Inputs
from orderhouse.quality.profiling import source_findings
from orderhouse.quality.validation import orphan_orders, warehouse_findings
from orderhouse.reports.lifetime_value import compute_buyer_totals, join_customer_orders
from orderhouse.reports.linked_accounts import build_contact_edges
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE, RAW_ORDERS
from orderhouse.scratch import materialize
from orderhouse.session import with_settings
from orderhouse.streaming.late_rates import PENDING_ORDERS
from orderhouse.warehouse.etl import build_order_routes
from tests.builders import (
    DAY,
    customer,
    make_df,
    order,
    raw_order,
    make_raw_rate,
    registration,
    sources,
)
from tests.support import rows_of

# Simulate large tables: disable auto-broadcast and treat partitions of a few kilobytes as large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_skewed_key(row_index: int) -> int:
    """Return a key for the row, mapping one third of all rows to the hot key 0."""
    return row_index if row_index % 3 else 0


@pytest.mark.parametrize(
    "view",
    [ClassifiedOrders.labelled, lambda orders: compute_buyer_totals(orders.valid())],
    ids=["as they are", "grouped by the hot key"],
)
def test_hot_order_and_customer_ids_use_skew_join(spark, plan_of, view):
    session = with_settings(spark, LARGE_SCALE_CONF)
    orders = [
        raw_order(str(get_skewed_key(n)), customer_id=str(get_skewed_key(n + 1)))
        for n in range(60_000)
    ]
    lookups = sources(session, map(registration, "012"))
    raw_sources = Sources(
        lookups.customers, make_df(session, RAW_ORDERS, orders), lookups.rates
    )
    result_df = view(classify_snapshot(raw_sources))
    result_df.toArrow()
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", plan_of(result_df))
    assert {"_order_id", "_customer_id"} <= set(skew_join_keys)


@pytest.mark.parametrize(("limit", "broadcast"), [(1_000, True), (100, False)])
def test_rates_are_broadcast_only_below_size_threshold(
    spark, plan_of, monkeypatch, limit, broadcast
):
    monkeypatch.setattr("orderhouse.operators.joins.MAX_BROADCAST_BYTES", limit)
    rates = [make_raw_rate("EUR", "2"), make_raw_rate("GBP", "3")]
    session = with_settings(spark, LARGE_SCALE_CONF)
    orders = [raw_order("1", currency="GBP")]
    result_df = classify_snapshot(
        sources(session, [registration("1")], orders, rates)
    ).valid()
    assert [row.usd_amount for row in result_df.collect()] == [30.0]
    assert ("BroadcastHashJoin [_day" in plan_of(result_df)) == broadcast


@pytest.mark.parametrize(
    "query", [orphan_orders, lambda fact, dim: join_customer_orders(dim, fact)]
)
def test_hot_customer_uses_skew_join_after_dimension_upserts(spark, plan_of, query):
    session = with_settings(spark, LARGE_SCALE_CONF)
    draft = Warehouse.temporary(session).draft()
    for ids in (range(5_000), [1], [2]):
        draft.upsert(DIM_CUSTOMERS, make_df(session, DIM_CUSTOMERS, map(customer, ids)))
    fact_df = make_df(
        session, FCT_ORDERS, [order(n, get_skewed_key(n)) for n in range(60_000)]
    )
    result_df = query(fact_df, draft.read(DIM_CUSTOMERS))
    result_df.toArrow()
    assert "Join(skew=true)" in plan_of(result_df)


def test_pending_orders_with_hot_rate_key_use_skew_join(spark, plan_of):
    session = with_settings(spark, LARGE_SCALE_CONF)
    rows = [
        {"order_date": DAY, "currency": str(get_skewed_key(n))} for n in range(60_000)
    ]
    draft = Warehouse.temporary(session).draft()
    pending_df = make_df(session, PENDING_ORDERS, rows)
    draft.upsert(PENDING_ORDERS, pending_df)
    rate_keys_df = pending_df.select("order_date", "currency").distinct()
    result_df = draft.read(PENDING_ORDERS, matching=rate_keys_df)
    assert result_df.toArrow().num_rows == len(rows)
    assert "Join(skew=true)" in plan_of(result_df)


def test_only_duplicate_candidates_are_shuffled_by_order_id(spark, plan_of):
    session = with_settings(spark, LARGE_SCALE_CONF)
    classified = classify_snapshot(
        sources(session, [registration("1")], map(raw_order, "1223"))
    )
    assert rows_of(classified.valid(), "order_id") == [(1,), (3,)]
    shuffle_subplan = plan_of(classified.labelled()).partition(
        "hashpartitioning(_order_id"
    )[2]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", shuffle_subplan.partition("Exchange")[0]
    )


def test_placeholder_phone_does_not_skew_partitions(spark):
    settings = LARGE_SCALE_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    customers = [customer(n, phone=str(get_skewed_key(n))) for n in range(30_000)]
    dim_df = make_df(with_settings(spark, settings), DIM_CUSTOMERS, customers)
    edges_df = build_contact_edges(dim_df, store=lambda df: df)
    counts_df = (
        edges_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 9_999 and max(partition_sizes) < 1_000


def test_report_scans_fact_table_once_after_three_runs(spark, warehouse, plan_of):
    for amount in "123":
        orders = [
            raw_order(key, total_amount=amount) for key in ("1", f"{amount}000000000")
        ]
        run_etl(spark, sources(spark, [registration("1")], orders), warehouse.root.uri)
    session = with_settings(spark, LARGE_SCALE_CONF)
    report_df = reporting.customer_lifetime_value(session, warehouse.root.uri)
    plan = plan_of(report_df)
    assert plan.count("FileScan") == 2 and "order_id" not in plan
    assert "EqualTo(status,COMPLETED)" in plan
    assert rows_of(report_df, "historical_lifetime_value_usd") == [(9.0,)]


def test_row_level_checks_share_one_scan(spark, data_root, plan_of):
    inputs = Inputs(spark, data_root / "sf0.01")

    def count_columns_per_scan(table_name: str, run_checks, *tables) -> list[int]:
        materialize_spy = Mock(wraps=materialize)
        dfs = [
            *run_checks(*tables, materialize_spy).values(),
            *materialize_spy.call_args.args,
        ]
        plans = "".join(plan_of(df, "formatted") for df in dfs)
        schemas = re.findall(
            rf"{table_name}\.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", plans
        )
        return sorted(schema.count(":") for schema in schemas)

    assert count_columns_per_scan("raw_orders", source_findings, inputs.sources()) == [
        7
    ]
    warehouse_dfs = inputs.read_all(DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE)
    assert count_columns_per_scan("fct_orders", warehouse_findings, *warehouse_dfs) == [
        1,
        2,
        4,
    ]


def test_cube_aggregates_before_expand(spark, data_root, plan_of):
    plan = plan_of(reporting.revenue_by_month_and_currency(spark, data_root / "sf0.01"))
    assert "HashAggregate" in plan.partition("Expand")[2]


def test_report_filters_prunes_and_aggregates_before_join(spark, data_root, plan_of):
    plan = plan_of(
        reporting.customer_lifetime_value(spark, data_root / "sf0.01"), "formatted"
    )
    assert "EqualTo(status,COMPLETED)" in plan
    assert (
        "ReadSchema: struct<customer_id:bigint,status:string,usd_amount:double>" in plan
    )
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    "query", [cleaning.clean_customers, reporting.top_customers_per_cohort]
)
def test_ranking_windows_apply_group_limit_before_shuffle(
    spark, data_root, plan_of, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(query(spark, data_root / "sf0.01"))
    )


def test_small_lookups_are_broadcast_without_shuffles_or_python_udfs(
    spark, data_root, plan_of
):
    plan = plan_of(cleaning.valid_orders(spark, data_root / "sf0.01"))
    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search("hashpartitioning|Python|NestedLoop|Cartesian", plan)


def test_codegen_method_size_is_below_jit_limit(spark, data_root, plan_of):
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    data_dir = data_root / "sf0.01"
    orders = classify_snapshot(Inputs(session, data_dir).sources())
    for result_df in (
        route_rows(orders.rows, build_order_routes(orders, "run")),
        reporting.source_to_lifetime_value(session, data_dir),
        diagnostics.order_change_preview(session, data_dir),
        diagnostics.missing_rate_impact(session, data_dir),
        diagnostics.order_fault_combinations(session, data_dir),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < 8_000
