"""Test block-wise windows, connected components and sigma clipping against brute-force versions."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from orderhouse.functions.steps import lookup_step_value
from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import split_by_bloom_filter
from orderhouse.operators.running import with_preceding_aggregates
from orderhouse.plans.inputs import Inputs
from orderhouse.quality.outliers import compute_outlier_bounds
from orderhouse.reports.lifetime_value import compute_running_ltv
from orderhouse.reports.linked_accounts import find_linked_accounts
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderhouse.scratch import materialize
from tests.awkward_tables import write_edge_case_tables
from tests.builders import DAY, make_df, order
from tests.support import assert_same_rows, rows_of


def get_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return components


def test_preceding_aggregates_are_independent_of_block_partitioning(spark):
    rng = random.Random(0)
    keys = ["a", "a", "b", None]
    rows = [(rng.choice(keys), n, rng.randint(-9, 9)) for n in range(-99, 99)]
    expected = []
    for key, position, _ in rows:
        earlier = [v for k, p, v in rows if k == key and p < position]
        expected.append(
            (position, sum(earlier) if earlier else None, max(earlier, default=None))
        )

    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    for blocks in ([], [F.shiftright("position", 5), F.shiftright("position", 2)]):
        result_df = with_preceding_aggregates(
            df, aggregates, group=["key"], blocks=blocks, order=[F.col("position")]
        )
        assert rows_of(result_df, "position", "total", "peak") == expected


def test_splitting_skewed_customers_preserves_running_ltv(spark):
    rng = random.Random(0)
    orders = [
        order(
            rng.choice([0, 2**20, 2**53, -(2**41)]) + n,
            rng.choice([1, 1, 2, rng.randint(3, 40)]),
            rng.randint(-500, 9_000) / 100,
            order_date=DAY + timedelta(rng.choice([0, 0, 1, 40])),
        )
        for n in range(400)
    ]
    df = make_df(spark, FCT_ORDERS, orders)
    assert rows_of(compute_running_ltv(df, orders_per_task=20)) == rows_of(
        compute_running_ltv(df)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_lookup_step_value(spark, size):
    steps = [(2**60 + 3 * n, n) for n in range(size)]
    df = spark.range(2**60 - 2, 2**60 + 30).select(
        "id", lookup_step_value(F.col("id"), steps)
    )
    for position, value in df.collect():
        assert value == max(
            (v for start, v in steps if start <= position), default=None
        )


@pytest.mark.parametrize(
    ("graph", "most_writes"),
    [(list(pairwise(range(400))), 35), ([(1_000, n) for n in range(2_000, 4_000)], 6)],
    ids=["chain", "hub"],
)
def test_connected_components_converge_in_few_iterations(spark, graph, most_writes):
    edges = [*graph, (-5, 2**62), (2**62, -5)]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    edges_df = spark.createDataFrame([*edges, (7_000, 7_000)], "a bigint, b bigint")
    assert get_connected_components(
        connected_components(edges_df, materialize_spy).collect()
    ) == get_connected_components(edges)
    assert len(materialized_dfs) <= most_writes


@pytest.mark.parametrize("tables", ["awkward", "supplied"])
def test_find_linked_accounts(spark, data_root, tmp_path, tables):
    write_edge_case_tables(tmp_path)
    data_dir = tmp_path if tables == "awkward" else data_root / "sf0.01"
    dim_df, fact_df = Inputs(spark, data_dir).read_all(DIM_CUSTOMERS, FCT_ORDERS)
    edges, spend_by_id = [], defaultdict(float)
    for row in dim_df.collect():
        edges.append((row.customer_id, row.customer_id))
        keys = [
            k
            for k in ("email", "phone")
            if row[k] not in (None, "", "unknown@domain.com")
        ]
        edges += [(row.customer_id, (key, row[key])) for key in keys]
    for row in fact_df.filter("status = 'COMPLETED'").collect():
        spend_by_id[row.customer_id] += row.usd_amount

    expected = []
    for node, component in get_connected_components(edges).items():
        if isinstance(node, int):
            ids = [member for member in component if isinstance(member, int)]
            expected.append(
                (node, min(ids), len(ids), round(sum(spend_by_id[n] for n in ids), 2))
            )
    assert_same_rows(rows_of(find_linked_accounts(dim_df, fact_df)), expected)


def compute_sigma_clipped_stats(amounts: list[float]) -> tuple:
    log_amounts = [math.log(amount) for amount in amounts]
    while True:
        mean, max_deviation = statistics.mean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [value for value in log_amounts if abs(value - mean) <= max_deviation]
        if len(inliers) == len(log_amounts):
            bounds = math.exp(mean - max_deviation), math.exp(mean + max_deviation)
            return len(inliers), len(amounts) - len(inliers), *bounds
        log_amounts = inliers


def test_outlier_bounds_match_reference_sigma_clipping(spark, data_root):
    cases = {
        "equal": [0.1] * 7,
        "single": [3.0, 0.0, -4.0],
        "none": [-1.0],
        "peeled": [19.99] * 40 + [2e3, 1e9, 1e60, 1e-200],
        "close": [1e9, 1e9 + 0.01, 1e9 + 0.02],
    }
    orders = [
        order(0, usd=usd, currency=name)
        for name, amounts in cases.items()
        for usd in amounts
    ]
    sample_df = Inputs(spark, data_root / "sf0.01").read(FCT_ORDERS)
    fact_df = sample_df.union(make_df(spark, FCT_ORDERS, orders))
    by_currency = defaultdict(list)
    for currency, amount in rows_of(
        fact_df.filter("total_amount > 0"), "currency", "total_amount"
    ):
        by_currency[currency].append(amount)
    expected = [
        (currency, *compute_sigma_clipped_stats(amounts))
        for currency, amounts in by_currency.items()
    ]
    assert_same_rows(rows_of(compute_outlier_bounds(fact_df)), expected)


def test_amount_on_boundary_is_not_an_outlier(spark):
    fact_df = make_df(
        spark, FCT_ORDERS, [order(n, usd=50.0 if n else 7.3) for n in range(10)]
    )
    assert rows_of(
        compute_outlier_bounds(fact_df), "kept_orders", "outlier_orders"
    ) == [(10, 0)]


@pytest.mark.parametrize(("filter_words", "most_hits"), [(2**20, 1_010), (4, 20_000)])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, monkeypatch, filter_words, most_hits
):
    monkeypatch.setattr("orderhouse.operators.joins.FILTER_WORDS", filter_words)
    df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 20 = 0")
    hits_df, misses_df = split_by_bloom_filter(df, keys_df, "id")
    assert rows_of(hits_df.union(misses_df)) == rows_of(df)
    assert (
        set(rows_of(keys_df)) <= set(rows_of(hits_df)) and hits_df.count() <= most_hits
    )
