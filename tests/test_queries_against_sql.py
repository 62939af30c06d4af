"""Run every query on sample, edge-case, tiny and empty tables.

Results are compared with DuckDB for queries that have reference SQL.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from orderhouse.plans.catalog import QUERIES
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql

# Approximate queries, models, iterative algorithms and SQLite readers are tested separately.
QUERIES_WITHOUT_SQL = {
    "amount_outlier_limits",
    "approx_active_customers",
    "approx_frequent_keys",
    "approx_order_value_quantiles",
    "approx_source_cardinality",
    "buyer_outlook",
    "customer_segments",
    "etl_from_databases",
    "inspect_warehouse",
    "linked_customer_accounts",
    "predict_customer_value",
    "predict_order_cancellation",
    "predict_repeat_purchase",
    "source_freshness",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Submit the selected comparisons to a thread pool and yield their futures by test name.

    Queries on small tables spend most of their time waiting, so several run concurrently.
    """
    data_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "tiny", "empty")
    }
    data_dirs["supplied"] = data_root / "sf0.001"
    write_edge_case_tables(data_dirs["awkward"])
    write_edge_case_tables(data_dirs["tiny"], max_rows=4)
    write_edge_case_tables(data_dirs["empty"], max_rows=0)

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, str(data_dirs[tables]))
        if name in QUERIES_WITHOUT_SQL:
            result_df.collect()
        else:
            assert_matches_sql(result_df, get_reference_sql(name), data_dirs[tables])

    selected = [
        item for item in request.session.items if item.originalname == "test_query"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(check_query, **item.callspec.params)
            for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["supplied", "awkward", "tiny", "empty"])
def test_query(request, outcomes, name, tables):
    outcomes[request.node.name].result()


def test_only_listed_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL
