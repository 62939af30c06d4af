"""Test sketch-based queries against exact results on the largest sample data and on edge cases."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderhouse.plans import profiling, reporting
from orderhouse.quality.estimates import estimate_frequent_values
from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, data_root, tmp_path):
    if request.param == "supplied":
        return data_root / "sf0.1"
    write_edge_case_tables(tmp_path)
    return tmp_path


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def completed(folder, key: str, value: str) -> dict:
    sql = f"SELECT {key}, list({value}) FROM fct_orders WHERE status = 'COMPLETED' GROUP BY 1"
    return dict(connect_duckdb(folder).sql(sql).fetchall())


def test_source_cardinality(spark, folder):
    rows = profiling.approx_source_cardinality(spark, folder).collect()
    conn = connect_duckdb(folder)
    assert len(rows) == 14
    for table, column, non_null_count, estimate in rows:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((exact_non_null, exact_distinct),) = conn.sql(sql).fetchall()
        assert (non_null_count, estimate) == (
            exact_non_null,
            approx_count(exact_distinct),
        )


def test_frequent_keys(spark, folder):
    rows = profiling.approx_frequent_keys(spark, folder).collect()
    for column in ("order_id", "customer_id"):
        key_rows = (
            connect_duckdb(folder).sql(f"SELECT {column} FROM raw_orders").fetchall()
        )
        counts, total = Counter(key for (key,) in key_rows if key is not None), len(
            key_rows
        )
        estimates = {key: estimate for name, key, estimate in rows if name == column}
        assert {
            key for key, n in counts.items() if n >= 0.002 * total
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert counts[key] >= 0.001 * total
            assert abs(estimate - counts[key]) <= 0.0005 * total


def test_frequent_values_near_threshold_in_high_cardinality_column(spark):
    id_col = F.col("id")
    key_col = (
        F.when(id_col < 2_000, "early")
        .when(id_col % 499 == 0, "spread out")
        .when(id_col % 1_003 == 0, "too rare")
        .when(id_col % 7 > 0, id_col.cast("string"))
    )
    df = spark.range(1_000_000, numPartitions=12).select(key_col.alias("key"))
    counts = dict(
        df.groupBy("key").count().filter("count >= 2000 AND key IS NOT NULL").collect()
    )
    estimates = {
        key: estimate
        for _, key, estimate in estimate_frequent_values(df, ["key"]).collect()
    }
    assert len(counts) == 2 and estimates == pytest.approx(counts, abs=500)


def test_order_value_quantiles(spark, folder):
    amounts_by_month = completed(
        folder, "strftime(order_date, '%Y-%m')", "usd_amount ORDER BY usd_amount"
    )
    rows = reporting.approx_order_value_quantiles(spark, folder).collect()
    assert {row.order_month: row.completed_orders for row in rows} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts_by_month[month]
            assert (
                bisect_left(amounts_by_month[month], estimate)
                <= (quantile + 0.002) * count
            )
            assert (
                bisect_right(amounts_by_month[month], estimate)
                >= (quantile - 0.002) * count
            )


def test_active_customers(spark, folder):
    ids_by_day = completed(folder, "order_date", "customer_id")
    cumulative_ids = set()
    rows = sorted(reporting.approx_active_customers(spark, folder).collect())
    assert [row.order_date for row in rows] == sorted(ids_by_day)
    for day, *metrics in rows:
        cumulative_ids.update(ids_by_day[day])
        rolling_ids = set().union(
            *(ids_by_day.get(day - timedelta(lag), ()) for lag in range(30))
        )
        customer_sets = (set(ids_by_day[day]), rolling_ids, cumulative_ids)
        assert metrics == [
            len(ids_by_day[day]),
            *(approx_count(len(ids)) for ids in customer_sets),
        ]
