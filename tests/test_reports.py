"""What a comparison of rows cannot show: order, files written beside a result, missing tables."""

import csv
import json

import pyarrow.parquet as pq

from orderhouse.plans import auditing, cleaning, profiling, reporting
from orderhouse.quality.findings import summarize_findings
from orderhouse.quality.validation import warehouse_findings
from orderhouse.reports.export import export_report, read_export
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE, Table
from orderhouse.session import with_settings
from tests.awkward_tables import NAMES, write_edge_case_tables
from tests.builders import customer, make_df, order, write_parquet
from tests.support import connect_duckdb, rows_of


def test_multi_file_export_is_sorted_in_filename_order(spark, tmp_path):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    customers = [customer(n, full_name=NAMES[n % len(NAMES)]) for n in range(200)]
    orders = [order(n, n, usd=float(n % 7)) for n in range(150)]
    path = tmp_path / "report"
    dim_df = make_df(session, DIM_CUSTOMERS, customers)
    fact_df = make_df(session, FCT_ORDERS, orders)
    export_report(dim_df, fact_df, str(path))

    files, records = sorted(path.glob("*.csv")), []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (int(r["customer_id"]), r["full_name"])
                for r in csv.DictReader(csv_file)
            ]
    ranked_ids = sorted(range(200), key=lambda n: (-(n % 7) if n < 150 else 0, n))
    assert len(files) > 1
    assert records == [(n, customers[n]["full_name"] or "") for n in ranked_ids]
    exported_rows = rows_of(read_export(session, str(path)), "record_no", "customer_id")
    assert exported_rows == list(enumerate(ranked_ids, 1))


def test_queries_preserve_schema_when_source_lacks_status(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    orders_path = tmp_path / "raw_orders.parquet"
    pq.write_table(pq.read_table(orders_path).drop_columns("status"), orders_path)
    for query in (cleaning.classify_orders, cleaning.valid_orders):
        assert set(rows_of(query(spark, tmp_path), "status")) == {(None,)}
    report_df = reporting.source_to_lifetime_value(spark, tmp_path)
    assert set(rows_of(report_df, "completed_orders")) == {(0,)}


def test_audit_reports_are_sorted(spark, data_root):
    runs = auditing.run_history(spark, data_root / "sf0.01").collect()
    assert [run.run_no for run in runs] == list(range(1, len(runs) + 1))
    counts = [
        n
        for _, n in auditing.quarantine_by_reason(spark, data_root / "sf0.01").collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_written_findings_match_summary_counts(spark, data_root, tmp_path):
    for check in (profiling.profile_sources, auditing.validate_warehouse):
        output_dir = tmp_path / check.__name__
        summary = check(spark, data_root / "sf0.01", str(output_dir)).collect()
        conn = connect_duckdb(output_dir)
        for name, finding_count in summary:
            assert conn.sql(f"SELECT count(*) FROM {name}").fetchall() == [
                (finding_count,)
            ]


def test_validation_detects_duplicate_keys(spark):
    dim_df = make_df(spark, DIM_CUSTOMERS, [customer(1)] * 3)
    fact_df = make_df(
        spark, FCT_ORDERS, [order(1), order(1, 2), order(2), order(2, usd=0.0)]
    )
    findings = warehouse_findings(dim_df, fact_df, make_df(spark, QUARANTINE))
    assert dict(rows_of(summarize_findings(findings))) == {
        "orphan_orders": 1,
        "duplicate_customer_ids": 1,
        "duplicate_order_ids": 2,
        "invalid_order_amounts": 1,
        "invalid_usd_calculations": 0,
        "quarantine_runs": 0,
    }


def test_inventory_reports_schema_drift_and_missing_tables(spark, tmp_path):
    drifted_table = Table("dim_customers", {"customer_id": "bigint", "phone": "double"})
    write_parquet(tmp_path / "dim_customers.parquet", drifted_table, [customer(1)])
    inventory = rows_of(auditing.warehouse_inventory(spark, tmp_path))
    assert ("dim_customers", "phone", 2, "double", 1) in inventory
    assert ("fct_orders", None, None, "missing table", None) in inventory


def test_inspection_previews_first_rows_of_each_table(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    preview = rows_of(auditing.inspect_warehouse(spark, tmp_path))
    conn = connect_duckdb(tmp_path)
    for section, sql in {
        "recent_runs": "FROM etl_run_log ORDER BY finished_at DESC NULLS LAST, run_id LIMIT 10",
        "quarantine": "FROM etl_quarantine ORDER BY 1 LIMIT 15",
        "customers": "FROM dim_customers ORDER BY 1 LIMIT 5",
        "orders": "FROM fct_orders ORDER BY 1 LIMIT 10",
    }.items():
        items, expected = [item for item in preview if item[0] == section], conn.sql(
            sql
        )
        assert [item[1:3] for item in items] == [
            (n, str(row[0])) for n, row in enumerate(expected.fetchall(), 1)
        ]
        assert all(list(json.loads(item[3])) == expected.columns for item in items)
