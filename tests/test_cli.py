"""End-to-end CLI tests, from source ingestion to reporting."""

import json
import shutil

import pytest

from orderhouse.cli import main
from orderhouse.plans.catalog import QUERIES
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, RUN_LOG, SOURCE_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.builders import DAY, raw_order, registration, write_parquet
from tests.support import rows_of
from tests.test_sources import create_database


def cli_succeeds(*arguments) -> bool:
    return main([str(argument) for argument in arguments]) == 0


def test_list_prints_every_query_with_description(capsys):
    assert cli_succeeds("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_warehouse_workflow_end_to_end(spark, warehouse, tmp_path, capsys):
    data_dir = tmp_path / "data"
    target_args = ("--warehouse", warehouse.root.uri)
    write_edge_case_tables(data_dir)
    assert cli_succeeds("adopt", "--data", data_dir, *target_args)
    assert not cli_succeeds("adopt", "--data", data_dir, *target_args)
    assert cli_succeeds(
        "run", "--source", data_dir, "--run-id", "nightly", *target_args
    )
    assert json.loads(capsys.readouterr().out)["source_orders"] == 500
    for command in ("consolidate", "load-batches", "replay-quarantine", "restate"):
        assert cli_succeeds(command, "--data", data_dir, *target_args)

    assert cli_succeeds("unused-folders", *target_args)
    unused_folders = capsys.readouterr().out.splitlines()
    assert unused_folders and all(
        folder.startswith(target_args[1]) for folder in unused_folders
    )
    assert not set(unused_folders) & set(warehouse.snapshot().folders(FCT_ORDERS))

    output = tmp_path / "findings"
    assert cli_succeeds(
        "query", "validate_warehouse", "--data", target_args[1], "--output", output
    )
    assert len(list(output.glob("*.parquet"))) == 7
    statement = "SELECT status FROM etl_run_log WHERE run_id = 'nightly'"
    assert cli_succeeds("sql", statement, "--data", target_args[1], data_dir)
    assert "success" in capsys.readouterr().out


def test_date_format_and_partitioning_are_configurable(spark, warehouse, tmp_path):
    orders = [raw_order(key, order_date="01/01/2023") for key in ("1", "2")]
    registrations = [registration("1", signup_date="31/12/2022")]
    for table, rows in zip(SOURCE_TABLES, (registrations, orders, [])):
        write_parquet(tmp_path / f"{table.name}.parquet", table, rows)
    target_args = ("--warehouse", warehouse.root.uri)
    date_args = ("--date-format", "dd/MM/yyyy")
    assert cli_succeeds(
        "init", "--ids-per-range", 1, *target_args
    ) and not cli_succeeds("init", *target_args)
    assert cli_succeeds("run", "--source", tmp_path, *date_args, *target_args)
    assert len(warehouse.snapshot().folders(FCT_ORDERS)) == 2

    data_args = ("--data", tmp_path, target_args[1])
    output_args = ("--output", tmp_path / "out")
    assert cli_succeeds(
        "query", "order_change_preview", *data_args, *date_args, *output_args
    )
    preview = spark.read.parquet(str(tmp_path / "out/order_change_preview.parquet"))
    assert rows_of(preview, "action") == [("unchanged",)] * 2


def test_run_fails_on_missing_source(spark, warehouse, tmp_path):
    assert not cli_succeeds(
        "run", "--source", tmp_path / "shop.db", "--warehouse", warehouse.root.uri
    )


def test_adopt_imports_sqlite_warehouse(spark, warehouse, tmp_path):
    legacy_db = create_database(
        tmp_path / "old.db",
        f"""
        CREATE TABLE dim_customers ({", ".join(DIM_CUSTOMERS.columns)});
        CREATE TABLE fct_orders ({", ".join(FCT_ORDERS.columns)});
        CREATE TABLE etl_run_log ({", ".join(RUN_LOG.columns)});
        INSERT INTO fct_orders VALUES (1, 2, '2023-01-01', 0.1, 'EUR', NULL, 2.0, 0.2);
        INSERT INTO etl_run_log (run_id, started_at) VALUES ('a', '2023-01-01T08:00:00.5+00:00');
        """,
    )
    assert cli_succeeds("adopt", "--data", legacy_db, "--warehouse", warehouse.root.uri)
    assert rows_of(warehouse.read(FCT_ORDERS)) == [
        (1, 2, DAY, 0.1, "EUR", None, 2.0, 0.2)
    ]
    assert (
        rows_of(warehouse.read(RUN_LOG), "started_at")[0][0].timestamp() == 1672560000.5
    )


@pytest.mark.parametrize(
    ("job", "kept_table"),
    [
        ("customers", "dim_customers"),
        ("orders", "fct_orders"),
        ("order-changes", "etl_quarantine"),
        ("lifetime-values", "fct_orders"),
        ("late-rates", "waiting_orders"),
        ("daily-revenue", "daily_revenue"),
        ("rejects", "rejects_per_period"),
    ],
)
def test_stream_ingests_available_inbox_files(
    spark, warehouse, tmp_path, capsys, job, kept_table
):
    data_dir = tmp_path / "data"
    inbox = tmp_path / "inbox"
    location = warehouse.root.uri
    write_edge_case_tables(data_dir)
    for file in data_dir.iterdir():
        (inbox / file.stem).mkdir(parents=True)
        shutil.copy(file, inbox / file.stem)
    assert cli_succeeds(
        "stream", job, "--inbox", inbox, "--data", data_dir, "--warehouse", location
    )
    assert cli_succeeds(
        "sql", f"SELECT count(*) > 0 FROM {kept_table}", "--data", location
    )
    assert "true" in capsys.readouterr().out
