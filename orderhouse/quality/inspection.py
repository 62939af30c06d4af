"""Inspect a warehouse's table schemas, sample rows and control totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions.money import sum_usd
from orderhouse.operators.joins import union_all
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, QUARANTINE, RUN_LOG
from orderhouse.warehouse.runs import SUCCESS
from orderhouse.warehouse.store import Snapshot

MISSING_TABLE = "missing table"


def describe_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return one row per column, with its data type and the table's row count.

    A table passed as ``None`` produces a single row with ``data_type`` set to ``MISSING_TABLE``.
    """

    def describe_table(name: str, df: DataFrame | None) -> DataFrame:
        if df is None:
            row_count_df = spark.range(1).select(
                F.lit(None).cast("bigint").alias("row_count")
            )
            columns = [_build_column_metadata(None, None, MISSING_TABLE)]
        else:
            row_count_df = df.agg(F.count("*").alias("row_count"))
            columns = [
                _build_column_metadata(column, position, sql_type.removesuffix("_ntz"))
                for position, (column, sql_type) in enumerate(df.dtypes, start=1)
            ]
        table_name = F.lit(name).alias("table_name")
        return row_count_df.select(table_name, F.inline(F.array(*columns)), "row_count")

    return union_all(describe_table(name, df) for name, df in tables.items())


def preview_warehouse(
    dim_customers: DataFrame,
    fct_orders: DataFrame,
    quarantine: DataFrame,
    run_log: DataFrame,
) -> DataFrame:
    """Return the latest runs and the first rows of the other tables, each serialized as JSON."""
    sections = [
        ("recent_runs", run_log, 10, [F.desc("finished_at"), F.col("run_id")]),
        ("quarantine", quarantine, 15, [F.col("quarantine_id")]),
        ("customers", dim_customers, 5, [F.col("customer_id")]),
        ("orders", fct_orders, 10, [F.col("order_id")]),
    ]
    return union_all(_build_preview_section(*section) for section in sections)


def compute_warehouse_totals(snapshot: Snapshot) -> DataFrame:
    """Return one row of control totals for comparing a warehouse before and after a job."""
    row_count = F.count("*")
    usd_total = sum_usd(F.col("usd_amount"))
    success_count = F.count_if(F.col("status") == SUCCESS)
    table_totals = [
        snapshot.read(DIM_CUSTOMERS).agg(row_count.alias("dim_rows")),
        snapshot.read(FCT_ORDERS).agg(
            row_count.alias("fact_rows"), usd_total.alias("usd_total")
        ),
        snapshot.read(QUARANTINE).agg(row_count.alias("quarantine_rows")),
        snapshot.read(RUN_LOG).agg(success_count.alias("successful_runs")),
    ]
    columns = (
        "dim_rows",
        "fact_rows",
        "quarantine_rows",
        "successful_runs",
        "usd_total",
    )
    return union_all(table_totals, pad=True).agg(
        *(F.max(name).alias(name) for name in columns)
    )


def _build_preview_section(
    title: str, df: DataFrame, limit: int, order_by: list[Column]
) -> DataFrame:
    preview = df.orderBy(*order_by).limit(limit)
    return preview.select(
        F.lit(title).alias("section"),
        F.row_number().over(Window.orderBy(*order_by)).alias("item_no"),
        F.col(df.columns[0]).cast("string").alias("record_key"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
            "record_text"
        ),
    )


def _build_column_metadata(
    name: str | None, position: int | None, sql_type: str
) -> Column:
    return F.struct(
        F.lit(name).cast("string").alias("column_name"),
        F.lit(position).cast("int").alias("column_no"),
        F.lit(sql_type).alias("data_type"),
    )
