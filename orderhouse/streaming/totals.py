"""Running totals: streaming aggregations whose updated groups are upserted into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.quality.audit import rejects_per_period
from orderhouse.reports.revenue import daily_revenue
from orderhouse.schemas import Table
from orderhouse.session import with_settings
from orderhouse.streaming.sink import build_warehouse_sink
from orderhouse.warehouse.store import Warehouse

STATE_PARTITIONS = 8

DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "order_date": "date",
        "currency": "string",
        "order_count": "bigint",
        "completed_orders": "bigint",
        "revenue_usd": "double",
    },
    key=("order_date", "currency"),
)
REJECTS_PER_PERIOD = Table(
    "rejects_per_period",
    {
        "period_start": "timestamp",
        "rejection_reason": "string",
        "rejected_rows": "bigint",
        "last_seen": "timestamp",
    },
    key=("period_start", "rejection_reason"),
)


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions for reading these jobs' input streams.

    Spark keeps a state store, and writes a file, for every shuffle partition of a stream's session.
    The totals have only a few rows per day, so a count tuned for the fact table is far too high.
    """
    return with_settings(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})


def keep_daily_revenue(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain ``daily_revenue`` from a stream in which each loaded order appears exactly once."""
    return _build_totals_sink(warehouse, DAILY_REVENUE, daily_revenue(orders))


def keep_rejects_per_period(
    warehouse: Warehouse, quarantine: DataFrame
) -> DataStreamWriter:
    """Maintain ``rejects_per_period`` from a stream of quarantine rows."""
    return _build_totals_sink(
        warehouse, REJECTS_PER_PERIOD, rejects_per_period(quarantine)
    )


def _build_totals_sink(
    warehouse: Warehouse, table: Table, totals: DataFrame
) -> DataStreamWriter:
    writer = build_warehouse_sink(
        totals,
        warehouse,
        table.name,
        lambda draft, batch_df, _store: draft.upsert(table, batch_df),
    )
    return writer.outputMode("update")
