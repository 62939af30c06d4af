"""Extract the source snapshot from a directory, SQLite databases or a JDBC source."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderhouse.concurrency import run_concurrently
from orderhouse.errors import DataError
from orderhouse.schemas import SOURCE_TABLES, Table
from orderhouse.scratch import Materializer, materialize
from orderhouse.sources import files, sqlite
from orderhouse.sources.jdbc import read_jdbc_view
from orderhouse.sources.raw import Sources, conform_to_raw_schema

log = logging.getLogger(__name__)

# Maps each source table to the view that exposes it in the operational database.
SOURCE_VIEWS = {
    "raw_customers": "vw_raw_customers",
    "raw_orders": "vw_raw_orders",
    "exchange_rates": "vw_exchange_rates",
}
RETRIES = 2
RETRY_DELAY_SECONDS = 2.0


def extract(
    spark: SparkSession,
    source: str | DataFrame,
    *,
    jdbc_options: Mapping | None = None,
    store: Materializer = materialize,
) -> Sources:
    """Read raw customers, orders and exchange rates without modifying them, retrying on failure.

    ``source`` is a JDBC URL, a SQLite file, a glob pattern matching SQLite files, a DataFrame of
    SQLite databases, or a directory containing the three tables as Parquet, CSV or JSON Lines.

    Jobs scan a source several times, so database views are materialized to shared storage. This
    reduces database load and ensures that every scan and retried task sees the same rows.
    """

    def read_source_table(table: Table) -> DataFrame:
        view = SOURCE_VIEWS[table.name]
        if isinstance(source, DataFrame):
            df = sqlite.read_view(source, view, table)
        elif source.startswith("jdbc:"):
            df = read_jdbc_view(spark, source, view, jdbc_options)
        elif sqlite.is_database(source):
            df = sqlite.read_view(sqlite.database_files(spark, source), view, table)
        else:
            return conform_to_raw_schema(files.read_table(spark, source, table), table)
        return store(conform_to_raw_schema(df, table))

    readers = (
        partial(with_retries, partial(read_source_table, table))
        for table in SOURCE_TABLES
    )
    return Sources(*run_concurrently(spark, *readers))


def with_retries[T](attempt: Callable[[], T]) -> T:
    """Call ``attempt``, retrying with a fixed delay on any error except ``DataError``."""
    for _ in range(RETRIES):
        try:
            return attempt()
        except DataError:
            raise
        except Exception as error:
            log.warning("Reading a source failed and will be tried again: %s", error)
            time.sleep(RETRY_DELAY_SECONDS)
    return attempt()
