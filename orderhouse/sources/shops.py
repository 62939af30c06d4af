"""Read per-shop databases in parallel, isolating failures to the affected database."""

import sqlite3
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderhouse.operators.joins import lookup_join
from orderhouse.schemas import ROW_NO, SOURCE_TABLES
from orderhouse.scratch import ScratchDir
from orderhouse.sources.extract import SOURCE_VIEWS
from orderhouse.sources.files import spread
from orderhouse.sources.raw import COLUMN_ALIASES, Sources
from orderhouse.sources.sqlite import (
    get_column_names,
    connect,
    iter_databases,
    iter_view_batches,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DB_ID = "db_id"
DATE_FORMATS = "date_formats"
_SUMMARY = "summary"
_SOURCE_NAMES = {name: alias for alias, name in COLUMN_ALIASES.items()}
_SUMMARY_COLUMNS = {
    "read_error": "string",
    "extra_columns": "array<string>",
    "has_status": "boolean",
    "source_customers": "bigint",
    "source_orders": "bigint",
}


class ShopExtract(NamedTuple):
    """One summary row per database, and the raw rows of all readable databases.

    A summary has either a ``read_error``, or the ``extra_columns`` and row counts of the customers
    and orders, and whether the orders have a status column. Each raw row has its ``db_id``, its
    position in its view as ``row_no``, and its database's ``date_formats``.
    """

    summaries: DataFrame
    sources: Sources


class _ViewSpec(NamedTuple):
    name: str
    columns: dict[str, str]
    required: set[str]


def read_shops(databases: DataFrame, scratch: ScratchDir) -> ShopExtract:
    """Read the three views of every database in one pass, and stage the rows in ``scratch``.

    A database is readable only if it is a complete SQLite file whose views have the required
    columns and can be read in full.
    """
    spark = databases.sparkSession
    views = []
    for table in SOURCE_TABLES:
        names = {
            _SOURCE_NAMES.get(name, name): name
            for name in table.columns
            if name != ROW_NO
        }
        views.append(
            _ViewSpec(
                SOURCE_VIEWS[table.name], names, names.keys() - set(table.optional)
            )
        )
    columns = {"view": "string", DB_ID: "bigint"} | _SUMMARY_COLUMNS
    columns |= {
        name: dtype for table in SOURCE_TABLES for name, dtype in table.columns.items()
    }
    schema = StructType.fromDDL(", ".join(map(" ".join, columns.items())))
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_id, source in iter_databases(batches):
            for view, batch in _read_shop(source, views):
                data = {
                    "view": pa.repeat(view, len(batch)),
                    DB_ID: pa.repeat(db_id, len(batch)),
                }
                data |= dict(zip(batch.schema.names, batch.columns))
                arrays = [
                    data.get(name, pa.nulls(len(batch))) for name in arrow_schema.names
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    path = (scratch / "shops").uri
    spread(databases).mapInArrow(read_partition, schema).write.parquet(
        path, partitionBy="view"
    )
    staged_df = spark.read.schema(schema).parquet(path)
    summaries = staged_df.where(F.col("view") == _SUMMARY).select(
        DB_ID, *_SUMMARY_COLUMNS
    )
    readable_dbs = summaries.where(F.isnull("read_error"))
    declared_formats = databases.select(DB_ID, DATE_FORMATS)
    formats = scratch.store(declared_formats.join(readable_dbs, DB_ID, "left_semi"))

    def get_view_rows(view: _ViewSpec) -> DataFrame:
        df = staged_df.where(F.col("view") == view.name)
        return lookup_join(
            df.select(DB_ID, ROW_NO, *view.columns.values()), formats, [DB_ID], "inner"
        )

    return ShopExtract(summaries, Sources(*map(get_view_rows, views)))


def _read_shop(
    source: str | bytes | None, views: list[_ViewSpec]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each view's record batches, then a summary that reports whether the read succeeded."""
    headers, row_counts = [], []
    try:
        with connect(source) as conn:
            for view in views:
                headers.append(get_column_names(conn, view.name) or [])
                if missing := view.required - set(headers[-1]):
                    raise sqlite3.DatabaseError(
                        f"{view.name} lacks columns {sorted(missing)}"
                    )
                row_counts.append(0)
                for positions, arrays in iter_view_batches(
                    conn, view.name, [*view.columns]
                ):
                    row_counts[-1] += len(positions)
                    names = [ROW_NO, *view.columns.values()]
                    yield view.name, pa.record_batch(
                        [positions, *arrays.values()], names
                    )
    except (sqlite3.Error, UnicodeDecodeError) as error:
        summary = {"read_error": f"Unreadable database: {error}"}
    else:
        pairs = zip(headers[:2], (view.columns for view in views))
        summary = {
            "extra_columns": [
                c for actual, expected in pairs for c in actual if c not in expected
            ],
            "has_status": "status" in headers[1],
            "source_customers": row_counts[0],
            "source_orders": row_counts[1],
        }
    yield _SUMMARY, pa.RecordBatch.from_pylist([summary])
