"""Read views from SQLite databases. Each is scanned once, read-only, by a single task.

Databases are passed as DataFrame rows with a ``db_id`` and either the ``path`` of a file accessible
from every node, or the file's bytes as ``content``.
"""

import glob
import math
import sqlite3
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.schemas import ROW_NO, Table
from orderhouse.sources.raw import find_column_aliases

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIXES = (".db", ".sqlite", ".sqlite3")
_ROWS_PER_BATCH = 20_000
_ROW_NUMBERS_PER_DATABASE = 2**36
# The two file header bytes that indicate the journal mode: rollback journal or write-ahead log.
_JOURNAL_MODE = slice(18, 20)
_ROLLBACK = b"\x01\x01"
_WRITE_AHEAD = b"\x02\x02"


def is_database(location: str) -> bool:
    return (
        location.endswith(SUFFIXES)
        and not Path(location).is_dir()
        and "://" not in location
    )


def database_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a path or glob pattern, one per partition, numbered in path order."""
    if not (paths := sorted(str(Path(path).resolve()) for path in glob.glob(pattern))):
        raise FileNotFoundError(f"No database at {pattern}")
    path = F.split(F.lit("\0".join(paths)), "\0")[F.col("db_id")]
    return (
        spark.range(len(paths), numPartitions=len(paths))
        .toDF("db_id")
        .withColumn("path", path)
    )


def view_headers(databases: DataFrame, view: str) -> dict[str, list[str] | None]:
    """Return the view's distinct column lists (``None`` if absent), keyed by a sample database."""

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_id, source in iter_databases(batches):
            with connect(source) as conn:
                columns = pa.array(
                    [get_column_names(conn, view)], pa.list_(pa.string())
                )
            name = source if isinstance(source, str) else f"database {db_id}"
            yield pa.record_batch({"name": [name], "columns": columns})

    headers = databases.mapInArrow(read_headers, "name string, columns array<string>")
    distinct_headers = headers.groupBy("columns").agg(F.min("name").alias("name"))
    return dict(sorted(distinct_headers.select("name", "columns").collect()))


def read_view(databases: DataFrame, view: str, table: Table) -> DataFrame:
    """Union a view across all databases. A missing required column raises, naming the database.

    SQLite allows mixed types in a column, so all values are read as strings. Optional and extra
    columns are null for databases without them. If a view has no ``row_no``, one is generated from
    ``db_id`` and the row position, which requires ``db_id`` to be below 2^27.
    """
    columns = {ROW_NO: "bigint"}
    for name, header in view_headers(databases, view).items():
        if header is None:
            raise FileNotFoundError(f"No view {view} in {name}")
        table.check_present(
            [*header, *find_column_aliases(header, table).values()], f"{view} in {name}"
        )
        columns = dict.fromkeys([*columns, *header], "string") | columns

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for db_id, source in iter_databases(batches):
            with connect(source) as conn:
                has_row_no = ROW_NO in get_column_names(conn, view)
                for positions, arrays in iter_view_batches(conn, view, list(columns)):
                    row_no = pa.array(positions + db_id * _ROW_NUMBERS_PER_DATABASE)
                    arrays[ROW_NO] = (
                        arrays[ROW_NO].cast(pa.int64()) if has_row_no else row_no
                    )
                    yield pa.record_batch(arrays)

    return databases.mapInArrow(read_partition, Table(view, columns).ddl)


def iter_databases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str | bytes | None]]:
    """Yield each database's id and its path or content. Runs on executors."""
    for batch in batches:
        sources = batch["content" if "content" in batch.schema.names else "path"]
        yield from zip(
            batch["db_id"].to_pylist(), (source.as_py() for source in sources)
        )


@contextmanager
def connect(source: str | bytes | None) -> Iterator[sqlite3.Connection]:
    """Open a path read-only, or an in-memory copy of a file's bytes, raising if it is truncated."""
    if isinstance(source, str):
        with closing(
            sqlite3.connect(f"{Path(source).as_uri()}?mode=ro", uri=True)
        ) as conn:
            yield conn
        return
    if not source:
        raise sqlite3.DatabaseError("the file is missing or empty")
    content = bytearray(source)
    if content[_JOURNAL_MODE] == _WRITE_AHEAD:
        content[_JOURNAL_MODE] = _ROLLBACK
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(content)
        (expected_size,) = conn.execute(
            "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
        ).fetchone()
        if len(content) < expected_size:
            raise sqlite3.DatabaseError("the file is cut off")
        yield conn


def get_column_names(conn: sqlite3.Connection, view: str) -> list[str] | None:
    cursor = conn.execute("SELECT name FROM pragma_table_xinfo(?)", [view])
    return [name for (name,) in cursor] or None


def iter_view_batches(
    conn: sqlite3.Connection, view: str, columns: Sequence[str]
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield batches in view order: 1-based row positions and the given columns as string arrays."""
    cursor = conn.execute(f"SELECT * FROM `{view.replace('`', '``')}`")
    position = 1
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        values = dict(zip((name for name, *_ in cursor.description), zip(*rows)))
        arrays = {
            name: _to_string_array(values.get(name, [None] * len(rows)))
            for name in columns
        }
        yield np.arange(position, position + len(rows)), arrays
        position += len(rows)


def _to_string_array(values: Sequence) -> pa.Array:
    if set(map(type, values)) - {type(None)} in (set(), {str}, {int}):
        return pa.array(values).cast(pa.string())
    return pa.array(
        [v if type(v) is str else _format_number(v) for v in values], pa.string()
    )


def _format_number(value: object) -> str | None:
    """Format as the shortest round-trip decimal with no exponent. Blobs and infinities are null."""
    if isinstance(value, float) and math.isfinite(value):
        return np.format_float_positional(value, trim="0")
    return str(value) if isinstance(value, int) else None
