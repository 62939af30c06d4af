"""Resolve and read the input tables for queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from orderhouse.cleaning.orders import ClassifiedOrders
from orderhouse.cleaning.rates import latest_rates, usable_rates
from orderhouse.cleaning.snapshot import classify_snapshot
from orderhouse.concurrency import run_concurrently
from orderhouse.operators.joins import union_all
from orderhouse.schemas import ALL_TABLES, SOURCE_TABLES, Table
from orderhouse.scratch import materialize, create_scratch_path
from orderhouse.sources import files, sqlite
from orderhouse.sources.extract import SOURCE_VIEWS, with_retries
from orderhouse.sources.raw import Sources, conform_to_raw_schema
from orderhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class Locations:
    """Input table locations and the formats used to parse their non-ISO raw dates."""

    names: Sequence[str]
    date_formats: Sequence[str] = ()


DataDir = str | PathLike | Sequence[str] | Locations


class Inputs:
    """Reader that resolves each table to the first location containing it.

    A location is a directory of table files, a warehouse or a SQLite database. All reads from
    a warehouse are pinned to the same snapshot version.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        if not isinstance(data_dir, Locations):
            data_dir = Locations(
                [data_dir] if isinstance(data_dir, str | PathLike) else data_dir
            )
        self.spark = spark
        self.date_formats = data_dir.date_formats
        self._names = [str(path) for path in data_dir.names]
        self._places = [
            (
                _SqliteSource(spark, path)
                if sqlite.is_database(path)
                else _Folder(spark, path)
            )
            for path in self._names
        ]

    def has(self, table: Table) -> bool:
        return any(source.has(table) for source in self._places)

    def tables(self) -> list[Table]:
        """List the available standard tables and all published warehouse tables."""
        published = (
            table for source in self._places for table in source.published_tables()
        )
        return list(
            {t.name: t for t in (*published, *filter(self.has, ALL_TABLES))}.values()
        )

    def read(self, table: Table) -> DataFrame:
        return self._place_of(table).read(table)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Like ``read``, but without enforcing the table schema on Parquet files."""
        path = self._place_of(table).parquet_path(table)
        return self.spark.read.parquet(path) if path else self.read(table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def sources(self) -> Sources:
        return Sources(*self.read_all(*SOURCE_TABLES))

    def classified_orders(
        self, *, allow_duplicate_rates: bool = False
    ) -> ClassifiedOrders:
        return classify_snapshot(
            self.sources(),
            self.date_formats,
            allow_duplicate_rates=allow_duplicate_rates,
        )

    def usable_rates(self, *feeds: Table) -> DataFrame:
        return usable_rates(
            union_all(self.read_all(*feeds), pad=True), self.date_formats
        )

    def latest_rates(self, *feeds: Table) -> DataFrame:
        return latest_rates(*self.read_all(*feeds), date_formats=self.date_formats)

    def writable_copy(self, *tables: Table, location: str | None = None) -> Warehouse:
        """Create a warehouse seeded with the given tables, in scratch space by default.

        Parquet files are referenced instead of copied, which is safe because no job modifies them.
        """
        warehouse = Warehouse(self.spark, location or create_scratch_path(self.spark))
        draft = warehouse.draft()
        if draft.tables():
            raise FileExistsError(f"{warehouse.root.uri} already holds a warehouse")
        for table, df in zip(tables, self.read_all(*tables)):
            path = self._place_of(table).parquet_path(table)
            if path and set(df.dtypes) <= table.columns.items():
                draft.adopt(table, path)
            else:
                draft.overwrite(table, table.known_columns(df))
        draft.publish()
        return warehouse

    def _place_of(self, table: Table) -> "_Folder | _Database":
        for source in self._places:
            if source.has(table):
                return source
        raise FileNotFoundError(f"No table {table.name} in {', '.join(self._names)}")


class _Folder:
    """Reader for a directory containing a warehouse, standalone table files, or both."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._published = Warehouse(spark, folder).snapshot()

    def has(self, table: Table) -> bool:
        return self._published.has(table) or self._format(table) is not None

    def read(self, table: Table) -> DataFrame:
        if self._published.has(table):
            return self._published.read(table)
        return conform_to_raw_schema(
            files.read_table(self._spark, self._folder, table), table
        )

    def parquet_path(self, table: Table) -> str | None:
        if self._published.has(table) or self._format(table) != "parquet":
            return None
        return files.table_path(self._folder, table.name, "parquet")

    def published_tables(self) -> list[Table]:
        return list(self._published.tables().values())

    def _format(self, table: Table) -> str | None:
        return files.detect_format(self._spark, self._folder, table.name)


class _SqliteSource:
    """Reader for SQLite files containing the source views or same-named warehouse tables."""

    def __init__(self, spark: SparkSession, pattern: str):
        self._files = with_retries(partial(sqlite.database_files, spark, pattern))

    def has(self, table: Table) -> bool:
        """Return whether any file has the table. If one lacks it, ``read`` fails and names it."""
        view = SOURCE_VIEWS.get(table.name, table.name)
        return any(
            with_retries(partial(sqlite.view_headers, self._files, view)).values()
        )

    def read(self, table: Table) -> DataFrame:
        view = SOURCE_VIEWS.get(table.name, table.name)
        # Materialize because Spark cannot size a database read and would assume it is small.
        raw_df = with_retries(
            lambda: materialize(sqlite.read_view(self._files, view, table))
        )
        if table.name in SOURCE_VIEWS:
            return conform_to_raw_schema(raw_df, table)
        return table.project(raw_df)

    def parquet_path(self, table: Table) -> None:
        return None

    def published_tables(self) -> list[Table]:
        return []
