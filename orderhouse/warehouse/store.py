"""Parquet table storage with atomic multi-table commits.

A job writes its changed partitions to new folders, then publishes a small pointer file (a
manifest) listing the current folders of every table. Readers use the latest pointer, so they see
all of a job's output or none of it. Each table is read with a plain scan of its folders::

    <warehouse>/fct_orders/<write>/key_partition=<n>/part-*.parquet
    <warehouse>/_published/<number>.json
"""

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.filesystem import Location
from orderhouse.operators.joins import (
    is_broadcastable,
    lookup_join,
    bloom_anti_join,
    union_all,
    anti_join,
)
from orderhouse.operators.keys import find_changed_keys, upsert
from orderhouse.schemas import Table
from orderhouse.scratch import ScratchDir, create_scratch_path
from orderhouse.warehouse.partitioning import Partitioning

PARTITION_COLUMN = "key_partition"
# Skip the shuffle on write if doing so increases the file count by at most this factor.
_MAX_FILE_RATIO = 4


class Warehouse:
    """The tables at one location. Supports a single writer and any number of concurrent readers.

    ``partitioning`` applies only to a new warehouse; an existing one keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self.root = Location(spark, location)
        self.pointers = self.root / "_published"
        self._partitioning = partitioning

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts until the application ends."""
        return cls(spark, create_scratch_path(spark))

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest published version, isolated from later writes."""
        return Snapshot(self, self._newest_pointer())

    def draft(self) -> "Draft":
        """Return an isolated view of the tables that can be modified and then published."""
        return Draft(self, self._newest_pointer())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed jobs and rewrites.

        They are safe to delete while no job or reader is running.
        """
        snapshot, unused = self.snapshot(), []
        for table in snapshot.tables().values():
            used, table_dir = set(snapshot.folders(table)), self.root / table.name
            for write_dir in (table_dir / name for name in table_dir.names()):
                folders = [
                    f"{write_dir.uri}/{name}" for name in _list_partitions(write_dir)
                ]
                unused += [
                    folder
                    for folder in folders or [write_dir.uri]
                    if folder not in used
                ]
        return unused

    def _newest_pointer(self) -> dict:
        if latest_name := self.pointers.last_name("*.json"):
            return json.loads((self.pointers / latest_name).read_text())
        return {
            "number": 0,
            "partitioning": self._partitioning,
            "tables": {},
            "progress": {},
        }


class Snapshot:
    """A view of all tables as of one pointer. A table that was never written reads as empty."""

    def __init__(self, warehouse: Warehouse, pointer: dict):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._pointer = pointer
        self._partitioning = Partitioning(*pointer["partitioning"])

    @property
    def progress(self) -> dict[str, int]:
        """Counters that are published with the tables, such as each stream's last micro-batch."""
        return self._pointer["progress"]

    def tables(self) -> dict[str, Table]:
        entries = list(self._pointer["tables"].items())
        return {name: Table(name, entry["columns"]) for name, entry in entries}

    def has(self, table: Table) -> bool:
        return table.name in self._pointer["tables"]

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's folders, optionally only those that may hold the given partitions."""
        return [self._uri(folder) for folder in self._listed(table, partitions)]

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on all columns of ``matching``.

        ``matching`` should be materialized and must include the first key column, which is used
        for partition pruning.
        """
        if matching is None or not self._listed(table):
            return self._scan(table)
        df = self.read_partitions(table, matching)
        return lookup_join(df, matching, matching.columns, "left_semi").select(
            *table.columns
        )

    def read_partitions(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read all rows in the partitions that the materialized ``keys`` map to."""
        return self._scan(
            table, self._partitions_of(table, keys) if self._listed(table) else None
        )

    def _listed(self, table: Table, partitions: Collection[int] | None = None) -> dict:
        """Map each folder to its partition number, or to ``None`` if it may hold any key."""
        folders = (
            self._pointer["tables"][table.name]["folders"] if self.has(table) else {}
        )
        if partitions is None:
            return dict(folders)
        return {
            folder: n for folder, n in folders.items() if n is None or n in partitions
        }

    def _partitions_of(self, table: Table, df: DataFrame) -> set[int]:
        return {
            n for (n,) in df.select(self._partitioning.of(table)).distinct().collect()
        }

    def _scan(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        if folders := self.folders(table, partitions):
            return self.spark.read.schema(table.ddl).parquet(*folders)
        return table.empty(self.spark)

    def _uri(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self._warehouse.root.uri}/{folder}"


class Draft(Snapshot):
    """Uncommitted changes, private until ``publish``. Safe to share with one thread per table."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        empty_entry = {"columns": table.columns, "folders": {}}
        if (
            self._pointer["tables"].setdefault(table.name, empty_entry)["columns"]
            != table.columns
        ):
            raise ValueError(f"{table.name} is stored with other columns")

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table. The first upsert partitions a copy."""
        self._swap(table, self._listed(table), {Location(self.spark, path).uri: None})

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self._swap(table, self._listed(table), self._write(table, [df]))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys, if the table has any, are known to be new. Scans keys twice."""
        unclustered, clustered = (
            ([], [df]) if self._is_grouped(table, df) else ([df], [])
        )
        self._swap(table, {}, self._write(table, unclustered, clustered))

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        removed: DataFrame | None = None,
        *,
        all_changed: bool = False,
    ) -> None:
        """Upsert ``updates`` by key and delete the ``removed`` keys.

        Only partitions with changed rows are rewritten. Keys must be unique and non-null. Optional
        columns missing from ``updates`` keep their existing values. Both DataFrames are scanned
        several times, so they should be materialized. Set ``all_changed`` to skip change detection
        when every incoming row is known to be new or modified.
        """
        updates = table.conform(updates).select(updates.columns)
        key = list(table.key)
        if not self._listed(table):
            self.append(table, updates)
            return
        removed = (
            updates.select(key).limit(0) if removed is None else removed.select(key)
        )
        partitions = self._partitions_of(table, updates.select(key).union(removed))
        if partitions and not all_changed and None not in self._listed(table).values():
            changed_keys = find_changed_keys(
                self._scan(table, partitions), updates, key
            )
            partitions = self._partitions_of(table, changed_keys.union(removed))
        if partitions:
            updates = updates.filter(self._partitioning.of(table).isin(partitions))
            new_folders = self._write_merged(
                table, self._scan(table, partitions), updates, removed
            )
            self._swap(table, self._listed(table, partitions), new_folders)

    def publish(self) -> None:
        """Commit atomically. Pointers are never overwritten, so a conflicting writer fails."""
        self._pointer["number"] += 1
        pointer_file = self._warehouse.pointers / f"{self._pointer['number']:012d}.json"
        pointer_file.create_text(json.dumps(self._pointer, indent=2))

    def _swap(self, table: Table, old: dict, new: dict) -> None:
        self.create(table)
        unchanged = {
            folder: n for folder, n in self._listed(table).items() if folder not in old
        }
        self._pointer["tables"][table.name]["folders"] = unchanged | new

    def _write_merged(
        self, table: Table, existing: DataFrame, updates: DataFrame, removed: DataFrame
    ) -> dict:
        key = list(table.key)
        if len(updates.columns) < len(table.columns) or is_broadcastable(
            existing.unionByName(updates)
        ):
            return self._write(
                table, [upsert(anti_join(existing, removed, key), updates, key)]
            )
        with ScratchDir(self.spark) as scratch:
            retained = bloom_anti_join(
                existing, updates.select(key).union(removed), scratch.store
            )
            unclustered, clustered = [retained.moved], []
            (clustered if self._is_grouped(table, existing) else unclustered).append(
                retained.in_place
            )
            (clustered if self._is_grouped(table, updates) else unclustered).append(
                updates
            )
            return self._write(table, unclustered, clustered)

    def _is_grouped(self, table: Table, df: DataFrame) -> bool:
        """Return whether ``df`` is large and clustered, with few table partitions per task."""
        if not table.key or is_broadcastable(df):
            return False
        task_partitions = table.conform(df).select(
            self._partitioning.of(table).alias(PARTITION_COLUMN),
            F.spark_partition_id().alias("task"),
        )
        agg_exprs = F.count("*").alias("files"), F.max("task").alias("last")
        stats = (
            task_partitions.distinct()
            .groupBy(PARTITION_COLUMN)
            .agg(*agg_exprs)
            .collect()
        )
        num_tasks = max((row.last + 1 for row in stats), default=0)
        return sum(row.files for row in stats) <= _MAX_FILE_RATIO * (
            num_tasks + len(stats)
        )

    def _write(
        self,
        table: Table,
        unclustered: Sequence[DataFrame],
        clustered: Sequence[DataFrame] = (),
    ) -> dict:
        """Write rows to a new folder, shuffling only the ``unclustered`` inputs by partition."""
        folder = (
            f"{table.name}/{self._pointer['number'] + 1:012d}-{uuid.uuid4().hex[:12]}"
        )
        target = self._warehouse.root / folder
        if not table.key:
            union_all(map(table.conform, [*unclustered, *clustered])).write.parquet(
                target.uri
            )
            return {folder: None}

        def with_partition(df: DataFrame) -> DataFrame:
            return table.conform(df).withColumn(
                PARTITION_COLUMN, self._partitioning.of(table)
            )

        dfs = list(map(with_partition, clustered))
        if unclustered:
            # Rebalance to write few files per partition and split any too large for one task.
            dfs.append(
                union_all(map(with_partition, unclustered)).hint(
                    "rebalance", PARTITION_COLUMN
                )
            )
        sorted_df = union_all(dfs).sortWithinPartitions(PARTITION_COLUMN, *table.order)
        sorted_df.write.parquet(target.uri, partitionBy=PARTITION_COLUMN)
        return {
            f"{folder}/{name}": int(name.split("=")[1])
            for name in _list_partitions(target)
        }


def _list_partitions(write_dir: Location) -> list[str]:
    return [
        name for name in write_dir.names() if name.startswith(f"{PARTITION_COLUMN}=")
    ]
