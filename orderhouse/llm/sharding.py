"""Balanced sharding that moves few rows when the corpus or the shard count changes.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (SODA 2018).
Rows on the same arc of the hash ring share a probe sequence, so allocations are planned from
per-arc row counts. Spark then assigns each row to a shard by its rank within the arc.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderhouse.functions.steps import bigint_array, lookup_step_value
from orderhouse.llm import documents
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.scratch import materialize

MAX_RING_NODES = 2**18
_MIN_PART_ROWS = 256
_CELL_KEY = ("alone", "arc", "salt")


class Cell(NamedTuple):
    """A group of rows on one arc: unique texts (``alone``) or one salt bucket of duplicates."""

    alone: int
    arc: int
    salt: int
    rows: int


class ShardAllocation(NamedTuple):
    """A range of a cell's ``rows`` from rank ``first``, mapped to a shard starting at ``slot``."""

    alone: int
    arc: int
    salt: int
    first: int
    rows: int
    shard: int
    slot: int


class HashRing:
    """A 64-bit consistent hash ring with virtual nodes. Arc ``n`` ends at node ``n``."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        if (
            min(num_shards, virtual_nodes) < 1
            or num_shards * virtual_nodes > MAX_RING_NODES
        ):
            raise ValueError(
                f"A ring has from 1 to {MAX_RING_NODES} virtual nodes in all"
            )
        nodes = sorted(
            (xxh64_intdigest(f"{shard}/{replica}".encode()) - 2**63, shard, replica)
            for shard in range(num_shards)
            for replica in range(virtual_nodes)
        )
        self.shards = num_shards
        self.points, self.owners, self.replicas = zip(*nodes)

    def arc_of(self, point: Column) -> Column:
        arc_starts = [
            (start, (i + 1) % len(self.points)) for i, start in enumerate(self.points)
        ]
        return lookup_step_value(point, [(-(2**63), 0), *arc_starts])

    def shares(self, cells: list[Cell]) -> Iterator[ShardAllocation]:
        """Allocate each cell to the next shards clockwise with remaining capacity.

        Duplicates are allocated first, so unique texts are the ones that overflow. Cells are then
        ordered by replica index, which interleaves the shards in a fixed order and tends to
        confine overflow to the same few arcs.
        """
        base_size, remainder = divmod(sum(cell.rows for cell in cells), self.shards)
        capacities = [base_size + (shard < remainder) for shard in range(self.shards)]
        loads = [0] * self.shards
        for cell in sorted(
            cells, key=lambda cell: (cell.alone, self.replicas[cell.arc], cell)
        ):
            allocated, node = 0, cell.arc
            while allocated < cell.rows:
                shard = self.owners[node]
                if num_rows := min(
                    cell.rows - allocated, capacities[shard] - loads[shard]
                ):
                    yield ShardAllocation(
                        cell.alone,
                        cell.arc,
                        cell.salt,
                        allocated,
                        num_rows,
                        shard,
                        loads[shard],
                    )
                    allocated += num_rows
                    loads[shard] += num_rows
                node = (node + 1) % len(self.owners)


def assign_shards(
    docs: DataFrame, num_shards: int, *, virtual_nodes: int = 256
) -> DataFrame:
    """Return ``doc_id, version, text_bytes, text_crc32, shard, slot`` for each row.

    Shard row counts differ by at most one, and slots are contiguous from 0. Rows are placed on the
    ring by text hash, so duplicates share a shard unless they exceed its capacity. Only the cell
    counts, at most four per virtual node, are collected to the driver.

    Null text is treated as empty. Rows with a null or duplicate ID each get their own slot.
    """
    ring = HashRing(num_shards, virtual_nodes)
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keys = docs.select(
        documents.doc_id(),
        documents.version(),
        F.length(content).cast("long").alias("text_bytes"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("point"),
    )
    with workspace(docs.sparkSession) as store:
        keys = store(keys)
        duplicate_counts = store(find_duplicate_keys(keys, ["point"], "copies"))
        # Salt large duplicate groups into buckets of roughly one arc's size to avoid task skew.
        rows_per_bucket = max(keys.count() // len(ring.points), _MIN_PART_ROWS)
        num_buckets = F.ceil(F.col("copies") / rows_per_bucket)
        cell_columns = {
            "alone": F.col("copies").isNull().cast("long"),
            "arc": ring.arc_of(F.col("point")),
            "salt": F.coalesce(F.pmod(F.xxhash64("doc_id"), num_buckets), F.lit(0)),
        }
        with_cells = store(
            lookup_join(keys, duplicate_counts, ["point"]).withColumns(cell_columns)
        )
        cells = [Cell(*row) for row in with_cells.groupBy(*_CELL_KEY).count().collect()]

        cell_window = Window.partitionBy(*_CELL_KEY).orderBy(
            "point", "doc_id", "version"
        )
        ranked = with_cells.withColumn("rank", F.row_number().over(cell_window) - 1)
        # Safe to broadcast: cells split only when a shard fills, so ring size bounds this table too.
        allocations = F.broadcast(
            _allocations_to_df(docs.sparkSession, list(ring.shares(cells)))
        )
        offset = F.col("rank") - F.col("first")
        assigned = ranked.join(allocations, list(_CELL_KEY)).filter(
            offset.between(0, F.col("rows") - 1)
        )
        shard = F.col("shard").cast("int")
        slot = (F.col("slot") + offset).alias("slot")
        return materialize(assigned.select(*keys.drop("point").columns, shard, slot))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Existing columns with those names are replaced. Rows with the same ID and text are written once
    per occurrence, and all take their other column values from one of those rows.
    """
    row_struct = F.struct("*").alias("row")
    rows = docs.drop("shard", "slot").select(
        documents.doc_id(), documents.version(), row_struct
    )
    slots = assignments.select(
        F.struct("doc_id", "version").alias("key"), "shard", "slot"
    )
    join_condition = F.expr("doc_id <=> key.doc_id AND version = key.version")
    assigned = rows.dropDuplicates(["doc_id", "version"]).join(slots, join_condition)
    ordered = assigned.select("row.*", "shard", "slot").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _allocations_to_df(
    spark: SparkSession, allocations: list[ShardAllocation]
) -> DataFrame:
    columns = (
        bigint_array([getattr(a, name) for a in allocations]).alias(name)
        for name in ShardAllocation._fields
    )
    return spark.range(1).select(F.inline(F.arrays_zip(*columns)))
