"""Exactly-once delivery of micro-batches to a warehouse."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.schemas import Table
from orderhouse.scratch import ScratchDir, Materializer
from orderhouse.warehouse.store import Draft, Snapshot, Warehouse

# Writes one micro-batch to a draft. Any intermediate data it materializes is cleaned up afterwards.
BatchHandler = Callable[[Draft, DataFrame, Materializer], None]


def build_warehouse_sink(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Apply ``handler`` to each micro-batch, and commit its changes together with the batch id.

    After a crash Spark replays the last micro-batch, and the committed id shows whether it was
    already applied. The checkpoint is stored inside the warehouse to keep the two together.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        last_batch_id = draft.progress.get(name, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"Checkpoint {name} offers batch {batch_id} after batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # A stateful query must still run the batch, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchDir(warehouse.spark) as scratch:
            handler(draft, batch_df, scratch.store)
        draft.progress[name] = batch_id
        draft.publish()

    checkpoint = warehouse.root / f"_checkpoints/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint.uri).foreachBatch(
        commit_batch
    )


def micro_batch_run_id() -> str:
    """Generate a run id for the rows that a micro-batch quarantines."""
    return f"stream-{uuid.uuid4()}"


def filter_newer_versions(
    snapshot: Snapshot, table: Table, incoming: DataFrame, *version_columns: str
) -> DataFrame:
    """Return rows with a new key or version. ``incoming`` must be materialized, one row per key."""
    existing = snapshot.read(table, matching=incoming.select(*table.key))
    versions = existing.select(*table.key, F.struct(*version_columns).alias("_stored"))
    return (
        incoming.join(versions, list(table.key), "left")
        .filter(
            F.col("_stored").isNull() | (F.struct(*version_columns) > F.col("_stored"))
        )
        .drop("_stored")
    )
