"""Read Parquet files as a stream, and replay static tables as such streams."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.concurrency import run_concurrently
from orderhouse.filesystem import Location
from orderhouse.schemas import Table
from orderhouse.scratch import ScratchDir
from orderhouse.sources.files import spread

DEFAULT_INCREMENTS = 3


def read_feed(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's schema."""
    return spark.readStream.schema(table.ddl).parquet(
        directory, recursiveFileLookup=True
    )


def replay_as_stream(
    job: Callable[..., DataStreamWriter],
    *inputs: tuple[Table, DataFrame],
    num_batches: int = DEFAULT_INCREMENTS,
    inbox: str | None = None,
) -> None:
    """Backfill by replaying whole tables through a streaming job, with one stream per table.

    Rows are assigned to batches round-robin, so they arrive out of order. The job stops after each
    batch and resumes from its checkpoint for the next. A checkpoint is tied to its source
    directory, so specify ``inbox`` to send more data to the same job later.
    """
    spark = inputs[0][1].sparkSession
    with ScratchDir(spark) as scratch:
        staging = scratch / "outbox"
        feeds = Location(spark, inbox) if inbox else scratch / "inbox"

        def stage_batches(table: Table, df: DataFrame) -> None:
            batched = spread(df).withColumn(
                "turn", F.monotonically_increasing_id() % num_batches
            )
            batched.write.parquet((staging / table.name).uri, partitionBy="turn")

        def open_feed(table: Table) -> DataFrame:
            (feeds / table.name).make_folder()
            return read_feed(spark, (feeds / table.name).uri, table)

        build_writer = partial(job, *(open_feed(table) for table, _ in inputs))
        writer, *_ = run_concurrently(
            spark, build_writer, *(partial(stage_batches, *args) for args in inputs)
        )
        for batch_index in range(num_batches):
            for table, _ in inputs:
                batch_dir = staging / f"{table.name}/turn={batch_index}"
                if batch_dir.exists():
                    batch_dir.move_to(feeds / f"{table.name}/{uuid.uuid4().hex}")
            writer.trigger(availableNow=True).start().awaitTermination()
