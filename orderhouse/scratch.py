"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderhouse.filesystem import TemporaryFolder

Materializer = Callable[[DataFrame], DataFrame]


class ScratchDir(TemporaryFolder):
    """A temporary folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating lineage and providing size statistics."""
        path = f"{self.uri}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``ScratchDir.store``, keeping them readable until the application ends."""
    return ScratchDir(rows.sparkSession).store(rows)


def create_scratch_path(spark: SparkSession) -> str:
    """Return the URI of an empty shared directory that lasts until the application ends."""
    return ScratchDir(spark).uri


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderhouse-"))
    return sc.getCheckpointDir()
