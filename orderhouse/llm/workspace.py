"""Scratch storage for an operator's intermediate results."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderhouse.scratch import ScratchDir, Materializer

# A materialized step is never recomputed, so its shuffle files can be deleted once it is written.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GC_INTERVAL_SECONDS = 5


class _Steps(ScratchDir):
    """Scratch directory that triggers periodic JVM GC, as Spark only frees broadcasts after GC."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._collected_at = time.monotonic()

    def store(self, df: DataFrame) -> DataFrame:
        stored_df = super().store(df)
        if time.monotonic() - self._collected_at > _GC_INTERVAL_SECONDS:
            df.sparkSession._jvm.System.gc()
            self._collected_at = time.monotonic()
        return stored_df


@contextmanager
def workspace(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage, safe from executor loss.

    Intermediate results are deleted on exit, so the final result must be materialized separately.
    ``settings`` override the session config for the duration of the block.
    """
    settings = {_SHUFFLE_CLEANUP_CONF: "true", **(settings or {})}
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        _configure(spark, settings)
        with _Steps(spark) as scratch:
            yield scratch.store
    finally:
        _configure(spark, original_settings)


def _configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
