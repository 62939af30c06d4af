"""Write detailed data quality findings and summarize their counts per check."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.concurrency import run_concurrently
from orderhouse.operators.joins import union_all
from orderhouse.sources.files import table_path


def summarize_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Count the findings for each check, including checks with no findings."""
    return union_all(
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("findings"))
        for name, df in findings.items()
    )


def write_findings(findings: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each check's findings to ``<output_dir>/<check>.parquet`` and summarize those files."""
    spark = next(iter(findings.values())).sparkSession

    def write_and_reload(name: str) -> DataFrame:
        path = table_path(output_dir, name, "parquet")
        findings[name].write.parquet(path)
        return spark.read.schema(findings[name].schema).parquet(path)

    reloaded = run_concurrently(
        spark, *(partial(write_and_reload, name) for name in findings)
    )
    return summarize_findings(dict(zip(findings, reloaded)))
