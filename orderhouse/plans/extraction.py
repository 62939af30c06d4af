"""Queries that convert the source snapshot between file formats."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.concurrency import run_concurrently
from orderhouse.operators.joins import union_all
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality.profiling import compute_text_control_totals
from orderhouse.schemas import SOURCE_TABLES, Table
from orderhouse.scratch import create_scratch_path
from orderhouse.sources.files import read_table, table_path, write_files


def extract_source_files(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export the sources as CSV and JSON Lines, read them back, and return control totals."""
    output_dir = output_dir or create_scratch_path(spark)

    def export_with_totals(
        file_format: str, source: tuple[Table, DataFrame]
    ) -> DataFrame:
        (table, df), format_dir = source, f"{output_dir}/{file_format}"
        write_files(df, table_path(format_dir, table.name, file_format), file_format)
        totals = compute_text_control_totals(
            read_table(spark, format_dir, table), table
        )
        return totals.select(F.lit(file_format).alias("file_format"), "*")

    sources = zip(SOURCE_TABLES, Inputs(spark, data_dir).sources())
    tasks = (
        partial(export_with_totals, *args) for args in product(("csv", "json"), sources)
    )
    return union_all(run_concurrently(spark, *tasks))
