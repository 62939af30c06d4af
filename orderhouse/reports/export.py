"""Export the lifetime value report to sorted CSV files and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.parsing import empty_to_null
from orderhouse.operators.running import with_preceding_aggregates
from orderhouse.reports.lifetime_value import (
    LIFETIME_VALUE,
    LTV_COLUMN,
    lifetime_value_report,
)
from orderhouse.sources.files import read_csv, write_files


def export_report(dimension: DataFrame, fact: DataFrame, path: str) -> None:
    """Write the report to a new directory, range-partitioned so that file names follow the sort order.

    Amounts have two decimal places. Empty names are written as nulls, since spreadsheets cannot
    distinguish the two.
    """
    customers = dimension.withColumn("full_name", empty_to_null(F.col("full_name")))
    fixed_point = F.col(LTV_COLUMN).try_cast("decimal(38,2)").cast("string")
    formatted_ltv = F.coalesce(fixed_point, F.col(LTV_COLUMN).cast("string"))
    write_files(
        lifetime_value_report(customers, fact).withColumn(LTV_COLUMN, formatted_ltv),
        path,
        "csv",
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, adding each record's position across all files as ``record_no``."""
    file_name = F.col("_metadata.file_name")
    records = read_csv(spark, path, LIFETIME_VALUE).select(
        "*",
        F.struct(F.length(file_name), file_name).alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    )
    indexed_records = with_preceding_aggregates(
        records,
        {"_before": (F.sum, F.lit(1).cast("bigint"))},
        blocks=[F.col("_file")],
        order=[F.col("_position")],
    )
    record_no = F.zeroifnull("_before") + 1
    return indexed_records.select(record_no.alias("record_no"), *LIFETIME_VALUE.columns)
