"""Queries over the operational databases of separate shops."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators.joins import lookup_join
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.quality.freshness import check_shop_freshness
from orderhouse.schemas import DIM_CUSTOMERS, FCT_ORDERS, SOURCE_DATABASES
from orderhouse.scratch import ScratchDir
from orderhouse.sources.shops import read_shops
from orderhouse.warehouse.consolidation import consolidate
from orderhouse.warehouse.store import Warehouse

CHECK_DAY = date(2026, 1, 1)


def source_freshness(
    spark: SparkSession, data_dir: DataDir, check_day: date = CHECK_DAY
) -> DataFrame:
    """Flag shop databases that are unreadable or whose orders or rates lag by over three days."""
    databases = Inputs(spark, data_dir).read(SOURCE_DATABASES)
    return check_shop_freshness(read_shops(databases, ScratchDir(spark)), check_day)


def etl_from_databases(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load all shop databases into a new warehouse and return its orders joined to customers."""
    warehouse = Warehouse.temporary(spark)
    consolidate(warehouse, Inputs(spark, data_dir).read(SOURCE_DATABASES))
    snapshot = warehouse.snapshot()
    joined = lookup_join(
        snapshot.read(FCT_ORDERS), snapshot.read(DIM_CUSTOMERS), ["customer_id"]
    )
    return joined.select(*FCT_ORDERS.columns, "full_name", "email", "signup_date")
