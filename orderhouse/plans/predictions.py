"""Queries that train a model on the order fact table and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.models import buyers
from orderhouse.models.cancellation import cancellation_risks
from orderhouse.models.segments import segment_buyers
from orderhouse.plans.inputs import DataDir, Inputs
from orderhouse.schemas import FCT_ORDERS


def predict_customer_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each buyer's spend in the last 180 days of data from their earlier orders."""
    return buyers.spending_forecasts(Inputs(spark, data_dir).read(FCT_ORDERS))


def predict_repeat_purchase(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each buyer's repurchase probability in the data's last 180 days from prior orders."""
    return buyers.repeat_probabilities(Inputs(spark, data_dir).read(FCT_ORDERS))


def buyer_outlook(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast each buyer's repurchase probability and spend for the next 180 days."""
    return buyers.buyer_outlook(Inputs(spark, data_dir).read(FCT_ORDERS))


def predict_order_cancellation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score cancellation risk for pending orders and for a test set of settled orders."""
    return cancellation_risks(Inputs(spark, data_dir).read(FCT_ORDERS))


def customer_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(Inputs(spark, data_dir).read(FCT_ORDERS))
