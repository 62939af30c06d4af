"""An auditable order warehouse on Spark: clean, validate, load and report."""

from orderhouse.cleaning.customers import clean_customers
from orderhouse.cleaning.orders import ClassifiedOrders, classify_orders
from orderhouse.cleaning.rates import clean_rates
from orderhouse.reports.lifetime_value import lifetime_value_report
from orderhouse.session import build_session
from orderhouse.sources.extract import extract
from orderhouse.sources.raw import Sources
from orderhouse.warehouse.etl import run_etl
from orderhouse.warehouse.loader import Batch, load
from orderhouse.warehouse.store import Warehouse

__all__ = [
    "Batch",
    "ClassifiedOrders",
    "Sources",
    "Warehouse",
    "build_session",
    "classify_orders",
    "clean_customers",
    "clean_rates",
    "extract",
    "lifetime_value_report",
    "load",
    "run_etl",
]
