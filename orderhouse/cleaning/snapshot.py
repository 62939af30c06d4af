"""Clean a full snapshot, validating its orders against its own customers and rates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderhouse.cleaning.customers import clean_customers, customer_ids
from orderhouse.cleaning.orders import (
    ClassifiedOrders,
    classify_orders,
    find_duplicate_order_ids,
)
from orderhouse.cleaning.rates import latest_rates, rate_lookup
from orderhouse.concurrency import run_concurrently
from orderhouse.scratch import materialize
from orderhouse.sources.files import spread
from orderhouse.sources.raw import Sources


def clean_snapshot(
    sources: Sources, date_formats: Sequence[str] = ()
) -> tuple[DataFrame, ClassifiedOrders]:
    """Return the cleaned customers and classified orders. Raises on duplicate rate keys."""
    return _classify(sources, date_formats, clean_customers, rate_lookup)


def classify_snapshot(
    sources: Sources,
    date_formats: Sequence[str] = (),
    *,
    allow_duplicate_rates: bool = False
) -> ClassifiedOrders:
    """Classify the snapshot's orders, using customer ids rather than the full dimension.

    ``allow_duplicate_rates`` uses the latest rate per key, so a broken feed can be investigated.
    """
    prepare_rates = latest_rates if allow_duplicate_rates else rate_lookup
    _, orders = _classify(sources, date_formats, customer_ids, prepare_rates)
    return orders


def _classify(
    sources: Sources,
    date_formats: Sequence[str],
    prepare_customers: Callable[..., DataFrame],
    prepare_rates: Callable[..., DataFrame],
) -> tuple[DataFrame, ClassifiedOrders]:
    rates, customers, duplicate_ids = run_concurrently(
        sources.orders.sparkSession,
        lambda: prepare_rates(sources.rates, date_formats=date_formats),
        lambda: materialize(prepare_customers(sources.customers, date_formats)),
        lambda: materialize(find_duplicate_order_ids(sources.orders)),
    )
    orders = spread(sources.orders)
    return customers, classify_orders(
        orders,
        rates,
        customers,
        duplicate_ids,
        date_formats=date_formats,
        store=materialize,
    )
