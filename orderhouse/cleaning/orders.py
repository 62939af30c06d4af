"""Data-quality rules for orders and USD conversion of valid orders."""

import logging
import threading
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderhouse.cleaning.rates import join_rate
from orderhouse.functions.money import BASE_CURRENCY, effective_rate, to_usd
from orderhouse.functions.parsing import (
    DateFormats,
    currency_code,
    exact_id,
    instant_day,
    positive_number,
)
from orderhouse.functions.rules import first_match
from orderhouse.operators.joins import (
    is_broadcastable,
    sparse_lookup_join,
    clear_partitioning,
    anti_join,
)
from orderhouse.operators.nulls import all_not_null, drop_null_rows
from orderhouse.schemas import RAW_ORDERS, ROW_NO
from orderhouse.scratch import Materializer, materialize
from orderhouse.sources.raw import conform_to_raw_schema

log = logging.getLogger(__name__)

REASON_COLUMN = "rejection_reason"
DUPLICATE_ORDER_ID = "duplicate_order_id"
CUSTOMER_NOT_FOUND = "customer_not_found"
MISSING_EXCHANGE_RATE = "missing_exchange_rate"


def get_rejection_rules() -> dict[str, Column]:
    """Map rejection reasons, in precedence order, to conditions on ``ClassifiedOrders.rows``.

    Each condition can be evaluated independently, so all of a row's violations can be listed.
    """
    order_date = F.col("_day")
    currency = F.col("_currency")
    return {
        "missing_order_id": F.col("order_id").isNull(),
        "invalid_order_id": F.col("order_id").isNotNull() & F.col("_order_id").isNull(),
        DUPLICATE_ORDER_ID: F.col("_repeated").isNotNull(),
        "missing_or_invalid_customer_id": F.col("_customer_id").isNull(),
        CUSTOMER_NOT_FOUND: F.col("_customer_id").isNotNull()
        & F.col("_known").isNull(),
        "invalid_order_date": order_date.isNull(),
        "invalid_or_nonpositive_amount": F.col("_amount").isNull(),
        "missing_currency": currency.isNull(),
        MISSING_EXCHANGE_RATE: (
            order_date.isNotNull()
            & (currency != BASE_CURRENCY)
            & F.col("_rate").isNull()
        ),
    }


@dataclass(frozen=True)
class ClassifiedOrders:
    """All source rows with their parsed values and rejection reasons, plus common views."""

    rows: DataFrame
    source_columns: list[str]

    @property
    def raw_columns(self) -> list[str]:
        """The source columns, excluding the ``row_no`` metadata column."""
        return [name for name in self.source_columns if name != ROW_NO]

    def stored(self, store: Materializer) -> "ClassifiedOrders":
        """Return a materialized copy so that views do not recompute the classification."""
        return replace(self, rows=store(self.rows))

    def fact_values(self) -> dict[str, Column]:
        """Return the fact table columns, null where parsing failed. Extra columns pass through."""
        rate = effective_rate(F.col("_currency"), F.col("_rate"))
        return {name: F.col(f"`{name}`") for name in self.raw_columns} | {
            "order_id": F.col("_order_id"),
            "customer_id": F.col("_customer_id"),
            "order_date": F.col("_day"),
            "total_amount": F.col("_amount"),
            "currency": F.col("_currency"),
            "exchange_rate_used": rate,
            "usd_amount": to_usd(F.col("_amount"), rate),
        }

    def labelled(self) -> DataFrame:
        """Return all raw rows with ``rejection_reason``, which is null for valid rows."""
        return self.rows.select(
            *(f"`{name}`" for name in self.source_columns), REASON_COLUMN
        )

    def typed(self) -> DataFrame:
        """Return all rows in the fact table schema, with their rejection reason."""
        fact_cols = (expr.alias(name) for name, expr in self.fact_values().items())
        return clear_partitioning(self.rows.select(*fact_cols, REASON_COLUMN))

    def valid(self) -> DataFrame:
        """Return the rows that pass all rules, typed and converted to USD."""
        return self.typed().filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reason."""
        return self.labelled().filter(F.col(REASON_COLUMN).isNotNull()).drop(ROW_NO)

    def lacking_rate(self) -> DataFrame:
        """Return the typed rows rejected only because of a missing exchange rate."""
        # This predicate can be pushed below the id joins, removing most of their input rows.
        is_missing_rate = F.col("_rate").isNull() & (
            F.col("_currency") != BASE_CURRENCY
        )
        candidates = replace(self, rows=self.rows.filter(is_missing_rate))
        return candidates.typed().filter(F.col(REASON_COLUMN) == MISSING_EXCHANGE_RATE)


def classify_orders(
    raw_orders: DataFrame,
    rates: DataFrame,
    customers: DataFrame | None = None,
    duplicate_ids: DataFrame | None = None,
    *,
    date_formats: DateFormats = (),
    within: Sequence[str] = (),
    store: Materializer | None = None,
) -> ClassifiedOrders:
    """Label each raw order with the first rule it violates.

    ``rates`` is a cleaned lookup table. ``customers`` has one row per known ``customer_id``; if
    omitted, every well-formed customer id is treated as known. ``duplicate_ids`` defaults to the
    ids duplicated in ``raw_orders``. ``within`` lists columns, present in all four tables, that
    identify sources to validate separately.

    Prefer materialized lookups. Spark then knows their size at planning time and avoids shuffling
    the orders for a lookup that turns out to be small enough to broadcast.

    Pass ``store`` if the orders are cheap to re-read. When ``customers`` is too large to
    broadcast, unknown customers are then identified first, and only their orders are shuffled.
    """
    raw_df = conform_to_raw_schema(raw_orders, RAW_ORDERS)
    if duplicate_ids is None:
        duplicate_ids = materialize(find_duplicate_order_ids(raw_df, within))
    orders = raw_df.withColumns(
        {
            "_order_id": exact_id(F.col("order_id")),
            "_customer_id": exact_id(F.col("customer_id")),
            "_day": instant_day(F.col("order_date"), date_formats),
            "_amount": positive_number(F.col("total_amount")),
            "_currency": currency_code(F.col("currency")),
        }
    )
    customer_keys = orders.select(*within, "_customer_id")
    orders = join_rate(orders, rates, "_day", "_currency", "_rate", within=within)
    duplicate_flags = _build_membership_flags(
        duplicate_ids, within, "order_id", "_repeated"
    )
    orders = sparse_lookup_join(orders, duplicate_flags, *within, "_order_id")
    if customers is None:
        orders = orders.withColumn("_known", F.lit(True))
    else:
        orders = _flag_known_customers(
            orders,
            customer_keys,
            _build_membership_flags(customers, within, "customer_id", "_known"),
            store,
        )
    return ClassifiedOrders(
        orders.withColumn(REASON_COLUMN, first_match(get_rejection_rules())),
        raw_df.columns,
    )


def find_duplicate_order_ids(
    raw_orders: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate order ids, compared by parsed value: ``7`` and ``007`` are the same id."""
    order_id = exact_id(F.col("order_id")).alias("order_id")
    ids = conform_to_raw_schema(raw_orders, RAW_ORDERS).select(*within, order_id)
    id_counts = ids.groupBy(ids.columns).agg(F.count("order_id").alias("copies"))
    return id_counts.filter(F.col("copies") > 1).drop("copies")


def report_rejections(labelled_df: DataFrame) -> dict[str, int]:
    """Log and return the number of rejected rows for each reason."""
    counts = dict(
        labelled_df.dropna(subset=REASON_COLUMN)
        .groupBy(REASON_COLUMN)
        .count()
        .collect()
    )
    _log_rejections(counts)
    return counts


def observe_rejections(labelled_df: DataFrame) -> DataFrame:
    """Attach an observation that logs rejection counts per reason after the first action."""
    observation = Observation()
    metrics = (
        F.count_if(F.col(REASON_COLUMN) == reason).alias(reason)
        for reason in get_rejection_rules()
    )
    observed_df = labelled_df.observe(observation, *metrics)

    def wait_and_log() -> None:
        # The session may stop before any action runs on the DataFrame.
        with suppress(Py4JError):
            _log_rejections({reason: n for reason, n in observation.get.items() if n})

    threading.Thread(target=wait_and_log, daemon=True).start()
    return observed_df


def _log_rejections(counts: Mapping[str, int]) -> None:
    if counts:
        log.warning(
            "%d order rows rejected: %s", sum(counts.values()), sorted(counts.items())
        )


def _flag_known_customers(
    orders: DataFrame,
    customer_keys: DataFrame,
    known_df: DataFrame,
    store: Materializer | None,
) -> DataFrame:
    """Add the ``_known`` flag, joining on the unknown customers instead when that is cheaper."""
    join_keys = customer_keys.columns
    if store and not is_broadcastable(known_df):
        unknown_df = store(
            anti_join(
                drop_null_rows(customer_keys, join_keys).distinct(), known_df, join_keys
            )
        )
        if unknown_df.count() < known_df.count():
            flagged_df = sparse_lookup_join(
                orders, unknown_df.withColumn("_unknown", F.lit(True)), *join_keys
            )
            is_known = all_not_null(join_keys) & F.col("_unknown").isNull()
            return flagged_df.withColumn("_known", F.when(is_known, True)).drop(
                "_unknown"
            )
    return orders.join(clear_partitioning(known_df), join_keys, "left")


def _build_membership_flags(
    df: DataFrame, within: Sequence[str], id_col: str, flag_col: str
) -> DataFrame:
    return df.select(
        *within, F.col(id_col).alias(f"_{id_col}"), F.lit(True).alias(flag_col)
    )
