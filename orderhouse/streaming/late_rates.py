"""Match orders that have no exchange rate against a stream of late-arriving rates.

A stream-stream join cannot do this: it needs a bound on lateness, and cannot retract a
conversion when its rate is corrected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.cleaning.rates import RATE_COLUMNS, RATE_KEY, join_rate, usable_rates
from orderhouse.functions.money import BASE_CURRENCY, to_usd
from orderhouse.functions.parsing import currency_code, instant_day, positive_number
from orderhouse.operators.joins import anti_join
from orderhouse.operators.keys import get_latest_per_key
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.schemas import ROW_NO, Table
from orderhouse.scratch import Materializer, materialize
from orderhouse.streaming.sink import filter_newer_versions, build_warehouse_sink
from orderhouse.warehouse.store import Draft, Warehouse

_RATE_JOIN_KEYS = ("order_date", "currency")

RECEIVED_RATES = Table(
    "received_rates",
    {"rate_date": "date", "currency_key": "string", "rate": "double", ROW_NO: "bigint"},
    key=RATE_KEY,
)
PENDING_ORDERS = Table(
    "waiting_orders",
    {
        ROW_NO: "bigint",
        "order_date": "date",
        "currency": "string",
        "total_amount": "double",
        "late_rate": "double",
        "usd_amount": "double",
    },
    key=(*_RATE_JOIN_KEYS, ROW_NO),
)


def keep_waiting_orders(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    late_rates: DataFrame,
    raw_rates: DataFrame,
    *,
    date_formats: Sequence[str] = (),
) -> DataStreamWriter:
    """Store orders that have no static rate, and convert them at the latest late-arriving rate.

    Both streams are unioned into one query so that a single checkpoint covers orders and rates.
    """
    pending = _find_orders_missing_rate(raw_orders, raw_rates, date_formats)
    rates = usable_rates(late_rates, date_formats).select(*RATE_COLUMNS, ROW_NO)
    events = pending.unionByName(rates, allowMissingColumns=True)

    def process_batch(draft: Draft, batch_df: DataFrame, store: Materializer) -> None:
        batch_df = store(batch_df)
        is_rate = F.col("rate").isNotNull()
        latest = get_latest_per_key(
            batch_df.filter(is_rate).select(rates.columns), RATE_KEY, [ROW_NO]
        )
        rate_updates = store(
            filter_newer_versions(draft, RECEIVED_RATES, latest, ROW_NO)
        )
        draft.upsert(RECEIVED_RATES, rate_updates)

        affected = draft.read(
            PENDING_ORDERS,
            matching=rate_updates.select(*RATE_KEY).toDF(*_RATE_JOIN_KEYS),
        )
        new_orders = batch_df.filter(~is_rate).select(pending.columns)
        orders = store(
            new_orders.unionByName(affected.select(pending.columns)).distinct()
        )
        dates = orders.select("order_date").distinct().toDF("rate_date")
        joined = join_rate(
            orders, draft.read(RECEIVED_RATES, dates), *_RATE_JOIN_KEYS, "late_rate"
        )
        usd_amount = to_usd(F.col("total_amount"), F.col("late_rate"))
        draft.upsert(PENDING_ORDERS, store(joined.withColumn("usd_amount", usd_amount)))

    return build_warehouse_sink(events, warehouse, "late_rates", process_batch)


def _find_orders_missing_rate(
    raw_orders: DataFrame, raw_rates: DataFrame, formats: Sequence[str]
) -> DataFrame:
    parsed = raw_orders.select(
        ROW_NO,
        instant_day(F.col("order_date"), formats).alias("order_date"),
        currency_code(F.col("currency")).alias("currency"),
        positive_number(F.col("total_amount")).alias("total_amount"),
    )
    fx_orders = drop_null_rows(
        parsed.filter(F.col("currency") != BASE_CURRENCY), parsed.columns
    )
    rate_keys = (
        usable_rates(raw_rates, formats)
        .select(*RATE_KEY)
        .distinct()
        .toDF(*_RATE_JOIN_KEYS)
    )
    return anti_join(fx_orders, materialize(rate_keys), _RATE_JOIN_KEYS)
