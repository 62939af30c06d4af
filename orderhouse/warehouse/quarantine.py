"""Write rejected orders to the quarantine table and parse their raw values from its payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import REASON_COLUMN
from orderhouse.functions.parsing import exact_id
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.operators.running import assign_row_numbers
from orderhouse.schemas import QUARANTINE, RAW_ORDERS, ROW_NO
from orderhouse.scratch import ScratchDir
from orderhouse.warehouse.runs import now
from orderhouse.warehouse.store import Draft

ORDER_RECORD = "order"
_ID_COLUMN = "quarantine_id"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_VALUE_END = r"(?=\s*+[,}\]])"
_UNQUOTED_VALUE = r'"\s*+:\s*+[-\dN]'
# Each match resumes where the last ended and consumes whole strings, so it never starts inside one.
_UP_TO_NAN = rf'\G((?:[^"N]++|{_JSON_STRING})*+)NaN'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)({_JSON_NUMBER}){_VALUE_END}'


def build_entry_columns(
    raw_columns: Sequence[str], run_id: str | Column, record_type: str = ORDER_RECORD
) -> dict[str, Column]:
    """Build all quarantine columns except the id. The payload holds the raw values and reason."""
    payload = F.struct(*(f"`{name}`" for name in raw_columns), REASON_COLUMN)
    return {
        "run_id": F.lit(run_id),
        "record_type": F.lit(record_type),
        "record_key": F.col("order_id").cast("string"),
        REASON_COLUMN: F.col(REASON_COLUMN),
        "record_json": F.to_json(payload, {"ignoreNullFields": "false"}),
        "created_at": F.lit(now()),
    }


def append_rejects(
    draft: Draft, rejected: DataFrame, run_id: str, record_type: str = ORDER_RECORD
) -> int:
    """Append one quarantine row per rejected row and return the row count."""
    raw_columns = [name for name in rejected.columns if name != REASON_COLUMN]
    columns = build_entry_columns(raw_columns, run_id, record_type)
    with ScratchDir(draft.spark) as scratch:
        return append_entries(
            draft, scratch.store(rejected.withColumns(columns).select(*columns))
        )


def append_entries(draft: Draft, entries: DataFrame) -> int:
    """Append entries with the next available ids and return the row count.

    ``entries`` must be a scan of whole files with the columns from ``build_entry_columns``.
    """
    df, count = assign_row_numbers(
        entries, _ID_COLUMN, first=get_max_quarantine_id(draft) + 1
    )
    if count:
        draft.append(QUARANTINE, df)
        draft.progress[_ID_COLUMN] += count
    return count


def get_max_quarantine_id(draft: Draft) -> int:
    """Return the highest id assigned so far. Only an adopted table needs a one-time scan."""
    if _ID_COLUMN not in draft.progress and draft.folders(QUARANTINE):
        draft.progress[_ID_COLUMN] = (
            draft.read(QUARANTINE).agg(F.max(_ID_COLUMN)).first()[0] or 0
        )
    return draft.progress.setdefault(_ID_COLUMN, 0)


def get_quarantined_orders(quarantine: DataFrame) -> DataFrame:
    """Return quarantined orders whose record key is a valid id, adding it as ``order_id``."""
    orders = quarantine.filter(F.col("record_type") == ORDER_RECORD)
    return drop_null_rows(
        orders.withColumn("order_id", exact_id(F.col("record_key"))), ["order_id"]
    )


def parse_payload(record_json: Column) -> Column:
    """Parse an order payload into a struct of strings; null unless it is one complete JSON object.

    Legacy writers emitted JSON numbers and bare ``NaN``. Numbers are quoted first to avoid losing
    precision in a double, and ``NaN`` becomes null. ``from_json`` tolerates truncated input and
    trailing text, so the payload is wrapped in an array with an end sentinel to detect both.
    """
    without_nan = F.regexp_replace(record_json, _UP_TO_NAN, "$1null")
    quoted = F.regexp_replace(without_nan, _UP_TO_NUMBER, '$1"$2"')
    normalized_json = F.when(record_json.rlike(_UNQUOTED_VALUE), quoted).otherwise(
        record_json
    )
    fields_ddl = ", ".join(
        f"{name} string" for name in RAW_ORDERS.columns if name != ROW_NO
    )
    parsed = F.from_json(
        F.concat(F.lit("["), normalized_json, F.lit(', {"_end": true}]')),
        f"array<struct<{fields_ddl}, _end boolean>>",
        {"allowSingleQuotes": "false"},
    )
    complete = F.filter(
        F.array(parsed), lambda pair: (F.size(pair) == 2) & F.get(pair, 1)["_end"]
    )
    return F.get(F.get(complete, 0), 0)
