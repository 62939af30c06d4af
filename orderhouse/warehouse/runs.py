"""The run log: one row for every attempt to change the warehouse."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.errors import DataError
from orderhouse.functions.parsing import empty_to_null
from orderhouse.schemas import RUN_LOG, WAREHOUSE_TABLES, Table
from orderhouse.warehouse.store import Draft, Warehouse

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
MAX_ERROR_LENGTH = 2_000

# Callback invoked after each table write. Raising aborts the run before its changes are published.
WriteListener = Callable[[Table], None]


class RunStopped(RuntimeError):
    """Raised when a run is deliberately aborted between writes."""


def carry_on(written: Table) -> None:
    log.info("Wrote %s", written.name)


def stop_run(written: Table) -> None:
    """Abort the run after its first write. Use as a ``WriteListener`` to test failure recovery."""
    raise RunStopped(f"Stopped after writing {written.name}")


def now() -> datetime:
    return datetime.now(UTC)


@dataclass
class Run:
    """A run log row, populated as the run progresses."""

    run_id: str
    started_at: datetime = field(default_factory=now)
    finished_at: datetime | None = None
    status: str = "running"
    source_customers: int = 0
    source_orders: int = 0
    customers_upserted: int = 0
    orders_upserted: int = 0
    rejected_orders: int = 0
    error_message: str | None = None


@contextmanager
def logged_run(
    warehouse: Warehouse, run_id: str | None = None, started_at: datetime | None = None
) -> Iterator[tuple[Draft, Run]]:
    """Publish the block's changes atomically with a ``success`` log row.

    If the block raises, only a ``failed`` row is published and the exception is re-raised. A run id
    that is already in the log raises ``ValueError`` before anything is written.
    """
    draft = warehouse.draft()
    if run_id and not draft.read(RUN_LOG).filter(F.col("run_id") == run_id).isEmpty():
        raise ValueError(f"Run id {run_id!r} has been used before")
    run = Run(run_id or str(uuid.uuid4()), started_at or now())
    log.info("Run %s started", run.run_id)
    try:
        yield draft, run
        _commit_run(draft, run, SUCCESS)
    except Exception as error:
        run.customers_upserted = run.orders_upserted = run.rejected_orders = 0
        run.error_message = _format_error(error)[:MAX_ERROR_LENGTH]
        try:
            _commit_run(warehouse.draft(), run, FAILED)
        except Exception:
            log.exception("The failure of run %s could not be logged", run.run_id)
        raise


def extract_data_error_kind(error_message: Column) -> Column:
    """Extract ``DataError.kind`` from a logged error message; null for other error types."""
    return empty_to_null(F.regexp_extract(error_message, r"\A\[(\w+)\] ", 1))


def _format_error(error: Exception) -> str:
    prefix = (
        f"[{error.kind}]"
        if isinstance(error, DataError)
        else f"{type(error).__name__}:"
    )
    return f"{prefix} {error}"


def _commit_run(draft: Draft, run: Run, status: str) -> None:
    for table in WAREHOUSE_TABLES:
        draft.create(table)
    run.status, run.finished_at = status, now()
    columns = [F.lit(value).alias(name) for name, value in asdict(run).items()]
    draft.append(RUN_LOG, draft.spark.range(1, numPartitions=1).select(columns))
    draft.publish()
    log.info("Run %s ended: %s", run.run_id, status)
