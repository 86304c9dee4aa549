"""Load control: date range planning, watermarks and run logging."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_in_date_range, day_literal, month_key_range
from tillhouse.operators.compaction import compact
from tillhouse.operators.constraints import ConstraintError
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tillhouse.tables import ERROR_LOG, LOAD_LOG, Table
from tillhouse.views import is_in_calendar

OK = "ok"

# Each appended log row adds a folder. The log is compacted once it has this many.
MAX_LOG_FOLDERS = 30

logger = logging.getLogger(__name__)


class LoadMode(StrEnum):
    FULL = "full"
    INCREMENTAL = "incremental"
    BACKFILL = "backfill"


class InvalidLoadArgumentsError(ValueError):
    """Raised for invalid load arguments, before any data is read or written."""


class LoadError(RuntimeError):
    """Raised when a required load fails."""


@dataclass(frozen=True)
class LoadPlan:
    """A load mode and its invoice date range. A bound is None if no invoice determines it."""

    mode: LoadMode
    start: date | None = None
    end: date | None = None

    def __str__(self) -> str:
        date_range = f"{self.start} through {self.end}" if self.has_days else "no days"
        return f"{self.mode} load of {date_range}"

    @property
    def has_days(self) -> bool:
        return (
            self.start is not None and self.end is not None and self.start <= self.end
        )

    @property
    def months(self) -> range | None:
        """The month partitions that can contain invoices to load, or None for all partitions."""
        if self.mode is LoadMode.FULL:
            return None
        return month_key_range(self.start, self.end) if self.has_days else range(0)

    def takes(self) -> Column:
        """Return a predicate for the invoices to load. Only a full load includes undated ones."""
        if self.mode is LoadMode.FULL:
            return F.lit(True)
        return is_in_date_range("invoice_date", self.start, self.end)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: truthy on success, otherwise falsy with the error message as `status`.

    A fact load also includes its plan and, on success, the folders of the fact rows it loaded.
    """

    status: str
    plan: LoadPlan | None = None
    fact_folders: Sequence[str] = ()

    def __bool__(self) -> bool:
        return self.status == OK

    def require(self) -> LoadResult:
        """Return this result if the load succeeded, otherwise raise LoadError."""
        if not self:
            raise LoadError(self.status)
        return self


def is_successful_run() -> Column:
    """Return a predicate for successful runs in the log. Any other status is an error message."""
    return F.col("status") == OK


def compute_watermark(log_df: DataFrame) -> date | None:
    """Return the watermark: the latest end date of any successful run."""
    latest_run = (
        log_df.filter(is_successful_run()).orderBy(F.desc("end_date_nds")).first()
    )
    return latest_run and latest_run.end_date_nds


def get_current_watermark(snapshot: Snapshot) -> date | None:
    """Return the load log's watermark. A concurrent log write conflicts only if it advances it."""
    watermark = compute_watermark(snapshot.scan(LOAD_LOG, snapshot.listed(LOAD_LOG)))
    is_after_watermark = F.col("end_date_nds") > day_literal(watermark or date.min)
    snapshot.watch(
        LOAD_LOG, lambda log_df: log_df.filter(is_successful_run() & is_after_watermark)
    )
    return watermark


def get_invoice_date_range(
    invoices: DataFrame, through: date | None = None
) -> tuple[date | None, date | None]:
    """Return the earliest and latest invoice dates, ignoring any after `through`."""
    if through is not None:
        invoices = invoices.filter(F.col("invoice_date") <= day_literal(through))
    return tuple(invoices.agg(F.min("invoice_date"), F.max("invoice_date")).first())


def resolve_load_mode(
    initial: str = "0", start: date | None = None, end: date | None = None
) -> LoadMode:
    """Validate the load arguments and return the load mode.

    If `initial` is '1', the load is full regardless of the dates. Otherwise it is a backfill when
    both dates are given and incremental when neither is.
    """
    if initial not in ("0", "1"):
        raise InvalidLoadArgumentsError(f"initial must be '0' or '1', not {initial!r}")
    if initial == "1":
        return LoadMode.FULL
    if start is None and end is None:
        return LoadMode.INCREMENTAL
    if start is None or end is None:
        raise InvalidLoadArgumentsError("a backfill needs both a start and an end date")
    if start > end:
        raise InvalidLoadArgumentsError(
            f"a backfill cannot run from {start} back to {end}"
        )
    return LoadMode.BACKFILL


def plan_load(
    invoices: DataFrame,
    watermark: date | None,
    initial: str = "0",
    start: date | None = None,
    end: date | None = None,
    through: date | None = None,
) -> LoadPlan:
    """Build a load plan. With no watermark, an incremental load starts at the earliest date."""
    mode = resolve_load_mode(initial, start, end)
    if mode is LoadMode.BACKFILL:
        return LoadPlan(mode, start, end)
    if mode is LoadMode.FULL or watermark is None:
        return LoadPlan(mode, *get_invoice_date_range(invoices, through))

    # Check dates after the watermark first, so Parquet statistics can skip already loaded data.
    start = watermark + timedelta(days=1) if watermark < date.max else None
    _, end = get_invoice_date_range(
        invoices.filter(is_in_date_range("invoice_date", start, date.max)), through
    )
    return LoadPlan(mode, start, end or get_invoice_date_range(invoices, through)[1])


def plan_lookback(
    invoices: DataFrame, watermark: date | None, lookback_days: int, through: date
) -> LoadPlan:
    """Plan a backfill of the last `lookback_days` loaded days and all later ones up to `through`.

    The range ends on the latest invoice date, so the watermark never moves ahead of the data.
    """
    start = None if watermark is None else watermark - timedelta(days=lookback_days - 1)
    lookback_df = invoices.filter(
        is_in_date_range("invoice_date", start or date.min, through)
    )
    min_date, max_date = get_invoice_date_range(lookback_df)
    return LoadPlan(LoadMode.BACKFILL, start or min_date, max_date)


def estimate_load(
    snapshot: Snapshot, daily_counts_df: DataFrame, plan: LoadPlan
) -> DataFrame:
    """Return a single-row dry-run summary of a load, based on daily invoice counts."""
    mart_invoice_count = F.when(is_in_calendar(snapshot), F.col("invoices"))
    return daily_counts_df.filter(plan.takes()).agg(
        F.lit(plan.mode.value).alias("mode"),
        day_literal(plan.start).alias("start_date"),
        day_literal(plan.end).alias("end_date"),
        F.zeroifnull(F.sum("invoices")).alias("fact_rows"),
        F.zeroifnull(F.sum(mart_invoice_count)).alias("mart_rows"),
    )


def log_run(
    tx: Transaction, plan: LoadPlan | None, status: str, run_date: date | None
) -> None:
    """Append a row to the load log. `run_date` defaults to today."""
    date_range = (None, None) if plan is None else (plan.start, plan.end)
    _append_to_log(tx, LOAD_LOG, (run_date or date.today(), *date_range, status))


def run_job(
    warehouse: Warehouse,
    job_name: str,
    stage_fn: Callable[[Transaction], object],
    run_date: date | None = None,
    on_failure: Callable[[Transaction, str], None] | None = None,
) -> LoadResult:
    """Run `stage_fn` in a transaction. On failure, roll back and commit only an error record."""
    try:
        warehouse.transact(stage_fn)
    except Exception as error:
        message = _format_error(error)
        is_unexpected = not isinstance(error, ConstraintError)
        logger.error(
            "%s was rolled back: %s", job_name, message, exc_info=is_unexpected
        )
    else:
        return LoadResult(OK)

    def record_error(tx: Transaction) -> None:
        _append_to_log(tx, ERROR_LOG, (run_date or date.today(), job_name, message))
        if on_failure is not None:
            on_failure(tx, message)

    warehouse.transact(record_error)
    return LoadResult(message)


def run_load(
    warehouse: Warehouse,
    plan_fn: Callable[[Snapshot], LoadPlan],
    stage_fn: Callable[[Transaction, LoadPlan], list[str]],
    run_date: date | None = None,
) -> LoadResult:
    """Commit a load atomically with its log row. On failure, only log the error as the status.

    `stage_fn` returns the folders of the fact rows it loaded. `plan_fn` runs inside the
    transaction, so a retry after a conflict sees the concurrent writer's changes.
    """
    plan, fact_folders = None, []

    def attempt_load(tx: Transaction) -> None:
        nonlocal plan, fact_folders
        plan = plan_fn(tx)
        fact_folders, _ = run_concurrently(
            tx.spark,
            lambda: stage_fn(tx, plan),
            lambda: log_run(tx, plan, OK, run_date),
        )

    def log_failure(tx: Transaction, message: str) -> None:
        log_run(tx, plan, message, run_date)

    result = run_job(warehouse, "fact load", attempt_load, run_date, log_failure)
    return LoadResult(result.status, plan, fact_folders if result else ())


def _append_to_log(tx: Transaction, log_table: Table, row: tuple) -> None:
    tx.append(log_table, create_local_dataframe(tx.spark, [row], log_table.schema))
    if len(tx.listed(log_table)) >= MAX_LOG_FOLDERS:
        compact(tx, log_table)


def _format_error(error: Exception) -> str:
    """Return the error's type and message, without any JVM stack trace."""
    message = str(error).partition("\n\tat ")[0].strip()
    return f"{type(error).__name__}: {message}"
