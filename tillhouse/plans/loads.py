"""Entry points for fact loads. The fact table, mart and load log entry are committed atomically.

Common options:

- `invoices`: load this DataFrame instead of `nds_invoice`. These invoices may already exist in any
  fact partition, so the entire key column is scanned. Loading stored invoices avoids that scan.
- `through`: the upper bound for the watermark. Without it, a single mistyped year advances the
  watermark far into the future, and later incremental loads find nothing to load.
- `with_mart=False`: load only the fact table, for a warehouse that rebuilds its mart separately.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_key_range
from tillhouse.plans.control import (
    LoadPlan,
    LoadMode,
    LoadResult,
    InvalidLoadArgumentsError,
    resolve_load_mode,
    get_current_watermark,
    plan_load,
    plan_lookback,
    run_load,
)
from tillhouse.plans.dimensions import ensure_dimensions
from tillhouse.plans.facts import (
    MART_IN_SYNC_MARKER,
    stage_facts,
    stage_orphans,
    stage_strict_append,
)
from tillhouse.plans.mart import (
    drop_mart,
    ensure_mart,
    stage_mart_range,
    stage_mart_rows,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse, partition_of
from tillhouse.tables import FACT, FACT_ORPHANS, MART, NDS_INVOICE
from tillhouse.views import get_calendar_range

LOOKBACK_DAYS = 7


def stage_load(
    tx: Transaction,
    plan: LoadPlan,
    invoices: DataFrame | None = None,
    with_mart: bool = True,
) -> list[str]:
    """Stage a load's fact rows, then their orphans and mart rows; return the new fact folders.

    A full load rebuilds all three and recomputes customer tiers, so it matches an initial load.
    """
    write_facts = partial(stage_facts, tx, plan, invoices)
    if plan.mode is LoadMode.FULL:
        tx.drop(FACT_ORPHANS)
        if with_mart:
            drop_mart(tx)
    return stage_star(tx, write_facts, plan) if with_mart else write_facts()


def stage_star(
    tx: Transaction, write_facts: Callable[[], list[str]], plan: LoadPlan | None = None
) -> list[str]:
    """Run `write_facts`, which returns the new fact folders, and sync the rest of the star schema.

    The mart is refreshed for the plan's date range or, without a plan, for the new rows only. Scans
    of the mart and the orphan table are pruned to the months in which the fact table changed.
    """
    was_in_sync = MART_IN_SYNC_MARKER in tx.marks
    previous_folders = set(tx.listed(FACT))
    retier = plan is not None and plan.mode is LoadMode.FULL
    folders, _ = run_concurrently(
        tx.spark, write_facts, lambda: ensure_dimensions(tx, retier)
    )
    replaced_months = set(map(partition_of, previous_folders - set(tx.listed(FACT))))
    ensure_mart(tx)
    if was_in_sync:
        tx.marks[MART_IN_SYNC_MARKER] = 1

    steps = [lambda: stage_orphans(tx, folders, replaced_months)]
    if plan is None and folders:
        steps.append(
            lambda: stage_mart_rows(
                tx, tx.scan_to_write(FACT, folders), replaced_months
            )
        )
    elif plan is not None and plan.has_days:
        steps.append(
            lambda: stage_mart_range(tx, plan.start, plan.end, replaced_months)
        )
    run_concurrently(tx.spark, *steps)
    return folders


def stage_batch(tx: Transaction, write_facts: Callable[[], list[str]]) -> list[str]:
    """Run `stage_star` for a batch with no date range. If there is no mart, write only the facts."""
    return stage_star(tx, write_facts) if tx.has(MART) else write_facts()


def load_facts(
    warehouse: Warehouse,
    initial: str = "0",
    start: date | None = None,
    end: date | None = None,
    *,
    invoices: DataFrame | None = None,
    through: date | None = None,
    with_mart: bool = True,
    run_date: date | None = None,
) -> LoadResult:
    """Load invoices into the fact table and mart, and log the run.

    - `initial="1"`: a full load, which overwrites both.
    - no dates: an incremental load of the days after the last successful run.
    - `start` and `end`: a backfill, which upserts that range by invoice and deletes nothing.

    Passing only one date raises InvalidLoadArgumentsError before anything is written. So does a
    backfill past `through` (default: the run date), as it would mark future days as loaded.
    """
    mode = resolve_load_mode(initial, start, end)
    max_end_date = through or run_date or date.today()
    if mode is LoadMode.BACKFILL and end > max_end_date:
        raise InvalidLoadArgumentsError(f"a backfill cannot end after {max_end_date}")

    def build_plan(tables: Snapshot) -> LoadPlan:
        if mode is LoadMode.BACKFILL:
            return LoadPlan(mode, start, end)
        watermark = (
            get_current_watermark(tables) if mode is LoadMode.INCREMENTAL else None
        )
        since = watermark and min(watermark, through or date.max)
        return plan_load(
            _get_source_invoices(tables, invoices, since),
            watermark,
            initial,
            through=through,
        )

    stage = partial(stage_load, invoices=invoices, with_mart=with_mart)
    return run_load(warehouse, build_plan, stage, run_date)


def load_with_lookback(
    warehouse: Warehouse,
    days: int = LOOKBACK_DAYS,
    *,
    invoices: DataFrame | None = None,
    through: date | None = None,
    with_mart: bool = True,
    run_date: date | None = None,
) -> LoadResult:
    """Load incrementally, reprocessing the last `days` loaded days for late-arriving invoices.

    `through` defaults to the last date in the calendar.
    """
    if days < 0:
        raise InvalidLoadArgumentsError("the lookback cannot be negative")

    def build_plan(tables: Snapshot) -> LoadPlan:
        watermark = get_current_watermark(tables)
        source = _get_source_invoices(
            tables, invoices, watermark and watermark - timedelta(days)
        )
        return plan_lookback(
            source, watermark, days, through or get_calendar_range(tables)[1]
        )

    stage = partial(stage_load, invoices=invoices, with_mart=with_mart)
    return run_load(warehouse, build_plan, stage, run_date)


def append_to_fact(
    warehouse: Warehouse, invoices: DataFrame, run_date: date | None = None
) -> LoadResult:
    """Atomically append a batch to the fact table; fail on any null, duplicate or existing id.

    A batch may cover partial days, so it is logged without a range and does not move the watermark.
    """
    return run_load(
        warehouse,
        lambda _: LoadPlan(LoadMode.INCREMENTAL),
        lambda tx, _: stage_batch(tx, partial(stage_strict_append, tx, invoices)),
        run_date,
    )


def restore_star(warehouse: Warehouse, with_mart: bool = True) -> date | None:
    """Reload all days through the watermark without logging the run, and return the watermark.

    Run this after migrating the normalised layer and the load log from another system, so that
    incremental loads can resume where that system left off.
    """

    def stage(tx: Transaction) -> date | None:
        watermark = get_current_watermark(tx)
        stage_load(
            tx, LoadPlan(LoadMode.BACKFILL, date.min, watermark), with_mart=with_mart
        )
        return watermark

    return warehouse.transact(stage)


def _get_source_invoices(
    tables: Snapshot, invoices: DataFrame | None, since: date | None
) -> DataFrame:
    """Return `invoices` if given, else read from the last stored month before `since` onwards."""
    if invoices is not None:
        return invoices
    pending_months = month_key_range(since or date.min, date.max)
    stored_months = (partition_of(folder) or 0 for folder in tables.listed(NDS_INVOICE))
    first_month = max(
        (month for month in stored_months if month < pending_months.start), default=0
    )
    return tables.read(NDS_INVOICE, range(first_month, pending_months.stop))
