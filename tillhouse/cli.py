"""The command line. It ends with 0 on success, 1 if a job failed and 2 if the call was refused."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.audits.load_health import star_totals
from tillhouse.catalog import QUERIES
from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START
from tillhouse.functions.draws import SEED
from tillhouse.functions.tiers import Tiers
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans import (
    build,
    catch_up,
    control,
    daily_summary,
    dimensions,
    history,
    imports,
    ingest,
    invoices,
    loads,
    maintenance,
    mart,
    master_data,
    repair,
    restatement,
)
from tillhouse.plans.normalise import normalise_new_sales
from tillhouse.session import build_session
from tillhouse.sources.csv_files import SUFFIX
from tillhouse.sources.warehouse import Warehouse, open_tables
from tillhouse.streaming import intake, running_totals, star, tills
from tillhouse.streaming.runner import read_parquet_stream
from tillhouse.tables import (
    TABLES_BY_NAME,
    CLEAN_SALES,
    CUSTOMER_UPDATES,
    EXPORT_SALES,
    FACT,
    INVOICE_FEED,
    NDS_INVOICE,
    PRODUCT_UPDATES,
    RAW_INVOICES,
    REJECTED_IMPORTS,
    Table,
)
from tillhouse.views import count_invoices_per_day

Command = Callable[[Warehouse, Namespace], None]

SALES_SOURCES = {"csv": EXPORT_SALES, "raw": RAW_INVOICES, "stream": CLEAN_SALES}
HISTORIES = {"customers": history.CUSTOMERS, "products": history.PRODUCTS}

# Each stream, and the table whose columns its arriving files have.
STREAMS = {
    "validation": (intake.start_export_validation, RAW_INVOICES),
    "dedup": (intake.start_invoice_dedup, INVOICE_FEED),
    "fact": (star.start_fact_append, NDS_INVOICE),
    "mart": (star.start_mart_upsert, INVOICE_FEED),
    "hourly": (running_totals.start_hourly_sales, NDS_INVOICE),
    "tiers": (running_totals.start_customer_tiers, NDS_INVOICE),
    "prices": (running_totals.start_current_prices, PRODUCT_UPDATES),
}


def run_import(warehouse: Warehouse, args: Namespace) -> None:
    """Take over a folder of <table>.parquet entries, such as holidays or a normalised layer."""
    tables = imports.import_tables(
        warehouse, args.folder, not args.in_place, args.quarantine
    )
    print("imported", ", ".join(table.name for table in tables))
    if args.quarantine:
        _print_counts(warehouse.read(REJECTED_IMPORTS), "table_name", "broken_columns")


def run_ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Read a folder of the tills' CSV files, and set bad lines aside."""
    _print_counts(ingest.ingest_folder(warehouse, args.folder, args.suffix), "status")


def run_build(warehouse: Warehouse, args: Namespace) -> None:
    """Build all layers afresh from the exported sales."""
    if warehouse.snapshot().has(NDS_INVOICE) and not args.replace:
        raise control.InvalidLoadArgumentsError(
            "the warehouse has invoices; add to them, or pass --replace"
        )
    sales = ingest.read_typed_sales(
        warehouse.snapshot(), _resolve_sales_source(warehouse, args)
    )
    build.build_warehouse(
        warehouse,
        sales,
        args.customers,
        args.seed,
        by_line=args.by_line,
        through=args.through,
    ).require()
    run_status(warehouse, args)


def run_normalise(warehouse: Warehouse, args: Namespace) -> None:
    """Add new exported sales, and the master data that they need, to the normalised layer."""
    outcomes = normalise_new_sales(
        warehouse,
        _resolve_sales_source(warehouse, args),
        extend_master_data=not args.known_only,
        by_line=args.by_line,
        customers=args.customers,
        seed=args.seed,
    )
    _print_counts(outcomes, "status")


def run_bulk_load(warehouse: Warehouse, args: Namespace) -> None:
    """Append staged invoices under the constraints of the normalised layer."""
    _print_counts(
        invoices.bulk_load(warehouse, _read_feed(warehouse, INVOICE_FEED, args)),
        "accepted",
    )


def run_correct(warehouse: Warehouse, args: Namespace) -> None:
    """Apply late and corrected invoices to the normalised layer."""
    _print_counts(
        invoices.apply_feed(warehouse, _read_feed(warehouse, INVOICE_FEED, args)),
        "action",
    )


def run_history(warehouse: Warehouse, args: Namespace) -> None:
    """Merge updates into the type 2 history of customers or products."""
    entity = HISTORIES[args.entity]
    history.merge_history(
        warehouse, entity, _read_feed(warehouse, entity.updates, args)
    )


def run_dimensions(warehouse: Warehouse, args: Namespace) -> None:
    """Reload the customer, branch and product dimensions, which brings the tiers up to date."""
    _require_table(warehouse, NDS_INVOICE)
    dimensions.load_dimensions(warehouse, args.tiers and Tiers(*args.tiers)).require()


def run_calendar(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the calendar dimension."""
    dimensions.load_calendar(warehouse, args.first, args.last)


def run_load(warehouse: Warehouse, args: Namespace) -> None:
    """Load fact and mart: the new days, everything (--initial) or a range (--start, --end)."""
    _require_table(warehouse, NDS_INVOICE)
    call = ("1" if args.initial else "0", args.start, args.end)
    if args.lookback is not None and (
        args.initial or args.start or args.end or args.dry_run
    ):
        raise control.InvalidLoadArgumentsError(
            "--lookback excludes --initial, --start, --end and --dry-run"
        )
    tables = warehouse.snapshot()
    if not (args.initial or tables.has(FACT)) and control.get_current_watermark(tables):
        raise control.InvalidLoadArgumentsError(
            "the log has good runs but there is no fact; pass --initial"
        )
    if args.dry_run:
        stored = tables.read(NDS_INVOICE)
        plan = control.plan_load(
            stored, control.get_current_watermark(tables), *call, through=args.through
        )
        control.estimate_load(tables, count_invoices_per_day(stored), plan).show()
        return
    if args.lookback is None:
        outcome = loads.load_facts(warehouse, *call, through=args.through)
    else:
        outcome = loads.load_with_lookback(
            warehouse, args.lookback, through=args.through
        )
    print(outcome.require().plan)


def run_catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Load a long history one quarter at a time."""
    _require_table(warehouse, NDS_INVOICE)
    for plan in catch_up.load_slices(warehouse, through=args.through):
        print(plan, flush=True)


def run_repair(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the loaded days on which the fact no longer matches the normalised invoices."""
    _require_table(warehouse, FACT)
    for plan in repair.repair_star(warehouse):
        print(plan)


def run_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the whole mart, or only bring its customer tiers up to date."""
    _require_table(warehouse, FACT)
    if args.tiers_only:
        print(mart.refresh_tiers(warehouse).count(), "rows changed tier")
    else:
        print(mart.rebuild_mart(warehouse), "fact rows have no day in the calendar")


def run_restate(warehouse: Warehouse, args: Namespace) -> None:
    """Value the stored sales that product and customer updates reach as of their own day."""
    _require_table(warehouse, FACT)
    feeds = map(warehouse.read, (PRODUCT_UPDATES, CUSTOMER_UPDATES))
    print(restatement.restate_sales(warehouse, *feeds).count(), "sales restated")


def run_summary(warehouse: Warehouse, args: Namespace) -> None:
    """Build the daily summary, or apply a feed of corrections to it."""
    _require_table(warehouse, NDS_INVOICE)
    if args.feed is None:
        daily_summary.build_daily_summary(warehouse)
    else:
        daily_summary.correct_daily_summary(
            warehouse, _read_feed(warehouse, INVOICE_FEED, args)
        )


def run_export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the normalised invoices as headerless CSV files, and print their folder."""
    _require_table(warehouse, NDS_INVOICE)
    print(invoices.export_invoices(warehouse))


def run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Follow a folder of arriving Parquet files or, with `tills`, of CSV files."""
    if args.name == "tills":
        options = args.every, args.files_per_batch, args.suffix
        tills.start_till_file_stream(
            warehouse, args.folder, *options
        ).awaitTermination()
        return
    start, table = STREAMS[args.name]
    arrivals = read_parquet_stream(
        warehouse.spark, table, args.folder, args.files_per_batch
    )
    start(warehouse, arrivals, args.every).awaitTermination()


def run_query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, audit, model or trial load; also on a plain folder of Parquet tables."""
    _show_or_write(QUERIES[args.name](warehouse.spark, warehouse.root), args)


def run_show(warehouse: Warehouse, args: Namespace) -> None:
    """Show or copy out a stored table."""
    tables = open_tables(warehouse.spark, warehouse.root)
    if args.commit is not None:
        tables = warehouse.snapshot(args.commit)
    _show_or_write(tables.read(TABLES_BY_NAME[args.table]), args)


def run_status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the stored tables and how far the warehouse is loaded."""
    tables = warehouse.snapshot()
    print(
        f"commit {tables.version}: {', '.join(sorted(tables.listing)) or 'no tables'}"
    )
    star_totals(tables).show()


def run_compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small folders that loads leave behind."""
    for name, merged in maintenance.compact_tables(warehouse).items():
        print(f"{name}: {merged} folders merged")


def run_unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that recent commits no longer need. Nothing is deleted."""
    for folder in maintenance.find_unused_folders(warehouse, args.keep_commits):
        print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add(run: Command) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("warehouse", help="the warehouse's folder")
        command.set_defaults(run=run)
        if run in (run_build, run_load, run_catch_up):
            last_day = "the last day that may count as loaded (default: today)"
            command.add_argument(
                "--through", default=date.today(), help=last_day, **day
            )
        if run in (run_ingest, run_stream):
            command.add_argument(
                "--suffix", default=SUFFIX, help="of the CSV files, in any case"
            )
        return command

    command = add(run_import)
    command.add_argument("folder")
    command.add_argument(
        "--in-place", action="store_true", help="read the files where they lie"
    )
    command.add_argument(
        "--quarantine", action="store_true", help="set unsound rows aside"
    )

    add(run_ingest).add_argument("folder")

    for command in (rebuild := add(run_build), normalise := add(run_normalise)):
        command.add_argument("--source", choices=SALES_SOURCES, default="csv")
        command.add_argument(
            "--customers", type=int, default=master_data.SYNTHETIC_CUSTOMER_COUNT
        )
        command.add_argument("--seed", type=int, default=SEED)
        command.add_argument(
            "--by-line", action="store_true", help="keep sales' lines and cities"
        )
    rebuild.add_argument(
        "--replace", action="store_true", help="also over stored invoices"
    )
    normalise.add_argument(
        "--known-only", action="store_true", help="add no master data"
    )

    for command in (add(run_bulk_load), add(run_correct), merge := add(run_history)):
        command.add_argument(
            "--feed", help="Parquet files, or a table such as staged_invoices"
        )
    merge.add_argument("entity", choices=HISTORIES)

    add(run_dimensions).add_argument(
        "--tiers",
        type=int,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="new bounds, in lifetime units",
    )

    command = add(run_calendar)
    command.add_argument("--first", default=CALENDAR_START, **day)
    command.add_argument("--last", default=CALENDAR_END, **day)

    command = add(run_load)
    command.add_argument("--initial", action="store_true")
    command.add_argument("--start", **day)
    command.add_argument("--end", **day)
    command.add_argument(
        "--lookback", type=int, metavar="DAYS", help="reopen the last days too"
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only show range and size"
    )

    add(run_catch_up)
    add(run_repair)
    add(run_restate)
    add(run_mart).add_argument("--tiers-only", action="store_true")
    add(run_summary).add_argument(
        "--feed", help="Parquet files or a table of corrected invoices"
    )
    add(run_export)

    command = add(run_stream)
    command.add_argument("name", choices=["tills", *STREAMS])
    command.add_argument("folder")
    command.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )
    command.add_argument("--files-per-batch", type=int)

    for command in (query := add(run_query), show := add(run_show)):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        command.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    show.add_argument(
        "table", choices=TABLES_BY_NAME, metavar="TABLE", help=", ".join(TABLES_BY_NAME)
    )
    show.add_argument("--commit", type=int, help="the table as of an earlier commit")

    add(run_status)
    add(run_compact)
    add(run_unused).add_argument("--keep-commits", type=int, default=100)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        args.run(Warehouse(build_session(args.master), args.warehouse), args)
    except (control.LoadError, ConstraintError, AnalysisException) as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    except (ValueError, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2
    return 0


def _require_table(warehouse: Warehouse, table: Table) -> None:
    """A table that was never written reads as empty, which would hide a mistyped folder."""
    if not warehouse.snapshot().has(table):
        raise FileNotFoundError(f"{warehouse.root} has no table {table.name}")


def _resolve_sales_source(warehouse: Warehouse, args: Namespace) -> Table:
    _require_table(warehouse, SALES_SOURCES[args.source])
    return SALES_SOURCES[args.source]


def _read_feed(warehouse: Warehouse, table: Table, args: Namespace) -> DataFrame:
    """What `--feed` names, by default the stored table, with that table's columns."""
    stored = TABLES_BY_NAME.get(args.feed or table.name)
    if stored is None:
        return warehouse.spark.read.schema(table.schema).parquet(args.feed)
    _require_table(warehouse, stored)
    return warehouse.read(stored).select(*table.columns)


def _print_counts(rows: DataFrame, *columns: str) -> None:
    rows.groupBy(*columns).count().orderBy(*columns).show(truncate=80)


def _show_or_write(rows: DataFrame, args: Namespace) -> None:
    if args.output is None:
        rows.show(args.rows, truncate=False)
    else:
        rows.write.parquet(args.output)
