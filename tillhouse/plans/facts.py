"""Build invoice fact rows and load them into the fact table."""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import invoice_measures
from tillhouse.functions.rules import any_of
from tillhouse.operators.constraints import (
    ConstraintError,
    flag_orphans,
    validate_primary_key,
)
from tillhouse.operators.lookup import lookup_join, semi_join
from tillhouse.operators.merge import delete, insert_new, upsert
from tillhouse.plans.control import LoadPlan, LoadMode
from tillhouse.plans.strays import (
    find_fact_partitions,
    record_external_facts,
    start_move_tracking,
)
from tillhouse.sources.sizes import fits_broadcast
from tillhouse.sources.warehouse import Snapshot, Transaction, by_partition
from tillhouse.tables import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    FACT_ORPHANS,
    NDS_INVOICE,
    NDS_PRODUCT,
    PRICING_FIELDS,
)

FACT_PARENTS = {
    "branch_id": DIM_BRANCH,
    "customer_id": DIM_CUSTOMER,
    "product_id": DIM_PRODUCT,
    "date_id": DIM_DATE,
}

# Set while every mart row is known to be in the same month partition as its fact row.
MART_IN_SYNC_MARKER = "mart in step with the fact"


def fact_rows(invoices: DataFrame, tables: Snapshot) -> DataFrame:
    """Add the date key and measures to invoices, using each product's stored price and margin.

    An unknown product yields null measures. A measure that overflows its type raises an error.
    """
    derived_columns = {
        "date_id": date_key("invoice_date"),
        "time": F.col("invoice_time"),
    }
    with_prices = lookup_join(invoices, _read_prices(tables), "product_id")
    return with_prices.withColumns(derived_columns | invoice_measures()).to(FACT.schema)


def build_facts_for_plan(tables: Snapshot, plan: LoadPlan) -> tuple[DataFrame, bool]:
    """Return fact rows for the plan's stored invoices, and whether they are partitioned by month.

    They are if the prices can be broadcast, in which case they can be written without a shuffle.
    """
    if is_partitioned := fits_broadcast(_read_prices(tables)):
        invoices = tables.read_grouped(NDS_INVOICE, plan.months)
    else:
        invoices = tables.scan_to_write(
            NDS_INVOICE, tables.folders(NDS_INVOICE, plan.months)
        )
    return fact_rows(invoices.filter(plan.takes()), tables), is_partitioned


def stage_facts(
    tx: Transaction, plan: LoadPlan, invoices: DataFrame | None = None
) -> list[str]:
    """Load the invoices selected by the plan into the fact table and return their folders.

    A full load overwrites the table, an incremental load inserts only new invoices, and a
    backfill upserts. Invoices are read from `nds_invoice` by default; if `invoices` is given,
    its primary key is validated.
    """
    if plan.mode is LoadMode.FULL:
        tx.drop(FACT)
    replace = plan.mode is not LoadMode.INCREMENTAL
    if invoices is not None:
        selected = invoices.filter(plan.takes())
        validate_primary_key(FACT, selected)
        # Invoices are half as wide as fact rows, so repartition them first if no shuffle follows.
        is_partitioned = replace and fits_broadcast(_read_prices(tx))
        facts = fact_rows(
            by_partition(NDS_INVOICE, selected) if is_partitioned else selected, tx
        )
        return merge_facts(tx, facts, replace, is_partitioned, keys_from=selected)
    facts, is_partitioned = build_facts_for_plan(tx, plan)
    ids = tx.read(NDS_INVOICE, plan.months).filter(plan.takes()).select("invoice_id")
    return merge_facts(
        tx, facts, replace, is_partitioned, stored=(ids, plan.months or ())
    )


def merge_facts(
    tx: Transaction,
    facts: DataFrame,
    replace: bool,
    is_partitioned: bool = False,
    stored: tuple[DataFrame, Iterable[int]] | None = None,
    keys_from: DataFrame | None = None,
) -> list[str]:
    """Upsert fact rows if `replace` is set, else insert only new ones, and return their folders.

    Ids must be unique. For rows built from `nds_invoice`, `stored` gives their ids and months for
    partition pruning. Other rows could match in any partition, so the whole key column is scanned.
    `keys_from` is a DataFrame with the ids of such rows that is cheaper to read than `facts`.
    """
    if not tx.listed(FACT):
        start_move_tracking(tx)
    if replace:
        tx.marks.pop(MART_IN_SYNC_MARKER, None)
    months = find_fact_partitions(tx, *stored) if stored else None
    if replace:
        new_folders = upsert(tx, FACT, facts, is_partitioned, months)
    else:
        new_folders = insert_new(
            tx, FACT, facts, is_partitioned, months, stored[0] if stored else keys_from
        )
    if not stored:
        record_external_facts(tx, new_folders)
    return new_folders


def stage_strict_append(tx: Transaction, invoices: DataFrame) -> list[str]:
    """Append all invoices; raise ConstraintError if an id is null, duplicated or already stored."""
    validate_primary_key(FACT, invoices)
    conflicts = semi_join(
        tx.read(FACT).select("invoice_id"), invoices.select("invoice_id")
    )
    if conflict := conflicts.orderBy("invoice_id").first():
        raise ConstraintError(
            f"{FACT.name}: invoice {conflict.invoice_id!r} is stored already"
        )
    new_folders = tx.append(FACT, fact_rows(invoices, tx))
    record_external_facts(tx, new_folders)
    return new_folders


def stage_orphans(
    tx: Transaction, fact_folders: Sequence[str], stale_months: Container[int]
) -> None:
    """Record non-null foreign keys in `fact_folders` that have no dimension or calendar row.

    Existing orphan records for the same invoices in `stale_months` are deleted.
    """
    facts = tx.scan(FACT, fact_folders)
    delete(tx, FACT_ORPHANS, facts.select("invoice_id"), stale_months)
    if fact_folders:
        parents = {
            key: tx.read(dim).select(*dim.key) for key, dim in FACT_PARENTS.items()
        }
        struct_template = "struct('{0}' AS column_name, bigint({0}) AS missing_key, orphaned.{0} AS lost)"
        unpivoted_keys = F.inline(
            F.array(*(F.expr(struct_template.format(key)) for key in parents))
        )
        orphans = flag_orphans(facts, parents).filter(
            any_of(F.col("orphaned")[k] for k in parents)
        )
        tx.append(
            FACT_ORPHANS,
            orphans.select("invoice_id", "date_id", unpivoted_keys).filter("lost"),
        )


def _read_prices(tables: Snapshot) -> DataFrame:
    return tables.read(NDS_PRODUCT).select("product_id", *PRICING_FIELDS)
