"""The denormalised sales mart: the fact table joined to its four dimensions."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, day_literal, month_key_range
from tillhouse.operators.constraints import validate_primary_key
from tillhouse.operators.lookup import (
    lookup_join,
    star_join,
    semi_join,
    prefilter_by_keys,
)
from tillhouse.operators.merge import (
    PARTITION_COLUMN,
    delete,
    get_partitions,
    update,
    upsert,
)
from tillhouse.plans.dimensions import (
    build_dim_branch,
    build_dim_date,
    build_dim_customer,
    ensure_dimensions,
    build_dim_product,
)
from tillhouse.plans.facts import MART_IN_SYNC_MARKER, fact_rows, stage_orphans
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialise, measured
from tillhouse.sources.sizes import fits_broadcast
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse, partition_of
from tillhouse.tables import (
    DAY_FIELDS,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    FACT_ORPHANS,
    MART,
    NDS_INVOICE,
    RETIERED_CUSTOMERS,
    Table,
)
from tillhouse.views import get_calendar_range

EXCLUDED_FACTS_MARKER = "fact rows left out of the mart"


class MartDimensions:
    """The dimensions, projected to the columns the mart uses. `read` loads each dimension."""

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self.days = read(DIM_DATE).selectExpr("id AS date_id", "date", *DAY_FIELDS)
        self.parents = {
            "customer_id": read(DIM_CUSTOMER).selectExpr(
                "customer_id",
                "customer_type",
                "gender AS customer_gender",
                "customer_category",
            ),
            "product_id": read(DIM_PRODUCT).select("product_id", "product_line_name"),
            "branch_id": read(DIM_BRANCH).select(
                "branch_id", "branch_name", "branch_city"
            ),
        }

    def mart_rows(
        self, facts: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Build mart rows, dropping facts with no calendar date. Other unmatched keys give nulls."""
        enriched = star_join(facts, self.parents, keys_from)
        # Safe to broadcast: the date dimension has one row per day, regardless of sales volume.
        return enriched.join(F.broadcast(self.days), "date_id").select(*MART.columns)

    def joins_in_place(self) -> bool:
        """Return whether all joins can broadcast, keeping the month partitions without a shuffle."""
        return all(map(fits_broadcast, self.parents.values()))


def read_or_derive_mart(tables: Snapshot) -> DataFrame:
    """Read the stored mart or, if there is none, derive the same rows from the normalised layer."""
    if tables.has(MART):
        return tables.read(MART)
    dimensions = {
        DIM_DATE: build_dim_date(tables, *get_calendar_range(tables)),
        DIM_CUSTOMER: build_dim_customer(tables),
        DIM_PRODUCT: build_dim_product(tables),
        DIM_BRANCH: build_dim_branch(tables),
    }
    sized_dims = run_concurrently(
        tables.spark, *(partial(measured, df) for df in dimensions.values())
    )
    mart_dims = MartDimensions(dict(zip(dimensions, sized_dims)).get)
    invoices = tables.read(NDS_INVOICE)
    return mart_dims.mart_rows(fact_rows(invoices, tables), keys_from=invoices)


def drop_mart(tx: Transaction) -> None:
    """Drop the mart and its pending customer tier changes."""
    tx.drop(MART, RETIERED_CUSTOMERS)


def ensure_mart(tx: Transaction) -> None:
    """Create an empty mart if none exists."""
    if not tx.has(MART):
        tx.swap(MART, [], [])
        tx.swap(RETIERED_CUSTOMERS, [], [])
        tx.marks[MART_IN_SYNC_MARKER] = 1


def get_mart_partitions(
    tables: Snapshot, fact_months: Container[int]
) -> Container[int] | None:
    """Return the mart partitions that may hold the invoices of `fact_months`, or None for all."""
    return fact_months if MART_IN_SYNC_MARKER in tables.marks else None


def stage_mart_rows(tx: Transaction, facts: DataFrame, months: Container[int]) -> None:
    """Upsert stored fact rows into the mart by invoice id.

    `months` lists the fact partitions that hold, or previously held, those invoices. An invoice
    whose date is no longer in the calendar is deleted from the mart.
    """
    mart_dims = MartDimensions(tx.read)
    new_folders, _ = run_concurrently(
        tx.spark,
        lambda: tx.write(MART, mart_dims.mart_rows(facts), mart_dims.joins_in_place()),
        lambda: delete(
            tx, MART, facts.select("invoice_id"), get_mart_partitions(tx, months)
        ),
    )
    tx.swap(MART, [], new_folders)


def stage_mart_range(
    tx: Transaction, start: date, end: date, replaced_months: Iterable[int]
) -> None:
    """Upsert the fact rows from `start` through `end` into the mart.

    `replaced_months` lists the partitions those rows may have moved from.
    """
    months = month_key_range(start, end)
    in_range = F.col("date_id").between(
        *(date_key(day_literal(day)) for day in (start, end))
    )
    tx.watch(FACT, lambda facts: facts.filter(in_range))
    if folders := tx.listed(FACT, months):
        fact_months = set(map(partition_of, folders))
        stage_mart_rows(
            tx,
            tx.scan_to_write(FACT, folders).filter(in_range),
            fact_months.union(replaced_months),
        )


def upsert_mart(warehouse: Warehouse, invoices: DataFrame) -> list[str]:
    """Upsert invoices into the mart, bypassing the fact table; return the folders written."""
    validate_primary_key(MART, invoices)

    def stage(tx: Transaction) -> list[str]:
        ensure_dimensions(tx)
        rows = MartDimensions(tx.read).mart_rows(
            fact_rows(invoices, tx), keys_from=invoices
        )
        tx.marks.pop(MART_IN_SYNC_MARKER, None)
        return upsert(tx, MART, rows)

    return warehouse.transact(stage)


def rebuild_mart(warehouse: Warehouse) -> int:
    """Rebuild the mart from the fact table, and return the number of fact rows excluded.

    Also recomputes holiday flags, customer tiers and the orphan table.
    """

    def stage(tx: Transaction) -> int:
        drop_mart(tx)
        tx.drop(FACT_ORPHANS)
        ensure_dimensions(tx, retier=True)
        ensure_mart(tx)
        mart_dims = MartDimensions(tx.read)
        facts = tx.scan_to_write(FACT, tx.folders(FACT))
        tx.marks[EXCLUDED_FACTS_MARKER], *_ = run_concurrently(
            tx.spark,
            lambda: facts.join(
                F.broadcast(mart_dims.days), "date_id", "left_anti"
            ).count(),
            lambda: stage_mart_rows(tx, facts, ()),
            lambda: stage_orphans(tx, tx.folders(FACT), ()),
        )
        return tx.marks[EXCLUDED_FACTS_MARKER]

    return warehouse.transact(stage)


def refresh_tiers(warehouse: Warehouse) -> DataFrame:
    """Sync the mart's customer tiers with the customer dimension, and return the changed rows.

    Loads only refresh their own date range, so older rows keep the tier they were loaded with.
    Dimension loads record which customers changed tier, and only their sales are compared. If there
    are none, neither the fact table nor the mart is read.
    """

    def stage(tx: Transaction) -> DataFrame:
        tiers = tx.read(DIM_CUSTOMER).select("customer_id", "customer_category")
        months = None
        if tx.has(RETIERED_CUSTOMERS):
            tiers = materialise(semi_join(tiers, tx.read(RETIERED_CUSTOMERS)))
            months = () if tiers.isEmpty() else None
        tx.swap(RETIERED_CUSTOMERS, tx.folders(RETIERED_CUSTOMERS), [])

        facts = tx.read(FACT, months).select("invoice_id", "customer_id", "date_id")
        candidate_facts = prefilter_by_keys(facts, tiers.select("customer_id"))
        sales = materialise(lookup_join(candidate_facts, tiers, "customer_id", "inner"))
        months = get_partitions(FACT, sales)
        months = get_mart_partitions(tx, months) if months else ()
        mart_tiers = tx.read(MART, months).select(
            "invoice_id", "date", "customer_category"
        )
        changes = materialise(
            prefilter_by_keys(mart_tiers, sales.select("invoice_id"))
            .withColumnRenamed("customer_category", "old_category")
            .join(sales, "invoice_id")
            .filter(~F.equal_null("old_category", "customer_category"))
            .select(
                "invoice_id", "customer_id", "date", "old_category", "customer_category"
            )
        )
        month = F.expr(MART.layout).alias(PARTITION_COLUMN)
        update(
            tx, MART, changes.select("invoice_id", month, "customer_category"), months
        )
        return changes.withColumnRenamed("customer_category", "new_category")

    return warehouse.transact(stage)
