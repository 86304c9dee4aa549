"""Import external tables, enforcing the constraints of the normalised layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import (
    CHECKS,
    all_matching_labels,
    any_of,
    violates_check,
)
from tillhouse.operators.constraints import (
    ConstraintError,
    flag_orphans,
    validate_primary_key,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse, open_tables
from tillhouse.tables import (
    INPUTS,
    INVOICE_PARENTS,
    NDS_BRANCH,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    NORMALISED_LAYER,
    REJECTED_IMPORTS,
    Table,
)

FOREIGN_KEYS = {
    NDS_PRODUCT: {"product_line_id": NDS_PRODUCT_LINE},
    NDS_INVOICE: INVOICE_PARENTS,
}
IMPORT_ORDER = (
    (NDS_BRANCH, NDS_CUSTOMER, NDS_PRODUCT_LINE),
    (NDS_PRODUCT,),
    (NDS_INVOICE,),
)


def flag_constraint_violations(
    tables: Snapshot, table: Table, rows: DataFrame
) -> DataFrame:
    """Add `broken_columns`, the comma-separated columns that violate the constraints of `table`.

    Covers not-null, check and foreign key constraints, reading parent tables from `tables`.
    A duplicate primary key is flagged on every row that has it.
    """
    (key,) = table.key
    parents = {
        c: tables.read(t).select(*t.key) for c, t in FOREIGN_KEYS.get(table, {}).items()
    }
    duplicate_keys = materialise(
        rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )

    def violates_constraint(column: str) -> Column:
        conditions = [F.isnull(column)] if column in table.required else []
        conditions += [violates_check(column)] if column in CHECKS else []
        conditions += [F.col(f"orphaned.{column}")] if column in parents else []
        conditions += [F.isnotnull("_rows")] if column == key else []
        return any_of(conditions)

    invalid_columns = all_matching_labels(
        {column: violates_constraint(column) for column in table.columns}
    )
    flagged = lookup_join(
        flag_orphans(rows, parents), duplicate_keys, key, keys_from=rows
    )
    return flagged.select(*table.columns, invalid_columns.alias("broken_columns"))


def stage_checked_import(
    tx: Transaction, source_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Overwrite normalised tables with the valid source rows; quarantine and return the rest.

    Parent tables are loaded first, so rejecting a row also rejects the rows that reference it.
    """

    def import_table(table: Table) -> list[str]:
        flagged = flag_constraint_violations(tx, table, source_dfs[table])
        return run_concurrently(
            tx.spark,
            lambda: tx.write(REJECTED_IMPORTS, _build_rejected_rows(table, flagged)),
            lambda: tx.replace(table, flagged.filter("broken_columns = ''")),
        )[0]

    rejected_folders = []
    for dependency_level in IMPORT_ORDER:
        steps = (
            partial(import_table, table)
            for table in dependency_level
            if table in source_dfs
        )
        rejected_folders += [
            folder
            for folders in run_concurrently(tx.spark, *steps)
            for folder in folders
        ]
    tx.swap(REJECTED_IMPORTS, tx.folders(REJECTED_IMPORTS), rejected_folders)
    return tx.read(REJECTED_IMPORTS)


def build_import_report(tables: Snapshot) -> DataFrame:
    """Report every row in the normalised layer and every row rejected by the last import."""
    accepted_dfs = (
        tables.read(table).select(
            *_row_identifier_columns(table), F.lit("").alias("broken_columns")
        )
        for table in NORMALISED_LAYER
    )
    report = reduce(
        DataFrame.union, accepted_dfs, tables.read(REJECTED_IMPORTS).drop("row_json")
    )
    is_valid = (F.col("broken_columns") == "").alias("accepted")
    return report.select("table_name", "row_key", is_valid, "broken_columns")


def import_tables(
    warehouse: Warehouse, folder: str, copy: bool = True, quarantine: bool = False
) -> list[Table]:
    """Overwrite input tables from the folder's `<table>.parquet` entries and return those tables.

    A constraint violation in a normalised table fails the import with a ConstraintError, unless
    `quarantine` routes invalid rows to `rejected_imports`. With `copy`, data is partitioned by
    month, which speeds up later loads; otherwise the warehouse reads the files in place.
    """
    if quarantine and not copy:
        raise ValueError("rows can only be set aside while they are copied")
    source = open_tables(warehouse.spark, folder)
    parquet_names = Location(warehouse.spark, folder).names("*.parquet")
    tables = [table for table in INPUTS if f"{table.name}.parquet" in parquet_names]
    if not tables:
        raise FileNotFoundError(f"{folder} holds no <table>.parquet of an input table")
    normalised_dfs = {
        table: source.read(table) for table in tables if table in NORMALISED_LAYER
    }

    def import_table(tx: Transaction, table: Table) -> None:
        if copy:
            tx.replace(table, source.read(table))
        else:
            tx.swap(table, tx.folders(table), source.folders(table))

    def stage(tx: Transaction) -> None:
        unfiltered_tables = [
            table for table in tables if not (quarantine and table in normalised_dfs)
        ]
        run_concurrently(
            tx.spark, *(partial(import_table, tx, table) for table in unfiltered_tables)
        )
        if quarantine:
            stage_checked_import(tx, normalised_dfs)
        else:
            run_concurrently(
                tx.spark,
                *(
                    partial(_require_valid_rows, tx, *entry)
                    for entry in normalised_dfs.items()
                ),
            )

    warehouse.transact(stage)
    return tables


def _row_identifier_columns(table: Table) -> tuple[Column, Column]:
    return F.lit(table.name).alias("table_name"), F.col(*table.key).cast(
        "string"
    ).alias("row_key")


def _build_rejected_rows(table: Table, flagged: DataFrame) -> DataFrame:
    row_json = F.to_json(F.struct(*table.columns)).alias("row_json")
    return flagged.filter("broken_columns != ''").select(
        *_row_identifier_columns(table), "broken_columns", row_json
    )


def _require_valid_rows(tables: Snapshot, table: Table, rows: DataFrame) -> None:
    rejected = _build_rejected_rows(
        table, flag_constraint_violations(tables, table, rows)
    )
    if examples := rejected.orderBy("row_key").take(5):
        validate_primary_key(table, rows)
        details = ", ".join(f"{row.row_key} ({row.broken_columns})" for row in examples)
        raise ConstraintError(
            f"{table.name}: {rejected.count()} rows break a constraint: {details}"
        )
