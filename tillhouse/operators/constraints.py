"""Primary key, not-null, check and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.rules import (
    CHECKS,
    any_of,
    violates_check,
    first_matching_label,
    any_null,
)
from tillhouse.operators.lookup import lookup_join, prefilter_by_size
from tillhouse.session import bind_to_session
from tillhouse.sources.scratch import materialise
from tillhouse.sources.sizes import fits_broadcast
from tillhouse.sources.warehouse import in_enough_tasks
from tillhouse.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def validate_primary_key(table: Table, df: DataFrame) -> None:
    """Raise ConstraintError if the table's primary key is null or duplicated in `df`."""
    _enforce_rules(table, df, {})


def validate_constraints(table: Table, df: DataFrame) -> None:
    """Raise ConstraintError if `df` violates a primary key, not-null or check constraint."""
    rules = {f"{column} is null": any_null(column) for column in table.required}
    rules |= {
        f"{c} is not allowed": violates_check(c) for c in table.columns if c in CHECKS
    }
    _enforce_rules(table, df, rules)


def find_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return (column_name, missing_key, orphan_rows) for each non-null foreign key with no parent.

    `parents` maps columns of `df` to single-column DataFrames of distinct parent ids. `df` is
    scanned once for all columns. Small parents are checked with a broadcast join. For large
    parents, the foreign keys are pre-aggregated, so a hot key reaches the join as a single row.
    """
    key_cols = ["column_name", "missing_key"]
    unresolved_ids, large_parents = {}, []
    for column, parent in parents.items():
        unresolved_ids[column] = F.col(column).cast("bigint")
        if fits_broadcast(parent):
            match_col = f"_found_{column}"
            df = df.join(
                F.broadcast(parent.toDF(match_col)),
                F.col(column) == F.col(match_col),
                "left",
            )
            unresolved_ids[column] = F.when(F.isnull(match_col), unresolved_ids[column])
        else:
            large_parents.append(
                parent.select(F.lit(column), parent[0].cast("bigint")).toDF(*key_cols)
            )

    candidates = df.withColumns(unresolved_ids).filter(
        any_of(map(F.isnotnull, parents))
    )
    references = (
        candidates.select(*parents).unpivot([], list(parents), *key_cols).dropna()
    )
    counts = references.groupBy(*key_cols).agg(F.count("*").alias("orphan_rows"))
    return (
        counts.join(reduce(DataFrame.union, large_parents), key_cols, "left_anti")
        if large_parents
        else counts
    )


def flag_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add an `orphaned` struct that flags, for each column in `parents`, ids with no parent row.

    A small parent's integer ids are broadcast as an exact bitmap, with 64 consecutive ids per
    word. For a large parent, the orphan ids are computed first. As long as there are few of them,
    as expected, `df` itself is not shuffled.
    """
    flagged, flags = df, {}
    for column, parent in parents.items():
        ids, match_col = parent.toDF(column), f"_listed_{column}"
        is_integral = all(
            isinstance(side.schema[column].dataType, IntegralType) for side in (df, ids)
        )
        if is_integral and fits_broadcast(ids):
            word_index = F.shiftright(F.col(column).cast("bigint"), 6)
            index_col = f"_word_{column}"
            bit_mask = F.expr(f"shiftleft(1L, int(`{column}` & 63))")
            bitmap = ids.groupBy(word_index.alias(index_col)).agg(
                F.bit_or(bit_mask).alias(match_col)
            )
            flagged = flagged.join(
                F.broadcast(bitmap), word_index == F.col(index_col), "left"
            )
            flags[column] = F.isnotnull(column) & (
                F.zeroifnull(match_col).bitwiseAND(bit_mask) == 0
            )
            continue
        if fits_broadcast(ids):
            flags[column] = F.isnotnull(column) & F.isnull(match_col)
        else:
            child_ids = df.select(column).dropna().distinct()
            orphan_ids = child_ids.join(
                prefilter_by_size(ids, df.select(column)), column, "left_anti"
            )
            ids = bind_to_session(
                df.sparkSession, materialise(in_enough_tasks(orphan_ids))
            )
            flags[column] = F.isnotnull(match_col)
        flagged = lookup_join(
            flagged, ids.withColumn(match_col, F.lit(True)), column, keys_from=df
        )
    orphaned = F.struct(*(flag.alias(column) for column, flag in flags.items()))
    return flagged.select(*df.columns, orphaned.alias("orphaned"))


def _enforce_rules(table: Table, df: DataFrame, rules: Mapping[str, Column]) -> None:
    violations = {
        "the key is null": any_null(*table.key),
        "the key is repeated": F.count("*") > 1,
    }
    violations |= {
        message: F.bool_or(condition) for message, condition in rules.items()
    }
    checked = df.groupBy(*table.key).agg(
        first_matching_label(violations).alias("_fault")
    )
    if violation := checked.dropna(subset="_fault").orderBy(*table.key).first():
        key = ", ".join(f"{column} = {violation[column]!r}" for column in table.key)
        raise ConstraintError(f"{table.name}: {violation['_fault']} where {key}")
