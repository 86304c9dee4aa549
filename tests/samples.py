"""Builders for small synthetic datasets. Tests specify only the columns they need."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.tables import BIGINT, INPUTS, RAW_INVOICES, Table

Rows = Iterable[Mapping[str, object]]

DEFAULTS = {
    "branch_id": 1,
    "branch_name": "A",
    "branch_city": "Aville",
    "customer_id": 1,
    "customer_type": "Member",
    "gender": "Female",
    "product_id": 1,
    "product_line": "Food",
    "product_line_id": 1,
    "product_line_name": "Food",
    "unit_price": "10.00",
    "gross_margin_percentage": "12.5",
    "quantity": 1,
    "invoice_date": "2021-03-01",
    "invoice_time": "12:30:00",
    "payment": "Cash",
    "rating": "7.5",
    "effective_from": "2019-01-01",
    "effective_to": "5999-12-31",
    "changed_on": "2021-03-01",
    "received_at": "2021-08-01",
    "load_date": "2021-08-01",
    "status": "ok",
}
RAW_DEFAULTS = DEFAULTS | {"quantity": "1", "invoice_date": "3/1/2021"}

MASTER_DATA = {
    "nds_branch": [{}, {"branch_name": "B", "branch_city": "Beeton"}],
    "nds_customer": [{}, {"customer_type": "Normal", "gender": "Male"}],
    "nds_product_line": [{}, {"product_line_name": "Toys"}],
    "nds_product": [{}, {"product_line_id": 2, "unit_price": "20.00"}],
}

_STRING_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def invoice_id(number: int) -> str:
    return f"100-{number // 10_000:02d}-{number % 10_000:04d}"


def invoice(
    number: int, day: str | None = "2021-03-01", **overrides: object
) -> dict[str, object]:
    return {"invoice_id": invoice_id(number), "invoice_date": day, **overrides}


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table, filling missing columns with defaults.

    Generated IDs start at 1. Dates and decimals may be given as strings.
    """
    first_field = table.schema[0]
    defaults = RAW_DEFAULTS if table is RAW_INVOICES else DEFAULTS

    def build_row(row_number: int, row: Mapping[str, object]) -> dict[str, object]:
        assert set(row) <= set(table.columns), f"{table.name} lacks a column of {row}"
        generated_id = (
            {first_field.name: row_number} if first_field.dataType == BIGINT else {}
        )
        values = {
            **defaults,
            "invoice_id": invoice_id(row_number),
            **generated_id,
            **row,
        }
        for field in table.schema:
            if (
                isinstance(values.get(field.name), str)
                and type(field.dataType) in _STRING_PARSERS
            ):
                values[field.name] = _STRING_PARSERS[type(field.dataType)](
                    values[field.name]
                )
        return values

    populated_rows = [
        build_row(row_number, row) for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(populated_rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    """Write all input tables to `folder` as Parquet. Unspecified tables are written empty."""
    for table in INPUTS:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)
