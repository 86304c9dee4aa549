"""Tests for CSV ingestion and export. All files, including malformed lines, are synthetic."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.samples import invoice, invoice_id
from tillhouse.plans.ingest import export_lines_ingest, ingest_folder, read_typed_sales
from tillhouse.plans.invoices import export_invoices
from tillhouse.sources.csv_files import read_lines


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def with_file_basename(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(1, 3000)]
    folder = write_files(
        tmp_path / "in", {"a+b 100%.csv": "\r\n".join(lines), "b.csv.tmp": "x"}
    )
    (tmp_path / "in" / "packed.CSV.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    assert collect_sorted_rows(with_file_basename(read_lines(session, folder))) == [
        *(("a+b 100%.csv", number, line) for number, line in enumerate(lines, 1)),
        ("packed.CSV.gz", 1, "one"),
        ("packed.CSV.gz", 2, "two"),
    ]
