"""Tests for commits, key-based merges and table maintenance."""

from __future__ import annotations
from datetime import date
from types import SimpleNamespace

import pytest
from tests.samples import invoice, invoice_id
from tillhouse.operators.merge import merge_aggregates, update
from tillhouse.plans.imports import import_tables
from tillhouse.plans.maintenance import compact_tables, find_unused_folders
from tillhouse.sources.scratch import materialise, get_shared_folder

JANUARY = "2021-01-15"
FEBRUARY = "2021-02-15"
MARCH = "2021-03-15"


def append(tx, table, df):
    return tx.append(table, df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
