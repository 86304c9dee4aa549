"""Tests that large loads scale by task count rather than task size and minimise shuffles."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.samples import MASTER_DATA, make_arrow_table, invoice, write_tables
from tillhouse.audits.load_health import layer_reconciliation
from tillhouse.operators.constraints import flag_orphans
from tillhouse.operators.merge import update
from tillhouse.operators.sieve import BloomFilter
from tillhouse.plans import trials
from tillhouse.plans.dimensions import load_calendar, load_dimensions
from tillhouse.plans.loads import load_facts
from tillhouse.plans.mart import refresh_tiers
from tillhouse.session import get_session_with_settings
from tillhouse.sources.csv_files import skipped_files
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.sizes import WRITE_TASK_BYTES_SETTING
from tillhouse.tables import (
    NDS_INVOICE,
)

NUM_SALES = 12_000


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Synthetic sales for one customer in two months. Only the last sale upgrades their tier."""
    folder = write_tables(tmp_path_factory.mktemp("sales"), **MASTER_DATA)
    days = ["2021-03-01"] * 5 + ["2021-08-01"]
    times = (
        f"{n * 7919 % 24:02d}:{n**2 % 59:02d}:{n**3 % 53:02d}"
        for n in range(NUM_SALES - 1)
    )
    rows = [
        invoice(n, days[n % 6], quantity=0, invoice_time=time)
        for n, time in enumerate(times)
    ]
    invoices = make_arrow_table(
        NDS_INVOICE, [*rows, invoice(NUM_SALES, days[-1], quantity=70)]
    )
    pq.write_table(invoices, f"{folder}/nds_invoice.parquet", row_group_size=500)
    return folder


@pytest.fixture(scope="module")
def narrow(spark):
    """A session configured to run each stage as a single task by default."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set(WRITE_TASK_BYTES_SETTING, "30000")
    return session


@pytest.fixture(scope="module")
def loaded_dir(narrow, sales_dir):
    return trials.build_loaded_warehouse(narrow, sales_dir).root


@pytest.fixture
def bitmaps(monkeypatch):
    """Record the type of each join that broadcasts a key bitmap."""
    join_types, original_join = [], BloomFilter._join

    def join_spy(bloom_filter, table, how):
        join_types.append(how)
        return original_join(bloom_filter, table, how)

    monkeypatch.setattr(BloomFilter, "_join", join_spy)
    return join_types


def test_parent_ids_are_broadcast_as_an_exact_bitmap(spark, monkeypatch):
    row_counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )
    parent_ids = [n for n in range(-640, 640) if n % 7] + [-(2**63), 2**63 - 1]
    child_ids = [*range(-700, 700), -(2**63), 2**63 - 2, 2**63 - 1, 2**40 + 1, None]
    parent_df = create_local_dataframe(spark, zip([*parent_ids, None]), "id bigint")
    flagged_df = flag_orphans(
        create_local_dataframe(spark, zip(child_ids), "id bigint"), {"id": parent_df}
    )
    expected = {n: n is not None and n not in parent_ids for n in child_ids}
    assert dict(flagged_df.select("id", "orphaned.id").collect()) == expected
    assert 0 < max(row_counts) < len(parent_ids) / 20


def test_listing_skipped_files_makes_few_jvm_calls(spark, tmp_path, monkeypatch):
    skipped = ["_held/a.csv", "day 7/10:30 100%.part", "day 7/line\nbreak", "note.txt"]
    names = [f"day {n}/till.csv" for n in range(200)] + skipped
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "empty").mkdir()
    calls = []
    client = spark.sparkContext._gateway._gateway_client
    original_send = client.send_command

    def send_spy(command, *args, **kwargs):
        calls.append(not command.startswith("m\n"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_spy)
    assert skipped_files(spark, str(tmp_path)) == [
        f"file:{tmp_path}/{name}" for name in skipped
    ]
    assert 0 < sum(calls) < 5 * len(names)


@pytest.fixture(scope="module")
def narrow_at_scale(narrow):
    """A variant of `narrow` that treats dimensions as too large to broadcast."""
    return get_session_with_settings(
        narrow, {"spark.sql.autoBroadcastJoinThreshold": "0"}
    )


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the metrics of each task run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, NUM_SALES)
        metrics += (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        )
