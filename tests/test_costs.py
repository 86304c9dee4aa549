"""Test that incremental load cost scales with the size of the change, not the warehouse history."""

from __future__ import annotations

from datetime import date

import pytest
from tests.samples import invoice
from tillhouse.operators.sieve import BloomFilter
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.imports import import_tables
from tillhouse.plans.invoices import apply_feed, bulk_load
from tillhouse.plans.loads import load_facts
from tillhouse.plans.mart import refresh_tiers
from tillhouse.reports.dashboard import dashboard_filtered_kpis

NEW_DAY = date(2022, 3, 1)


def count_shuffled_rows(spark, action):
    """Run `action` and return its shuffle write record count from Spark's stage metrics."""
    sc = spark.sparkContext
    job_group = f"measured {id(action)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "int(nullif(id, 5)) AS id", "1 AS word", "2 AS bits"
    )
    bloom_filter = BloomFilter(spark.range(1000).selectExpr("nullif(id, 5) AS id"))
    passed_df = bloom_filter.passed(df)
    rejected_df = bloom_filter.stopped(df)
    assert rejected_df.filter("id IS NULL OR id < 1000").isEmpty()
    assert passed_df.count() == 100_000 - rejected_df.count() < 2500
