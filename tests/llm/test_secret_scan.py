"""Tests for secret scanning. All credentials are fake and generated from random characters."""

from __future__ import annotations

import re
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tillhouse.llm.corpus import read_table
from tillhouse.llm.secret_examples import generate_synthetic_findings
from tillhouse.llm.secret_scan import (
    candidates,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)

RANDOM = Random(0)
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RANDOM.choices(alphabet, k=length))


HEX_TOKEN = make_random_string(40, "0123456789abcdef")
PEM_BOUNDARY = "-----{} EC PRIVATE KEY-----".format
PEM_PRIVATE_KEY = "\n".join(
    [
        PEM_BOUNDARY("BEGIN"),
        make_random_string(64),
        f"{make_random_string(20)}==",
        PEM_BOUNDARY("END"),
    ]
)
SECRETS = [
    ('é😀 token = "{}" and so on', HEX_TOKEN),
    ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
    ("client_secret: {}", make_random_string(32)),
    ("use {} to sign in", "ghp_" + make_random_string(36)),
    ("mysql://shop:{}@db.internal/shop", make_random_string(12)),
    ("DB_PASSWORD={}\nDB_PORT=5432", "Vu7!" + make_random_string(8)),
    ("login --password {} --verbose", "k3" + make_random_string(12)),
    ("define('DB_PASSWORD', '{}');", "q8" + make_random_string(10)),
    ("my password is {} for now", "z5" + make_random_string(8)),
    ("redis://:{}@cache/0", make_random_string(16)),
    ("mail with {} instead", f"SG.{make_random_string(22)}.{make_random_string(43)}"),
    ("here it is\n{}\nthanks", PEM_PRIVATE_KEY),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} yesterday",
    f"sha1: {HEX_TOKEN}",
    'api_key = "your_api_key_here"',
    "password = settings.DATABASE_PASSWORD",
    "see AbstractRequestHandlerFactory2 for details",
    f"paid with {make_random_string(16, string.digits)} at noon",
    "write to somebodyorother78@mail6.example.com",
    "note: something happened",
    "authors: Smith2020",
    "key: 2021-04-05T10:00:00Z",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_locates_and_redacts_secrets(spark, forest):
    docs_df = make_documents_df(
        spark, [template.format(secret) for template, secret in SECRETS]
    )
    for (template, secret), row in zip(
        SECRETS, sorted(scan_secrets(docs_df, forest).collect())
    ):
        assert [finding[:2] for finding in row.findings] == [
            (template.index("{"), len(secret))
        ], template
        assert row.redacted == template.format("[SECRET]")


def test_forest_rejects_false_positive_candidates(spark, forest):
    scanned_rows = sorted(
        scan_secrets(make_documents_df(spark, NON_SECRETS), forest).collect()
    )
    assert [row[1:] for row in scanned_rows] == [
        (1, 0, [], text) for text in NON_SECRETS
    ]


def test_classifies_held_out_findings_accurately(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 8000).subtract(
        generate_synthetic_findings(spark)
    )
    docs_df = held_out_df.selectExpr(
        "is_secret AS doc_id", "before || value || after AS text", "path"
    )
    is_correct = (F.col("n_secrets") > 0) == F.col("doc_id")
    accuracy_df = (
        scan_secrets(docs_df, forest, "path")
        .groupBy("doc_id")
        .agg(F.avg(is_correct.cast("int")))
    )
    assert [accuracy > 0.96 for _, accuracy in accuracy_df.collect()] == [True, True]


def test_redacts_only_secret_tokens_in_sample_corpus(spark, forest, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    expected_text = F.regexp_replace(
        "text", '(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]"
    )
    redacted_df = redact_secrets(docs_df, forest, "source")
    assert redacted_df.exceptAll(docs_df.withColumn("text", expected_text)).isEmpty()
    assert not redacted_df.exceptAll(docs_df).isEmpty()
    plan = get_physical_plan(scan_secrets(docs_df, forest, "source"))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_forest_learns_path_features_from_labeled_findings(spark):
    path = F.when(F.col("doc_id") % 2 == 0, "tests/data.py").otherwise("app/main.py")
    docs_df = make_documents_df(
        spark, (f"key={make_random_string(30)}" for _ in range(200))
    ).withColumn("path", path)
    labeled_df = candidates(docs_df, "path").withColumn(
        "is_secret", F.col("path") == "app/main.py"
    )
    scanned_df = scan_secrets(
        docs_df, fit_secret_forest(labeled_df, max_findings=150), "path"
    )
    assert scanned_df.where("n_secrets != doc_id % 2").count() < 10


def test_edge_case_rows_pass_through_unchanged(spark, forest):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000,
        "-" * 100_000,
        ": " * 100_000,
        "twice",
        "twice",
    ]
    docs_df = make_documents_df(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    docs_df = docs_df.withColumn("path", F.lit(None).cast("string"))
    assert collect_sorted_rows(
        redact_secrets(docs_df, forest, "path")
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(scan_secrets(docs_df, forest), "n_secrets") == [
        (0,)
    ] * len(texts)
    assert scan_secrets(make_documents_df(spark, []), forest).collect() == []


def test_reports_all_offsets_in_document_with_many_secrets(spark, forest):
    line = f'token = "{HEX_TOKEN}"\n'
    (row,) = scan_secrets(make_documents_df(spark, [line * 5000]), forest).collect()
    assert [finding.start for finding in row.findings] == list(
        range(9, 5000 * len(line), len(line))
    )


def test_untrained_forest_flags_every_candidate(spark):
    untrained_forest = fit_secret_forest(
        spark.createDataFrame([(None,) * 5], FINDING_SCHEMA)
    )
    scanned_df = scan_secrets(make_documents_df(spark, NON_SECRETS), untrained_forest)
    assert collect_sorted_rows(scanned_df, "n_secrets") == [(1,)] * len(NON_SECRETS)
