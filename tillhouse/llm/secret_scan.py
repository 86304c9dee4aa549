"""Credential detection and redaction using only Spark SQL expressions.

A high-recall regex finds candidates: private keys, assigned values and long tokens. Most are
hashes, identifiers or placeholders, so a random forest classifies each by its length, character
class transitions, dictionary word coverage, document path and surrounding text. The forest is
compiled to a SQL expression, so a scan runs in one pass with no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTION_PLACEHOLDER = "[SECRET]"

_TOKEN = r"[\w+/-]"
# Provider key prefixes that contain characters outside `_TOKEN`.
_PROVIDER_PREFIXES = r"SG\.|\d{8,10}:(?=AA)|https://hooks\.slack\.com/"
CANDIDATE_PATTERN = "|".join(
    [
        # A private key block, possibly truncated.
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[\w+/=:,.\s\\]++|-(?!-))*+-----END [A-Z ]{1,48}-----|(?:\s++[\w+/=]{16,}+)*+)",
        # The password in a URL, and any other value after an equals sign or a colon.
        r"(?<=:)[^\s:/@\"']{4,}+(?=@\w)",
        r"(?<=[:=][ \t]{0,4}[\"'`]?)(?!//|[:=>])[^\s\"'`,;&]{6,}+",
        # A value after a credential keyword, with a digit or uppercase letter past its first character.
        r"(?=\S{1,15}?[0-9A-Z])(?<=(?i:password|passwd|secret|token)(?: is|[\"'],)?[ (][\"']?)"
        r"[^\s\"'`,;&=]{6,}+(?!=)",
        # A long token with a digit or uppercase letter past its first character.
        rf"(?:{_PROVIDER_PREFIXES})?"
        rf"(?={_TOKEN}{{16}})(?={_TOKEN}+?[0-9A-Z]){_TOKEN}++(?:\.{_TOKEN}{{8,}}+)*+={{0,2}}+",
    ]
)
CANDIDATE_PATTERN = rf"(?<!{_TOKEN})(?=\S{{6}})(?:{CANDIDATE_PATTERN})"

CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but rare in random strings.
COMMON_WORDS = """
    about access account action admin after api application auth base before buffer build button
    cache call change check class client code column com config connection content context control
    count create data default delete dev document download dummy element env error event example
    factory false file first folder for form from function get github group handler header here home
    how html http image index info input insert instance item java json key length lib line list
    load local log main manager message method model module name new node none null number object
    option org output package page param pass path place port process project public python read
    redacted replace report request required resource response result sample search secret self
    server service session set size source src state static store string system table test text the
    this time token true type undefined update url user util value version view with word write your
""".split()

# Keywords that precede credentials, precede benign values, or appear in or near placeholders.
CREDENTIAL_KEYWORD_PATTERN = (
    "secret|token|passw|pwd|passphrase|credential|bearer|basic|auth(?!or(?!i))|key"
)
BENIGN_KEYWORD_PATTERN = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|integrity|revision|version|(?:\b|_|uu|gu)id"
    r"|number|card|order|name|file|path|url|host|date|color|class|public.?key|cache.?key"
)
PLACEHOLDER_PATTERN = (
    "example|sample|dummy|placeholder|your|change.?me|redacted|xxxx|fake|todo"
)

# Secret formats with a recognisable issuer prefix.
KNOWN_SECRET_FORMAT_PATTERN = (
    rf"^(?:-----BEGIN|eyJ|A[KS]IA|AIza|{_PROVIDER_PREFIXES}"
    r"|[a-z]{2,6}[-_](?:[\w-]*[-_])?[A-Za-z0-9]{20})"
)

# Paths that usually contain samples or checksums, and paths that contain real configuration.
SAMPLE_PATH_PATTERN = (
    r"test|example|sample|fixture|mock|docs?/|readme|\.md$|lock|\.sum$|vendor"
)
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.properties$|\.pem$"
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over a feature array `x`. Each returns 1 for a secret, else 0."""

    trees: tuple[str, ...]

    def votes(self, features_col: str) -> Column:
        """Return the fraction of trees predicting a secret for each feature array in `features_col`."""
        return F.expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def fit_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train on labelled findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    At most `max_findings` rows are sampled by hash. Rows without a value or a label are ignored,
    and other nulls are treated as empty strings. With no usable rows, the model classifies every
    candidate as a secret.
    """
    input_columns = [
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    ]
    valid_findings = findings.filter("value != '' AND is_secret IS NOT NULL")
    sample = valid_findings.orderBy(F.xxhash64(*input_columns), "is_secret").limit(
        max_findings
    )
    examples = sample.select(
        array_to_vector(_build_features(*input_columns)).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    ).cache()
    try:
        if examples.isEmpty():
            return SecretForest(("1",))
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(examples)
    finally:
        examples.unpersist()
    lines = (line.strip() for line in model.toDebugString.splitlines())
    return SecretForest(
        tuple(_tree_to_sql(lines) for line in lines if line.startswith("Tree "))
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `n_candidates`, `n_secrets`, `findings` and `redacted` text for each row.

    A finding is a candidate whose `score`, the fraction of trees predicting a secret, is at least
    `threshold`. Its zero-based `start` and its `length` are in code points. `path` optionally names
    a nullable column containing the document's source path.

    Null text has no candidates and stays null. Rows and values are not deduplicated, and texts are
    never truncated. Other columns are ignored, and empty input produces no rows.
    """
    scored = _score_candidates(docs, ["doc_id"], forest, path)
    segment_lengths = F.zip_with(
        "gaps", "values", lambda gap, value: F.length(gap) + F.length(value)
    )
    candidate_spans = F.arrays_zip(
        _prefix_sums(segment_lengths).alias("stop"), "values", "scores"
    )
    findings = F.transform(
        F.filter(candidate_spans, lambda span: span["scores"] >= threshold),
        lambda span: F.struct(
            (span["stop"] - F.length(span["values"])).alias("start"),
            F.length(span["values"]).alias("length"),
            span["scores"].alias("score"),
        ),
    )
    secret_scores = F.filter("scores", lambda score: score >= threshold)
    return scored.select(
        "row.doc_id",
        F.size("scores").cast("bigint").alias("n_candidates"),
        F.size(secret_scores).cast("bigint").alias("n_secrets"),
        findings.alias("findings"),
        _redact_text(threshold).alias("redacted"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each `scan_secrets` finding in `text` with a placeholder, keeping all rows and columns."""
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": _redact_text(threshold)
    }
    scored = _score_candidates(
        docs, [name for name in docs.columns if name != "text"], forest, path
    )
    return scored.select(*(column.alias(name) for name, column in columns.items()))


def candidates(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per candidate for review: `keep_cols`, `value` and `before`/`after` context."""
    return _extract_candidates(docs, keep_cols, None).select(
        "row.*", F.inline(_candidate_contexts())
    )


def _extract_candidates(
    docs: DataFrame, keep_cols: Sequence[str], path: str | None
) -> DataFrame:
    """Split each text into candidate `values` and the `gaps` before, between and after them."""
    extracted = docs.select(
        F.struct(*(f"`{name}`" for name in keep_cols)).alias("row"),
        "text",
        F.coalesce(path or F.lit(""), F.lit("")).alias("path"),
        F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(CANDIDATE_PATTERN), 0
        ).alias("values"),
    )
    gaps = F.when(F.size("values") > 0, F.split("text", CANDIDATE_PATTERN)).otherwise(
        F.array("text")
    )
    return extracted.select("row", "path", "values", gaps.alias("gaps"))


def _candidate_contexts() -> Column:
    """Pair each candidate with its surrounding text. `before` may include the previous candidate."""
    count = F.size("values")
    previous_values = F.slice(F.array_prepend("values", ""), 1, count)
    before = F.zip_with(
        previous_values,
        F.slice("gaps", 1, count),
        lambda a, b: _trailing_context(F.concat(a, b)),
    )
    after = F.transform(F.slice("gaps", 2, count), _leading_context).alias("after")
    return F.arrays_zip(F.col("values").alias("value"), before.alias("before"), after)


def _score_candidates(
    docs: DataFrame, keep_cols: list[str], forest: SecretForest, path: str | None
) -> DataFrame:
    features = F.transform(
        _candidate_contexts(),
        lambda c: _build_features(c["value"], c["before"], c["after"], F.col("path")),
    )
    features_df = _extract_candidates(docs, keep_cols, path).withColumn(
        "features", features
    )
    return features_df.select(
        "row", "values", "gaps", forest.votes("features").alias("scores")
    )


def _redact_text(threshold: float) -> Column:
    redacted_values = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(
            score >= threshold, REDACTION_PLACEHOLDER
        ).otherwise(value),
    )
    segments = F.zip_with(
        "gaps", redacted_values, lambda gap, value: F.concat_ws("", gap, value)
    )
    return F.when(F.size("values") > 0, F.array_join(segments, "")).otherwise(
        F.col("gaps")[0]
    )


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    def match_fraction(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(value)

    lower_value, path = F.lower(value), F.lower(path)
    before = F.lower(_trailing_context(before))
    after = F.lower(_leading_context(after))
    features = [
        F.length(value),
        # Character class fractions, then letter/digit transitions, case changes and repeated characters.
        match_fraction("[0-9]"),
        match_fraction("[A-Z]"),
        match_fraction("[0-9a-fA-F]"),
        match_fraction("[-_./]"),
        match_fraction(r"[^\w./+=-]"),
        match_fraction("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_fraction("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_fraction(r"(.)(?=\1)"),
        match_fraction(
            "|".join(sorted(COMMON_WORDS, key=len, reverse=True)), lower_value
        ),
        lower_value.rlike(rf"{PLACEHOLDER_PATTERN}|^[$<{{%\[]"),
        value.rlike(KNOWN_SECRET_FORMAT_PATTERN),
        path.rlike(SAMPLE_PATH_PATTERN),
        path.rlike(CONFIG_PATH_PATTERN),
        before.rlike(
            rf"(?:{CREDENTIAL_KEYWORD_PATTERN})[a-z]*\W*(?:is )?$|://[^\s/:]*:$"
        ),
        before.rlike(rf"(?:{BENIGN_KEYWORD_PATTERN})\W*(?:is )?$"),
        before.rlike(r"[:=]\s*[\"'`]?$"),
        F.concat(before, after).rlike(
            rf"(?<![@./\w])(?:{PLACEHOLDER_PATTERN})\b(?!\.\w)"
        ),
        after.rlike(r"^[\w.]*@"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _leading_context(text: Column) -> Column:
    return F.left(text, F.lit(CONTEXT_CHARS))


def _trailing_context(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by adding it to itself shifted by 1, 2, 4 and so on."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), shift), sums), 1, F.size(sums)
        )
        next_sums = F.zip_with(sums, shifted, lambda a, b: a + b)
        return F.when(shift < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([2**power for power in range(31)]), numbers, add_shifted)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Parse the next subtree of a model's `toDebugString` into nested SQL `if` expressions."""
    line = next(lines)
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"
