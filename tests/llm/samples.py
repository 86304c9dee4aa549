"""Small synthetic test corpora, including edge-case texts."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plain_sql import read_statement
from tillhouse.sources.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One",
    "ÉCOLE école ΣΊΣΥΦΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT}",
    "a\N{NO-BREAK SPACE}b \x1c c\N{LINE SEPARATOR}d\x00e \x85 f",
    "😀 😀 😀 😀 😀 😀 😀",
    "日本語の文章には空白がありません。" * 40,
    "same\r\nsame\r\n \n \nsame\r\n<|endoftext|> it's #1 & <b>",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "score statistics values gaps row word bits count kept ready bucket matches part".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_WORDS = ["".join(Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(5000)]


def words(rng: Random, n_words: int) -> list[str]:
    return rng.choices(_WORDS, k=n_words)


def prose(rng: Random, n_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=n_words)
    return (
        "".join(map(str.__add__, words(rng, n_words), separators)).strip().capitalize()
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra `CONFLICTING_COLUMNS`. IDs default to 0, 1, 2, ..."""
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def run_reference_sql(query_name: str, **tables: DataFrame) -> list[tuple]:
    """Run a named `tillhouse.llm` query on the given tables in DuckDB and return its rows."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    return connection.sql(read_statement("tillhouse.llm", query_name)).fetchall()
