"""Read and write CSV files."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialise, measured

# Files are matched by case-insensitive suffix, optionally followed by a compression extension. This
# excludes in-progress uploads that have a temporary extension.
SUFFIX = "csv"
COMPRESSIONS = "", ".gz", ".bz2"

# Multiline CSV files are not splittable, so each must be small enough for a single task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {"header": False, "escape": '"', "lineSep": "\n", "dateFormat": "yyyy-MM-dd"}


def scan_lines(
    reader: DataFrameReader | DataStreamReader, directory: str, suffix: str = SUFFIX
) -> DataFrame:
    """Read text files recursively, with the file path and block offset that `number_lines` needs."""
    suffix_glob = "".join(f"[{char.lower()}{char.upper()}]" for char in suffix)
    pattern = f"*.{suffix_glob}{{{','.join(COMPRESSIONS)}}}"
    return reader.text(
        directory, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def skipped_files(
    spark: SparkSession, directory: str, suffix: str = SUFFIX
) -> list[str]:
    """List the files that `scan_lines` skips: other suffixes and paths Spark treats as hidden."""
    root = Location(spark, directory)
    suffix_re = re.compile(
        rf"\.(?i:{re.escape(suffix)})({'|'.join(map(re.escape, COMPRESSIONS))})$"
    )
    hidden_re = re.compile(r"/(\.|_[^/=]*(/|$))")
    prefix_len = len(str(root))
    return sorted(
        f
        for f in root.walk()
        if hidden_re.search(f, prefix_len) or not suffix_re.search(f)
    )


def read_lines(spark: SparkSession, directory: str, suffix: str = SUFFIX) -> DataFrame:
    """Read text files recursively as (file_name, line_no, line_text), with 1-based line numbers."""
    return number_lines(scan_lines(spark.read, directory, suffix))


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign `file_name` and `line_no` to the output of `scan_lines`, or to a micro-batch of it.

    Files are identified by full path because tills tend to reuse the same file name every day.

    Large files are split into blocks across tasks. Lines are materialised with a per-task row
    counter, and cumulative block line counts give the offset from that counter to the line number.
    """
    lines = materialise(
        scanned_df.withColumn("counter", F.monotonically_increasing_id())
    )
    block_stats = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets = block_stats.select(
        "file", "block", (last_line_no - F.col("last_counter")).alias("shift")
    )
    return lines.join(measured(offsets), ["file", "block"], "left").select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("counter") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def write_csv(frame: DataFrame, directory: str) -> None:
    """Write headerless UTF-8 CSV to a new directory. Null is an empty field, empty text is `""`."""
    frame.write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(directory)


def read_csv(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on records that do not match the schema."""
    # Empty fields always read as null. With the default `nullValue`, `""` would also read as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_DIALECT, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
    return reader.schema(schema).csv(directory)
