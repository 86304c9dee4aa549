"""Utilities for reading a corpus and applying vectorized functions to bounded slices of text."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.files import Location
from tillhouse.sources.sizes import estimate_conservative_bytes

# Vectorized code uses tens of bytes per byte of text and is fastest when that fits in CPU cache.
SLICE_BYTES = 2**20

# Each task holds several off-heap copies of an Arrow batch. Spark's default limit is 64 MB.
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

# Files of up to this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20

Batches = Iterable[pa.RecordBatch]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read a tokenizer file, falling back to `default_name` in $TOKENIZER_DIR if `path` is None."""
    if path is None:
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}"
    return Location(spark, path).read_text()


def held_out(n_buckets: int) -> Column:
    """Return a holdout predicate matching one of `n_buckets` hash buckets and any null `doc_id`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(True)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores. Larger inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_groups = estimate_conservative_bytes(df) // ROW_GROUP_BYTES + 1
    if row_groups <= cores // 2 and row_groups <= len(df.inputFiles()) <= cores // 2:
        return df.repartition(cores)
    return df


def join_to_aggregate(
    df: DataFrame, agg_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate, using the aggregate's first column as the join key.

    A join that reuses an aggregation's partitioning cannot split skewed keys. `coalesce` discards
    that partitioning, at the cost of one extra shuffle of the aggregate.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lookup_join(
        df, agg_df.coalesce(max(n_partitions, 2)), agg_df.columns[0], how
    )


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its classes."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_slices(
    batches: Batches, text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (batch slice, texts) pairs holding about `slice_bytes` bytes of text each.

    Rows are never split. Nulls in the text array are replaced with empty strings.
    """
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch[text_col]).fill_null(0).to_numpy())
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(ends // slice_bytes)) + 1, len(batch)]
        ):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, batch_slice[text_col].fill_null("")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to text rows with small batches, releasing unused memory after each task.

    Spark reads the batch size limit at execution time, so if the session has none, one is set and
    left in place. Rows larger than the limit are still passed intact.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(MAX_BATCH_BYTES_KEY, str(BATCH_BYTES))

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and neither allocator can use memory the other retains.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Apply `func` to `text_col`, returning `keep_cols` and the new columns in `output_ddl`."""
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches, text_col):
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *func(texts)], schema=arrow_schema
            )

    return map_batches(
        repartition_small_input(df.select(*keep_cols, text_col)),
        transform_batches,
        schema,
    )


def filter_texts(
    docs_df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, keeping all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            yield batch.filter(predicate(texts))

    return map_batches(repartition_small_input(docs_df), filter_batches, docs_df.schema)
