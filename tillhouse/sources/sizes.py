"""Estimate DataFrame sizes to decide whether they can be broadcast or held in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A DataFrame this small is worth broadcasting even when automatic broadcast joins are disabled.
TINY_BYTES = 8 * 2**10

# Maximum Parquet bytes that one task may load into a hash table, which can be 100x larger.
MAX_BYTES_PER_TASK = 2 * 2**20

# Tasks in a partitioned write may have to sort their rows, which take up to 20x their on-disk size
# in memory. This setting caps the file or shuffle bytes that each task reads.
WRITE_TASK_BYTES_SETTING = "spark.tillhouse.writeTaskBytes"
WRITE_TASK_BYTES = 16 * 2**20


def estimate_plan_bytes(frame: DataFrame) -> int:
    """Return the size shown by `explain("cost")`. Useful for comparisons, but not as a bound.

    Spark apportions a file's size to its columns by data type, so it can greatly underestimate a
    single column of a wide table.
    """
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_conservative_bytes(frame: DataFrame) -> int:
    """Return the larger of `estimate_plan_bytes` and the total size of the DataFrame's inputs.

    This ignores reductions from filters, aggregation and column pruning. If it overestimates,
    adaptive query execution can still switch to a broadcast join based on the runtime size.
    """
    plan = frame._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return max(plan.stats().sizeInBytes(), input_bytes)


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_conservative_bytes(frame) <= (
        TINY_BYTES if threshold < 0 else threshold
    )


def fits_in_task_memory(frame: DataFrame) -> bool:
    """Return whether each shuffle partition fits in task memory, assuming no skew."""
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_conservative_bytes(frame) <= num_partitions * MAX_BYTES_PER_TASK


def get_write_task_bytes(spark: SparkSession) -> int:
    """The input of a task that writes partitions; at most `spark.sql.files.maxPartitionBytes`."""
    configured_bytes = int(
        spark.conf.get(WRITE_TASK_BYTES_SETTING, str(WRITE_TASK_BYTES))
    )
    return min(
        configured_bytes,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_write_tasks(frame: DataFrame) -> int:
    """Estimate the number of write tasks from the input table sizes and `get_write_task_bytes`.

    The result is rounded up to a power of two so that writes of similar size share their settings.
    Inputs without size statistics are ignored.
    """
    spark = frame.sparkSession
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    inputs = map(leaves.apply, range(leaves.size()))
    sizes = (
        leaf.stats().sizeInBytes()
        for leaf in inputs
        if leaf.nodeName().endswith("Relation")
    )
    input_bytes = sum(size for size in sizes if size < default_size)
    return 2 ** (input_bytes // get_write_task_bytes(spark)).bit_length()
