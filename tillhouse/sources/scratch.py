"""Materialise intermediate results in the cluster's shared scratch directory."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location
from tillhouse.sources.sizes import fits_broadcast

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which lasts until the application ends."""
    shared_dir = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    with _roots_lock:
        if cache_key not in _roots:
            root = Location(spark, f"{shared_dir}/tillhouse-{uuid.uuid4().hex}")
            root.create_until_exit()
            _roots[cache_key] = str(root)
    return f"{_roots[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    directory = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def materialise(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space as Parquet and reading it back.

    Unlike cache(), the result survives executor loss. Unlike checkpoint(), it supports column
    pruning and gives Spark accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def measured(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame for accurate size statistics, unless it is already broadcastable.

    Intended for small results derived from large inputs: it lets the planner choose a broadcast
    join before the other side has been shuffled.
    """
    return frame if fits_broadcast(frame) else materialise(frame)
