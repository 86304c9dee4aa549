"""Exactly-once streaming writes to the warehouse.

Each stream keeps its state in its target table, and each micro-batch is committed atomically with
its batch ID. As a result, batches replayed after a restart are skipped, late data is never dropped,
and no state store grows on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.operators.compaction import compact
from tillhouse.sources.files import Location
from tillhouse.sources.warehouse import Transaction, Warehouse, trial_warehouse
from tillhouse.tables import TABLES_BY_NAME, DIM_DATE, Table

# Each micro-batch writes small data directories, which are compacted after this many batches.
BATCHES_PER_COMPACTION = 50

# Cap the micro-batch size so that an interruption does not lose all progress on a backlog.
BYTES_PER_BATCH = 256 * 2**30


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch by bytes or file count."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's schema."""
    reader = create_stream_reader(spark, files_per_batch).schema(table.schema)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch in its own transaction.

    `every` is the trigger interval, such as "5 minutes". If it is omitted, the query processes the
    files that are currently available and then stops.
    """
    marker_key = f"stream {name}"
    checkpoint = Location(warehouse.spark, f"{warehouse.root}/_streams/{name}")
    if marker_key in warehouse.snapshot().marks and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint} is gone; without it, loaded files would be loaded again"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def stage_changes(tx: Transaction) -> None:
            if tx.marks.get(marker_key, -1) >= batch_id:
                return
            process_batch(tx, batch_df)
            tx.marks[marker_key] = batch_id
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table_name in tx.changed() & TABLES_BY_NAME.keys():
                    compact(tx, TABLES_BY_NAME[table_name])

        warehouse.transact(stage_changes)

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def run_stream_trial(
    spark: SparkSession,
    location: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
    source_table: Table,
    *static_tables: Table,
) -> Warehouse:
    """Create a trial warehouse with `static_tables`, stream all of `source_table`, and return it."""
    warehouse = trial_warehouse(spark, location, DIM_DATE, source_table, *static_tables)
    streams = [
        read_parquet_stream(spark, source_table, f)
        for f in warehouse.snapshot().folders(source_table)
    ]
    if streams:
        start_query(warehouse, reduce(DataFrame.union, streams)).awaitTermination()
    return warehouse
