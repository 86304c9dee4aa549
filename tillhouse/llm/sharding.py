"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each document hashes to a stable slot, and the map assigns each slot to a shard. When the corpus or
shard count changes, rebalancing reassigns a few slots and leaves all other documents in place. Only
per-slot totals are collected to the driver, so planning cost is independent of corpus size.

Documents are hashed by text, which co-locates identical texts in one shard. If this makes a slot
too skewed to balance, the map marks it as `scattered` and its documents are salted by id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.files import Location
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 8

# A slot is salted once it exceeds this fraction of the mean bytes or rows per shard.
HOT_SLOT_FRACTION = 0.25

MAP_SCHEMA = "virtual_slot int, shard int, scattered boolean, shards int"


@dataclass(frozen=True)
class ShardMap:
    """One version of the shard map. `shard_of` maps each virtual slot to its shard."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    scattered: frozenset[int]


def compute_record_sizes(docs: DataFrame) -> DataFrame:
    """Materialise the per-document metadata needed for sharding, so texts are read only once.

    `size` is the text's UTF-8 byte length plus 8, and `text_crc32` is the checksum of those bytes.
    Null text is treated as empty. Every row produces a record regardless of text length, including
    duplicates and rows with null ids. Other columns are ignored. Empty input produces no records,
    which results in a map with slots assigned round-robin.
    """
    text_bytes = _text_bytes()
    return materialise(
        docs.select(
            "doc_id",
            (F.octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.xxhash64(text_bytes).alias("text_hash"),
        )
    )


def balance_shards(
    records: DataFrame,
    map_dir: str,
    n_shards: int,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> ShardMap:
    """Rebalance the shard map, write its next version to `map_dir` and return it.

    `records` is the output of `compute_record_sizes`. Slots move only until shard sizes differ by
    at most `tolerance` times the mean shard size. `slots` applies only to the first version.
    Previous versions remain readable.
    """
    spark = records.sparkSession
    previous_map = load_shard_map(spark, map_dir) or ShardMap(
        0, 0, (-1,) * slots, frozenset()
    )
    slots = len(previous_map.shard_of)
    if not 0 < n_shards <= slots:
        raise ValueError(f"{slots} slots cannot fill {n_shards} shards")

    loads = _compute_slot_loads(records, slots, previous_map.scattered)
    is_hot = (loads > HOT_SLOT_FRACTION * loads.sum(axis=0) / n_shards).any(axis=1) & (
        loads[:, 1] > 1
    )
    salted_slots = previous_map.scattered | frozenset(np.flatnonzero(is_hot).tolist())
    if salted_slots != previous_map.scattered:
        loads = _compute_slot_loads(records, slots, salted_slots)

    slot_to_shard = _rebalance_slots(
        np.array(previous_map.shard_of), loads[:, 0], n_shards, tolerance
    ).tolist()
    rows = [
        (slot, shard, slot in salted_slots, n_shards)
        for slot, shard in enumerate(slot_to_shard)
    ]
    version = previous_map.version + 1
    create_local_dataframe(spark, rows, MAP_SCHEMA).coalesce(1).write.parquet(
        f"{map_dir}/v{version:08d}"
    )
    return ShardMap(version, n_shards, tuple(slot_to_shard), salted_slots)


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version. By default, return the latest, or None if there is none yet."""
    if version is None:
        if (latest := Location(spark, map_dir).last_name("v[0-9]*")) is None:
            return None
        version = int(latest[1:])
    rows = sorted(
        spark.read.schema(MAP_SCHEMA).parquet(f"{map_dir}/v{version:08d}").collect()
    )
    salted_slots = frozenset(row.virtual_slot for row in rows if row.scattered)
    return ShardMap(
        version, rows[0].shards, tuple(row.shard for row in rows), salted_slots
    )


def assign_shards(records: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` to the output of `compute_record_sizes`.

    Positions are zero-based and contiguous within a shard, ordered by slot and then id; duplicate
    rows get consecutive positions. The window is partitioned by slot, so no task has to process a
    whole shard.
    """
    slots = len(shard_map.shard_of)
    row_counts = _compute_slot_loads(records, slots, shard_map.scattered)[:, 1].tolist()
    next_positions = [0] * shard_map.shards
    offset_rows = []
    for slot, shard in enumerate(shard_map.shard_of):
        offset_rows.append((slot, shard, next_positions[shard]))
        next_positions[shard] += row_counts[slot]
    slot_offsets = create_local_dataframe(
        records.sparkSession, offset_rows, "virtual_slot int, shard int, start bigint"
    )

    slot = _virtual_slot(F.col("text_hash"), slots, shard_map.scattered)
    slot_row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_hash")
    )
    assigned = records.withColumn("virtual_slot", slot).join(
        F.broadcast(slot_offsets), "virtual_slot"
    )
    position = (F.col("start") + slot_row_number - 1).alias("position")
    return assigned.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", position
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, output_dir: str) -> None:
    """Write the documents to a new `output_dir` as Parquet, partitioned by `shard`.

    Large shards are written by multiple tasks. An existing `shard` column is replaced.
    """
    slot = _virtual_slot(
        F.xxhash64(_text_bytes()), len(shard_map.shard_of), shard_map.scattered
    )
    shard = F.get(F.lit(np.array(shard_map.shard_of, np.int32)), slot)
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    sharded.write.parquet(output_dir, partitionBy="shard")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _virtual_slot(
    text_hash: Column, slots: int, salted_slots: frozenset[int]
) -> Column:
    slot_by_text = F.pmod(text_hash, F.lit(slots))
    slot_by_id = F.pmod(F.xxhash64("doc_id", text_hash), F.lit(slots))
    return (
        F.when(slot_by_text.isin(sorted(salted_slots)), slot_by_id)
        .otherwise(slot_by_text)
        .cast("int")
    )


def _compute_slot_loads(
    records: DataFrame, slots: int, salted_slots: frozenset[int]
) -> np.ndarray:
    """Return the total bytes and row count for each slot."""
    slot = _virtual_slot(F.col("text_hash"), slots, salted_slots)
    loads = np.zeros((slots, 2), np.int64)
    for slot_id, *load in (
        records.groupBy(slot).agg(F.sum("size"), F.count("*")).collect()
    ):
        loads[slot_id] = load
    return loads


def _rebalance_slots(
    slot_to_shard: np.ndarray, slot_sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots, largest first, on the smallest shard, then rebalance greedily."""
    is_assigned = (slot_to_shard >= 0) & (slot_to_shard < n_shards)
    shard_sizes = np.bincount(
        slot_to_shard[is_assigned], slot_sizes[is_assigned], n_shards
    )
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        slot_to_shard[slot] = (
            shard_sizes.argmin() if slot_sizes[slot] else slot % n_shards
        )
        shard_sizes[slot_to_shard[slot]] += slot_sizes[slot]

    while True:
        smallest_shard = shard_sizes.argmin()
        gaps = shard_sizes[slot_to_shard] - shard_sizes[smallest_shard]
        gains = np.where(
            gaps > tolerance * shard_sizes.mean(),
            (gaps - slot_sizes) * slot_sizes.astype(float),
            0,
        )
        slot = gains.argmax()
        if gains[slot] <= 0:
            return slot_to_shard
        shard_sizes[slot_to_shard[slot]] -= slot_sizes[slot]
        shard_sizes[smallest_shard] += slot_sizes[slot]
        slot_to_shard[slot] = smallest_shard
