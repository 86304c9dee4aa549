"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Identical shingle sets are deduplicated first. Each member of an LSH bucket is then compared only
with the bucket's leader, so comparisons grow linearly with the number of near duplicates. This
resolves every bucket whose non-leader members end up in one connected component. Members of the
remaining buckets, which mostly just share a passage, go through a prefix filter that has no false
negatives.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets, matrix_to_list_array
from tillhouse.llm.components import connected_components, with_component
from tillhouse.llm.corpus import Batches, join_to_aggregate, map_batches, map_texts
from tillhouse.llm.shingles import (
    compute_band_keys,
    compute_minhash_signatures,
    hash_shingles,
    shingle_set,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.scratch import materialise

SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    bands: int = 48,
    band_rows: int = 5,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`
    percent. `component_id` is the smallest id in the connected component, and that document is
    kept. With the default bands, the probability that a pair shares no bucket is 2e-6 at exactly
    75 percent similarity and 5e-9 at 80 percent.

    A document with no words or a null id is never linked and always kept. Rows with the same id are
    treated as one document, which can match on any of its texts, and all of them are returned.
    """
    docs = docs.select("doc_id", "text")
    signature_fn = partial(
        _compute_signatures, width=shingle_words, bands=bands, band_rows=band_rows
    )
    signatures = materialise(map_texts(docs, signature_fn, SIGNATURE_SCHEMA))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    duplicates = _find_duplicate_shingle_sets(valid_signatures)
    members = _get_bucket_members(valid_signatures, duplicates)
    pairs = materialise(members.select("doc_id", "leader").distinct())
    texts = _get_candidate_texts(docs, pairs)
    exact_edges = duplicates.filter("doc_id != original").select("doc_id", "original")
    components = connected_components(
        exact_edges.union(_similar(pairs, texts, percent, shingle_words))
    )

    unresolved = materialise(
        _get_unresolved_members(members, components).join(texts, "doc_id")
    )
    if not unresolved.isEmpty():
        pairs = _find_prefix_candidate_pairs(
            _build_shingle_prefixes(unresolved, percent, shingle_words), percent
        )
        if not pairs.isEmpty():
            new_edges = _similar(pairs, texts, percent, shingle_words)
            components = connected_components(components.union(new_edges))

    clustered = with_component(
        signatures.select("doc_id", "n_shingles"), components, "doc_id"
    )
    return clustered.withColumn("kept", F.equal_null("doc_id", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated and with all their columns.

    Unaffected documents avoid a shuffle as long as the affected ids fit in a Bloom filter.
    """
    id_counts = find_near_duplicates(docs, **options).groupBy("doc_id", "kept").count()
    affected = materialise(id_counts.filter("NOT kept OR count > 1"))
    bloom_filter = BloomFilter(affected.select("doc_id"))
    dropped_ids = affected.filter("NOT kept").select("doc_id")
    retained = bloom_filter.passed(docs).join(dropped_ids, "doc_id", "left_anti")
    return bloom_filter.stopped(docs).unionByName(
        retained.dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    texts: pa.Array, width: int, bands: int, band_rows: int
) -> list:
    sets = hash_shingles(texts, width)
    buckets = compute_band_keys(
        compute_minhash_signatures(sets, bands * band_rows), bands
    )
    return [
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        matrix_to_list_array(buckets),
    ]


def _find_duplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return documents with identical shingle sets, with each group's smallest id and size."""
    fingerprints = signatures.select("fingerprint", "doc_id").distinct()
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return materialise(join_to_aggregate(fingerprints, groups.filter("copies > 1")))


def _get_bucket_members(signatures: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the non-leader members of each shared `bucket`, paired with the bucket's `leader`.

    Each distinct shingle set is represented once. The set with the most exact duplicates is the
    leader, as it is the most likely source of the near duplicates.
    """
    originals = signatures.join(duplicates, ["doc_id", "fingerprint"], "left").filter(
        "original IS NULL OR original = doc_id"
    )
    entries = originals.select("doc_id", "copies", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    entries = materialise(BloomFilter(shared_buckets).passed(entries))

    sort_key = F.struct(-F.zeroifnull("copies"), "doc_id")
    leaders = entries.groupBy("bucket").agg(
        F.min_by("doc_id", sort_key).alias("leader")
    )
    return materialise(
        join_to_aggregate(entries, leaders).filter("doc_id != leader").drop("copies")
    )


def _get_candidate_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id"))
    candidates = (
        BloomFilter(ids).passed(docs).join(ids.distinct(), "doc_id", "left_semi")
    )
    return materialise(candidates.distinct())


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Return the id pairs whose exact Jaccard similarity meets the `percent` threshold."""
    pairs = pairs.toDF("one", "other")

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            left_set, right_set = (
                get_shingles(text.as_buffer().to_pybytes()) for text in (left, right)
            )
            overlap = len(left_set & right_set)
            return overlap > 0 and 100 * overlap >= percent * (
                len(left_set) + len(right_set) - overlap
            )

        for batch in batches:
            mask = map(is_similar, batch["one_text"], batch["other_text"])
            yield batch.select(["one", "other"]).filter(np.fromiter(mask, bool))

    pairs_with_texts = pairs
    for side in pairs.columns:
        side_texts = texts.toDF(side, f"{side}_text")
        pairs_with_texts = lookup_join(
            pairs_with_texts, side_texts, side, "inner", keys_from=pairs
        )
    return map_batches(pairs_with_texts, verify_pairs, pairs.schema)


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `doc_id` and `component_id` of members of buckets that span several components."""
    clustered = materialise(with_component(members, components, "doc_id"))
    is_mixed = F.min("component_id") != F.max("component_id")
    mixed_buckets = (
        clustered.groupBy("bucket").agg(is_mixed.alias("mixed")).filter("mixed")
    )
    return (
        join_to_aggregate(clustered, mixed_buckets)
        .select("doc_id", "component_id")
        .distinct()
    )


def _build_shingle_prefixes(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Return each document's prefix of rarest shingles. Similar documents' prefixes always overlap.

    `size` is the document's shingle count, and `rest` is the count from the current shingle onward
    in ascending frequency order. Shingles unique to one document sort first and are omitted.
    """

    def hash_texts(texts: pa.Array) -> list:
        sets = hash_shingles(texts, width)
        sizes = list(map(len, sets))
        return [
            sizes,
            to_list_array(
                np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
            ),
        ]

    keep_cols = "doc_id", "component_id"
    sets = map_texts(docs, hash_texts, "size bigint, shingles array<bigint>", keep_cols)
    shingles = materialise(
        sets.select(*keep_cols, "size", F.explode("shingles").alias("shingle"))
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    n_remaining = F.row_number().over(frequency_window).cast("bigint")
    ranked = join_to_aggregate(shingles, shared_shingles).withColumn(
        "rest", n_remaining
    )
    return materialise(
        ranked.filter(100 * F.col("rest") >= percent * F.col("size")).drop("count")
    )


def _find_prefix_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that share a shingle early enough to reach the threshold.

    This is the positional prefix filter of Xiao et al. (2008). Members of a shingle's largest
    component are never joined with each other, so a large near-duplicate cluster adds no pairs.
    """
    component_counts = prefixes.groupBy("shingle", "component_id").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
        F.count("*").alias("groups"),
    )
    entries = materialise(
        join_to_aggregate(prefixes, shingle_stats.filter("groups > 1"))
    )
    in_largest = F.col("component_id") == F.col("largest")
    doc_struct = F.struct("size", "doc_id", "component_id", "rest")

    in_index_prefix = (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
    smaller_docs = entries.filter(in_index_prefix).select(
        "shingle", in_largest.alias("side"), doc_struct.alias("small")
    )
    sides = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    larger_docs = entries.select(
        "shingle", F.explode(sides).alias("side"), doc_struct.alias("large")
    )
    join_condition = F.expr(
        "small < large AND small.component_id != large.component_id AND "
        f"{100 + percent} * least(small.rest, large.rest) >= {percent} * (small.size + large.size)"
    )
    pairs = lookup_join(
        larger_docs, smaller_docs, ["shingle", "side"], "inner", where=join_condition
    )
    return materialise(
        pairs.selectExpr("large.doc_id AS one", "small.doc_id AS other").distinct()
    )
