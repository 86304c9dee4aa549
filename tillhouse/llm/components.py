"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import Batches, join_to_aggregate
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialise

# Number of Arrow batches a task contracts at once: one million edges at the default batch size.
BATCHES_PER_CONTRACTION = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Two steps alternate, as in Kiveris et al. (2014): each edge is
    redirected to its target's smallest neighbour, then each task contracts its local edges into
    stars. Long chains shrink geometrically. Contraction leaves each node one edge to a smaller id,
    so the members of a large star are never all shuffled to a single task.
    """
    stars_df = _contract_edges(edges_df.toDF("node", "root").hint("rebalance"))
    while not _has_converged(stars_df):
        min_roots_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "lower")
        redirected_df = join_to_aggregate(stars_df, min_roots_df, "left").selectExpr(
            "node", "coalesce(lower, root) root"
        )
        stars_df = _contract_edges(
            redirected_df.repartition("node").sortWithinPartitions("node")
        )
    return stars_df


def with_component(df: DataFrame, components_df: DataFrame, node_col: str) -> DataFrame:
    """Add `component_id`: the root of the id in `node_col`, or the id itself if it has none."""
    joined_df = lookup_join(df, components_df.toDF(node_col, "component_id"), node_col)
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return materialise(edges_df.mapInArrow(_contract_edge_batches, edges_df.schema))


def _contract_edge_batches(batches: Batches) -> Batches:
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            lower, higher = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        is_non_root = ids != ids[root]
        yield pa.record_batch(
            [ids[is_non_root], ids[root][is_non_root]], schema=chunk[0].schema
        )


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)"
    )
    counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("roots") + F.max("is_root")).alias("ties")
    )
    return counts_df.filter("ties > 1").count() == 0
