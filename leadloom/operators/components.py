"""Connected components by iterative graph contraction (based on Boegeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Label every node that has an edge to another node with a representative of its component.

    `edges` has the bigint columns `a` and `b`; the result has `node` and `component`.

    Each iteration runs union-find within every partition. A node that appears in several partitions is assigned the
    leader with the lowest hash, and edges are relabelled to connect leaders. Reseeding the hash each iteration removes
    a constant fraction of the nodes for any topology, so even a long chain takes only O(log n) iterations on a
    shrinking graph. A task holds at most about `edges_per_task` edges and never needs a whole component.
    """
    leader_mappings: list[DataFrame] = []
    edges = stage(_canonicalise_edges(edges))
    while num_partitions := math.ceil(edges.count() / edges_per_task):
        leaders = stage(
            _choose_leaders(
                edges.repartition(num_partitions), seed=len(leader_mappings)
            )
        )
        leader_mappings.append(leaders)
        if num_partitions == 1:
            break
        edges = stage(
            _canonicalise_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders),
                    "b",
                    leaders,
                    keys_like=edges,
                )
            )
        )
    if not leader_mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse order so that each is joined only once, at its own size.
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = stage(_replace_with_leaders(leaders, "leader", labels))
    return labels.select("node", F.col("leader").alias("component"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        unmerged = node_indices.reshape(endpoints.shape)
        root = np.arange(len(nodes))
        while unmerged.size:
            np.minimum.at(root, unmerged.max(axis=0), unmerged.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            unmerged = root[unmerged]
            unmerged = unmerged[:, unmerged[0] != unmerged[1]]
        yield pa.record_batch({"node": nodes, "leader": nodes[root]})

    candidates = edges.mapInArrow(find_local_components, "node bigint, leader bigint")
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    joined = lookup_join(df, mapping, [column], "left", keys_like)
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)
