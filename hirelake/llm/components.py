"""Connected components over the edges produced by the near-duplicate operators."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from hirelake.llm.arrays import mix64
from hirelake.sources.scratch import Materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    materialise: Materialise,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label each ``node`` with the minimum ``id`` in its connected component, given ``edges`` (``a`` to ``b``).

    The graph is contracted iteratively. Each task runs union-find on its partition of the edges, every node is
    mapped to the lowest-hash node that any task connected it to, and the edges are relabelled to match. Hashes
    change on every iteration, so even a path graph shrinks by a constant factor each time.
    """
    root_mappings = []
    for step in count():
        non_loop_edges = edges.filter(col("a") != col("b"))
        edges = materialise(
            non_loop_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        num_partitions = math.ceil(edges.count() / links_per_task)
        if not num_partitions:
            break
        star_edges = materialise(
            edges.repartition(num_partitions).mapInArrow(
                partial(_contract_to_stars, step), "a bigint, b bigint, rank bigint"
            )
        )
        root_mappings.append(
            materialise(
                star_edges.groupBy(col("a").alias("root")).agg(
                    min_by("b", "rank").alias("onward")
                )
            )
        )
        edges = star_edges
        for endpoint in ("a", "b"):
            joined = edges.join(
                root_mappings[-1].withColumnRenamed("root", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, col("onward")).drop("onward")

    # Later iterations involve fewer nodes, so compose the mappings from last to first.
    mappings = [nodes.select("node", "id", col("node").alias("onward")), *root_mappings]
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        composed = mapping.join(
            resolved.select("root", "onward").toDF("onward", "end"), "onward", "left"
        )
        resolved = materialise(
            composed.withColumn("onward", coalesce("end", "onward")).drop("end")
        )
    component_ids = materialise(
        resolved.groupBy("onward").agg(F.min("id").alias("component_id"))
    )
    return resolved.join(component_ids, "onward").select("node", "component_id")


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union ``src`` with ``dst`` in memory and return the lowest index in each node's component."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_to_stars(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        endpoints = np.concatenate(edge_arrays, axis=1).ravel()
        ranks, first_indices, node_indices = np.unique(
            mix64(mix64(endpoints) + step), return_index=True, return_inverse=True
        )
        roots = union_find(np.arange(len(ranks)), *node_indices.reshape(2, -1))
        yield pa.record_batch(
            {
                "a": endpoints[first_indices],
                "b": endpoints[first_indices[roots]],
                "rank": ranks[roots],
            }
        )
