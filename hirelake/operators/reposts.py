"""Repost detection: group job ids that share a URL, directly or transitively, as one job opening."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hirelake.functions.text import null_if_empty
from hirelake.sources.scratch import Materialise, materialise


def repost_groups(
    features: DataFrame, checkpoint: Materialise = materialise
) -> DataFrame:
    """Return each job id with its group id (the minimum job id), group size and the group's first landing time."""
    listings = checkpoint(
        features.filter(col("job_id") != "")
        .groupBy("job_id", null_if_empty("url").alias("url"))
        .agg(F.min("landed_at").alias("landed_at"))
    )
    # Linking each id to the minimum id for its URL gives the same components as all pairs, with only n - 1 edges.
    shared_urls = checkpoint(
        listings.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("job_id").alias("a"), F.count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = listings.join(shared_urls, "url").select("a", col("job_id").alias("b"))
    components = connected_components(edges, checkpoint).withColumnRenamed(
        "node", "job_id"
    )

    first_landings = listings.groupBy("job_id").agg(
        F.min("landed_at").alias("landed_at")
    )
    members = checkpoint(first_landings.join(components, "job_id", "left"))
    linked = members.filter(col("component").isNotNull())
    singletons = members.filter(col("component").isNull())
    groups = checkpoint(
        linked.groupBy("component").agg(
            F.min("job_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    grouped = linked.join(groups, "component").select(
        "job_id", "group_id", "group_size", "first_landed_at"
    )
    return grouped.union(singletons.select("job_id", "job_id", lit(1), "landed_at"))


def connected_components(
    edges: DataFrame, checkpoint: Materialise = materialise
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list (columns ``a`` and ``b``), ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration maps every node to the
    lowest-hash node among itself and its neighbours, then relabels the edges. The graph shrinks by a constant
    factor per iteration regardless of topology, so even a long chain converges in O(log n) iterations.

    Both sides of every join are materialised, which lets Spark broadcast them or split skewed partitions.
    """
    mappings = []
    for iteration in count():
        edges = checkpoint(_simple_graph(edges))
        if mappings and edges.isEmpty():
            break
        mappings.append(checkpoint(_contraction_mapping(edges, iteration)))
        for endpoint in ("a", "b"):
            mapped_edges = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = mapped_edges.withColumn(endpoint, col("component")).drop(
                "component"
            )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        composed = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = checkpoint(
            composed.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _simple_graph(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))
