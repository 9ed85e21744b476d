"""Near-duplicate detection using SimHash fingerprints and BK-trees.

In a BK-tree each child is keyed by its Hamming distance to the parent. A probe at distance d from a node can
only have matches under the children keyed from d - radius to d + radius, so the search prunes all other edges.

A single large tree prunes poorly on uniformly distributed 64-bit values, so many small trees are used instead. The
bits are split into ``radius + k`` bands. Two fingerprints within the radius match on at least k bands, so they
share a hash bucket (a *cell*) and its tree, and there are no false negatives. Cells are hash-partitioned into
shards, and skewed shards are split into parts of bounded size.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hirelake.llm.arrays import (
    HASH_SEED,
    to_list_array,
    lengths_to_offsets,
    segment_indices,
    text_slices,
    split_words,
)
from hirelake.llm.components import connected_components, union_find
from hirelake.llm.documents import text_version, text_or_empty, exclude_doc_ids
from hirelake.llm.runtime import prepare_session, steps
from hirelake.sources.scratch import Materialise, materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_NUM_DISTANCES = 65
_BYTES_PER_NODE = 16
_PROBE_BATCH_SIZE = 1 << 16


class Forest(NamedTuple):
    """One BK-tree per cell. ``nodes`` holds the roots, followed by one child for each of the sorted ``edges``.

    An edge is encoded as ``parent * 65 + distance``, so the children within a distance range are contiguous.
    """

    cells: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, cells: np.ndarray, values: np.ndarray) -> "Forest":
        """Build all trees from the values, one level at a time."""
        keys, nodes, offset, key = [], [], 0, cells
        while len(values):
            unique_keys, first_idx, inverse = np.unique(
                key, return_index=True, return_inverse=True
            )
            keys.append(unique_keys)
            nodes.append(values[first_idx])
            key = np.delete(
                (offset + inverse) * _NUM_DISTANCES
                + _distance(values, nodes[-1][inverse]),
                first_idx,
            )
            values = np.delete(values, first_idx)
            offset = offset + len(unique_keys)
        return cls(keys[0], np.concatenate(nodes), np.concatenate(keys)[len(keys[0]) :])

    def search(
        self, cells: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe indices, node indices) for the pairs within ``radius``."""
        roots = np.searchsorted(self.cells, cells).clip(max=len(self.cells) - 1)
        probes_with_tree = np.flatnonzero(self.cells[roots] == cells)
        stack = [(probes_with_tree, roots[probes_with_tree])]
        while stack:
            probe, node = stack.pop()
            distance = _distance(values[probe], self.nodes[node])
            yield probe[distance <= radius], node[distance <= radius]
            low = np.searchsorted(
                self.edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                node * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            pair_idx, edge_offset = segment_indices(high - low)
            probe = probe[pair_idx]
            node = len(self.cells) + low[pair_idx] + edge_offset
            for start in range(0, len(probe), _PROBE_BATCH_SIZE):
                stack.append(
                    (
                        probe[start : start + _PROBE_BATCH_SIZE],
                        node[start : start + _PROBE_BATCH_SIZE],
                    )
                )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Null or blank text has
    fingerprint 0 and is linked as usual, and a bit on which the shingles tie is 0. Rows with a null id are
    dropped. Rows that share an id are deduplicated, keeping the text with the lowest hash. Other columns are
    ignored, and empty input returns no rows.
    """
    with steps(docs.sparkSession) as checkpoint:
        fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
        nodes = checkpoint(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("id")
            )
        )
        components = checkpoint(
            connected_components(
                nodes, hamming_links(nodes, max_distance, checkpoint), checkpoint
            )
        )
        labelled = fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        return materialise(labelled.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near duplicates, keeping the row with the lowest id in each group from ``simhash_groups``."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    return exclude_doc_ids(docs, groups.filter(col("doc_id") != col("component_id")))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's SimHash: the bits set in the XXH64 of over half its shingles, counting duplicates.

    A shingle is ``shingle_words`` consecutive words joined by spaces, or all words of a shorter text.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _simhash(texts[part], shingle_words)
                    for part in text_slices(texts, 1 << 20)
                ]
            )
        )

    valid_docs = docs.filter(col("doc_id").isNotNull())
    hashed = valid_docs.select(
        "doc_id",
        text_version().alias("version"),
        simhash(text_or_empty()).alias("fingerprint"),
    )
    return hashed.groupBy("doc_id").agg(
        min_by("fingerprint", "version").alias("fingerprint")
    )


def hamming_links(
    nodes: DataFrame,
    radius: int,
    checkpoint: Materialise,
    part_size: int = 1 << 15,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all distinct ``node`` pairs within ``radius``.

    Each part's trees hold at most about ``part_size`` values. The trees are broadcast if their total size fits in
    ``broadcast_bytes``; otherwise a sort-merge join sends each one only to the tasks that probe its shard.
    """
    prepare_session(nodes.sparkSession)
    count = nodes.count()
    masks = _cell_masks(count, radius)
    cells = F.array(
        *(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    )
    shard = pmod("cell", lit(2 * count * len(masks) // part_size + 1))
    entries = nodes.select("node", explode(cells).alias("cell")).withColumn(
        "shard", shard
    )
    sizes = checkpoint(
        entries.groupBy("shard").agg(ceil(F.count("*") / part_size).alias("parts"))
    )
    parts = checkpoint(
        entries.join(sizes, "shard")
        .groupBy("shard", pmod(xxhash64("node"), "parts").alias("part"))
        .agg(collect_list(struct("cell", "node")).alias("entries"))
    )
    trees = checkpoint(
        parts.mapInArrow(
            _grow_trees, "shard bigint, tree_part bigint, forest array<binary>"
        )
    )

    # Each part probes its own trees and those of the earlier parts in its shard.
    probes = parts.withColumn("tree_part", explode(sequence(lit(0), "part")))
    if count * len(masks) * _BYTES_PER_NODE <= broadcast_bytes:
        searches = probes.repartition("shard", "tree_part", "part").join(
            broadcast(trees), ["shard", "tree_part"]
        )
    else:
        replicas = trees.join(sizes, "shard").withColumn(
            "part", explode(sequence("tree_part", col("parts") - 1))
        )
        searches = probes.join(
            replicas.drop("parts").hint("merge"), ["shard", "tree_part", "part"]
        )
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, radius), "a bigint, b bigint"
    )


def _cell_masks(count: int, radius: int) -> list[int]:
    """Return a bitmask per combination of k bands, for the smallest k (up to 4) with a mean cell size <= 256."""
    for k in range(1, 5):
        if count <= 256 * 2 ** (64 * k / (radius + k)):
            break
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + k))
        for band in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            [array.tobytes() for array in Forest.grow(*_unpack_entries(part))]
            for part in batch["entries"]
        ]
        serialised = pa.array(forests, pa.list_(pa.binary()))
        yield pa.record_batch(
            {"shard": batch["shard"], "tree_part": batch["part"], "forest": serialised}
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search the trees, merging matches with union-find so a dense cluster yields one edge per member, not per pair."""
    for batch in batches:
        for part, serialised in zip(batch["entries"], batch["forest"]):
            cells, values = _unpack_entries(part)
            forest = Forest(
                *(np.frombuffer(array, np.int64) for array in serialised.as_py())
            )
            fingerprints = np.concatenate([values, forest.nodes])
            roots = np.arange(len(fingerprints))
            for probe, node in forest.search(cells, values, radius):
                roots = union_find(roots, probe, len(values) + node)
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _unpack_entries(part: pa.ListScalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in part.values.flatten()]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(texts)
    joined = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    doc_idx, shingle_idx = segment_indices(shingle_counts)
    first_word = lengths_to_offsets(word_counts)[doc_idx] + shingle_idx
    spans = map(
        slice,
        word_starts[first_word].data,
        (word_starts[first_word + widths[doc_idx]] - 1).data,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)),
        "<u8",
        len(doc_idx),
    )

    # Building a histogram for each of the eight bytes is much cheaper than counting each of the 64 bits.
    histograms = (
        np.bincount(doc_idx * 256 + byte, minlength=256 * len(texts))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
