"""Embedding near-duplicate detection with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction; a vector passes it if their cosine similarity exceeds a threshold. The directions form a
random product code: each is the sum of one short codeword from each of a few orthogonal subspaces. Millions of filters
therefore need only a few hundred dot products, and a vector's filters can be enumerated without testing the rest.
Vectors that share a filter are then compared exactly. In buckets skewed by near duplicates, vectors are first
clustered into balls, each of which is searched as a single vector.
"""

import math
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from hirelake.llm.arrays import to_list_array, segment_indices
from hirelake.llm.balls import build_tight_balls
from hirelake.llm.components import connected_components, union_find
from hirelake.llm.runtime import prepare_session, steps
from hirelake.sources.scratch import Materialise, materialise

MIN_COSINE = 0.93

# Directions in a code per comparable vector, and the fraction of vectors that pass at least one of a code's filters.
_DIRECTIONS_PER_VECTOR = 500
_FILTER_PASS_RATE = 0.3
# Finer codes to try for anisotropic embeddings, as (direction multiplier, pass rate).
_REFINEMENTS = ((300, 0.15), (100_000, 0.1))
# Fewer subspaces mean fewer filters per vector, so a subspace is added only when the codeword count would exceed this.
_MAX_WORDS = 1_024
_VECTOR_BATCH_SIZE = 2_048
_SCOPE_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_SCOPE_KEYS, "filter"]

# Buckets of up to _SMALL_BUCKET nodes are batched for comparison into packs of about _PACK nodes.
_SMALL_BUCKET, _PACK = 8, 32
# The rows on the left side of a tile are compared with those on its right.
_LEFT, _RIGHT, _BOTH = range(3)


@dataclass(frozen=True)
class ProductCodes:
    """``repetitions`` product codes of ``words ** subspaces`` directions each, with their cosine ``threshold``."""

    dimensions: int
    subspaces: int
    words: int
    threshold: float
    repetitions: int

    @classmethod
    def fitted(
        cls,
        sample: np.ndarray,
        dimensions: int,
        vectors: int,
        min_cosine: float,
        miss_rate: float,
    ) -> "ProductCodes":
        """Return ``tuned`` codes, refined while that reduces the estimated number of dot products.

        ``sample`` holds unit vectors from a set of size ``vectors``. It affects only the cost, not the miss rate.
        """

        def estimate_cost(codes: ProductCodes) -> tuple[float, float]:
            return (
                codes.repetitions * codes.subspaces * codes.words,
                codes.meetings(deduped_sample) * vectors,
            )

        deduped_sample = sample[~np.tril(sample @ sample.T >= min_cosine, -1).any(1)]
        best = cls.tuned(dimensions, vectors, min_cosine, miss_rate)
        decode_cost, compare_cost = estimate_cost(best)
        for factor, pass_rate in _REFINEMENTS:
            if compare_cost > decode_cost:
                with suppress(ValueError):
                    refined = cls.tuned(
                        dimensions, vectors * factor, min_cosine, miss_rate, pass_rate
                    )
                    if (
                        sum(refined_cost := estimate_cost(refined))
                        < decode_cost + compare_cost
                    ):
                        best, (decode_cost, compare_cost) = refined, refined_cost
        return best

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        vectors: int,
        min_cosine: float,
        miss_rate: float,
        pass_rate: float = _FILTER_PASS_RATE,
    ) -> "ProductCodes":
        """Size the codes so random collisions among ``vectors`` vectors are rare, and repeat to meet ``miss_rate``.

        Each code is randomly rotated, so a pair's collision probability depends only on its angle. That probability
        is estimated on random pairs at exactly ``min_cosine``; closer pairs collide more often.
        """
        directions = _DIRECTIONS_PER_VECTOR * max(vectors, 100)
        subspaces = max(3, math.ceil(math.log(directions, _MAX_WORDS)))
        words = math.ceil(directions ** (1 / subspaces))
        code = cls(
            math.ceil(max(dimensions, 64) / subspaces) * subspaces,
            subspaces,
            words,
            0.0,
            1,
        )
        a, noise = np.random.default_rng(0).standard_normal(
            (2, _VECTOR_BATCH_SIZE, code.dimensions), np.float32
        )
        a = _l2_normalise(a)
        b = min_cosine * a + math.sqrt(1 - min_cosine**2) * _l2_normalise(
            noise - a * (a * noise).sum(1, keepdims=True)
        )
        max_scores = (
            (a @ code.subwords(0).T).reshape(len(a), subspaces, words).max(2).sum(1)
        )
        code = replace(code, threshold=float(np.quantile(max_scores, 1 - pass_rate)))
        match_keys = [
            row + len(a) * direction
            for row, direction in (code.decode(a), code.decode(b))
        ]
        recall = len(np.unique(np.intersect1d(*match_keys) % len(a))) / len(a)
        if recall < 0.005:
            raise ValueError(
                f"a cosine of {min_cosine} is too low to be told from chance by filters"
            )
        return replace(
            code, repetitions=math.ceil(math.log(miss_rate) / math.log1p(-recall))
        )

    def meetings(self, unit_vectors: np.ndarray) -> float:
        """Estimate the mean number of filters shared by a pair of these unit vectors, using the first few codes."""
        trials = min(self.repetitions, 32)
        sizes = np.unique(
            replace(self, repetitions=trials).decode(unit_vectors)[1],
            return_counts=True,
        )[1]
        return (
            (sizes * (sizes - 1)).sum()
            / max(len(unit_vectors) * (len(unit_vectors) - 1), 1)
            * self.repetitions
            / trials
        )

    def subwords(self, repetition: int) -> np.ndarray:
        """Generate one code's codewords, ordered by subspace. Any sum of one codeword per subspace has unit norm."""
        rng = np.random.default_rng([1, repetition])
        subvectors = _l2_normalise(
            rng.standard_normal(
                (self.subspaces * self.words, self.dimensions // self.subspaces)
            )
        )
        one_hot = np.repeat(np.eye(self.subspaces), self.words, axis=0)
        words = (one_hot[:, :, None] * subvectors[:, None, :]).reshape(
            len(subvectors), -1
        ) / math.sqrt(self.subspaces)
        # Three rounds of random sign flips and a Hartley transform approximate a dense random rotation.
        for _ in range(3):
            spectrum = np.fft.fft(
                words * rng.choice([-1, 1], self.dimensions), norm="ortho"
            )
            words = spectrum.real - spectrum.imag
        return words

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry for each filter a vector passes.

        Codewords are chosen one subspace at a time, and a branch is pruned unless the best codewords of the remaining
        subspaces would still reach the threshold. Every remaining branch therefore yields a filter.
        """
        matches = []
        for repetition in range(self.repetitions):
            words = self.subwords(repetition)[:, : unit_vectors.shape[1]]
            scores = (unit_vectors @ words.T).reshape(
                len(unit_vectors), self.subspaces, self.words
            )
            max_scores = scores.max(2)
            slack = max_scores.sum(1) - self.threshold
            row = np.flatnonzero(slack >= 0)
            slack = slack[row]
            direction = np.full(len(row), repetition)
            for subspace in range(self.subspaces):
                remaining = slack[:, None] - (
                    max_scores[row, subspace, None] - scores[row, subspace]
                )
                branch, word = np.nonzero(remaining >= 0)
                row = row[branch]
                slack = remaining[branch, word]
                direction = direction[branch] * self.words + word
            matches.append((row, direction))
        return tuple(np.concatenate(column) for column in zip(*matches))


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    sample_size: int = 1_000,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the lowest id in the connected component) and ``kept`` per ``vec_id``.

    Rows are linked if they have the same ``label`` and ``embedding`` length and a double-precision cosine similarity
    of at least ``min_cosine``. There are no false positives; a link at the threshold is missed with probability
    ``miss_rate``. Codes are fitted on ``sample_size`` vectors of the most frequent label, then applied to all vectors.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite component, are never
    linked. Rows with a null id are dropped. Rows with the same id are deduplicated, keeping one of their vectors.
    """
    spark = prepare_session(embeddings.sparkSession)
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    with_ids = embeddings.select(
        col("vec_id").cast("bigint"), "label", "embedding"
    ).dropna(subset="vec_id")
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    hashed = with_ids.withColumn(
        "digest", when(is_valid & col("label").isNotNull(), digest)
    )

    with steps(spark) as keep:
        members = keep(hashed.groupBy("vec_id").agg(F.min("digest").alias("digest")))
        # Search identical vectors only once, as the node with the lowest id, weighted by the number of copies.
        by_digest = members.dropna().groupBy("digest")
        nodes = keep(
            by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        node_vectors = (
            hashed.withColumnRenamed("vec_id", "node")
            .join(nodes, ["node", "digest"])
            .drop("digest")
        )
        vectors = keep(
            node_vectors.distinct().withColumn("dimensions", size("embedding"))
        )
        entries = keep(
            _assign_filters(
                vectors, _fit_product_codes(vectors, min_cosine, miss_rate, sample_size)
            )
        )
        matches = _find_links(
            vectors.withColumn("radius", lit(0.0)),
            entries,
            min_cosine,
            block_size,
            keep,
        )
        edges = matches.select(col("node").alias("a"), col("root").alias("b"))
        components = connected_components(
            nodes.select("node", col("node").alias("id")), edges, keep
        )
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        groups = keep(
            nodes.join(components, "node")
            .join(degrees, "node", "left")
            .fillna(0, "links")
        )
        valid_rows = members.join(groups, "digest").select(
            "vec_id",
            (col("links") + col("copies") - 1).alias("n_links"),
            "component_id",
        )
        all_rows = valid_rows.union(
            members.filter(isnull("digest")).select("vec_id", lit(0), "vec_id")
        )
        return materialise(
            all_rows.withColumn("kept", col("vec_id") == col("component_id"))
        )


def _fit_product_codes(
    vectors: DataFrame, min_cosine: float, miss_rate: float, sample_size: int
) -> ProductCodes:
    scopes = vectors.groupBy(
        xxhash64(*_SCOPE_KEYS).alias("scope"), "dimensions"
    ).count()
    dimensions, count, largest = scopes.agg(
        F.max("dimensions"), F.max("count"), max_by("scope", "count")
    ).first()
    if not count:
        return ProductCodes.tuned(0, 0, min_cosine, miss_rate)
    sampled = (
        vectors.filter(xxhash64(*_SCOPE_KEYS) == largest)
        .orderBy(xxhash64("node"))
        .limit(sample_size)
    )
    sample = _l2_normalise(
        _to_scaled_matrix(
            sampled.select("embedding").toArrow()["embedding"].combine_chunks()
        )
    )
    return ProductCodes.fitted(sample, dimensions, count, min_cosine, miss_rate)


def _find_links(
    vectors: DataFrame,
    entries: DataFrame,
    min_cosine: float,
    block_size: int,
    keep: Materialise,
) -> DataFrame:
    """Return rows of a ``node``, a partial count of its ``links``, and a ``root`` in the same connected component."""
    shared = _keep_shared_buckets(entries, keep)
    skewed = shared.filter(col("size") > block_size)
    if skewed.isEmpty():
        return keep(
            _compare_tiles(_bucket_tiles(vectors, shared, block_size), min_cosine)
        )

    largest_bucket = F.max(struct("size", "filter"))["filter"].alias("filter")
    skewed_vectors = vectors.join(skewed.groupBy("node").agg(largest_bucket), "node")
    balls, members = build_tight_balls(
        skewed_vectors.drop("radius"), _BUCKET_KEYS, math.acos(min_cosine) / 2, keep
    )
    centres = balls.withColumnRenamed("ball", "node").select(vectors.columns)
    collapsed = vectors.join(members, "node", "left_anti").union(centres)
    # A ball inherits all of its members' filters, so no candidate pair is lost.
    ball_entries = shared.join(members, "node").select("ball", *_BUCKET_KEYS).distinct()
    remapped = keep(
        shared.join(members, "node", "left_anti")
        .select("node", *_BUCKET_KEYS)
        .union(ball_entries)
    )
    matches = keep(
        _compare_tiles(
            _bucket_tiles(collapsed, _keep_shared_buckets(remapped, keep), block_size),
            min_cosine,
        )
    )

    resolved = matches.dropna(subset="links")
    unresolved = matches.filter(col("links").isNull())
    external_links = resolved.groupBy(col("node").alias("ball")).agg(
        F.sum("links").alias("outward")
    )
    # Avoid double counting: the member whose id is the ball's id already has the ball's links.
    inherited = when(col("node") != col("ball"), coalesce("outward", lit(0))).otherwise(
        0
    )
    member_links = members.join(external_links, "ball", "left").select(
        "node", col("links") + inherited, "ball"
    )
    refined = _compare_tiles(
        _build_ball_tiles(vectors, members, unresolved, block_size, keep), min_cosine
    )
    return keep(resolved.union(member_links).union(refined))


def _assign_filters(vectors: DataFrame, codes: ProductCodes) -> DataFrame:
    """Return one row for each ``node`` and each ``filter`` it passes."""

    @arrow_udf("array<bigint>")
    def match_filters(embeddings: pa.Array) -> pa.Array:
        row, direction = (
            np.concatenate(column)
            for column in zip(*_decode_filters(embeddings, codes))
        )
        return to_list_array(
            direction[np.argsort(row, kind="stable")],
            np.bincount(row, minlength=len(embeddings)),
        )

    return vectors.select(
        "node", *_SCOPE_KEYS, explode(match_filters("embedding")).alias("filter")
    )


def _keep_shared_buckets(entries: DataFrame, keep: Materialise) -> DataFrame:
    """Return the entries of multi-node buckets, with each bucket's ``size`` and comparison batch (``pack``)."""
    buckets = entries.groupBy(_BUCKET_KEYS).agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    # Similar vectors share dozens of filters, so deduplicate buckets with identical members.
    shared = buckets.filter(col("size") > 1).groupBy(
        *_SCOPE_KEYS, "size", "first", "members"
    )
    deduped = keep(
        shared.agg(F.min("filter").alias("filter")).select(*_BUCKET_KEYS, "size")
    )
    is_small = col("size") <= _SMALL_BUCKET
    pack_counts = (
        deduped.filter(is_small)
        .groupBy(_SCOPE_KEYS)
        .agg(ceil(F.sum("size") / _PACK).alias("packs"))
    )
    pack_id = when(is_small, pmod(xxhash64("filter"), "packs")).otherwise(col("filter"))
    packed = deduped.join(pack_counts, _SCOPE_KEYS, "left").select(
        *_BUCKET_KEYS, "size", pack_id.alias("pack")
    )
    return keep(entries.join(keep(packed), _BUCKET_KEYS))


def _decode_filters(
    embeddings: pa.Array, codes: ProductCodes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
        ):
            row, direction = codes.decode(
                _l2_normalise(_to_scaled_matrix(embeddings.take(rows)))
            )
            yield rows[row], direction


def _bucket_tiles(vectors: DataFrame, entries: DataFrame, block_size: int) -> DataFrame:
    """Split each bucket into blocks of about ``block_size`` rows and build one tile per pair of blocks."""
    sorted_buckets = sort_array(collect_list(struct("filter", "size", "pack")))
    node_buckets = entries.groupBy("node").agg(sorted_buckets.alias("buckets"))
    num_blocks = ceil(col("bucket.size") / block_size)
    block = col("block")
    other = col("other")
    exploded = vectors.join(node_buckets, "node").select(
        "*", posexplode("buckets").alias("place", "bucket")
    )
    return _dealt(exploded, num_blocks, num_blocks).select(
        struct(
            *_SCOPE_KEYS, "bucket.pack", least(block, other), greatest(block, other)
        ).alias("tile"),
        when(block == other, _BOTH)
        .when(block < other, _LEFT)
        .otherwise(_RIGHT)
        .alias("side"),
        *("bucket.filter", "node", "copies", "embedding", "radius"),
        F.slice("buckets.filter", 1, col("place")).alias("earlier"),
    )


def _build_ball_tiles(
    vectors: DataFrame,
    members: DataFrame,
    unresolved: DataFrame,
    block_size: int,
    keep: Materialise,
) -> DataFrame:
    """Build tiles for unresolved pairs, comparing each ``root`` ball's members with those of its paired nodes."""
    membership = members.select(col("ball").alias("node"), col("node").alias("member"))
    roots = unresolved.select(
        "root", col("root").alias("node"), lit(_LEFT).alias("side")
    ).distinct()
    both_sides = roots.union(unresolved.select("root", "node", lit(_RIGHT))).join(
        membership, "node", "left"
    )
    rows = keep(
        both_sides.select("root", "side", coalesce("member", "node").alias("node"))
    )
    block_counts = (
        ceil(count_if(col("side") == side) / block_size) for side in (_LEFT, _RIGHT)
    )
    sized = rows.join(
        rows.groupBy("root").agg(array(*block_counts).alias("blocks")), "root"
    ).join(vectors, "node")
    block_pair = when(col("side") == _LEFT, array("block", "other")).otherwise(
        array("other", "block")
    )
    return _dealt(
        sized, col("blocks")[col("side")], col("blocks")[1 - col("side")]
    ).select(
        struct("root", block_pair).alias("tile"),
        *("side", col("root").alias("filter"), "node", "copies", "embedding", "radius"),
        array().cast("array<bigint>").alias("earlier"),
    )


def _dealt(rows: DataFrame, num_blocks: Column, num_other_blocks: Column) -> DataFrame:
    """Hash each row to a ``block`` and replicate it for every ``other`` block it must be compared with."""
    assigned = rows.withColumn("block", pmod(xxhash64("node"), num_blocks))
    return assigned.withColumn("other", explode(sequence(lit(0), num_other_blocks - 1)))


def _compare_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return rows as in ``_find_links``, plus one with null ``links`` for each pair the radius bounds cannot resolve.

    A pair is counted only in its first shared bucket. Linked pairs are aggregated within the task, never shuffled.
    """
    max_angle = math.acos(min_cosine)

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, side, bucket, radius = (
            tile[name].to_numpy()
            for name in ("node", "copies", "side", "filter", "radius")
        )
        left = np.flatnonzero(side != _RIGHT)
        right = np.flatnonzero(side != _LEFT)
        matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        # A cosine changes by no more than its angle does, so the radii bound the error.
        is_near = (cosines >= min_cosine - radius[left, None] - radius[right]) & (
            bucket[left, None] == bucket[right]
        )
        is_near &= (side[left, None] != _BOTH) | (nodes[left, None] < nodes[right])
        if is_near.any():
            is_near &= ~_shares_earlier_filter(
                tile["earlier"].combine_chunks(), left, right
            )
        a, b = (
            side_rows[indices]
            for side_rows, indices in zip((left, right), np.nonzero(is_near))
        )
        angle = np.arccos(cosines[is_near].clip(-1, 1))
        margin = radius[a] + radius[b]
        linked = (margin == 0) | (angle + margin <= max_angle)

        weight = copies * (radius > 0)
        others, roots = nodes[
            np.where(weight[a] < weight[b], [a, b], [b, a])[
                :, ~linked & (angle - margin <= max_angle)
            ]
        ]
        unresolved = pa.table(
            {"node": others, "links": pa.nulls(len(roots), pa.int64()), "root": roots}
        )
        a, b = a[linked], b[linked]
        links = (
            np.bincount(a, copies[b], len(nodes))
            + np.bincount(b, copies[a], len(nodes))
        ).astype(np.int64)
        resolved = pa.table(
            {
                "node": nodes,
                "links": links,
                "root": nodes[union_find(np.arange(len(nodes)), a, b)],
            }
        )
        return pa.concat_tables([resolved.filter(links > 0), unresolved])

    return tiles.groupBy("tile").applyInArrow(
        compare_tile, "node bigint, links bigint, root bigint"
    )


def _shares_earlier_filter(
    earlier_filters: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs whose filter lists overlap."""
    row = segment_indices(earlier_filters.value_lengths().to_numpy())[0]
    _, inverse, counts = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    incidence = np.zeros(
        (len(earlier_filters), np.count_nonzero(counts > 1)), np.float32
    )
    incidence[row[is_shared], np.cumsum(counts > 1)[inverse[is_shared]] - 1] = 1
    return incidence[left] @ incidence[right].T > 0


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, each scaled by a power of two to keep its squares in range."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
