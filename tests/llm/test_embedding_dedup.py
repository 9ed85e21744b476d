"""Test embedding deduplication with spherical-cap filters against brute-force search."""

import math
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from hirelake.llm import embedding_dedup, queries, queries_sql
from hirelake.llm.embedding_dedup import ProductCodes, embedding_groups
from tests.llm.corpus import (
    reference_connected_components,
    query_arrow_tables,
    with_colliding_columns,
)
from tests.support import arrow_table, assert_same_table, data_folder, values

EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def embeddings_table(rows):
    return arrow_table(EMBEDDINGS, (dict(zip(EMBEDDINGS, row)) for row in rows))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_cosine_similarity(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    noise = unit(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def test_list_decoding_finds_exactly_the_directions_within_the_cap():
    codes = ProductCodes(
        dimensions=64, subspaces=4, words=4, threshold=0.2, repetitions=2
    )
    vectors = unit(np.random.default_rng(7).normal(size=(30, 64)))
    directions = np.array(
        [
            sum(subwords)
            for code in range(2)
            for subwords in product(*np.split(codes.subwords(code), 4))
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    assert (
        sorted(zip(*codes.decode(vectors)))
        == list(zip(*np.nonzero(vectors @ directions.T >= 0.2)))
        != []
    )


@pytest.mark.parametrize(("dimensions", "count"), [(3, 100), (64, 10**4), (300, 10**9)])
def test_pairs_at_similarity_threshold_share_a_filter_at_any_scale(dimensions, count):
    rng = np.random.default_rng(8)
    codes = ProductCodes.tuned(dimensions, count, 0.93, 1e-4)
    vectors = unit(rng.normal(size=(300, dimensions)))
    left, right = (
        set(zip(*codes.decode(side)))
        for side in (vectors, vectors_with_cosine_similarity(vectors, 0.93, rng))
    )
    assert len({row for row, _ in left & right}) >= 299


def test_groups_and_edge_counts_match_brute_force(spark):
    rng = np.random.default_rng(9)
    random_vectors = unit(rng.normal(size=(150, 24)))
    near_threshold = vectors_with_cosine_similarity(
        random_vectors[:80], rng.uniform(0.9, 0.96, (80, 1)), rng
    )
    cluster = vectors_with_cosine_similarity(random_vectors[[80] * 90], 0.965, rng)
    chain = [random_vectors[81:82]]
    for _ in range(12):
        chain.append(vectors_with_cosine_similarity(chain[-1], 0.94, rng))
    vectors = np.vstack(
        [
            random_vectors,
            near_threshold,
            cluster,
            cluster[[0] * 40],
            3 * cluster[:5],
            *chain,
        ]
    )
    ids = rng.permutation(len(vectors))
    embeddings = embeddings_table(
        (vec_id, vector, vec_id % 9 // 7)
        for vec_id, vector in zip(ids.tolist(), vectors.tolist())
    )
    groups_df = embedding_groups(spark.createDataFrame(embeddings), block_size=32)
    assert_same_table(
        groups_df.toArrow(),
        query_arrow_tables(
            queries_sql.EMBEDDING_DUPLICATE_GROUPS, embeddings=embeddings
        ),
    )


def test_query_counts_edges_in_and_near_dense_clusters_without_comparing_members(
    spark, tmp_path
):
    rng = np.random.default_rng(10)
    centre = unit(rng.normal(size=(1, 32)))
    clusters = [
        vectors_with_cosine_similarity(anchor[[0] * 700], 0.997, rng)
        for anchor in (
            centre,
            vectors_with_cosine_similarity(centre, 0.935, rng),
            -centre,
        )
    ]
    neighbours = [
        vectors_with_cosine_similarity(
            anchor[[0] * 40], rng.uniform(0.85, 0.98, (40, 1)), rng
        )
        for anchor in (centre, -centre)
    ]
    vectors = np.vstack([*clusters, clusters[2][:9], *neighbours])
    embeddings = embeddings_table(
        (vec_id, vector, 0)
        for vec_id, vector in zip(rng.permutation(9_999).tolist(), vectors.tolist())
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    searched_counts = []
    original_bucket_tiles = embedding_dedup._bucket_tiles

    def spy_bucket_tiles(nodes, *args):
        searched_counts.append(nodes.count())
        return original_bucket_tiles(nodes, *args)

    with patch.object(embedding_dedup, "_bucket_tiles", spy_bucket_tiles):
        actual = values(
            queries.embedding_duplicate_groups(spark, str(tmp_path)),
            "vec_id",
            "n_links",
            "component_id",
        )
    assert searched_counts[0] < len(vectors) - 700

    ids = embeddings["vec_id"].to_numpy()
    adjacency = vectors @ vectors.T >= 0.93
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    assert actual == sorted(
        zip(
            ids.tolist(),
            (adjacency.sum(1) - 1).tolist(),
            map(component_ids.get, ids.tolist()),
        )
    )


def test_codes_fitted_to_anisotropic_vectors_reduce_comparisons_and_preserve_recall():
    rng = np.random.default_rng(11)
    vectors = unit(
        np.sqrt(0.3) * unit(rng.normal(size=(600, 64))) + np.sqrt(0.7) * np.eye(64)[0]
    )
    codes = ProductCodes.fitted(vectors[:400], 64, 2 * 10**6, 0.93, 1e-4)
    held_out = vectors[400:]
    assert (
        codes.meetings(held_out)
        < ProductCodes.tuned(64, 2 * 10**6, 0.93, 1e-4).meetings(held_out) / 3
    )
    left, right = (
        set(zip(*codes.decode(side)))
        for side in (held_out, vectors_with_cosine_similarity(held_out, 0.93, rng))
    )
    assert len({row for row, _ in left & right}) >= 199


def test_embedding_groups_match_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    expected = query_arrow_tables(
        queries_sql.EMBEDDING_DUPLICATE_GROUPS, embeddings=embeddings
    )
    assert_same_table(
        queries.embedding_duplicate_groups(spark, data_dir).toArrow(), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(7, [1.0, 2.0], 2), (7, [2.0, -1.0], 2)]
    actual = values(
        embedding_groups(
            with_colliding_columns(spark.createDataFrame(embeddings_table(rows)))
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, *range(10, 22))]
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]


def test_empty_input_yields_no_groups(spark):
    assert embedding_groups(spark.createDataFrame(embeddings_table([]))).isEmpty()
