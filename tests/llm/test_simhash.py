"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import queries, simhash
from hirelake.llm.components import connected_components
from hirelake.llm.runtime import prepare_session, steps
from hirelake.llm.simhash import (
    Forest,
    drop_near_duplicates,
    hamming_links,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generated,
    tokenise_lowercase,
    reference_connected_components,
    edge_case_documents,
)
from tests.support import data_folder, make_df, values


def reference_simhash(text):
    words = tokenise_lowercase(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def clustered_fingerprints(seed, count):
    """Generate distinct signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice((1, 2, 4, 4, 5, 5, 30)))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_forest_radius_search_matches_brute_force_per_cell(radius):
    fingerprints = clustered_fingerprints(1, 500)
    indexed = fingerprints[::2]
    cells = fingerprints % 3
    forest = Forest.grow(cells[::2] % 2, indexed)
    actual = [
        pair
        for query_idx, node_idx in forest.search(cells, fingerprints, radius)
        for pair in zip(query_idx, forest.nodes[node_idx])
    ]
    assert sorted(actual) == sorted(
        (query_idx, candidate)
        for query_idx, query in enumerate(fingerprints.tolist())
        for candidate in indexed.tolist()
        if query % 3 == candidate % 3 % 2
        and hamming_distance(query, candidate) <= radius
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**13])
def test_four_bit_flips_leave_at_least_one_cell_unchanged(count):
    rng = random.Random(count)
    masks = simhash._cell_masks(count, 4)
    for flip_mask in (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    ):
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_split_shards_preserve_connectivity_with_and_without_broadcast(
    spark, broadcast_bytes
):
    fingerprints = sorted(
        {*clustered_fingerprints(2, 300).tolist(), *(1 << bit for bit in range(63))}
    )
    nodes_df = make_df(
        spark, {"node": "bigint"}, ({"node": value} for value in fingerprints)
    )
    with steps(spark) as materialise:
        edges = values(
            hamming_links(
                nodes_df, 4, materialise, part_size=16, broadcast_bytes=broadcast_bytes
            )
        )
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_contracts_path_and_star_graphs_across_multiple_tasks(spark):
    rng = random.Random(3)
    node_ids = rng.sample(range(-(10**6), 10**6), 500)
    edges = [
        *zip(node_ids[:199], node_ids[1:200]),
        *((node_ids[200], leaf) for leaf in node_ids[200:350]),
    ]
    edges += [rng.sample(node_ids[350:], 2) for _ in range(70)]
    nodes_df = make_df(
        spark,
        {"node": "bigint", "id": "bigint"},
        ({"node": node_id, "id": node_id} for node_id in node_ids),
    )
    edges_df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, ({"a": a, "b": b} for a, b in edges)
    )
    with steps(prepare_session(spark)) as materialise:
        assert dict(
            values(
                connected_components(
                    nodes_df, edges_df, materialise, links_per_task=100
                )
            )
        ) == reference_connected_components(node_ids, edges)


def test_duplicate_groups_match_brute_force_on_corpus(spark):
    fingerprints = {
        doc_id: reference_simhash(row["text"])
        for doc_id, row in generated("sf0.01", "documents").items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = reference_connected_components(fingerprints, edges)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert (
        values(queries.simhash_duplicate_groups(spark, data_folder("sf0.01")))
        == expected
    )


def test_groups_edge_case_rows(spark):
    actual = values(simhash_groups(edge_case_documents(spark)))
    groups = [(doc_id, component) for doc_id, _, component in actual]
    assert groups == [
        (-7, -7),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (2**62, 2**62),
    ]
    assert {(doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in actual} <= {
        (doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    }


def test_deduplication_preserves_schema_and_keeps_one_row_per_group(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and values(
        deduplicated_df, "doc_id"
    ) == [-7, 1, 4, 6, 2**62]


def test_empty_table_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
