"""Test polynomial fingerprints and exact deduplication."""

import pyarrow.parquet as pq
import pytest

from hirelake.llm import queries, queries_sql
from hirelake.llm.exact_dedup import (
    BASE,
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    edge_case_documents,
    random_text,
    query_arrow_tables,
    with_colliding_columns,
)
from tests.support import assert_same_table, data_folder, values


def test_duplicate_groups_match_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = query_arrow_tables(
        queries_sql.EXACT_DUPLICATE_GROUPS,
        documents=pq.read_table(f"{data_dir}/documents.parquet"),
    )
    assert_same_table(
        queries.exact_duplicate_groups(spark, data_dir).toArrow(), expected
    )


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "A", "1234567", "12345678", "ÿ" * 40_000, random_text(1, 300)]
    expected = []
    for doc_id, text in enumerate(texts):
        fingerprint = 0
        for byte in reversed(text.encode().lower()):
            fingerprint = (fingerprint * BASE + byte) % MODULUS
        expected.append((doc_id, len(text.encode()), fingerprint))
    fingerprints_df = compute_fingerprints(
        documents(spark, enumerate(texts)), chunk_bytes=chunk_bytes
    )
    assert values(fingerprints_df, "doc_id", "length", "fingerprint") == expected


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # All fingerprints collide modulo 2, and three-byte chunks split the multi-byte accented characters.
    texts = ["abé-1", "ABé-1", "abÉ-1", "abé-3", "abé-1", "Abé-3"]
    groups_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), chunk_bytes=3, modulus=2
    )
    assert values(groups_df) == [
        (0, 4, 3, False),
        (1, 4, 3, False),
        (2, 2, 1, True),
        (3, 5, 2, False),
        (4, 4, 3, True),
        (5, 5, 2, True),
    ]


def test_case_sensitive_dedup_keeps_one_row_from_large_group(spark):
    docs_df = documents(spark, enumerate(["copy"] * 3_000 + ["Copy"]))
    assert values(find_exact_duplicates(docs_df, ignore_case=False).filter("kept")) == [
        (2_999, 2_999, 3_000, True),
        (3_000, 3_000, 1, True),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, VERY_LONG_TEXT.replace("a", "A")),
        (9, VERY_LONG_TEXT[:-1] + "?"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    assert values(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == [
        (-7, -7, 1),
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 5, 2),
        (5, 5, 2),
        (6, 6, 1),
        (8, 2**62, 2),
        (9, 9, 1),
        (2**62, 2**62, 2),
    ]


def test_drop_duplicates_preserves_schema_and_keeps_one_row_per_id(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and values(
        deduplicated_df, "doc_id"
    ) == [-7, 2, 3, 5, 6, 2**62]


def test_empty_input_yields_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
