"""Per-stage and end-to-end tests for the pipeline from documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    MULTILINGUAL_TEXTS,
    documents,
    generated,
    edge_case_documents,
)
from tests.support import arrow_table, data_folder, values

STAGES = dict(corpus_pipeline.STAGES)

# Edge-case doc IDs retained by each stage. These rows have neither a language nor a usable label.
RETAINED_EDGE_CASE_IDS = {
    "language_id": [None, -7, 4, 4, 5, 6, 6, 2**62],
    "quality_classifier": [None, None, -7, 1, 2, 3, 4, 4, 5, 6, 6, 2**62],
    "exact_dedup": [-7, 2, 3, 5, 6, 2**62],
    "simhash_near_dedup": [-7, 1, 4, 6, 2**62],
    "packing": [None, None, -7, 1, 2, 3, 4, 4, 5, 6, 6, 2**62],
}


def test_drops_duplicate_and_low_quality_documents_and_packs_clean_ones(
    spark, tmp_path
):
    docs = generated("sf0.01", "documents")
    labels = generated("sf0.01", "labels")
    prefix_counts = Counter(row["text"][:30].lower() for row in docs.values())
    high_quality_rows = [
        docs[doc_id] for doc_id, label in labels.items() if label["quality"]
    ]
    clean_rows = [
        row for row in high_quality_rows if prefix_counts[row["text"][:30].lower()] == 1
    ]
    long_text = " ".join(row["text"] for row in clean_rows[:40] if row["lang"] == "en")
    # The last text is garbled on purpose.
    injected_texts = [
        long_text,
        long_text,
        f"{long_text} and",
        None,
        "1 2 3",
        clean_rows[0]["text"].upper().replace(" ", "!! "),
    ]
    rows = [
        *docs.values(),
        *({"doc_id": 5_000 + i, "text": text} for i, text in enumerate(injected_texts)),
    ]
    pq.write_table(arrow_table(DOCUMENTS, rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(labels.values())), tmp_path / "labels.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    packed_ids = values(packed_df.filter("start = 0"), "doc_id")
    assert [doc_id for doc_id in packed_ids if doc_id >= 5_000] == [5_001]
    assert (
        len({docs[doc_id]["text"] for doc_id in packed_ids[:-1]}) == len(packed_ids) - 1
    )
    assert not [
        doc_id
        for doc_id in packed_ids
        if doc_id in labels and not labels[doc_id]["quality"]
    ]
    assert sum(row["doc_id"] in packed_ids for row in clean_rows) > 0.97 * len(
        clean_rows
    )
    assert packed_df.filter("length(ids) <> 4 * length").isEmpty()


def test_language_stage_keeps_only_known_languages(spark):
    known_lang_rows = [
        (doc_id, row["text"], row["lang"])
        for doc_id, row in generated("sf0.01", "documents").items()
    ]
    docs = documents(
        spark,
        [
            *known_lang_rows,
            *((-i, text) for i, text in enumerate(MULTILINGUAL_TEXTS.values(), 1)),
        ],
    )
    retained_ids = values(STAGES["language_id"](spark, docs, ""), "doc_id")
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * len(known_lang_rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_colliding_columns(spark, name, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [4, None], "quality": [None, 0]}),
        tmp_path / "labels.parquet",
    )
    docs = edge_case_documents(spark)
    result_df = STAGES[name](spark, docs, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert values(result_df, "doc_id") == RETAINED_EDGE_CASE_IDS[name]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_folder('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_invalid_utf8_and_null_type_columns(spark, name):
    # The text is corrupted on purpose.
    text_expr = "CAST(X'61FF20C362' AS STRING) AS text"
    docs = spark.sql(
        f"SELECT 0L AS doc_id, {text_expr}, 'en' AS lang, NULL AS source, NULL AS n_chars"
    )
    assert STAGES[name](spark, docs, data_folder("sf0.001")).count() == 1
