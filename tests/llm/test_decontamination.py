"""Test the FM-index and benchmark decontamination against brute-force matching. All texts are synthetic."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries
from hirelake.llm.decontamination import (
    SearchRules,
    contamination,
    drop_contaminated,
    without_benchmark_passages,
)
from hirelake.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    index_by_id,
    documents,
    generated,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import data_folder, to_dicts, make_df, get_physical_plan, values


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_reference_matcher(items, window_words=10):
    """Build a matcher that returns a text's word count, matched word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window_words])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    def search(text):
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return (
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, matched_ids - {None}))),
        )

    return search


def benchmark(spark, items):
    return make_df(
        spark,
        {"item_id": "bigint", "text": "string"},
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


def count_findings(findings_df):
    def expand_spans(spans):
        assert all(
            previous["end"] < current["start"]
            for previous, current in zip(spans, spans[1:])
        )
        return tuple(
            position for span in spans for position in range(span["start"], span["end"])
        )

    return Counter(
        (row["doc_id"], row["n_words"], expand_spans(row["spans"]), tuple(row["items"]))
        for row in to_dicts(findings_df)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 6),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=5), max_size=6),
    st.integers(1, 9),
)
def test_fm_index_sorts_suffixes_and_locates_all_occurrences(
    base_sequence, repeats, phrases, sample_interval
):
    text = base_sequence * repeats
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FmIndex(np.array(text, np.int64), sample_interval)
    lengths = np.array(list(map(len, phrases)), np.int64)
    ranges = index.search(
        np.array(sum(phrases, []), np.int64), np.cumsum(lengths), lengths
    )
    for phrase, (low, high) in zip(phrases, ranges.T):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


def test_contamination_query_matches_reference_without_shuffling_documents(spark):
    result_df = queries.benchmark_contamination(spark, data_folder("sf0.01"))
    search = make_reference_matcher(
        (item_id, item["text"])
        for item_id, item in generated("sf0.01", "benchmark").items()
    )
    expected = {}
    for doc_id, document in generated("sf0.01", "documents").items():
        num_words, matched_positions, item_ids = search(document["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[doc_id] = (
            doc_id,
            num_words,
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
    assert {
        doc_id: tuple(row.values()) for doc_id, row in index_by_id(result_df).items()
    } == expected
    assert 0 < sum(row[-1] for row in expected.values()) < len(
        expected
    ) / 5 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "bounds",
    [{}, {"shard_bytes": 40, "block_bytes": 100}],
    ids=["at once", "in blocks"],
)
def test_edge_cases_match_reference_regardless_of_shard_and_block_size(spark, bounds):
    items = [
        (9, "ONE, short; text"),
        (10, "one short text"),
        (10, "one short text"),
        (10, "single"),
        (None, "without an"),
        (11, None),
        (12, " ... "),
        (13, "under a"),
        (14, "ÜNÏ"),
        (15, "漢字 🙂"),
        (16, " ".join(VERY_LONG_TEXT.split()[-25:])),
    ]
    findings_df = contamination(
        edge_case_documents(spark),
        with_colliding_columns(benchmark(spark, items)),
        SearchRules(**bounds),
    )
    search = make_reference_matcher(items)
    assert count_findings(findings_df) == Counter(
        (doc_id, *search(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        search("One short Text.")[2] == ("10", "9")
        and len(search(VERY_LONG_TEXT)[1]) == 25
    )


def test_shared_passage_is_reported_for_every_item_and_document(spark):
    prompt = random_text(1, 14)
    items = [(item_id, f"{prompt} q{item_id}") for item_id in range(300)]
    rows = [(doc_id, f"{prompt} {prompt} q{doc_id}") for doc_id in range(200)]
    search = make_reference_matcher(items)
    findings_df = contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, items)
    )
    assert count_findings(findings_df) == Counter(
        (doc_id, *search(text)) for doc_id, text in rows
    )


def test_removes_contaminated_passages_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "b c d é f")])
    rules = SearchRules(window_words=3)
    docs_df = with_colliding_columns(
        documents(
            spark, [(1, "ä: B c d-é. X; d É f, d é f"), (2, "b c x d"), (3, None)]
        )
    )
    stripped_df = without_benchmark_passages(docs_df, benchmark_df, rules)
    assert values(stripped_df, "doc_id", "text") == [
        (1, "ä: . X; d É f, "),
        (2, "b c x d"),
        (3, None),
    ]
    filtered_df = drop_contaminated(docs_df, benchmark_df, rules)
    assert (
        values(filtered_df, "doc_id") == [2, 3]
        and stripped_df.columns == filtered_df.columns == docs_df.columns
    )


def test_empty_tables(spark):
    assert contamination(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    assert count_findings(
        contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == {(1, 2, (), ()): 1}
