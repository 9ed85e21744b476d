"""Test periodic run detection against a brute-force scan of every lag. All texts are synthetic."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.periodic_runs import (
    RunRules,
    periodic_runs,
    find_word_runs,
    stable_segments,
    remove_repetition,
)
from hirelake.llm.queries import read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    edge_case_documents,
    random_text,
)
from tests.support import data_folder, get_physical_plan, values


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words, rules=RunRules()):
    """Return (start, length, period) for each run. The period is the smallest lag that yields the span."""
    periods = {}
    for lag in range(1, len(words) // rules.min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[lag:])):
            group_size = len(list(group))
            if is_match and group_size + lag >= max(
                rules.min_words, rules.min_repeats * lag
            ):
                periods.setdefault((start, group_size + lag), lag)
            start += group_size
    return sorted(
        ((*span, lag) for span, lag in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def run_tuples(row):
    return [tuple(run.values()) for run in row["runs"]]


def repeated(strategy):
    return st.tuples(strategy, st.integers(1, 6)).map(lambda pair: pair[0] * pair[1])


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 4), max_size=5),
    lambda inner: st.lists(repeated(inner), max_size=3).map(
        lambda parts: sum(parts, [])[:300]
    ),
)


@settings(max_examples=400, deadline=None)
@given(st.lists(NESTED_REPEATS, max_size=3), st.integers(1, 9), st.integers(3, 5))
def test_finds_all_nested_runs_without_crossing_document_boundaries(
    texts, min_words, min_repeats
):
    rules = RunRules(min_words, min_repeats)
    word_counts = np.array(list(map(len, texts)), np.int64)
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(np.cumsum(word_counts) - word_counts, texts)
        for start, length, period in reference_find_runs(list(map(str, text)), rules)
    ]
    assert (
        find_word_runs(
            np.array(sum(texts, []), np.int32), word_counts, rules
        ).T.tolist()
        == expected
    )


def test_splits_until_no_segment_contains_a_rare_word():
    # Splitting on 9 makes 1 rare in each segment; splitting on 1 then makes 2 rare.
    words = np.array(
        [0, 0, 0, 0, 0, 0, 2, 2, 1, 2, 2, 1, 9, 1, 1, 3, 4, 3, 4, 4, 3, 3, 4]
    )
    segments = sorted(
        stable_segments(words, np.array([len(words)]), RunRules()).T.tolist()
    )
    assert segments == [[0, 6], [15, 8]]
    assert all(
        min(Counter(words[start : start + length]).values()) >= 4
        for start, length in segments
    )


def test_matches_brute_force_on_generated_documents(spark):
    result_df = periodic_runs(read(spark, data_folder("sf0.001")))
    actual = index_by_id(result_df)
    for doc_id, document in generated("sf0.001", "documents").items():
        words = split_words(document["text"])
        runs = reference_find_runs(words)
        assert (actual[doc_id]["n_words"], run_tuples(actual[doc_id])) == (
            len(words),
            runs,
        )
        assert actual[doc_id]["collapsed"] == reference_collapse_runs(words, runs)
    assert any(
        row["runs"] for row in actual.values()
    ) and "Exchange" not in get_physical_plan(result_df)


def test_thresholds_case_sensitivity_and_runs_with_same_start(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "a A " * 3,
        ("x " * 6 + "y\n") * 4,
    ]
    actual = index_by_id(periodic_runs(documents(spark, enumerate(texts))))
    assert [run_tuples(actual[doc_id]) for doc_id in range(5)] == [
        [],
        [(0, 6, 1)],
        [],
        [(0, 8, 2)],
        [],
    ]
    assert run_tuples(actual[5]) == [
        (0, 6, 1),
        (0, 28, 7),
        (7, 6, 1),
        (14, 6, 1),
        (21, 6, 1),
    ]
    assert actual[5]["collapsed"] == "x y"


def test_detects_very_long_runs_without_truncation(spark):
    phrase = " ".join(f"w{i}" for i in range(50_001))
    actual = index_by_id(
        periodic_runs(
            documents(
                spark, [(1, "ha " * 300_000), (2, f"start {f'{phrase} ' * 4}w0 w1 end")]
            )
        )
    )
    assert (run_tuples(actual[1]), actual[1]["collapsed"]) == ([(0, 300_000, 1)], "ha")
    assert (run_tuples(actual[2]), actual[2]["collapsed"]) == (
        [(1, 200_006, 50_001)],
        f"start {phrase} end",
    )


def test_returns_one_result_per_edge_case_row(spark):
    expected = [
        (doc_id, len(split_words(text)), " ".join(split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = periodic_runs(edge_case_documents(spark))
    assert Counter(values(result_df, "doc_id", "n_words", "collapsed")) == Counter(
        expected
    )
    assert periodic_runs(documents(spark, [])).isEmpty()


def test_remove_repetition_preserves_whitespace_and_columns(spark):
    docs = edge_case_documents(spark)
    result_df = remove_repetition(docs)
    assert result_df.columns == docs.columns and values(
        result_df, "doc_id", "text"
    ) == values(docs, "doc_id", "text")
    texts = [
        f"é\n{'buy now ' * 5}buy\n{random_text(1, 9)}",
        "no " * 6 + "stop" + " go" * 7,
    ]
    assert values(
        remove_repetition(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == [
        (0, f"é\nbuy now \n{random_text(1, 9)}"),
        (1, "no  stop go "),
    ]


def test_rejects_unsupported_min_repeats():
    with pytest.raises(ValueError):
        RunRules(min_repeats=2)
