"""Test the factorisation machine against its definition and the classifier on held-out labels."""

import math
import zlib
from collections import Counter
from itertools import combinations
from operator import eq

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import quality, queries
from hirelake.llm.quality import FactorisationMachine, SparseRows, fit_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    tokenise_lowercase,
    edge_case_documents,
    random_text,
)
from tests.support import data_folder, make_df, values

LABELS = {"doc_id": "bigint", "quality": "int"}
ROWS = SparseRows(
    2,
    np.array([0, 0, 0, 1, 1]),
    np.array([3, 9, 70, 9, 12]),
    np.array([0.5, -1.0, 2.0, 1.5, 0.25]),
)


def labels(spark, pairs):
    return make_df(spark, LABELS, (dict(zip(LABELS, pair)) for pair in pairs))


@pytest.fixture
def machine():
    normal = np.random.default_rng(1).normal
    return FactorisationMachine(
        normal(size=1),
        normal(size=quality._TOTAL_SLOTS),
        normal(size=(3, quality._TOTAL_SLOTS)),
        None,
        None,
    )


def test_linear_time_logits_match_pairwise_sum(machine):
    for row, logit in enumerate(machine.logits(ROWS)[0]):
        features = list(zip(ROWS.slot[ROWS.row == row], ROWS.amount[ROWS.row == row]))
        interactions = (
            machine.factors[:, i] @ machine.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        assert logit == pytest.approx(
            machine.bias[0]
            + sum(machine.weights[i] * x for i, x in features)
            + sum(interactions)
        )


def test_gradients_match_finite_differences(machine):
    targets = np.array([1, 0])

    def compute_loss():
        logits = machine.logits(ROWS)[0]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    gradients = machine.gradients(ROWS, targets, decay=0)
    for param, gradient, index in zip(
        (machine.bias, machine.weights, machine.factors), gradients, (0, 9, (2, 9))
    ):
        base_loss = compute_loss()
        param[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], abs=1e-4
        )


def reference_score(machine, text):
    """Extract features from one text and score it by iterating over all feature pairs."""
    text_bytes = text.encode()
    words = tokenise_lowercase(text)
    slot_counts = Counter(
        xxh64_intdigest(word.encode(), 42) % quality.WORD_SLOTS for word in words
    )
    kind_counts = [
        sum(byte in kind for byte in text_bytes) for kind in quality._BYTE_KINDS
    ]
    n_words = max(len(words), 1)
    statistics = [
        *(
            math.sqrt(count / max(len(text_bytes), 1))
            for count in (len(text_bytes) - sum(kind_counts), *kind_counts)
        ),
        *map(
            math.log1p,
            (
                len(words),
                len(text_bytes) / n_words,
                len(words) / (text.count("\n") + 1),
            ),
        ),
        *(
            count / n_words
            for count in (
                len(slot_counts),
                max(slot_counts.values(), default=1) - 1,
                sum(map(eq, words, words[1:])),
            )
        ),
    ]
    features = [
        (slot, math.sqrt(count / n_words)) for slot, count in slot_counts.items()
    ]
    features += enumerate(
        ((statistics - machine.centre) / machine.scale).clip(-6, 6),
        quality._TOTAL_SLOTS - len(statistics),
    )
    interactions = (
        machine.factors[:, i] @ machine.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    return 1 / (
        1
        + math.exp(
            -machine.bias[0]
            - sum(machine.weights[i] * x for i, x in features)
            - sum(interactions)
        )
    )


def test_scores_match_reference_end_to_end(spark):
    texts = [
        "",
        "A a\tÉ 12!\n?",
        *(
            row["text"][:400]
            for row in list(generated("sf0.001", "documents").values())[:20]
        ),
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality(
        docs, labels(spark, ((doc_id, doc_id % 2) for doc_id in range(12))), steps=5
    )
    expected = [reference_score(model.machine, text) for text in texts]
    assert [score for _, score in values(model.scores(docs))] == pytest.approx(
        expected, abs=1e-5
    )


def test_predicts_held_out_labels(spark):
    predictions = index_by_id(queries.quality_scores(spark, data_folder("sf0.01")))
    ground_truth = generated("sf0.01", "labels")
    assert predictions.keys() == generated("sf0.01", "documents").keys()
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        class_predictions = [
            predictions[doc_id]
            for doc_id, row in ground_truth.items()
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in class_predictions
                    if row["held_out"]
                ]
            )
            >= 0.9
        )


def test_learns_interaction_between_words_and_metadata(spark):
    # Neither the word nor the source predicts the label on its own.
    rows = [
        (doc_id, ("north", "south")[doc_id % 2], None, "ab"[doc_id // 2 % 2])
        for doc_id in range(40)
    ]
    label_by_id = {doc_id: int(doc_id % 2 == doc_id // 2 % 2) for doc_id in range(40)}
    docs = documents(spark, rows)
    model = fit_quality(
        docs, labels(spark, label_by_id.items()), metadata=["source"], steps=100
    )
    assert values(model.keep_good(docs, 0.5), "doc_id") == [
        doc_id for doc_id in label_by_id if label_by_id[doc_id]
    ]


def test_scores_use_full_text_and_are_independent_of_partitioning(spark):
    # The low-quality texts are garbled on purpose.
    rows = [
        (doc_id, random_text(doc_id, 200).replace(" ", "$$$ " if doc_id % 2 else " "))
        for doc_id in range(40)
    ]
    train_df = documents(spark, rows)
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(40)])
    test_df = documents(
        spark,
        [(1, random_text(50, 300)), (2, random_text(50, 300) + " " + rows[1][1] * 30)],
    )
    models = [
        fit_quality(
            train_df.repartition(n_partitions), labels_df, max_documents=30, steps=60
        )
        for n_partitions in (1, 5)
    ]
    scores = [values(model.scores(test_df)) for model in models]
    assert scores[0] == scores[1]
    assert scores[0][0][1] > 0.7 and scores[0][1][1] < 0.3


def test_scores_all_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    model = fit_quality(
        docs,
        labels(spark, [(1, 0), (4, 1), (4, 1), (5, None), (6, 1), (None, 0), (99, 0)]),
        steps=30,
    )
    scores = values(model.scores(docs))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.3
    assert model.keep_good(docs).columns == docs.columns


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, labels(spark, []))
    assert model.scores(empty_df).isEmpty()
    assert values(model.scores(documents(spark, [(1, "some text")]))) == [(1, 0.5)]
