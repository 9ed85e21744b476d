"""Test the byte-level CNN against a reference implementation, and language identification on held-out documents."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import queries
from hirelake.llm.language import WINDOW_BYTES, LanguageModel, fit_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import data_folder, values


@pytest.fixture
def network():
    sample_normal = np.random.default_rng(2).normal
    return LanguageModel(
        ["a", "b", "c"],
        *(sample_normal(0, 0.5, shape) for shape in ((256, 2), (6, 5), 5, (5, 3), 3)),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language(queries.read(spark, data_folder("sf0.001")))


def sample_text(language):
    rows = generated("sf0.01", "documents").values()
    return " ".join(row["text"] for row in rows if row["lang"] == language)


def reference_forward_pass(network, window):
    trigrams = zip(window, window[1:], window[2:])
    conv_outputs = [
        network.embeddings[list(trigram)].ravel() @ network.filters
        for trigram in trigrams
    ]
    exp_logits = np.exp(
        np.maximum(np.max(conv_outputs, 0) + network.filter_bias, 0) @ network.output
        + network.output_bias
    )
    return exp_logits / exp_logits.sum()


def reference_probabilities(network, text):
    data = b" " + text.lower().encode()
    stride = WINDOW_BYTES - 2
    starts = range(0, len(data), stride)
    window_probs = [
        reference_forward_pass(
            network, data[start : start + WINDOW_BYTES].ljust(WINDOW_BYTES)
        )
        for start in starts
    ]
    return np.average(
        window_probs, 0, [min(len(data) - start, stride) for start in starts]
    )


def test_batched_probabilities_match_reference(network):
    texts = ["", "é", "x" * 61, "y" * 62, sample_text("fr")[:9_000]]
    for text, actual in zip(texts, network.probabilities(pa.array(texts))):
        assert actual == pytest.approx(reference_probabilities(network, text), abs=1e-6)


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark, network):
    texts = [row["text"][:700] for row in generated("sf0.001", "documents").values()][
        :30
    ]
    expected = [reference_probabilities(network, text) for text in texts]
    docs_df = documents(spark, enumerate(texts))
    assert values(network.predictions(docs_df)) == [
        (doc_id, network.languages[probs.argmax()], pytest.approx(probs.max()))
        for doc_id, probs in enumerate(expected)
    ]
    tied_model = replace(
        network, output=network.output * 0, output_bias=np.array([0.0, 1.0, 1.0])
    )
    assert set(values(tied_model.predictions(docs_df), "lang_pred")) == {"b"}


def test_gradients_match_finite_differences(network):
    windows = np.random.default_rng(3).integers(90, 130, (4, WINDOW_BYTES))
    labels = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.mean(
            [
                np.log(reference_forward_pass(network, window)[label])
                for window, label in zip(windows, labels)
            ]
        )

    for weights, gradient in zip(
        list(vars(network).values())[1:], network.gradients(windows, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], abs=1e-4
        )


def test_predicts_language_of_held_out_documents(spark):
    docs = generated("sf0.01", "documents")
    predictions = index_by_id(
        queries.language_predictions(spark, data_folder("sf0.01"))
    )
    assert predictions.keys() == docs.keys()
    for doc_id, row in predictions.items():
        assert (
            row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row["score"] <= 1
        )
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[key]["lang"]
                for key, row in predictions.items()
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_prediction_uses_full_text_and_mixed_language_documents_are_dropped(
    spark, model
):
    mostly_german = sample_text("en")[:20_000] + sample_text("de")[:80_000]
    mixed_text = "".join(sample_text(language)[:5_000] for language in model.languages)
    docs_df = documents(
        spark,
        [
            (1, mostly_german),
            (2, mixed_text),
            (3, sample_text("es")[:500]),
            (4, "12 + 34"),
        ],
    )
    assert index_by_id(model.predictions(docs_df))[1]["lang_pred"] == "de"
    assert values(model.keep_identified(docs_df), "doc_id") == [1, 3]
    assert values(model.keep_identified(docs_df, ["es"]), "doc_id") == [3]


def test_edge_case_rows_get_predictions_and_texts_without_letters_are_undetermined(
    spark, model
):
    docs_df = edge_case_documents(spark)
    predictions = values(model.predictions(docs_df))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (None, 1, 2, 3)
    ]
    assert model.keep_identified(docs_df).columns == docs_df.columns


def test_training_handles_edge_case_rows(spark):
    rows = [(*row, "xx") for row in EDGE_CASE_ROWS] + [
        (8, "unlabelled"),
        (9, "1", "yy"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    assert fit_language(docs_df, steps=3).languages == ["xx"]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_language(empty_df)
    assert model.predictions(empty_df).isEmpty()
    assert values(model.predictions(docs_df)) == [(1, "und", 0), (2, "und", 0)]
    assert values(model.keep_identified(docs_df), "doc_id") == [1]
