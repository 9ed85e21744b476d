"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-length windows that overlap by one byte less than the widest filter, so every byte n-gram
is covered. Each window passes through byte embeddings, filters of several widths, max pooling and a softmax. Document
probabilities are the mean of the window probabilities, weighted by byte count. Inference requires no shuffle.

A softmax over only the training languages must assign one of them to any text. For corpus filtering, the network
learns an additional background class from synthetic windows that belong to none of those languages.
"""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, when, xxhash64

from hirelake.llm.arrays import segment_indices, to_utf8_buffer
from hirelake.llm.documents import valid_utf8_text, text_or_empty
from hirelake.llm.runtime import prepare_session
from hirelake.llm.training import (
    load_arrays,
    minimise,
    sample_labelled_docs,
    save_arrays,
)
from hirelake.schemas import to_ddl
from hirelake.sources.files import PathArgument
from hirelake.sources.scratch import scratch_tables

UNDETERMINED = "und"
WINDOW_BYTES = 64
MIN_SCORE = 0.5

_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "foreign": "boolean"}
_SPACE = 32
# Windows per convolution batch, sized so that the activations fit in the CPU cache.
_BATCH_WINDOWS = 64

# Code point ranges for synthetic scripts: alphabets, CJK ideographs and Hangul.
_SCRIPT_RANGES = [
    (0x0100, 0x0700),
    (0x0700, 0x3100),
    (0x4E00, 0x9F00),
    (0xAC00, 0xD700),
]
_VOWELS = "aeiouyäö"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"


@dataclass(frozen=True)
class LanguageModel:
    """The supported ``languages`` and network weights, with one extra output if trained with a background class.

    Narrow filters are zero-padded to the maximum filter width.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: PathArgument) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        return cls(**arrays | {"languages": arrays["languages"].tolist()})

    def save(self, spark: SparkSession, path: PathArgument) -> None:
        """Write the model to a new file, so that later corpora can be classified consistently."""
        save_arrays(
            spark, path, vars(self) | {"languages": np.array(self.languages, str)}
        )

    def predictions(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row.

        Duplicate rows and null IDs are preserved. Text that is null or has no letters gets ``und`` with score 0, as
        does all text if the model has no languages. Ties go to the language whose name sorts first.
        """
        predictions_df = docs.select("doc_id", self._prediction(docs).alias("guess"))
        return predictions_df.select("doc_id", "guess.lang_pred", "guess.score")

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to rows classified as one of ``languages`` (default: all supported) with at least ``min_score``.

        Text that is more likely background than in any supported language is dropped regardless of score. Duplicate
        rows get the same result. A model with no languages drops only text without letters.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        prediction = self._prediction(docs)
        allowed_languages = self.languages if languages is None else languages
        return docs.filter(
            prediction["lang_pred"].isin(*allowed_languages)
            & (prediction["score"] >= min_score)
            & ~prediction["foreign"]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities: one row per text, one column per language, then the background class if any."""
        data, offsets = _to_lowercase_bytes(texts)
        stride = WINDOW_BYTES - self._widest + 1
        text_idx, window_idx = segment_indices(np.diff(offsets) // stride + 1)
        starts = offsets[text_idx] + window_idx * stride - 1
        window_probs = np.empty((len(text_idx), len(self.output_bias)), np.float32)
        for batch_start in range(0, len(text_idx), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            windows = _extract_windows(
                data,
                starts[batch],
                offsets[text_idx[batch]],
                offsets[text_idx[batch] + 1],
            )
            window_probs[batch] = self._classify(self._convolve(windows)[2].max(0))[1]
        weights = np.minimum(offsets[text_idx + 1] - starts, stride)
        totals = np.column_stack(
            [
                np.bincount(text_idx, class_probs * weights, len(texts))
                for class_probs in window_probs.T
            ]
        )
        return totals / totals.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss for the five parameter arrays, in field order."""
        byte_ngrams, patches, activations = self._convolve(windows)
        max_positions = activations.argmax(0)
        window_idx = np.arange(len(windows))[:, None]
        hidden, grad_logits = self._classify(activations.max(0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embeddings.shape[1]
        )
        pooled_bytes = byte_ngrams[max_positions, window_idx].ravel()
        return [
            np.column_stack(
                [np.bincount(pooled_bytes, column, 256) for column in grad_patches.T]
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, window_idx], grad_pooled)
            * (self.filters != 0),
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    @property
    def _widest(self) -> int:
        return len(self.filters) // self.embeddings.shape[1]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and the filter activations, each indexed by (position, window)."""
        byte_ngrams = sliding_window_view(windows.T, self._widest, axis=0)
        patches = self.embeddings.take(byte_ngrams, axis=0).reshape(
            *byte_ngrams.shape[:2], -1
        )
        return (
            byte_ngrams,
            patches,
            (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
                *byte_ngrams.shape[:2], -1
            ),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(1, keepdims=True)

    def _prediction(self, docs: DataFrame) -> Column:
        return_type = f"struct<{to_ddl(_PREDICTION_FIELDS)}>"
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(True)).cast(return_type)
        if not self.languages:
            return undetermined
        prepare_session(docs.sparkSession)

        @arrow_udf(return_type)
        def predict_language(texts: pa.Array) -> pa.Array:
            language_probs = (
                self.probabilities(texts)[:, : len(self.languages)]
                + np.finfo(float).tiny
            )
            labels = pa.array(self.languages).take(language_probs.argmax(1))
            total = language_probs.sum(1)
            return pa.StructArray.from_arrays(
                [labels, language_probs.max(1) / total, total < 0.5],
                list(_PREDICTION_FIELDS),
            )

        return when(_has_letter(), predict_language(valid_utf8_text())).otherwise(
            undetermined
        )


def fit_language(
    docs: DataFrame,
    max_documents: int = 20_000,
    documents_per_language: int = 1_000,
    windows_per_document: int = 16,
    filter_widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    embedding_size: int = 6,
    steps: int = 600,
    background: bool = False,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Samples about ``documents_per_language`` documents per language, up to ``max_documents`` in total, and takes
    ``windows_per_document`` random windows from each. Rows with a null ID, a null language or no letters are skipped,
    and duplicate rows count once. With ``background``, the model also learns to detect text in none of its languages
    and trains for twice as many steps.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("binary")
    def sample_training_windows(texts: pa.Array) -> pa.Array:
        data, offsets = _to_lowercase_bytes(texts)
        return pa.array(
            [
                _sample_windows(data[start:end], windows_per_document)
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    valid_docs = docs.filter(
        col("doc_id").isNotNull() & col("lang").isNotNull() & _has_letter()
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        labels = checkpoint(
            valid_docs.select(
                "doc_id", col("lang").cast("string").alias("label")
            ).distinct()
        )
        # Approximate each document's rank within its language from its hash to avoid a sort.
        approx_rank = floor((xxhash64("doc_id") / 2.0**64 + 0.5) * col("count"))
        sampled_labels = labels.join(
            checkpoint(labels.groupBy("label").count()), "label"
        ).filter(approx_rank < documents_per_language)
        sampled_docs = sample_labelled_docs(
            valid_docs.select("doc_id", "text"),
            sampled_labels,
            max_documents,
            first_by=[approx_rank],
        )
        sample = sampled_docs.select(
            "doc_id",
            "label",
            sample_training_windows(valid_utf8_text()).alias("windows"),
        ).toArrow()
    sample = sample.sort_by("doc_id")
    languages, label_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(sample["windows"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    architecture = (np.repeat(filter_widths, filters_per_width), embedding_size)
    return _train_model(
        languages.tolist(),
        windows,
        np.repeat(label_ids, windows_per_document),
        *architecture,
        steps,
        background,
    )


def _train_model(
    languages: list[str],
    windows: np.ndarray,
    labels: np.ndarray,
    filter_widths: np.ndarray,
    embedding_size: int,
    steps: int,
    background: bool,
) -> LanguageModel:
    rng = np.random.default_rng(0)
    num_classes = len(languages) + background
    fan_in = filter_widths * embedding_size
    if background and len(windows):
        synthetic_windows = [
            _make_background_window(window, rng)
            for window in rng.choice(windows, len(windows) // 2 + 1)
        ]
        windows, labels = np.vstack([windows, synthetic_windows]), np.append(
            labels, [len(languages)] * len(synthetic_windows)
        )
        steps *= 2
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_parameters = [
        rng.normal(0, 0.5, (256, embedding_size)),
        rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.1, (len(fan_in), num_classes)),
        np.zeros(num_classes),
    ]
    parameters = [array.astype(np.float32) for array in initial_parameters]
    model = LanguageModel(languages, *parameters)

    def compute_batch_gradients() -> list[np.ndarray]:
        # Truncate about half of the windows so that the network also learns to classify one- or two-word texts.
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        length_mask = np.arange(WINDOW_BYTES) < rng.integers(
            4, 2 * WINDOW_BYTES, (_BATCH_WINDOWS, 1)
        )
        return model.gradients(
            np.where(length_mask, windows[batch], _SPACE), labels[batch]
        )

    if len(windows):
        minimise(parameters, compute_batch_gradients, steps, rate=0.03)
    return model


def _make_background_window(window: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Replace a window's letters using a random script, random Latin letters or a pronounceable substitution cipher."""
    text, strategy = window.tobytes().decode(errors="ignore"), rng.integers(4)
    if strategy < 2:
        script_start = rng.integers(*_SCRIPT_RANGES[rng.integers(len(_SCRIPT_RANGES))])
        code_points = rng.integers(
            *(
                (script_start, script_start + 64)
                if strategy
                else (ord("a"), ord("z") + 1)
            ),
            len(text),
        )
        text = "".join(
            chr(code_point) if char.isalpha() else char
            for char, code_point in zip(text, code_points)
        )
    else:
        permuted = "".join(
            "".join(rng.permutation(list(letters)))
            for letters in (_VOWELS, _CONSONANTS)
        )
        cipher = dict(zip(_VOWELS + _CONSONANTS, permuted))
        text = "".join(
            (
                cipher.get(char, permuted[ord(char) % len(permuted)])
                if char.isalpha()
                else char
            )
            for char in text
        )
    return np.frombuffer(text.encode().ljust(WINDOW_BYTES)[:WINDOW_BYTES], np.uint8)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return np.append(data, np.uint8(_SPACE)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extract the windows at ``starts``, padding positions outside each text with spaces."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        (positions >= text_starts[:, None]) & (positions < text_ends[:, None]),
        data.take(positions, mode="clip"),
        _SPACE,
    )


def _sample_windows(text: np.ndarray, count: int) -> bytes:
    starts = np.random.default_rng(zlib.crc32(text)).integers(
        -1, max(len(text) - WINDOW_BYTES // 2, 0), count
    )
    return _extract_windows(
        text, starts, np.zeros(count), np.full(count, len(text))
    ).tobytes()
