"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Every feature has a weight and a short latent factor vector; two features interact through the dot product of their
vectors (Rendle, ICDM 2010). The pairwise interactions sum to half of ``(sum of v x)^2 - sum of (v x)^2``, so
scoring a document is linear in its number of features. Scoring uses the full text and needs no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, xxhash64

from hirelake.llm.arrays import (
    hash_words,
    to_list_array,
    segment_indices,
    text_slices,
    to_utf8_buffer,
    split_words,
)
from hirelake.llm.documents import text_or_empty
from hirelake.llm.runtime import prepare_session
from hirelake.llm.training import (
    load_arrays,
    minimise,
    sample_labelled_docs,
    save_arrays,
)
from hirelake.sources.files import PathArgument

WORD_SLOTS = 1 << 15
METADATA_SLOTS = 1 << 10
MIN_SCORE = 0.3

# Byte classes whose relative frequencies in a text are used as features. All other bytes count as symbols.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b" \t\r",
    b"\n",
)
_KIND_OF_BYTE = np.array(
    [
        sum(n for n, kind in enumerate(_BYTE_KINDS, 1) if byte in kind)
        for byte in range(256)
    ]
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 1 + 6
_TOTAL_SLOTS = WORD_SLOTS + METADATA_SLOTS + _NUM_STATISTICS
_FEATURES_SCHEMA = "slots array<int>, amounts array<float>, statistics array<double>, metadata array<bigint>"
_SLICE_BYTES = 2 << 20


class SparseRows(NamedTuple):
    """A sparse feature matrix for ``count`` documents, in coordinate (COO) format."""

    count: int
    row: np.ndarray
    slot: np.ndarray
    amount: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """The learned parameters, and the centre and scale of each statistic in the training sample."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def inputs(self, features: pa.StructArray) -> SparseRows:
        """Assemble words, metadata and standardised statistics into one sparse feature matrix."""
        slots, values, statistics, metadata = features.flatten()
        z_scores = (
            statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS) - self.centre
        ) / self.scale
        metadata_slots = WORD_SLOTS + metadata.flatten().to_numpy() % METADATA_SLOTS
        statistic_slots = np.tile(
            np.arange(_TOTAL_SLOTS - _NUM_STATISTICS, _TOTAL_SLOTS), len(features)
        )
        return SparseRows(
            len(features),
            np.concatenate(
                [
                    segment_indices(part.value_lengths().to_numpy())[0]
                    for part in (slots, metadata, statistics)
                ]
            ),
            np.concatenate(
                [slots.flatten().to_numpy(), metadata_slots, statistic_slots]
            ),
            np.concatenate(
                [
                    values.flatten().to_numpy(),
                    np.ones(len(metadata_slots)),
                    z_scores.clip(-6, 6).ravel(),
                ]
            ),
        )

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log-odds of being good, and its weighted sum for each latent factor."""
        sums = np.stack(
            [
                np.bincount(rows.row, rows.amount * factor[rows.slot], rows.count)
                for factor in self.factors
            ]
        )
        self_terms = rows.amount * (self.factors**2).sum(0)[rows.slot]
        unary_terms = np.bincount(
            rows.row,
            rows.amount * (self.weights[rows.slot] - self_terms / 2),
            rows.count,
        )
        return self.bias + unary_terms + (sums**2).sum(0) / 2, sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors.

        Weight decay is ten times stronger for the factors than for the weights.
        """
        logits, sums = self.logits(rows)
        errors = (_sigmoid(logits) - labels) / rows.count
        entry_grads = errors[rows.row] * rows.amount
        pair_grads = np.stack(
            [
                np.bincount(rows.slot, entry_grads * total[rows.row], _TOTAL_SLOTS)
                for total in sums
            ]
        )
        self_terms = np.bincount(rows.slot, entry_grads * rows.amount, _TOTAL_SLOTS)
        return [
            errors.sum(keepdims=True),
            np.bincount(rows.slot, entry_grads, _TOTAL_SLOTS) + decay * self.weights,
            pair_grads + (10 * decay - self_terms) * self.factors,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions that compute its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, path: PathArgument) -> "QualityModel":
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        metadata = arrays.pop("metadata").tolist()
        return cls(FactorisationMachine(**arrays), metadata)

    def save(self, spark: SparkSession, path: PathArgument) -> None:
        """Write the model to a new file, so that later corpora can be scored consistently."""
        save_arrays(
            spark, path, vars(self.machine) | {"metadata": np.array(self.metadata, str)}
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with a null id.

        A null text is scored as an empty string, long texts are not truncated, and null metadata is its own
        category. Other columns are ignored, and empty input returns no rows.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``."""
        return docs.filter(self._score(docs) >= min_score)

    def _score(self, docs: DataFrame) -> Column:
        prepare_session(docs.sparkSession)
        model = self.machine

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[chunk], metadata[chunk])
                for chunk in text_slices(texts, _SLICE_BYTES)
            )
            return pa.array(
                _sigmoid(
                    np.concatenate(
                        [model.logits(model.inputs(chunk))[0] for chunk in batches]
                    )
                )
            )

        return quality_score(text_or_empty(), _hash_metadata(self.metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_documents: int = 8_000,
    rank: int = 8,
    steps: int = 200,
    decay: float = 1e-3,
) -> QualityModel:
    """Fit ``labels.quality`` (1 good, 0 bad) on the full texts of at most ``max_documents`` labelled documents.

    ``metadata`` lists categorical SQL expressions over ``docs``. Null labels and labels with no matching document are
    ignored, and duplicate rows count once. With no training data, every document scores 0.5.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf(_FEATURES_SCHEMA)
    def quality_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_features(texts[chunk], tags[chunk])
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
        )

    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    train_docs = sample_labelled_docs(
        docs.select("doc_id", "text", _hash_metadata(metadata).alias("tags")),
        matched_labels,
        max_documents,
    )
    sample = train_docs.select(
        "doc_id", "label", quality_features(text_or_empty(), "tags").alias("features")
    ).toArrow()
    model = FactorisationMachine(
        np.zeros(1),
        np.zeros(_TOTAL_SLOTS),
        np.zeros((rank, _TOTAL_SLOTS)),
        np.zeros(_NUM_STATISTICS),
        np.ones(_NUM_STATISTICS),
    )
    if sample.num_rows:
        sample = sample.sort_by("doc_id")
        _train(
            model,
            sample["features"].combine_chunks(),
            sample["label"].to_numpy(),
            steps,
            decay,
        )
    return QualityModel(model, metadata)


def _train(
    model: FactorisationMachine,
    features: pa.Array,
    labels: np.ndarray,
    steps: int,
    decay: float,
) -> None:
    rng = np.random.default_rng(0)
    statistics = (
        pc.struct_field(features, "statistics")
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_STATISTICS)
    )
    model.centre[:], model.scale[:] = statistics.mean(0), np.maximum(
        statistics.std(0), 0.05
    )
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(labels), size=96)
        return model.gradients(
            model.inputs(features.take(batch_idx)), labels[batch_idx], decay
        )

    minimise(
        [model.bias, model.weights, model.factors],
        compute_batch_gradients,
        steps,
        rate=0.05,
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Extract hashed word features, structural statistics and metadata for each text.

    A word's value is the square root of its relative term frequency, so long and short texts have the same L2 norm.
    """
    n_docs = len(texts)
    words, lengths = split_words(texts)
    hashes, word_ids = hash_words(words)
    row = np.repeat(np.arange(n_docs), lengths)
    cells, term_counts = np.unique(
        row * WORD_SLOTS + (hashes % WORD_SLOTS)[word_ids], return_counts=True
    )
    cell_row, slot = np.divmod(cells, WORD_SLOTS)
    n_distinct = np.bincount(cell_row, minlength=n_docs)
    word_count = np.maximum(lengths, 1)
    max_term_count = np.ones(n_docs, np.int64)
    np.maximum.at(max_term_count, cell_row, term_counts)
    adjacent_repeats = np.bincount(
        row[1:][(word_ids[1:] == word_ids[:-1]) & (row[1:] == row[:-1])],
        minlength=n_docs,
    )

    data, offsets = to_utf8_buffer(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    n_bytes = np.diff(offsets)
    class_counts = byte_counts @ np.eye(len(_BYTE_KINDS) + 1)[_KIND_OF_BYTE]
    n_lines = byte_counts[:, ord("\n")] + 1
    statistics = np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(lengths),
            np.log1p(n_bytes / word_count),
            np.log1p(lengths / n_lines),
            n_distinct / word_count,
            (max_term_count - 1) / word_count,
            adjacent_repeats / word_count,
        ]
    )
    return pa.StructArray.from_arrays(
        [
            to_list_array(slot.astype(np.int32), n_distinct),
            to_list_array(
                np.sqrt(term_counts / word_count[cell_row]).astype(np.float32),
                n_distinct,
            ),
            to_list_array(statistics.ravel(), np.full(n_docs, _NUM_STATISTICS)),
            metadata.cast(pa.list_(pa.int64())),
        ],
        ["slots", "amounts", "statistics", "metadata"],
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(index), expr(expression))
        for index, expression in enumerate(metadata)
    )
    return array(*hashes).cast("array<bigint>")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
