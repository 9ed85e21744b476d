"""Training utilities shared by the two classifiers: deterministic sampling, the optimiser and model persistence."""

import io
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from hirelake.llm.documents import text_version
from hirelake.operators.groups import top_n_per_group
from hirelake.sources.files import Location, PathArgument


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, first_by: Sequence[Column] = ()
) -> DataFrame:
    """Sample up to ``size`` rows of ``docs`` with their ``label``, one per id, ranked by ``first_by`` and then hash.

    Only ids are sorted. At most ``size`` of them are broadcast, so unsampled texts are never shuffled.
    """
    sampled_labels = (
        labels.orderBy(*first_by, xxhash64("doc_id"), "label")
        .limit(size)
        .select("doc_id", "label")
    )
    sampled_docs = docs.join(broadcast(sampled_labels), "doc_id")
    return top_n_per_group(
        sampled_docs, ["doc_id"], [text_version(), col("label")], 1
    ).drop("place")


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, exp_avg, exp_avg_sq in zip(
            parameters, gradient_fn(), exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def save_arrays(
    spark: SparkSession, path: PathArgument, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write a model's arrays to a new ``.npz`` file on any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Location.of(spark, path).write_bytes(buffer.getvalue())


def load_arrays(spark: SparkSession, path: PathArgument) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    with np.load(
        io.BytesIO(Location.of(spark, path).read_bytes()), allow_pickle=False
    ) as archive:
        return dict(archive)
