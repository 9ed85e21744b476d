"""Exact deduplication using polynomial fingerprints, verified byte for byte.

A text's fingerprint is the sum of ``byte[i] * BASE**i`` modulo a prime. Each chunk contributes its hash times
``BASE**(byte offset)``, so the chunks of a large document can be hashed in separate tasks and summed. Documents with
the same length and fingerprint are then compared chunk by chunk with the group's canonical document (the one to
keep). Mismatches are regrouped and compared again, so a hash collision affects only run time.
"""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    decode,
    desc,
    explode,
    first,
    floor,
    inline,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hirelake.llm.documents import (
    byte_chunks,
    lower_ascii,
    text_version,
    text_or_empty,
    exclude_doc_ids,
)
from hirelake.llm.runtime import prepare_session, steps
from hirelake.operators.lookups import bloom_semi_join
from hirelake.sources.scratch import materialise

MODULUS = (1 << 61) - 1
BASE = 1_181_783_497_276_652_981
CHUNK_BYTES = 1 << 16

# Powers are split into limbs of this many bits, so that a chunk's dot product with them is exact in doubles.
_LIMB_BITS = 21
_MAX_CHUNK_BYTES = 1 << (53 - 8 - _LIMB_BITS)
_ROW_KEYS = ["doc_id", "version"]
_FINGERPRINT_KEYS = ["length", "fingerprint"]


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return ``keep_id`` (the largest id with the same text), ``group_size`` and a ``kept`` flag for each document.

    ``ignore_case`` applies to ASCII letters only, null text equals empty text, and long texts are compared in full.
    Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the text with the lowest hash.
    Other columns are ignored, and an empty input returns no rows. ``beside`` lists small, named columns to add to the
    output, which are computed in the same scan as the fingerprints.
    """
    with steps(docs.sparkSession) as keep:
        fingerprints = keep(
            compute_fingerprints(docs, ignore_case, chunk_bytes, modulus, beside)
        )
        pending, confirmed = fingerprints.select(*_ROW_KEYS, *_FINGERPRINT_KEYS), []
        while not (confirmed and pending.isEmpty()):
            groups = pending.groupBy(_FINGERPRINT_KEYS).agg(
                F.max("doc_id").alias("keep_id"), F.count("*").alias("members")
            )
            candidates = keep(
                pending.join(keep(groups.filter(col("members") > 1)), _FINGERPRINT_KEYS)
            )
            contents = bloom_semi_join(
                _select_contents(docs), candidates.select("doc_id"), candidates.count()
            )
            compared = keep(
                _verify_candidates(
                    candidates.join(contents, _ROW_KEYS), ignore_case, chunk_bytes
                )
            )
            confirmed.append(compared.filter("equal").select("doc_id", "keep_id"))
            pending = compared.filter(~col("equal")).select(
                *_ROW_KEYS, *_FINGERPRINT_KEYS
            )

        duplicates = reduce(DataFrame.union, confirmed)
        with_group_size = duplicates.join(
            keep(duplicates.groupBy("keep_id").count()), "keep_id"
        )
        keep_id = coalesce("keep_id", "doc_id")
        return materialise(
            fingerprints.join(with_group_size, "doc_id", "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("count", lit(1)).alias("group_size"),
                (keep_id == col("doc_id")).alias("kept"),
                *(["beside.*"] if beside else []),
            )
        )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return one row for each document that ``find_exact_duplicates`` marks as ``kept``."""
    return exclude_doc_ids(
        docs, find_exact_duplicates(docs, ignore_case).filter(~col("kept"))
    )


def compute_fingerprints(
    docs: DataFrame,
    ignore_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return each document's ``length`` in bytes and its ``fingerprint``, which is independent of ``chunk_bytes``."""
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MODULUS):
        raise ValueError(
            f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES} and modulus from 2 to {MODULUS}"
        )
    prepare_session(docs.sparkSession)

    @arrow_udf("bigint")
    def hash_at_offset(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers = _power_limbs(chunk_bytes, modulus)
        hashes = (
            _polynomial_hash(chunk.lower() if ignore_case else chunk, powers)
            for chunk in chunks.to_pylist()
        )
        terms = [
            value * pow(BASE, offset, modulus) % modulus
            for value, offset in zip(hashes, offsets.to_pylist())
        ]
        return pa.array(terms, pa.int64())

    extra_cols = [struct(*beside).alias("beside")] if beside else []
    contents = _select_contents(docs, *extra_cols).withColumn(
        "length", length("content")
    )
    metadata_cols = contents.drop("content").columns
    is_large = col("length") > chunk_bytes
    small = contents.filter(~is_large).select(
        *metadata_cols, hash_at_offset("content", lit(0)).alias("fingerprint")
    )
    large = (
        contents.filter(is_large)
        .select(*metadata_cols, inline(byte_chunks(col("content"), chunk_bytes)))
        .repartition("doc_id", "offset")
        .select(
            *metadata_cols, "offset", hash_at_offset("chunk", "offset").alias("term")
        )
        .distinct()
        .groupBy(metadata_cols)
        .agg(
            (F.sum(col("term").cast("decimal(20,0)")) % modulus)
            .cast("bigint")
            .alias("fingerprint")
        )
    )
    min_version_cols = (
        min_by(name, "version").alias(name) for name in small.drop("doc_id").columns
    )
    return small.union(large).groupBy("doc_id").agg(*min_version_cols)


def _select_contents(docs: DataFrame, *extras: Column) -> DataFrame:
    content = text_or_empty().cast("binary").alias("content")
    return docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", text_version().alias("version"), content, *extras
    )


def _verify_candidates(
    candidates: DataFrame, ignore_case: bool, chunk_bytes: int
) -> DataFrame:
    """Flag whether each candidate duplicate is ``equal`` to its canonical document, ``keep_id``.

    A group of n documents is salted into about sqrt(n) window partitions per chunk. The canonical chunk is replicated
    to each and sorts first for comparison, so no task has to hold an entire large group or large text.
    """
    is_canonical = col("doc_id") == col("keep_id")
    n_salts = floor(sqrt("members"))
    salts = when(is_canonical, sequence(lit(0), n_salts - 1)).otherwise(
        array(pmod(xxhash64("doc_id"), n_salts))
    )
    candidate_keys = [*_ROW_KEYS, *_FINGERPRINT_KEYS, "keep_id"]
    chunks = candidates.select(
        *candidate_keys, "members", inline(byte_chunks(col("content"), chunk_bytes))
    )
    window = Window.partitionBy("keep_id", "offset", "lane").orderBy(desc("doc_id"))
    paired = chunks.withColumn("lane", explode(salts)).withColumn(
        "model",
        first("chunk").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    is_match = col("chunk") == col("model")
    if ignore_case:
        is_match |= _fold_case("chunk") == _fold_case("model")
    return paired.groupBy(candidate_keys).agg(
        bool_and(is_canonical | is_match).alias("equal")
    )


def _fold_case(chunk_col: str) -> Column:
    """Lowercase ASCII letters, decoding as ISO-8859-1 because a chunk may split a multi-byte character."""
    return lower_ascii(decode(chunk_col, "ISO-8859-1"))


def _polynomial_hash(chunk: bytes, power_limbs: np.ndarray) -> int:
    sums = power_limbs[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8).astype(
        np.float64
    )
    return sum(
        int(total) << (_LIMB_BITS * limb) for limb, total in enumerate(sums.tolist())
    )


@cache
def _power_limbs(count: int, modulus: int) -> np.ndarray:
    powers = np.fromiter(
        accumulate(
            repeat(BASE, count - 1), lambda acc, x: acc * x % modulus, initial=1
        ),
        np.int64,
    )
    return np.stack(
        [(powers >> (_LIMB_BITS * limb)) % (1 << _LIMB_BITS) for limb in range(3)]
    ).astype(np.float64)
