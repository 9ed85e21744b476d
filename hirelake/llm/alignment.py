"""Token alignment between two tokenizers, A and B, for model distillation and vocabulary mapping.

Both token sequences decode to the same bytes, and their shared token boundaries split a text into groups. The last
A token and last B token of a group form a link. Links are counted per token id pair across the corpus.

Documents are shuffled by full text, so each distinct text is tokenised and aligned once. Its links are weighted
by its number of occurrences, and its metrics are joined back to every document with that text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    try_validate_utf8,
    unhex,
)

from hirelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    text_slices,
    to_utf8_buffer,
)
from hirelake.llm.byte_bpe import TextEncoder, token_bytes, without_special_tokens
from hirelake.llm.documents import text_or_empty
from hirelake.llm.lattice import PieceVocabulary
from hirelake.llm.runtime import prepare_session, steps
from hirelake.session import setting
from hirelake.sources.scratch import Materialise, materialise

METRICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# For each tokenizer: the packed token ids, and a mask (one byte per token) marking the last token of each group.
_ALIGNMENT_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends")
_SLICE_BYTES = 2 << 20
# Duplicate texts are salted into this many buckets to avoid join skew. Metrics are replicated to each bucket used.
_SALT_BUCKETS = 64
# Delimiter after a serialised id: within one side of a group, after A's last id, after B's last id, at end of text.
_DELIMITERS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizerPair:
    """A is the definition of a byte-level BPE tokenizer, and B a SentencePiece model with byte fallback."""

    a_definition: str
    b: PieceVocabulary

    @classmethod
    def from_files(
        cls, a_file: str | PathLike, b_file: str | PathLike
    ) -> "TokenizerPair":
        """Load both tokenizers, treating special token strings as plain text. Executors do not need the files."""
        return cls(
            without_special_tokens(Path(a_file).read_text(encoding="utf-8")),
            PieceVocabulary(Path(b_file).read_bytes()),
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the aligned tokens of each text. Texts that fail to round-trip through A or B get no tokens."""
        prefix = pa.scalar(" " if self.b.adds_space else "", texts.type)
        prefixed = pc.binary_join_element_wise(prefix, texts, pa.scalar("", texts.type))
        b_ids = self.b.encode([self.b.normalise(text) for text in texts.to_pylist()])
        encodings = [
            _unpack_binary(self._a.encode(prefixed), "<u4"),
            (b_ids.flatten().to_numpy(), np.diff(b_ids.offsets)),
        ]
        is_lossless = pc.binary_length(texts).to_numpy() > 0
        for (ids, counts), vocab in zip(encodings, self._spellings):
            decoded = pc.binary_join(to_list_array(vocab.take(ids), counts), b"")
            is_lossless &= pc.equal(decoded, prefixed.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )

        encodings = [
            (ids[np.repeat(is_lossless, counts)], counts * is_lossless)
            for ids, counts in encodings
        ]
        ends = [
            np.cumsum(pc.binary_length(vocab).to_numpy()[ids])
            for (ids, _), vocab in zip(encodings, self._spellings)
        ]
        boundary_counts = np.zeros(ends[0].max(initial=0) + 1, np.uint8)
        for offsets in ends:
            boundary_counts[offsets] += 1
        columns = [
            _pack_binary(values, counts)
            for (ids, counts), offsets in zip(encodings, ends)
            for values in (ids.astype(self._id_type), boundary_counts[offsets] == 2)
        ]
        return pa.StructArray.from_arrays(columns, _ALIGNMENT_COLUMNS)

    def links(self, aligned: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened links as int64 (A's id in the high 32 bits, B's in the low) and the count per text."""
        (a, a_ends, counts), (b, b_ends, _) = self._sides(aligned)
        pairs = a.compress(a_ends).astype(np.int64) << 32 | b.compress(b_ends)
        return pairs, _segment_sums(a_ends, counts)

    def written_groups(self, aligned: pa.RecordBatch) -> pa.Array:
        """Serialise each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        (a, a_ends, a_counts), (b, b_ends, b_counts) = self._sides(aligned)
        sizes = np.column_stack(
            [np.diff(np.flatnonzero(ends), prepend=-1) for ends in (a_ends, b_ends)]
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        indices = np.empty(len(is_a), np.int32)
        counts = a_counts + b_counts
        indices[np.flatnonzero(is_a)] = a.astype(np.int32) * len(_DELIMITERS) + a_ends
        indices[np.flatnonzero(~is_a)] = b.astype(np.int32) * len(
            _DELIMITERS
        ) + b_ends * np.int32(2)
        indices[np.cumsum(counts)[counts > 0] - 1] += 1
        return pc.binary_join(
            to_list_array(self._written_ids.take(indices), counts), ""
        )

    def _sides(
        self, aligned: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for side in "ab":
            yield _unpack_binary(aligned[f"{side}_ids"], self._id_type)[
                0
            ], *_unpack_binary(aligned[f"{side}_ends"], bool)

    @cached_property
    def _a(self) -> TextEncoder:
        return TextEncoder(self.a_definition)

    @cached_property
    def _spellings(self) -> list[pa.Array]:
        return [
            pa.array(vocab, pa.binary())
            for vocab in (token_bytes(self.a_definition), self.b.spellings())
        ]

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self._spellings))).newbyteorder("<")

    @cached_property
    def _written_ids(self) -> pa.Array:
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(map(len, self._spellings)))
                for sep in _DELIMITERS
            ]
        )


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    shown_as: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Return ``doc_id``, the ``METRICS`` and ``groups`` (decimal ids formatted as ``a1,a2|b1;a3|b2,b3``) per row.

    ``n_best`` counts the links whose pair is the most frequent in the corpus for its B id, including ties.
    ``count_sum`` sums the corpus counts of all links. ``shown_as`` can shorten ``groups`` before it is joined
    back to the documents. If B prepends a space to the text, A's input gets one too.

    Texts that are null, empty, invalid UTF-8 or fail to round-trip through either tokenizer get zero metrics and
    empty groups. Texts are never truncated. Every row is counted and returned, including duplicates and null ids.
    Other columns are ignored, and empty input produces no rows.
    """
    spark = prepare_session(docs.sparkSession)
    tokenizers_bc = spark.sparkContext.broadcast(tokenizers)
    with steps(spark) as checkpoint:
        aligned = _align_distinct_texts(docs, tokenizers_bc, checkpoint)
        # Safe to broadcast: linked tokens share an end offset, so one is a suffix of the other. An n-byte token pairs
        # with at most about n shorter ones, so the vocabularies bound this table regardless of corpus size.
        pair_counts_bc = spark.sparkContext.broadcast(
            _count_token_pairs(aligned, tokenizers_bc).toArrow().combine_chunks()
        )

        def compute_batch_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                columns = {
                    "digest": batch["digest"],
                    "lanes": batch["lanes"],
                    "groups": tokenizers_bc.value.written_groups(batch),
                }
                yield pa.record_batch(
                    columns
                    | _compute_metrics(batch, tokenizers_bc.value, pair_counts_bc.value)
                )

        schema = ", ".join(
            [
                "digest binary, lanes bigint, groups string",
                *(f"{name} bigint" for name in METRICS),
            ]
        )
        metrics = checkpoint(
            aligned.mapInArrow(compute_batch_metrics, schema).withColumn(
                "groups", shown_as(col("groups"))
            )
        )
        used_salts = F.filter(
            sequence(lit(0), lit(_SALT_BUCKETS - 1)),
            lambda salt: getbit("lanes", salt) == 1,
        )
        salted_docs = docs.select("doc_id", _digest(_text()), _salt().alias("lane"))
        joined = salted_docs.join(
            metrics.withColumn("lane", explode(used_salts)), ["digest", "lane"]
        )
        return materialise(joined.select("doc_id", *METRICS, "groups"))


def token_pairs(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` with its corpus ``count`` and ``is_best`` (most frequent for the B id).

    The best pairs, including ties, map B's vocabulary to A's. Rows are counted as in ``align_documents``.
    """
    spark = prepare_session(docs.sparkSession)
    tokenizers_bc = spark.sparkContext.broadcast(tokenizers)
    a_id = shiftright("pair", 32).cast("int")
    with steps(spark) as checkpoint:
        pair_counts = _count_token_pairs(
            _align_distinct_texts(docs, tokenizers_bc, checkpoint), tokenizers_bc
        )
        return materialise(
            pair_counts.select(a_id.alias("a_id"), "b_id", "count", "is_best")
        )


def _align_distinct_texts(
    docs: DataFrame, tokenizers_bc: Broadcast, checkpoint: Materialise
) -> DataFrame:
    """Return one aligned row per distinct text. Map-side aggregation keeps frequent texts from skewing the shuffle."""

    @arrow_udf(", ".join(f"{name} binary" for name in _ALIGNMENT_COLUMNS))
    def align_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenizers_bc.value.align(texts[chunk])
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
        )

    distinct_texts = (
        docs.select(_text().alias("text"), _salt().alias("lane"))
        .groupBy("text")
        .agg(
            count("*").alias("copies"),
            bit_or(expr("shiftleft(1L, lane)")).alias("lanes"),
        )
    )
    aligned = distinct_texts.select(
        _digest(col("text")), "copies", "lanes", align_texts("text").alias("aligned")
    )
    with setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return checkpoint(aligned.select("digest", "copies", "lanes", "aligned.*"))


def _count_token_pairs(aligned: DataFrame, tokenizers_bc: Broadcast) -> DataFrame:
    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            pairs, counts = tokenizers_bc.value.links(batch)
            links = pa.table(
                {"pair": pairs, "copies": np.repeat(batch["copies"].to_numpy(), counts)}
            )
            yield from links.group_by("pair", use_threads=False).aggregate(
                [("copies", "sum")]
            ).to_batches()

    partial_counts = aligned.select("copies", *_ALIGNMENT_COLUMNS).mapInArrow(
        count_links, "pair bigint, copies_sum bigint"
    )
    return (
        partial_counts.groupBy("pair")
        .agg(F.sum("copies_sum").alias("count"))
        .withColumn("b_id", (col("pair") % (1 << 32)).cast("int"))
        .withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def _compute_metrics(
    batch: pa.RecordBatch, tokenizers: TokenizerPair, pair_counts: pa.Table
) -> dict[str, np.ndarray]:
    """Compute the ``METRICS`` for each text. Tokens are never empty, so each group has exactly one link."""
    pairs, n_links = tokenizers.links(batch)
    indices = pc.index_in(pairs, pair_counts["pair"]).to_numpy()
    token_counts = [
        pc.binary_length(batch[name]).cast(pa.int64()) for name in ("a_ends", "b_ends")
    ]
    n_best, count_sum = (
        _segment_sums(pair_counts[name].to_numpy()[indices], n_links)
        for name in ("is_best", "count")
    )
    return dict(zip(METRICS, [*token_counts, n_links, n_links, n_best, count_sum]))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["a_ids"], _SLICE_BYTES)
    )


def _text() -> Column:
    return coalesce(try_validate_utf8(text_or_empty()), lit(""))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _salt() -> Column:
    return pmod(F.hash("doc_id"), lit(_SALT_BUCKETS))


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(counts)])


def _pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(
    packed: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(packed)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
