"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., ICML 2024).

Only documents longer than the context window are split, into full windows plus a remainder. The pieces are
hash-partitioned into groups of bounded size. Within a group, pieces are assigned longest first to the open window
with the smallest remaining capacity that fits, which a segment tree over the capacities finds in logarithmic time.

Token ids are binary columns of little-endian unsigned 32-bit integers, the format training loaders memory-map.
"""

from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hirelake.llm.arrays import text_slices
from hirelake.llm.byte_bpe import ID_BYTES, TextEncoder
from hirelake.llm.documents import byte_chunks, valid_utf8_text
from hirelake.llm.runtime import prepare_session
from hirelake.sources.scratch import materialise

WINDOW = 2048
_SPAN_COLUMNS = ("doc_id", "start", "length")


class OpenWindows:
    """Partially filled windows, indexed by a segment tree with one leaf per possible remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with the given remaining capacity."""
        self._with_room[capacity].append(window_id)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        self._update(capacity)
        return window_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str | PathLike, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Encode each document, append ``eos_id`` and split the result into pieces of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. Null or empty text yields only the EOS id.
    Duplicate rows and rows with a null id are treated as ordinary documents. Other columns are ignored, and empty
    input returns no rows. The tokenizer file does not need to be available on the executors.
    """
    encoder = prepare_session(docs.sparkSession).sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encoder.value.encode(texts[batch_slice])
                for batch_slice in text_slices(texts, 4 << 20)
            ]
        )

    ids = concat(
        encode_texts(valid_utf8_text()), lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    pieces = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id",
        F.length("ids").alias("size"),
        inline(byte_chunks(col("ids"), window * ID_BYTES)),
    )
    byte_counts = {
        "start": col("offset"),
        "length": F.length("chunk"),
        "doc_tokens": col("size"),
    }
    token_counts = (
        (n_bytes / ID_BYTES).cast("bigint").alias(name)
        for name, n_bytes in byte_counts.items()
    )
    return pieces.select("doc_id", *token_counts, col("chunk").alias("ids"))


def pack(
    pieces: DataFrame, window: int = WINDOW, pieces_per_group: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, preserving its other columns.

    Sequence ids are unique but may have gaps. Token ids are not shuffled to the packing tasks, which each handle
    about ``pieces_per_group`` lengths. Ties on length are broken by ascending ``doc_id`` and ``start``, so the result
    does not depend on input partitioning. A length that is null or outside the range 1 to ``window`` fails the job
    with a descriptive error.
    """
    prepare_session(pieces.sparkSession)
    input_df = pieces.drop("sequence_id", "offset")
    internal_names = [
        name if name in _SPAN_COLUMNS else f"carried_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    indexed_pieces = materialise(
        input_df.toDF(*internal_names).withColumn(
            "piece", monotonically_increasing_id()
        )
    )
    n_groups = indexed_pieces.count() // pieces_per_group + 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        window_ids, offsets = np.array(best_fit(group["length"].to_pylist(), window)).T
        sequence_ids = window_ids * n_groups + group["group"][0].as_py()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    grouped = indexed_pieces.select(
        "piece",
        *_SPAN_COLUMNS,
        pmod(xxhash64(*_SPAN_COLUMNS), lit(n_groups)).alias("group"),
    )
    assignments = grouped.groupBy("group").applyInArrow(
        pack_group, "piece bigint, sequence_id bigint, offset bigint"
    )
    return (
        indexed_pieces.join(assignments, "piece")
        .drop("piece")
        .toDF(*input_df.columns, "sequence_id", "offset")
    )


def build_sequences(packed: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``.

    The ids are padded to ``window`` unless the token count is a power of two, which is already a batchable length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = substring(
        lit(pad_id.to_bytes(ID_BYTES, "little") * window),
        1,
        (pad_length * ID_BYTES).cast("int"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(concatenated_ids, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Run best-fit bin packing over ``lengths`` in the given order and return ``(window_id, offset)`` for each."""
    open_windows = OpenWindows(window)
    n_windows = 0
    assignments = []
    for length in lengths:
        if length is None or not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows += window_id == n_windows
        assignments.append((window_id, window - capacity))
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return assignments
