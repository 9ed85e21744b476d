"""Detect benchmark passages in training text, using one FM-index per corpus shard.

Each task indexes the words of its documents, one size-bounded shard at a time. Every window of every benchmark item is
looked up by backward search, its occurrences are located, and the matched words are merged into removal spans.
Matches are exact, and the corpus is not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from hirelake.functions.evaluation import once
from hirelake.llm.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    segment_indices,
    text_slices,
)
from hirelake.llm.documents import text_version
from hirelake.llm.fm_index import FmIndex
from hirelake.llm.runtime import prepare_session
from hirelake.llm.words import SPANS_SCHEMA, Words, remove_spans
from hirelake.sources.scratch import materialise, scratch_tables

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# FM-index symbols: the document terminator, the placeholder for words not in the shard, and the first word id.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3

_ITEM_BUCKETS = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchRules:
    """Search settings. Items are matched by sliding windows of ``window_words`` words, or in full if shorter.

    The other two settings bound memory and do not affect results. Each index covers about ``shard_bytes`` of whole
    documents. The benchmark is sized and broadcast in blocks of about ``block_bytes``, with one corpus pass per block.
    """

    window_words: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.window_words, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("windows, shards and blocks cannot be empty")


def contamination(
    docs: DataFrame, benchmark: DataFrame, rules: SearchRules = SearchRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the contaminated ``spans`` and the matching benchmark ``items`` for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. Overlapping or adjacent spans are merged, and ``items``
    holds distinct ids, sorted as strings. A window shared by several items matches all of them. Benchmark rows with
    the same id form one item; rows with a null id are searched but not listed, and rows without words are skipped.

    Texts are never truncated, and a null text has zero words. Duplicate documents and those with a null id each get
    their own output row. Other columns are ignored, an empty corpus returns no rows, and an empty benchmark matches
    nothing.
    """
    return _search_benchmark(docs.select("doc_id", "text"), benchmark, rules).select(
        "row.doc_id", "n_words", "spans", "items"
    )


def without_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rules: SearchRules = SearchRules()
) -> DataFrame:
    """Remove the ``contamination`` spans from each text, keeping all rows and all columns regardless of name."""
    cleaned_row = col("row").withField(
        "text", remove_spans(col("row.text"), col("spans"))
    )
    return (
        _search_benchmark(docs, benchmark, rules)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: SearchRules = SearchRules()
) -> DataFrame:
    """Drop the rows in which ``contamination`` finds a span, preserving all columns."""
    return (
        _search_benchmark(docs, benchmark, rules)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )


@dataclass(frozen=True)
class Windows:
    """Distinct benchmark windows, as end offsets and lengths in ``words``. ``owners`` lists each window's items."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    owners: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "Windows":
        """Build the windows from a table with the string columns ``item_id`` and ``text``."""
        words = _split_words(items["text"].combine_chunks())
        encoded_words = words.spellings.dictionary_encode()
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        window_sizes = np.minimum(words.counts, window_words)
        row_indices, starts = segment_indices(
            words.counts - window_sizes + (window_sizes > 0)
        )
        ends, lengths = (
            lengths_to_offsets(words.counts)[row_indices]
            + starts
            + window_sizes[row_indices],
            window_sizes[row_indices],
        )

        window_ids = np.zeros(len(ends), np.int64)
        for lookback in range(1, window_words + 1):
            symbols = np.where(
                lengths >= lookback, word_ids[np.maximum(ends - lookback, 0)] + 1, 0
            )
            _, first_indices, window_ids = np.unique(
                window_ids << 32 | symbols, return_index=True, return_inverse=True
            )
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[row_indices]
        window_item_pairs = np.unique(
            (window_ids << 32 | item_indices)[item_indices >= 0]
        )
        items_by_window = to_list_array(
            window_item_pairs.astype(np.int32),
            np.bincount(window_item_pairs >> 32, minlength=len(first_indices)),
        )
        ends, lengths = (
            column[first_indices].astype(np.int32) for column in (ends, lengths)
        )
        return cls(
            encoded_words.dictionary,
            word_ids,
            ends,
            lengths,
            items_by_window,
            encoded_ids.dictionary,
        )

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Index and search the texts as one shard, merging the matches with each text's ``previous_spans``."""
        words = _split_words(texts)
        encoded_words = words.spellings.dictionary_encode()
        text_offsets = lengths_to_offsets(words.counts)
        index = FmIndex(
            np.insert(
                encoded_words.indices.to_numpy() + _FIRST_WORD,
                text_offsets[1:],
                _BOUNDARY,
            )
        )
        shard_word_ids = pc.index_in(self.vocabulary, encoded_words.dictionary)
        symbols = pc.add(shard_word_ids, _FIRST_WORD).fill_null(_ABSENT).to_numpy()
        low, high = index.search(symbols[self.words], self.ends, self.lengths)

        window_ids, match_indices = segment_indices(high - low)
        positions = index.locate(low[window_ids] + match_indices)
        text_indices = (
            np.searchsorted(
                text_offsets + np.arange(len(text_offsets)), positions, "right"
            )
            - 1
        )
        match_mask = words.covered(
            positions - text_indices,
            positions - text_indices + self.lengths[window_ids],
        )
        base_offsets = np.repeat(
            text_offsets[:-1], pc.list_value_length(previous_spans).fill_null(0)
        )
        match_mask |= words.covered(
            *(
                base_offsets + previous_spans.flatten().field(bound).to_numpy()
                for bound in ("start", "end")
            )
        )
        columns = [
            words.counts,
            words.spans(match_mask),
            self._items(text_indices, window_ids, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    def _items(
        self, text_indices: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return the matching item ids per text. Runs in batches because thousands of items may share a prompt."""
        text_window_pairs = np.unique(text_indices << 32 | window_ids)
        text_indices = text_window_pairs >> 32
        window_ids = text_window_pairs.astype(np.int32)
        text_item_pairs = np.empty(0, np.int64)
        item_counts = np.diff(self.owners.offsets)[window_ids]
        for batch in bounded_slices(item_counts, _PAIR_BATCH_SIZE):
            item_indices = self.owners.take(window_ids[batch]).flatten().to_numpy()
            text_item_pairs = np.union1d(
                text_item_pairs,
                np.repeat(text_indices[batch], item_counts[batch]) << 32 | item_indices,
            )
        return to_list_array(
            self.item_ids.take(text_item_pairs.astype(np.int32)),
            np.bincount(text_item_pairs >> 32, minlength=num_texts),
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _SEPARATORS)


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: SearchRules
) -> DataFrame:
    """Return each ``row`` with ``n_words``, ``spans`` and ``items``. Only matches carry over between passes."""
    spark = prepare_session(docs.sparkSession)
    doc_key = struct("doc_id", text_version().alias("version"))
    keyed_docs = docs.select(doc_key.alias("document"), struct("*").alias("row"))
    annotated_docs = keyed_docs.withColumns(
        {
            "spans": lit(None).cast(SPANS_SCHEMA),
            "items": lit(None).cast("array<string>"),
        }
    )
    with scratch_tables(spark) as materialise_temp:
        items = materialise_temp(
            benchmark.select(
                col("item_id").cast("string"), col("text").cast("string")
            ).distinct()
        )
        *earlier_blocks, broadcast_last_block = _benchmark_blocks(items, rules)
        for pass_number, broadcast_block in enumerate(earlier_blocks, 1):
            windows, materialise_matches = broadcast_block(), (
                materialise_temp if pass_number < len(earlier_blocks) else materialise
            )
            matches = (
                _run_search_pass(annotated_docs, windows, rules)
                .filter(F.size("spans") > 0)
                .select("document", "spans", "items")
            )
            annotated_docs = keyed_docs.join(
                materialise_matches(matches.distinct()), "document", "left"
            )
            windows.destroy()
        return _run_search_pass(annotated_docs, broadcast_last_block(), rules)


def _benchmark_blocks(
    items: DataFrame, rules: SearchRules
) -> Iterator[Callable[[], Broadcast]]:
    """Yield one function per benchmark block that broadcasts its windows. There is always at least one block."""
    bucket = pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    bucket_sizes = np.zeros(_ITEM_BUCKETS, np.int64)
    for bucket_id, size in (
        items.groupBy(bucket)
        .agg(F.sum(octet_length(concat_ws("", "item_id", "text"))))
        .collect()
    ):
        bucket_sizes[bucket_id] = size
    broadcast = items.sparkSession.sparkContext.broadcast
    for block in bounded_slices(bucket_sizes, rules.block_bytes):
        if block.start == 0 or bucket_sizes[block].any():
            block_items = items.filter(bucket.between(block.start, block.stop - 1))
            yield lambda block_items=block_items: broadcast(
                Windows.of(block_items.toArrow(), rules.window_words)
            )


def _run_search_pass(
    annotated_docs: DataFrame, windows: Broadcast, rules: SearchRules
) -> DataFrame:
    @arrow_udf(f"n_words bigint, spans {SPANS_SCHEMA}, items array<string>")
    def search_shards(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        shards = text_slices(texts, rules.shard_bytes)
        return pa.concat_arrays(
            [
                windows.value.search(texts[shard], previous_spans[shard])
                for shard in shards
            ]
        )

    results = annotated_docs.withColumn(
        "found", once(search_shards(col("row.text").cast("string"), "spans"))
    )
    item_ids = array_sort(array_union("found.items", coalesce("items", array())))
    return results.select(
        "document", "row", "found.n_words", "found.spans", item_ids.alias("items")
    )
