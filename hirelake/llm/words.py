"""Word tokenisation with byte offsets, and removal of word spans from text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    substring,
    transform,
    when,
)

from hirelake.functions.evaluation import bind_once
from hirelake.llm.arrays import to_list_array, lengths_to_offsets, to_utf8_buffer

# Text spans as word and byte offsets. Both are zero-based and end-exclusive.
SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"
)


class Words(NamedTuple):
    """The flattened words of a batch of texts: their bytes, the count per text and byte offsets within each text."""

    spellings: pa.Array
    counts: np.ndarray
    start_bytes: np.ndarray
    end_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts into non-empty words on any byte in ``separators``. Null text has no words."""
        data, offsets = to_utf8_buffer(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        counts = np.diff(np.searchsorted(starts, offsets))
        text_starts = np.repeat(offsets[:-1], counts)
        return cls(words, counts, starts - text_starts, ends - text_starts)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given spans, which may overlap."""
        size = len(self.spellings) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by ``mask``, in ``SPANS_SCHEMA`` format."""
        offsets = lengths_to_offsets(self.counts)
        word_idx = np.flatnonzero(mask)
        doc_idx = np.searchsorted(offsets, word_idx, "right") - 1
        is_start = (np.diff(word_idx, prepend=-2) > 1) | (word_idx == offsets[doc_idx])
        first = word_idx[is_start]
        last = word_idx[np.roll(is_start, -1)]
        doc_idx = doc_idx[is_start]
        columns = [
            first - offsets[doc_idx],
            last + 1 - offsets[doc_idx],
            self.start_bytes[first],
            self.end_bytes[last],
        ]
        spans = pa.StructArray.from_arrays(
            columns, ["start", "end", "start_byte", "end_byte"]
        )
        return to_list_array(spans, np.bincount(doc_idx, minlength=len(self.counts)))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` (see ``SPANS_SCHEMA``) from the text, leaving the rest unchanged."""

    def concat_remaining(text_bytes: Column) -> Column:
        def slice_after(span: Column, index: Column) -> Column:
            next_start = coalesce(
                get(spans, index + 1)["start_byte"], length(text_bytes)
            )
            return substring(
                text_bytes, span["end_byte"] + 1, next_start - span["end_byte"]
            ).cast("string")

        prefix = substring(text_bytes, 1, spans[0]["start_byte"]).cast("string")
        return concat(prefix, array_join(transform(spans, slice_after), ""))

    return when(
        F.size(spans) > 0, bind_once(text.cast("binary"), concat_remaining)
    ).otherwise(text)
