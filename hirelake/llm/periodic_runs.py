"""Detect periodic runs: word sequences that repeat consecutively, as in spam and looping model output.

Every word of a run occurs in it at least ``min_repeats`` times. A word that occurs less often within its segment
cannot belong to a run, so the segment is split there. Splitting lowers the word counts, so it is repeated until no
segment changes. This prunes most ordinary prose, and only the remaining candidates are scanned lag by lag.

Each text is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from hirelake.functions.evaluation import once
from hirelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_indices,
    text_slices,
)
from hirelake.llm.runtime import prepare_session
from hirelake.llm.words import SPANS_SCHEMA, Words, remove_spans

_WHITE_SPACE = b" \t\n\v\f\r"
_SLICE_BYTES = 1 << 20
_RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("a run needs at least one word and three repeats")


def periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, the ``dropped`` spans and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, indexed from 0 and compared byte for byte. A run has a ``start``, a ``length``
    and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may overlap, and are sorted by start
    and then by period. A word is dropped if it falls after the first period of any run containing it; ``collapsed``
    joins the remaining words with single spaces.

    Texts are never truncated. A null or blank text has no runs and collapses to an empty string. Duplicate rows and
    rows with a null id each produce a result, other columns are ignored, and empty input returns no rows.
    """
    prepare_session(docs.sparkSession)
    return docs.select("doc_id", _detect_runs(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def remove_repetition(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Remove the repeated spans from ``text``, preserving all rows and columns regardless of column names.

    The remaining text keeps its whitespace, and a null text stays null.
    """
    prepare_session(docs.sparkSession)
    with_runs = docs.select(
        struct("*").alias("row"), _detect_runs(rules).alias("found")
    )
    cleaned_row = col("row").withField(
        "text", remove_spans(col("row.text"), col("found.dropped"))
    )
    return with_runs.select(cleaned_row.alias("row")).select("row.*")


def _detect_runs(rules: RunRules) -> Column:
    @arrow_udf(
        f"n_words bigint, runs {_RUNS_SCHEMA}, dropped {SPANS_SCHEMA}, collapsed string"
    )
    def find_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _describe_runs(texts[chunk], rules)
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
        )

    return once(find_runs(col("text").cast("string")))


def _describe_runs(texts: pa.Array, rules: RunRules) -> pa.StructArray:
    words = Words.of(texts, _WHITE_SPACE)
    start, end, period = find_word_runs(
        words.spellings.dictionary_encode().indices.to_numpy(), words.counts, rules
    )
    offsets = lengths_to_offsets(words.counts)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[text_idx], end - start, period], ["start", "length", "period"]
    )
    drop_mask = words.covered(start + period, end)
    kept_words = to_list_array(
        words.spellings.filter(~drop_mask).cast(pa.binary()),
        np.diff(lengths_to_offsets(~drop_mask)[offsets]),
    )
    columns = {
        "n_words": words.counts,
        "runs": to_list_array(runs, np.bincount(text_idx, minlength=len(texts))),
        "dropped": words.spans(drop_mask),
        "collapsed": pc.binary_join(kept_words, b" ").view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def find_word_runs(
    word_ids: np.ndarray, text_lengths: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return the start, end and period of each run in the texts' concatenated word ids, sorted by start and period."""
    starts, lengths = stable_segments(word_ids, text_lengths, rules)
    segment, offset = segment_indices(lengths)
    candidate_idx = starts[segment] + offset
    start, end, period = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *_lag_scan(word_ids[candidate_idx], lengths, rules),
        ]
    )
    runs = np.stack([candidate_idx[start], candidate_idx[start] + end - start, period])
    return runs[:, np.lexsort((period, runs[0]))]


def stable_segments(
    word_ids: np.ndarray, text_lengths: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return the start and length of each segment that is long enough for a run and has no word too rare for one.

    All segments at the same recursion depth are split in one vectorised step.
    """
    starts = lengths_to_offsets(text_lengths)[:-1]
    lengths = text_lengths
    vocab_size = int(word_ids.max(initial=0)) + 1
    stable = [np.empty((2, 0), np.int64)]
    while (long_enough := lengths >= rules.min_words).any():
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        segment, offset = segment_indices(lengths)
        pos = starts[segment] + offset
        _, inverse, counts = np.unique(
            segment * vocab_size + word_ids[pos],
            return_inverse=True,
            return_counts=True,
        )
        is_frequent = counts[inverse] >= rules.min_repeats
        is_stable = np.bincount(segment, is_frequent) == lengths
        stable.append(np.stack([starts, lengths])[:, is_stable])
        is_pending = is_frequent & ~is_stable[segment]
        is_start = is_pending & ((offset == 0) | ~np.roll(is_pending, 1))
        starts = pos[is_start]
        lengths = np.bincount(np.cumsum(is_start)[is_pending] - 1)
    return np.hstack(stable)


def _lag_scan(
    word_ids: np.ndarray, lengths: np.ndarray, rules: RunRules
) -> Iterator[np.ndarray]:
    """Yield the runs in concatenated segments for doubling lag ranges: 1, 2-3, 4-7 and so on.

    For each lag, a segment is split into blocks of that many words, and a run appears as equal adjacent blocks.
    ``ranks`` are built by prefix doubling: equal ranks mean the next ``width`` words are equal, so two rank
    comparisons match a whole block exactly. Scanning all lags of n words takes O(n log n) comparisons, not O(n^2).
    """
    offsets = lengths_to_offsets(lengths)
    ranks = word_ids.astype(np.int64)
    width = 1
    max_run_end = np.zeros(len(word_ids), np.int64)
    while width * rules.min_repeats <= lengths.max(initial=0):
        segment, lag_offset = segment_indices(
            np.clip(lengths // rules.min_repeats - width + 1, 0, width)
        )
        candidate, block = segment_indices(lengths[segment] // (width + lag_offset) - 1)
        segment = segment[candidate]
        lag = width + lag_offset[candidate]
        pos = offsets[segment] + block * lag
        is_match = (ranks[pos] == ranks[pos + lag]) & (
            ranks[pos + lag - width] == ranks[pos + 2 * lag - width]
        )
        # Skip matches inside a span with a shorter period, since they only repeat that period.
        is_match &= max_run_end[pos] < pos + 2 * lag
        continues_run = is_match & np.roll(is_match, 1) & (block > 0)
        is_first = is_match & ~continues_run
        is_last = is_match & ~np.roll(continues_run, -1)
        start = pos[is_first]
        end = (pos + 2 * lag)[is_last]
        period = lag[is_first]
        segment = segment[is_first]
        start -= _extension_length(
            word_ids, start - 1, -1, period, start - offsets[segment]
        )
        end += _extension_length(word_ids, end, 1, period, offsets[segment + 1] - end)
        yield np.stack([start, end, period])[
            :, end - start >= np.maximum(rules.min_words, rules.min_repeats * period)
        ]

        np.maximum.at(max_run_end, start, end)
        np.maximum.accumulate(max_run_end, out=max_run_end)
        ranks = np.unique(
            ranks * (ranks.max() + 1) + np.roll(ranks, -width), return_inverse=True
        )[1]
        width *= 2


def _extension_length(
    word_ids: np.ndarray,
    start: np.ndarray,
    direction: int,
    period: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Count the words that extend each run from ``start`` in ``direction``. This is always less than one period."""
    match_lengths = np.minimum(period - 1, limit)
    run, offset = segment_indices(match_lengths)
    pos = start[run] + direction * offset
    is_mismatch = word_ids[pos] != word_ids[pos - direction * period[run]]
    np.minimum.at(match_lengths, run[is_mismatch], offset[is_mismatch])
    return match_lengths
