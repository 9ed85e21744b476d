"""Skew-aware partitioning that co-locates n-grams with their suffixes.

An n-gram is keyed with its last word first, so its suffixes are key prefixes and form contiguous runs once sorted.
Each n-gram is partitioned by its shortest suffix that is not a *hot key*. That shard holds all n-grams with this
suffix, so it can count that suffix and every longer one locally. The n-grams of a hot suffix are spread over many
shards, and its statistics are stored in a small lookup table sent to every task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from hirelake.llm.parcels import key_hashes, map_blocks

HOT_KEYS_SCHEMA = "hash bigint, count double, total double"

# Maximum number of hot keys per suffix length. Bounds the lookup table size without affecting any counts.
MAX_HOT_KEYS = 1 << 17

_HOT_KEYS_PER_SHARD = 4
_MAX_SLOT_BITS = 19


class SuffixRuns(NamedTuple):
    """A shard's runs of n-grams that share a suffix of a given length.

    Each run has an offset (``starts``), a local count (``here``), a global count (``in_all``) and an index into the
    hot-key table (``crowd``, or -1 if the suffix is not hot).
    """

    starts: np.ndarray
    here: np.ndarray
    in_all: np.ndarray
    crowd: np.ndarray

    def per_ngram(self, values: np.ndarray, num_ngrams: int) -> np.ndarray:
        """Repeat each suffix's value for every n-gram in its run."""
        return (
            values
            if len(values) == num_ngrams
            else np.repeat(values, np.diff(self.starts, append=num_ngrams))
        )


@dataclass(frozen=True)
class Crowds:
    """Lookup table of hot suffixes, keyed by ``hashes``, with their occurrence counts and context totals."""

    hashes: pd.Index
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def find(
        cls,
        blocks: DataFrame,
        get_suffixes: Callable[[dict], np.ndarray],
        num_tokens: int,
        num_shards: int,
        min_count: int,
    ) -> "Crowds":
        """Find suffixes that would skew a shard and occur at least ``min_count`` times. Statistics are left at zero.

        A block reports only suffixes that reach the threshold fraction of its own tokens. A suffix's unreported count
        is therefore below that fraction of all tokens, and an undetected suffix has less than twice that fraction.
        """
        max_keys = min(_HOT_KEYS_PER_SHARD * num_shards, MAX_HOT_KEYS)

        def find_local_hot_keys(block: dict) -> Iterator[dict]:
            suffix_hashes = key_hashes([])
            for part in get_suffixes(block):
                suffix_hashes = key_hashes([part], suffix_hashes)
                hashes, counts = np.unique(suffix_hashes, return_counts=True)
                is_hot = counts * max_keys >= len(part)
                yield {"hash": hashes[is_hot], "count": counts[is_hot]}

        candidates = map_blocks(
            blocks, find_local_hot_keys, "hash array<bigint>, count array<bigint>"
        )
        summed = (
            candidates.select(inline(arrays_zip("hash", "count")))
            .groupBy("hash")
            .sum("count")
        )
        hashes = (
            summed.where(col("sum(count)") >= max(num_tokens / max_keys, min_count))
            .toArrow()["hash"]
            .to_numpy()
        )
        return cls(pd.Index(hashes), np.zeros(len(hashes)), np.zeros(len(hashes)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Crowds":
        """Load the hot keys from a DataFrame produced by ``as_table``."""
        hashes, counts, totals = (
            column.to_numpy() for column in table.toArrow().columns
        )
        return cls(pd.Index(hashes), counts, totals)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``HOT_KEYS_SCHEMA`` and one row per hot suffix."""
        rows = zip(self.hashes.tolist(), self.counts.tolist(), self.totals.tolist())
        return spark.createDataFrame(list(rows), HOT_KEYS_SCHEMA).coalesce(1)

    def home(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's partition key: the hash of its shortest non-hot suffix, or else of the whole n-gram."""
        hashes = key_hashes(ngrams[:1])
        pending = np.arange(ngrams.shape[1])
        for part in ngrams[1:]:
            pending = pending.compress(self._is_crowded(hashes.take(pending)))
            hashes[pending] = key_hashes([part.take(pending)], hashes.take(pending))
        return hashes

    def places(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the table index of each of the equal-length ``suffixes``, or -1 if it is not hot."""
        hashes = np.broadcast_to(key_hashes(suffixes), suffixes.shape[1])
        indices = np.full(suffixes.shape[1], -1)
        hot_positions = np.flatnonzero(self._is_crowded(hashes))
        indices[hot_positions] = self.hashes.get_indexer(hashes[hot_positions])
        return indices

    def runs(self, ngrams: np.ndarray, counts: np.ndarray) -> Iterator[SuffixRuns]:
        """Yield the suffix runs of a shard's sorted n-grams for each length, from unigrams to the full n-grams."""
        is_start = np.arange(len(counts)) == 0
        cumulative = np.concatenate([[0], np.cumsum(counts)])
        has_hot_suffix = np.ones(len(counts), bool)
        for length, part in enumerate(ngrams[:-1], 1):
            is_start[1:] |= part[1:] != part[:-1]
            starts = np.flatnonzero(is_start)
            local_counts = np.diff(cumulative.take(starts), append=cumulative[-1])
            hot_index = np.full(len(starts), -1)
            # A suffix is never more frequent than its shorter suffixes, so it can be hot only if they are.
            candidates = np.flatnonzero(has_hot_suffix.take(starts))
            hot_index[candidates] = self.places(
                ngrams[:length].take(starts.take(candidates), 1)
            )
            global_counts = local_counts.copy()
            global_counts[hot_index >= 0] = self.counts[hot_index[hot_index >= 0]]
            runs = SuffixRuns(starts, local_counts, global_counts, hot_index)
            yield runs
            if length < len(ngrams) - 1:
                has_hot_suffix = runs.per_ngram(hot_index >= 0, len(counts))
        yield SuffixRuns(
            np.arange(len(counts)), counts, counts, np.broadcast_to(-1, len(counts))
        )

    def sightings(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the suffix counts of a shard's sorted n-grams, with one row per suffix length.

        No shard has the full count of a hot suffix, so a negative placeholder encodes its table index instead.
        """
        runs = self.runs(ngrams, counts[0])
        return np.stack(
            [
                run.per_ngram(
                    np.where(run.crowd < 0, run.here, ~run.crowd), counts.size
                )
                for run in runs
            ]
        )

    def filled_in(self, suffix_counts: np.ndarray) -> np.ndarray:
        """Replace the negative placeholders in ``suffix_counts`` with their hot-key counts, in place."""
        for row in suffix_counts[:-1]:
            hot_positions = np.flatnonzero(row < 0)
            row[hot_positions] = self.counts.take(
                ~row.take(hot_positions).astype(np.int64)
            )
        return suffix_counts

    def _is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (len(self._layers[0]) - 1)
        return reduce(
            np.logical_or, (layer.take(slots) == hashes for layer in self._layers)
        )

    @cached_property
    def _layers(self) -> list[np.ndarray]:
        """Build a hash table indexed by each hash's low bits, adding layers as needed to resolve collisions.

        An empty slot holds a sentinel with different low bits, so it never equals a hash that maps to that slot.
        """
        size = 1 << min(len(self.hashes).bit_length() + 5, _MAX_SLOT_BITS)
        rest = self.hashes.to_numpy()
        layers = []
        while len(rest) or not layers:
            layer, slots = ~np.arange(size), rest & (size - 1)
            layer[slots] = rest
            layers.append(layer)
            rest = rest[layer[slots] != rest]
        return layers
