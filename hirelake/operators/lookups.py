"""Key lookups against tables that are too large to shuffle, or even fully scan, for a subset of keys."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hirelake.session import KEYS_PER_LIST
from hirelake.sources.scratch import Materialise

# Maximum number of keys to push down to the scan as an IN predicate.
MAX_IN_LIST_KEYS = 2_048

# Bloom filter size limit in 64-bit words, to bound the broadcast. More keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyLookup:
    """Materialised distinct keys of one string column, their ``count``, and an IN predicate for small key sets."""

    keys: DataFrame
    count: int
    listed: Column | None

    @classmethod
    def of(cls, keys: DataFrame, materialise: Materialise) -> "KeyLookup":
        """Build a lookup from a single-column DataFrame. Null keys never match."""
        return cls.of_stored(materialise(keys.dropna().distinct()))

    @classmethod
    def of_stored(cls, distinct_keys: DataFrame) -> "KeyLookup":
        """Build a lookup from a materialised single-column DataFrame with no nulls or duplicates."""
        (key_col,) = distinct_keys.columns
        if (count := distinct_keys.count()) > MAX_IN_LIST_KEYS:
            return cls(distinct_keys, count, None)
        literals = [
            f"string(X'{hex_key}')"
            for (hex_key,) in distinct_keys.select(F.hex(key_col)).collect()
        ]
        in_lists = (
            ", ".join(literals[start : start + KEYS_PER_LIST])
            for start in range(0, count, KEYS_PER_LIST)
        )
        return cls(
            distinct_keys,
            count,
            expr(
                " OR ".join(f"`{key_col}` IN ({in_list})" for in_list in in_lists)
                or "false"
            ),
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` that match a key.

        An IN predicate is pushed down to the Parquet reader, which skips row groups and pages that cannot match.
        Larger key sets scan the table, but only rows that pass a Bloom filter reach the join.
        """
        if self.listed is not None:
            return table.filter(self.listed)
        return bloom_semi_join(table, self.keys, self.count).join(
            with_shuffle_hint(self.keys), self.keys.columns, "left_semi"
        )


def with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting a join side that grows with the input.

    Spark collects and broadcasts small join sides. Every micro-batch is small, so a stream would otherwise send
    all of its rows through the driver.
    """
    return rows.hint("merge")


def bloom_semi_join(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives, without shuffling ``rows``.

    ``count`` is the approximate number of keys, used to size the Bloom filter.
    """
    return _apply_bloom_filter(rows, keys, count, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return the exact complement of ``bloom_semi_join``."""
    return _apply_bloom_filter(rows, keys, count, "left_anti")


def parted(rows: DataFrame, keys: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter of ``keys``."""
    return bloom_semi_join(rows, keys, count), bloom_anti_join(rows, keys, count)


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int, how: str
) -> DataFrame:
    num_words = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
