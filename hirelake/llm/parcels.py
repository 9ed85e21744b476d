"""Distributed sums and lookups by integer key, for tables with about as many entries as a corpus has words.

One Spark row per entry would shuffle many times the corpus size. Instead each *block*, a row holding a bounded chunk
of the input, sends every shard one *parcel*: a compressed batch of its distinct keys for that shard. Even a hot key
is therefore shuffled only once per block. A table has one row per shard, with ``keys`` and ``values`` columns.

With very many shards, parcels would shrink to single keys. A block therefore sends to at most ``FAN_OUT``
destinations, each a range of shards, where *relays* merge the parcels of many blocks and forward them. Each range has
enough relays for each to hold about one block's worth of keys.

Keys (int64) and values (float64) are matrices with one column per entry. Within a shard, keys are sorted
lexicographically by their components.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.arrays import lengths_to_offsets, mix64
from hirelake.sources.scratch import Materialise

TABLE_SCHEMA = "shard bigint, keys binary, values binary"
_REQUESTS_SCHEMA = "shard bigint, block bigint, keys binary"
_REPLIES_SCHEMA = "shard bigint, block bigint, values binary"
_TABLE_WITH_REPLIES_SCHEMA = (
    f"{TABLE_SCHEMA}, senders array<bigint>, replies array<binary>"
)

# At this fan-out a block of a million keys still has hundreds per parcel, and a relay would have to re-sort them all.
FAN_OUT = 4_096

# Write options for multi-megabyte rows that are already compressed. By default, Parquet only checks the page or row
# group size after 100 rows, and its writer and reader each buffer several copies of those rows.
LARGE_ROW_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Maps a shard's sorted keys and stored values to the values that a lookup returns.
Derive = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SHAPE_HEADER = struct.Struct("<BI")

# Zero hashes to zero, so without a seed a key would collide with the same key prefixed by a zero.
_SEED = 1 << 62

# Number of keys per chunk when hashing and extracting radix digits, sized to stay within the CPU cache.
_STRIDE = 30_000


def pack(matrix: np.ndarray) -> bytes:
    """Byte-shuffle and compress a matrix of 8-byte numbers, omitting each row's all-zero byte planes."""
    cells = np.ascontiguousarray(matrix).view(np.uint64)
    plane_mask = np.bitwise_or.reduce(cells, axis=1).view(np.uint8).reshape(-1, 8) != 0
    planes = (
        cells.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)[plane_mask]
    )
    return (
        _SHAPE_HEADER.pack(*matrix.shape)
        + np.packbits(plane_mask).tobytes()
        + zstandard.compress(planes.ravel(), 1)
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress a matrix serialised by ``pack``."""
    return _concat_matrices([packed], dtype)


def key_hashes(
    keys: Iterable[np.ndarray], so_far: np.ndarray | int = _SEED
) -> np.ndarray:
    """Hash each key to 64 bits, component by component. Pass ``so_far`` to resume from the hashes of a key prefix."""
    return reduce(lambda acc, component: mix64(acc + component), keys, so_far)


def pad_rows(matrix: np.ndarray, n_rows: int) -> np.ndarray:
    """Zero-pad the matrix to ``n_rows`` rows."""
    return (
        matrix
        if len(matrix) == n_rows
        else np.pad(matrix, ((0, n_rows - len(matrix)), (0, 0)))
    )


def columns(
    matrix: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Select columns by index. Indices must be in range, as they are not validated for speed."""
    return matrix.take(indices, -1, out, "clip")


def partition_count(n_blocks: int) -> int:
    """Return a partition count for ``n_blocks`` blocks that keeps task size independent of corpus size."""
    return n_blocks // 2 + 1


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each block and flatten the resulting rows into a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(map_fn(block)), arrow_schema)

    return blocks.mapInArrow(map_batches, schema)


def join_replies(blocks: DataFrame, replies: DataFrame) -> DataFrame:
    """Join blocks to their co-partitioned replies. A sort-merge join holds only one large row at a time."""
    return blocks.repartition(partition_count(blocks.count()), "block").join(
        replies.hint("merge"), "block"
    )


@dataclass(frozen=True)
class Sharding:
    """Routes keys to the ``shards`` that own them. Each parcel targets a range of ``span`` shards.

    ``home`` is the partitioning hash function: keys with the same hash belong to the same shard.
    """

    shards: int
    span: int
    fan_out: int
    home: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def of(
        cls,
        n_shards: int,
        hash_fn: Callable[[np.ndarray], np.ndarray] = key_hashes,
        fan_out: int = FAN_OUT,
    ) -> "Sharding":
        """Create a sharding with the fewest relay levels that ``fan_out`` allows.

        All levels use the same fan-out, so each relay receives many small parcels and their sizes average out.
        """
        levels = 0
        while fan_out ** (levels + 1) < n_shards:
            levels += 1
        level_fan_out = min(math.ceil(n_shards ** (1 / (levels + 1))), fan_out)
        return cls(n_shards, level_fan_out**levels, level_fan_out, hash_fn)

    def sum_by_key(
        self,
        blocks: DataFrame,
        get_entries: Callable[[dict], tuple[np.ndarray, np.ndarray]],
        finalise: Callable[
            [int, np.ndarray, np.ndarray], np.ndarray
        ] = lambda shard, keys, sums: sums,
    ) -> DataFrame:
        """Sum the blocks' values by key into a sharded table, applying ``finalise`` to each shard's sums.

        Here and in the lookup methods, each block must have a unique id in its ``block`` column.
        """

        def reduce_shard(parcels: pa.Table) -> pa.Table:
            shard, (keys, sums, _) = parcels["shard"][0].as_py(), _sum_by_key(
                parcels.to_pydict()
            )
            return pa.table(
                {
                    "shard": [shard],
                    "keys": [pack(keys)],
                    "values": [pack(finalise(shard, keys, sums))],
                }
            )

        parcels = self._sent(blocks, get_entries)
        if self.span > 1:
            parcels = self._passed_on(parcels, blocks.count())
        by_shard = (
            parcels.drop("block")
            .repartition(partition_count(self.shards), "shard")
            .groupBy("shard")
        )
        return by_shard.applyInArrow(reduce_shard, TABLE_SCHEMA)

    def sum_and_reply(
        self,
        blocks: DataFrame,
        get_entries: Callable[[dict], tuple[np.ndarray, np.ndarray]],
        width: int,
        persist: Materialise,
        derive: Derive,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``sum_by_key`` table and the ``look_up`` replies for each block's own keys.

        Without relays, the parcels double as lookup requests, so the keys are shuffled only once.
        """
        if self.span > 1:
            table = persist(self.sum_by_key(blocks, get_entries))
            return table, self.look_up(
                blocks,
                lambda block: get_entries(block)[0],
                table,
                width,
                persist,
                derive,
            )

        def reduce_shard(group: pa.Table) -> pa.Table:
            parcels = group.to_pydict()
            keys, sums, inverse = _sum_by_key(parcels)
            values = derive(keys, sums)
            replies = [
                pack(columns(values, idx))
                for idx in np.split(inverse, _column_offsets(parcels["keys"])[1:-1])
            ]
            shard_row = {
                "shard": parcels["shard"][:1],
                "keys": [pack(keys)],
                "values": [pack(sums)],
            }
            return pa.table(
                shard_row | {"senders": [parcels["block"]], "replies": [replies]}
            )

        partitioned = self._sent(blocks, get_entries).repartition(
            partition_count(self.shards), "shard"
        )
        aggregated = persist(
            partitioned.groupBy("shard").applyInArrow(
                reduce_shard, _TABLE_WITH_REPLIES_SCHEMA
            )
        )
        replies = aggregated.select(
            "shard", inline(arrays_zip("senders", "replies")).alias("block", "values")
        )
        return aggregated.select("shard", "keys", "values"), _group_replies_by_block(
            replies, blocks.count()
        )

    def look_up(
        self,
        blocks: DataFrame,
        get_keys: Callable[[dict], np.ndarray],
        table: DataFrame,
        width: int,
        persist: Materialise,
        derive: Derive | None = None,
    ) -> DataFrame:
        """Look up each block's keys in a table with ``width`` values per key.

        The result has the ``replies`` for each ``block``; decode them with ``answers``. ``derive`` receives a whole
        shard, including zero values for requested keys that are missing from the table.
        """

        def build_requests(block: dict) -> Iterator[dict]:
            keys = get_keys(block)
            for shard, indices in self._dealt(keys)[0].items():
                yield {
                    "shard": shard,
                    "block": block["block"],
                    "keys": pack(columns(keys, indices)),
                }

        requests = map_blocks(blocks, build_requests, _REQUESTS_SCHEMA)
        n_blocks = blocks.count()
        if self.span > 1:
            replies = self._relayed(requests, n_blocks, table, width, persist, derive)
        else:
            replies = self._replied(
                requests, n_blocks // (2 * self.shards) + 1, table, width, derive
            )
        return _group_replies_by_block(replies, n_blocks)

    def answers(self, keys: np.ndarray, replies: list[bytes]) -> np.ndarray:
        """Decode replies into values aligned with ``keys``, which must match the request. Missing keys get zeros."""
        inverse = self._dealt(keys)[1]
        return columns(_concat_matrices(replies, np.float64), inverse)

    def _replied(
        self,
        requests: DataFrame,
        n_salts: int,
        table: DataFrame,
        width: int,
        derive: Derive | None,
    ) -> DataFrame:
        """Serve lookup requests directly from the shards.

        When many blocks query a small table, requests are salted (``lane``) and each shard is replicated per salt.
        """

        def serve_requests(shard_requests: pa.Table, stored: pa.Table) -> pa.Table:
            requested_keys = shard_requests["keys"].to_pylist()
            keys = _concat_matrices(requested_keys + stored["keys"].to_pylist())
            first_idx, inverse = _unique_keys(keys)
            parcel_indices = np.split(inverse, _column_offsets(requested_keys)[1:])
            values = np.zeros((width, len(first_idx)))
            if len(stored):
                for row, stored_row in zip(
                    values, _concat_matrices(stored["values"].to_pylist(), np.float64)
                ):
                    row[parcel_indices[-1]] = stored_row
            if derive:
                values = derive(columns(keys, first_idx), values)
            packed = pa.array(
                [pack(columns(values, idx)) for idx in parcel_indices[:-1]], pa.binary()
            )
            return shard_requests.select(["shard", "block"]).append_column(
                "values", packed
            )

        all_salts = explode(sequence(lit(0), lit(n_salts - 1)))
        request_groups, shard_replicas = (
            df.repartition(
                partition_count(self.shards * n_salts), "shard", "lane"
            ).groupBy("shard", "lane")
            for df in (
                requests.withColumn("lane", _block_bucket(n_salts)),
                table.withColumn("lane", all_salts),
            )
        )
        return request_groups.cogroup(shard_replicas).applyInArrow(
            serve_requests, _REPLIES_SCHEMA
        )

    def _relayed(
        self,
        requests: DataFrame,
        n_blocks: int,
        table: DataFrame,
        width: int,
        persist: Materialise,
        derive: Derive | None,
    ) -> DataFrame:
        """Serve requests through relays. Each acts as a block: it looks up its keys, then replies to each requester."""

        def get_keys(relay: dict) -> np.ndarray:
            return _concat_matrices(relay["keys"])

        def split_replies(relay: dict) -> Iterator[dict]:
            values = self._narrowed().answers(get_keys(relay), relay["replies"])
            ends = _column_offsets(relay["keys"])[1:]
            for requester, reply_values in zip(
                relay["asker"], np.split(values, ends, axis=1)
            ):
                yield {
                    "shard": relay["shard"],
                    "block": requester,
                    "values": pack(reply_values),
                }

        relays = persist(
            self._relays(
                requests.withColumn("asker", col("block")), n_blocks, "asker", "keys"
            )
        )
        relay_replies = self._narrowed().look_up(
            relays, get_keys, table, width, persist, derive
        )
        return map_blocks(
            join_replies(relays, relay_replies), split_replies, _REPLIES_SCHEMA
        )

    def _sent(
        self,
        blocks: DataFrame,
        get_entries: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        def build_parcels(block: dict) -> Iterator[dict]:
            return (
                parcel | {"block": block["block"]}
                for parcel in self._parcels(*get_entries(block))
            )

        return map_blocks(blocks, build_parcels, f"{TABLE_SCHEMA}, block bigint")

    def _passed_on(self, parcels: DataFrame, n_blocks: int) -> DataFrame:
        """Merge and forward parcels through the remaining relay levels, until each targets a single shard."""
        if self.span == 1:
            return parcels
        child = self._narrowed()
        return child._passed_on(
            child._sent(
                self._relays(parcels, n_blocks, "keys", "values"), _unpack_entries
            ),
            n_blocks,
        )

    def _relays(
        self, parcels: DataFrame, n_blocks: int, *column_names: str
    ) -> DataFrame:
        """Group parcels into about ``n_blocks`` relays, each for one shard range, collecting the columns as lists."""
        n_salts = n_blocks * self.span // self.shards + 1
        salted = parcels.withColumn(
            "block", col("shard") * n_salts + _block_bucket(n_salts)
        )
        by_relay = salted.repartition(partition_count(n_blocks), "block").groupBy(
            "block", "shard"
        )
        relays = by_relay.agg(collect_list(F.struct(*column_names)).alias("parcels"))
        return relays.select(
            "block", "shard", *(f"parcels.{name}" for name in column_names)
        )

    def _narrowed(self) -> "Sharding":
        return replace(self, span=self.span // self.fan_out)

    def _parcels(self, keys: np.ndarray, values: np.ndarray) -> Iterator[dict]:
        """Yield one parcel per shard range, holding its distinct keys and their summed values."""
        by_range, inverse = self._dealt(keys)
        sums = np.split(
            _sum_by_index(inverse, values),
            np.cumsum([len(idx) for idx in by_range.values()]),
            axis=1,
        )
        for (shard, idx), range_sums in zip(by_range.items(), sums):
            yield {
                "shard": shard,
                "keys": pack(columns(keys, idx)),
                "values": pack(range_sums),
            }

    def _dealt(self, keys: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Deduplicate keys and partition them by shard range.

        Return the indices of each range's distinct keys, ordered by range and then by key, and the inverse index
        that maps every input key to its position in that order.
        """
        range_ids = np.empty(keys.shape[1], np.uint64)
        for chunk in _stride_slices(len(range_ids)):
            range_ids[chunk] = self._owners(keys[:, chunk])
        first_idx, inverse = _unique_keys([range_ids, *keys])
        partitions = np.split(
            first_idx, np.flatnonzero(np.diff(range_ids.take(first_idx))) + 1
        )
        return {int(range_ids[idx[0]]): idx for idx in partitions}, inverse

    def _owners(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard range. Multiply-shift on the upper 32 hash bits picks the shard without a modulo."""
        return (
            (self.home(keys).view(np.uint64) >> 32) * self.shards >> 32
        ) // self.span


def _block_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("block"), lit(n_buckets)).cast("int")


def _group_replies_by_block(replies: DataFrame, n_blocks: int) -> DataFrame:
    by_shard = sort_array(collect_list(F.struct("shard", "values")))
    return (
        replies.repartition(partition_count(n_blocks), "block")
        .groupBy("block")
        .agg(by_shard["values"].alias("replies"))
    )


def _sum_by_key(parcels: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parcels' distinct keys, their summed values, and the inverse index from entries to distinct keys."""
    keys = _concat_matrices(parcels["keys"])
    first_idx, inverse = _unique_keys(keys)
    return (
        columns(keys, first_idx),
        _sum_by_index(inverse, _concat_matrices(parcels["values"], np.float64)),
        inverse,
    )


def _unpack_entries(parcels: dict) -> tuple[np.ndarray, np.ndarray]:
    return _concat_matrices(parcels["keys"]), _concat_matrices(
        parcels["values"], np.float64
    )


def _column_offsets(parcels: list[bytes]) -> np.ndarray:
    """Return each parcel's start column in the concatenated matrix, followed by the total column count."""
    return lengths_to_offsets(
        [_SHAPE_HEADER.unpack_from(parcel)[1] for parcel in parcels]
    )


def _concat_matrices(parcels: list[bytes], dtype: type = np.int64) -> np.ndarray:
    """Concatenate packed matrices column-wise, unpacking each directly into the output array."""
    n_rows = _SHAPE_HEADER.unpack_from(parcels[0])[0]
    offsets = _column_offsets(parcels)
    cells = np.zeros((n_rows, offsets[-1], 8), np.uint8)
    for parcel, start, end in zip(parcels, offsets, offsets[1:]):
        mask = (
            np.unpackbits(np.frombuffer(parcel, np.uint8, n_rows, _SHAPE_HEADER.size))
            .reshape(n_rows, 8)
            .view(bool)
        )
        planes = np.frombuffer(
            zstandard.decompress(memoryview(parcel)[_SHAPE_HEADER.size + n_rows :]),
            np.uint8,
        )
        cells[:, start:end].transpose(0, 2, 1)[mask] = planes.reshape(
            np.count_nonzero(mask), end - start
        )
    return cells.view(dtype)[:, :, 0]


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.empty((len(values), indices.max() + 1))
    for out_row, row in zip(sums, values):
        out_row[:] = np.bincount(indices, row)
    return sums


def _stride_slices(keys: int) -> Iterator[slice]:
    return (slice(start, start + _STRIDE) for start in range(0, keys, _STRIDE))


def _unique_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the inverse index, as ``np.unique`` does.

    This is an LSD radix sort. Each digit is packed with its position, so every pass is a plain integer sort.
    Tracing the positions back through the passes then recovers every digit in the final order.
    """
    positions = np.arange(len(keys[0]), dtype=np.uint64)
    index_bits = len(positions).bit_length()
    order = np.empty(len(positions), np.int64)
    digits = list(_radix_digits(keys, 64 - index_bits))
    index_mask = (1 << index_bits) - 1
    for step in range(len(digits)):
        packed = digits[step]
        packed <<= index_bits
        packed |= positions
        packed.sort()
        np.bitwise_and(packed.view(np.int64), index_mask, out=order)
        digits[step + 1 :] = [
            columns(higher_digit, order) for higher_digit in digits[step + 1 :]
        ]

    packed >>= index_bits
    is_new_key = np.concatenate([[False], packed[1:] != packed[:-1]])
    for lower_digit in reversed(digits[:-1]):
        columns(lower_digit, order, out=packed)
        np.bitwise_and(packed.view(np.int64), index_mask, out=order)
        packed >>= index_bits
        is_new_key[1:] |= packed[1:] != packed[:-1]

    # Reuse the scratch buffers, since allocating new ones would cost more than the remaining steps.
    inverse = positions.view(np.int64)
    ranks = packed.view(np.int64)
    inverse[:] = is_new_key
    inverse[order] = np.cumsum(inverse, out=ranks)
    is_new_key[0] = True
    return order.compress(is_new_key), inverse


def _radix_digits(keys: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Yield the significant bits of all key components as ``width``-bit digits, least significant first.

    Digits are not masked, so bits above ``width`` may be set.
    """
    parts = [part.view(np.uint64) for part in reversed(keys)]
    bit_offsets = lengths_to_offsets(
        [int(part.max()).bit_length() for part in parts]
    ).tolist()
    for low_bit in range(0, max(bit_offsets[-1], 1), width):
        spans = zip(parts, bit_offsets, bit_offsets[1:])
        overlaps = [
            (part, start - low_bit)
            for part, start, end in spans
            if start < low_bit + width and end > low_bit
        ]
        digit = np.zeros(len(parts[0]), np.uint64)
        for chunk in _stride_slices(len(digit)):
            for part, shift in overlaps:
                digit[chunk] |= (
                    part[chunk] << shift if shift >= 0 else part[chunk] >> -shift
                )
        yield digit
