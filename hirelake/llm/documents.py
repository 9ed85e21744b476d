"""Shared column expressions and joins for document tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    transform,
    translate,
    xxhash64,
)

from hirelake.functions.evaluation import bind_once
from hirelake.operators.groups import top_n_per_group
from hirelake.operators.lookups import bloom_semi_join, bloom_anti_join
from hirelake.sources.scratch import materialise


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for code that reads characters."""
    return make_valid_utf8(text_or_empty())


def text_version() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``. Deduplicating by id keeps the lowest hash."""
    return xxhash64(text_or_empty())


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def byte_chunks(content: Column, chunk_size: int) -> Column:
    """Split binary content into an array of (``offset``, ``chunk``) structs. Empty content gives one empty chunk."""

    def split_into_chunks(data: Column) -> Column:
        offsets = sequence(lit(0), greatest(length(data) - 1, lit(0)), lit(chunk_size))
        return transform(
            offsets,
            lambda offset: struct(
                offset.alias("offset"),
                substring(data, offset + 1, chunk_size).alias("chunk"),
            ),
        )

    return bind_once(content, split_into_chunks)


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per non-null ``doc_id`` that is not in ``excluded_ids``, preserving all columns.

    Only the rows that a Bloom filter flags as possibly excluded or duplicated are shuffled.
    """
    join_key = col("doc_id").cast("bigint")
    keyed_docs = docs.filter(join_key.isNotNull()).select(
        join_key, text_version().alias("version"), struct("*").alias("row")
    )
    duplicate_ids = (
        keyed_docs.groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select(join_key, lit(False))
    )
    flagged_ids = materialise(
        excluded_ids.select(join_key, lit(True).alias("dropped")).union(duplicate_ids)
    )
    ids = flagged_ids.select("doc_id")
    num_ids = flagged_ids.count()
    candidates = bloom_semi_join(keyed_docs, ids, num_ids).join(
        flagged_ids.filter("dropped"), "doc_id", "left_anti"
    )
    deduplicated = top_n_per_group(candidates, ["doc_id"], [col("version")], 1)
    return (
        bloom_anti_join(keyed_docs, ids, num_ids)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
