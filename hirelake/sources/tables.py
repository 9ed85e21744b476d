"""Helpers for reading ``<table>.parquet`` files or directories with their declared schemas."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from hirelake.schemas import TABLES, Schema, to_ddl
from hirelake.sources.files import Location, PathArgument


def read_table(spark: SparkSession, folder: PathArgument, name: str) -> DataFrame:
    """Read the named table from ``folder`` with its declared schema."""
    return read_parquet(spark, f"{folder}/{name}.parquet", TABLES[name])


def read_parquet(spark: SparkSession, path: PathArgument, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory. Declared columns missing from the files are null."""
    return spark.read.schema(to_ddl(schema)).parquet(Location.of(spark, path).path)


def lookup_write_options(key: str) -> dict[str, object]:
    """Return Parquet write options that optimise files sorted by ``key`` for point lookups.

    A Bloom filter lets readers skip row groups; its false positive rate is low enough to probe thousands of values
    at once. In the remaining row groups, the page index narrows the read to one small page per value.
    """
    return {
        "compression": "zstd",
        "parquet.block.row.count.limit": 500_000,
        "parquet.page.row.count.limit": 1_000,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": 1e-5,
        "parquet.bloom.filter.max.bytes": 4 << 20,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 12,
    }


def empty_table(spark: SparkSession, schema: Schema | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune it from joins and unions."""
    return spark.createDataFrame(
        [], schema if isinstance(schema, str) else to_ddl(schema)
    ).limit(0)


def literal_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from ``rows``, serialised as one JSON literal so that no Python worker is needed."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>"))
    )
