"""Data lake zones: append-only datasets partitioned as ``year=YYYY/month=MM/day=DD``."""

import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from hirelake.operators.lookups import with_shuffle_hint, bloom_semi_join
from hirelake.schemas import (
    BYTE_RANGE,
    DAY_PARTITION,
    LANDED_FILES,
    RAW_PREFIX,
    ROW_KEY,
    Schema,
    to_ddl,
)
from hirelake.session import setting
from hirelake.sources.files import Location, PathArgument
from hirelake.sources.landed import LandedFiles
from hirelake.sources.scratch import scratch_tables
from hirelake.sources.tables import empty_table

# In a curated zone, every write gets its own subpartition within each day partition it touches.
WRITE_ID = "write_id"
WRITES_TYPE = f"array<struct<day: string, {WRITE_ID}: string>>"

# Target number of rows per output file in ``append_chosen``.
ROWS_PER_FILE = 100_000

_DAYS_PER_MONTH = 31

# Without this, Spark reshuffles both sides of a join even if they are co-partitioned on a subset of the join keys.
_ALLOW_SUBSET_COPARTITION = ("spark.sql.requireAllClusterKeysForCoPartition", "false")

# Renames are I/O-bound, especially on object stores, where a rename is a copy.
_MAX_CONCURRENT_MOVES = 32


def day_partition() -> Column:
    """Return a row's day partition as ``YYYY/MM/DD``."""
    return concat_ws("/", *DAY_PARTITION)


def collect_day_partitions(df: DataFrame) -> list[str]:
    """Collect the distinct day partitions of ``df``: at most one value per calendar day."""
    return [day for (day,) in df.select(day_partition()).distinct().collect()]


def day_partitions_between(start_date: date, end_date: date) -> list[str]:
    """List the day partitions from ``start_date`` to ``end_date``, inclusive."""
    return [
        f"{start_date + timedelta(days=offset):%Y/%m/%d}"
        for offset in range((end_date - start_date).days + 1)
    ]


class Zone:
    """A day-partitioned dataset with partition pruning and staged appends, independent of file format."""

    def __init__(self, spark: SparkSession, root: PathArgument):
        self.spark = spark
        self.root = Location.of(spark, root)

    def is_empty(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.root.children()

    def files(
        self, key_prefix: str = RAW_PREFIX, days: Collection[str] | None = None
    ) -> LandedFiles:
        """Return the files of the whole zone or the given days as landed files whose keys start with ``key_prefix``."""
        return LandedFiles(self.root, self._folders(days, depth=3), key_prefix)

    def read_json_lines(self, schema: Schema) -> DataFrame:
        """Read postings from JSON Lines, flagging records that fail to parse or lack a row key as ``malformed``."""
        reader = self.spark.read.format("json").options(
            mode="PERMISSIVE", columnNameOfCorruptRecord="bad_line"
        )
        lines_df = self._read_partitioned(
            reader, {**schema, "bad_line": "string"}, None
        )
        is_malformed = (
            col("bad_line").isNotNull()
            | col("batch_id").isNull()
            | col("record_pos").isNull()
        )
        return lines_df.select(*schema, is_malformed.alias("malformed"))

    def _read_partitioned(
        self, reader: DataFrameReader, schema: Schema, days: Collection[str] | None
    ) -> DataFrame:
        """Read with partition columns, pruned to ``days`` if given. Large sets of days are listed at month level."""
        folders = self._folders(
            days, depth=3 if len(days or ()) <= _DAYS_PER_MONTH else 2
        )
        if not folders:
            return empty_table(self.spark, schema)
        df = (
            reader.schema(to_ddl(schema))
            .option("basePath", self.root.path)
            .load(folders)
        )
        return df if days is None else df.filter(day_partition().isin(*days))

    def _folders(self, days: Collection[str] | None, depth: int) -> list[str]:
        """List the existing partition folders at ``depth`` that cover the given days."""
        if days is None:
            return [] if self.is_empty() else [self.root.path]
        day_paths = [
            [
                f"{col_name}={value}"
                for col_name, value in zip(DAY_PARTITION, day.split("/"))
            ]
            for day in days
        ]
        prefixes = {
            tuple(path[:length]) for path in day_paths for length in range(1, depth + 1)
        }
        matched = {(): self.root}
        for _ in range(depth):
            children = (
                ((*path, unquote(name)), parent / name)
                for path, parent in matched.items()
                for name in parent.children()
            )
            matched = {path: folder for path, folder in children if path in prefixes}
        return [folder.path for folder in matched.values()]

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a private staging folder, then move its files into the zone.

        Appending in place would let the next job commit the partial output of a killed one.
        """
        with self.root.temporary_child() as staging_folder:
            yield staging_folder.path
            _move_folders(staging_folder, self.root)


def _move_folders(
    source: Location, target: Location, depth: int = len(DAY_PARTITION)
) -> None:
    """Merge partition folders into ``target``. A new year, month or day takes one move, regardless of file count."""
    for name in source.children():
        if not (target / name).exists():
            (source / name).move_to(target / name)
        elif depth > 1:
            _move_folders(source / name, target / name, depth - 1)
        else:
            _move_files(source / name, target / name)


def _move_files(source: Location, target: Location) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(
            pool.map(
                lambda name: (source / name).move_to(target / name), source.children()
            )
        )


class CuratedZone(Zone):
    """The processed or features zone, with one Parquet row per posting."""

    def __init__(self, spark: SparkSession, root: PathArgument, schema: Schema):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole zone or the given day partitions. Missing partitions are ignored."""
        return self._with_write_ids(days).drop(WRITE_ID)

    def read_writes(self, writes_df: DataFrame) -> DataFrame:
        """Read the rows of the given writes, as reported by ``append``. All other partitions are pruned.

        Only the days and write ids are collected to the driver; there is one id per run, regardless of file count.
        """
        days, write_ids = writes_df.agg(
            collect_set("day"), collect_set(WRITE_ID)
        ).first()
        return (
            self._with_write_ids(days)
            .filter(col(WRITE_ID).isin(write_ids))
            .drop(WRITE_ID)
        )

    def append(
        self, df: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Append the rows of ``df`` that are not yet in their day partitions. ``df`` must be deduplicated.

        ``enrich`` adds expensive row-level columns; it runs after the shuffle, on the new rows only.

        The append is not atomic: days appear one by one, as do files on object stores, so direct readers may see a
        partial batch. The result lists each batch in these days with its ``rows`` count, landing time and ``writes``
        (``day`` and ``write_id`` pairs). Commit that summary to expose only complete batches downstream.
        """
        days = None if self.is_empty() else collect_day_partitions(df)
        with scratch_tables(self.spark) as materialize:
            if days:
                # Materialize this small key set so it is broadcast and the posting text is shuffled only for the write.
                existing_keys_df = (
                    self.read(days)
                    .select(ROW_KEY)
                    .join(
                        with_shuffle_hint(df.select("batch_id").distinct()), "batch_id"
                    )
                )
                df = df.join(materialize(existing_keys_df), ROW_KEY, "left_anti")
            self._write(enrich(df.hint("rebalance", *DAY_PARTITION)))
        return self._batches(days)

    def append_chosen(
        self, df: DataFrame, selected_df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> DataFrame:
        """Like ``append``, but only for rows whose key and day partition are in the deduplicated ``selected_df``.

        The posting text is shuffled once for any selection size: rows and keys are co-partitioned by output file and
        joined there. A Bloom filter drops most other rows first, and a large day or batch is split across many files.
        """
        keys_df = selected_df.select(*DAY_PARTITION, *ROW_KEY)
        is_first_write = self.is_empty()
        counts_by_day = dict(keys_df.groupBy(day_partition()).count().collect())
        days = None if is_first_write else list(counts_by_day)
        key_count = sum(counts_by_day.values())
        if not key_count:
            return self._batches(days)
        files_per_day = map_from_arrays(
            lit(list(counts_by_day)),
            lit([count // rows_per_file + 1 for count in counts_by_day.values()]),
        )
        file_bucket = pmod(xxhash64(*ROW_KEY), files_per_day[day_partition()])
        # Below this partition count, Spark would reshuffle both sides on all join keys, sending each day to every task.
        min_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            key_count // rows_per_file + 1,
            min_partitions,
            self.spark.sparkContext.defaultParallelism,
        )

        def repartition_by_file(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn("file", file_bucket).repartition(
                num_partitions, *DAY_PARTITION, "file"
            )

        with scratch_tables(self.spark) as materialize, setting(
            self.spark, *_ALLOW_SUBSET_COPARTITION
        ):
            if not is_first_write:
                keys_df = materialize(
                    keys_df.join(
                        with_shuffle_hint(self.read(days)), ROW_KEY, "left_anti"
                    )
                )
            candidates_df = repartition_by_file(bloom_semi_join(df, keys_df, key_count))
            self._write(
                candidates_df.join(
                    with_shuffle_hint(repartition_by_file(keys_df)),
                    [*DAY_PARTITION, "file", *ROW_KEY],
                )
            )
        return self._batches(days)

    def copy_in(self, df: DataFrame) -> None:
        """Append ``df`` without deduplication, in a few large files per day."""
        self._write(df.hint("rebalance", *DAY_PARTITION))

    def _batches(self, days: Collection[str] | None) -> DataFrame:
        writes = collect_set(struct(day_partition().alias("day"), WRITE_ID))
        by_batch = self._with_write_ids(days).groupBy("batch_id")
        return by_batch.agg(
            F.count("*").alias("rows"),
            F.min("landed_at").alias("landed_at"),
            writes.alias("writes"),
        )

    def _with_write_ids(self, days: Collection[str] | None) -> DataFrame:
        return self._read_partitioned(
            self.spark.read.format("parquet"), {**self.schema, WRITE_ID: "string"}, days
        )

    def _write(self, df: DataFrame) -> None:
        with self._staging() as folder:
            output_df = df.select(*self.schema, lit(uuid.uuid4().hex).alias(WRITE_ID))
            output_df.write.partitionBy(*DAY_PARTITION, WRITE_ID).parquet(
                folder, compression="zstd"
            )


class RawZone(Zone):
    """The raw zone, read as a table of landed files. See ``LandedFiles``."""

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole zone or the given days, one row per file."""
        return self.files(days=days).whole()

    def read_ingested(self, days: Collection[str] | None = None) -> DataFrame:
        """Read only the envelopes written by the ingest job."""
        return self.files(days=days).ingested()

    def append_envelopes(self, envelopes_df: DataFrame) -> None:
        """Append the single-line ``body`` of each envelope whose ``object_key`` has not been ingested yet."""
        if not self.is_empty():
            existing_keys_df = self.read_ingested(
                collect_day_partitions(envelopes_df)
            ).select("object_key")
            envelopes_df = envelopes_df.join(
                existing_keys_df, "object_key", "left_anti"
            )
        with self._staging() as folder:
            lines_df = envelopes_df.select("body", *DAY_PARTITION).hint(
                "rebalance", *DAY_PARTITION
            )
            lines_df.write.partitionBy(*DAY_PARTITION).text(folder)

    def archive(self, files_df: DataFrame) -> None:
        """Archive landed files verbatim with their landing times, using the partition columns in ``files_df``."""
        with self._staging() as folder:
            output_df = files_df.select(*LANDED_FILES, *DAY_PARTITION).hint(
                "rebalance", *DAY_PARTITION
            )
            output_df.write.partitionBy(*DAY_PARTITION).parquet(
                folder, compression="zstd"
            )

    def archive_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Archive the byte ranges of large files without a shuffle. Called from ``LandedFiles.keep_ranges``."""
        with self._staging() as folder:
            ranges_df.select(*BYTE_RANGE, *DAY_PARTITION).write.partitionBy(
                *DAY_PARTITION
            ).parquet(folder, compression="zstd")
        return ranges_df
