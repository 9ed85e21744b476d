"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A change becomes visible when a small manifest, which lists the
folders of each table, is renamed into place::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_versions/0000000007.json

Readers therefore get a consistent snapshot of all tables and are never blocked, and a failed job leaves only
unreferenced folders. Data files are never modified or deleted. A store supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import count, groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from hirelake.operators.lookups import with_shuffle_hint
from hirelake.schemas import Schema
from hirelake.sources.files import Location, PathArgument
from hirelake.sources.scratch import write_and_read
from hirelake.sources.tables import empty_table, lookup_write_options

_PARTITION_COLUMN = "slice"

# Tiered compaction: this many appended folders at one level are merged into one folder at the next level.
# This keeps a table at a few dozen folders even after years of streaming appends.
MERGE_FOLDERS = 16


def _partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this transaction's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's DDL schema and its data folders, relative to the store root."""

    schema: str
    folders: list[str]


@dataclass(frozen=True)
class Snapshot:
    """A store's tables and writer-defined metadata (``notes``) at one version. Version 0 is empty."""

    root: Location
    version: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions of a partitioned table."""
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        if partitions is None:
            return self.read_folders(name, self.tables[name].folders)
        return self.read_folders(
            name,
            [
                folder
                for folder in self.tables[name].folders
                if _partition_value(folder) in partitions
            ],
        )

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given data folders of a table."""
        if not folders:
            return empty_table(self.root.spark, self.tables[name].schema)
        reader = self.root.spark.read.schema(self.tables[name].schema)
        return reader.option("recursiveFileLookup", True).parquet(
            *(str(self.root / folder) for folder in folders)
        )

    def read_or_empty(
        self, name: str, schema: Schema, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the given schema if the table does not exist."""
        return (
            self.read(name, partitions)
            if name in self
            else empty_table(self.root.spark, schema)
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, or an empty list if the table does not exist."""
        return self.tables[name].folders if name in self else []

    def slices(self, name: str) -> dict[str, list[str]]:
        """Map each partition of a table to its folders, which change whenever the partition does."""
        by_partition = groupby(
            sorted(self.folders(name), key=_partition_value), _partition_value
        )
        return {
            partition: list(folders) for partition, folders in by_partition if partition
        }

    def unlisted(self, df: DataFrame, log_table: str, *key_cols: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in ``log_table``."""
        return (
            df.join(
                with_shuffle_hint(self.read(log_table).select(*key_cols)),
                list(key_cols),
                "left_anti",
            )
            if log_table in self
            else df
        )

    def overlaid(self, updates_df: DataFrame, name: str, *key_cols: str) -> DataFrame:
        """Return the table with ``updates_df`` upserted by key, without writing it."""
        if name not in self:
            return updates_df
        existing_df = self.read(name).withColumn("is_fresh", lit(False))
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_fresh", lit(True))
        )
        return (
            combined_df.groupBy(*key_cols)
            .agg(max_by(struct(*updates_df.columns), "is_fresh").alias("row"))
            .select("row.*")
        )


class Transaction:
    """A set of writes committed atomically. Different tables may be written from different threads."""

    def __init__(self, base: Snapshot, lookup_keys: Mapping[str, str]):
        self.base = base
        self._lookup_keys = lookup_keys
        self.changed: dict[str, StoredTable] = {}
        self.notes = dict(base.notes)

    @property
    def pending(self) -> Snapshot:
        """A snapshot that includes this transaction's uncommitted writes."""
        return Snapshot(
            self.base.root,
            self.base.version + 1,
            self.base.tables | self.changed,
            self.notes,
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(name, df, kept=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        written_df = self._write(name, df, self.pending.folders(name), prefix="added0-")
        for merged_df, kept, prefix in self._due_merges(name):
            self._write(name, merged_df.hint("rebalance"), kept, prefix)
        return written_df

    def append_slices(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> list[str]:
        """Append ``df`` to a partitioned table and return the folders that contain only the new rows."""
        existing_folders = self.pending.folders(name)
        self._write_slices(name, df, partition_expr, existing_folders, prefix="added0-")
        new_folders = self.changed[name].folders[len(existing_folders) :]
        for merged_df, kept, prefix in self._due_merges(name):
            self._write_slices(name, merged_df, partition_expr, kept, prefix)
        return new_folders

    def replace_slices(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, one folder each, and drop any others listed in ``partitions``."""
        existing_folders = self.pending.folders(name)
        self._write_slices(name, df, partition_expr, kept=[])
        overwritten = {*partitions, *self.pending.slices(name)}
        self.changed[name].folders.extend(
            folder
            for folder in existing_folders
            if _partition_value(folder) not in overwritten
        )

    def drop_slices(self, name: str, partitions: Collection[str]) -> None:
        """Drop the given partitions from a table."""
        if table := self.pending.tables.get(name):
            self.changed[name] = StoredTable(
                table.schema,
                [
                    folder
                    for folder in table.folders
                    if _partition_value(folder) not in partitions
                ],
            )

    def replace_folder(self, name: str) -> Location:
        """Return a new folder for arbitrary content, which replaces ``name`` on commit."""
        folder = self._new_folder(name)
        self.changed[name] = StoredTable("", [self._relative(folder)])
        return folder

    def _write(
        self, name: str, df: DataFrame, kept: list[str], prefix: str = ""
    ) -> DataFrame:
        folder = self._new_folder(name, prefix)
        df, options = self._laid_out(name, df)
        written_df = write_and_read(df, folder, **options)
        self.changed[name] = StoredTable(
            written_df.schema.toDDL(), [*kept, self._relative(folder)]
        )
        return written_df

    def _write_slices(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        kept: list[str],
        prefix: str = "",
    ) -> None:
        folder = self._new_folder(name, prefix)
        partitioned_df, options = self._laid_out(
            name, df.withColumn(_PARTITION_COLUMN, partition_expr), _PARTITION_COLUMN
        )
        partitioned_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            folder.path
        )
        new_folders = [self._relative(folder / child) for child in folder.children()]
        self.changed[name] = StoredTable(
            df.schema.toNullable().toDDL(), [*kept, *new_folders]
        )

    def _laid_out(
        self, name: str, df: DataFrame, *partition_cols: str
    ) -> tuple[DataFrame, dict[str, object]]:
        key = self._lookup_keys.get(name)
        return (
            (df.sortWithinPartitions(*partition_cols, key), lookup_write_options(key))
            if key
            else (df, {})
        )

    def _due_merges(self, name: str) -> Iterator[tuple[DataFrame, list[str], str]]:
        """For each level due for compaction, yield the rows to rewrite, the folders to retain and the next prefix."""
        for level in count():
            folders = self.changed[name].folders
            level_folders = [
                folder for folder in folders if f"/added{level}-" in folder
            ]
            folder_counts = Counter(map(_partition_value, level_folders))
            to_compact = {
                folder
                for folder in level_folders
                if folder_counts[_partition_value(folder)] >= MERGE_FOLDERS
            }
            if not to_compact:
                return
            retained_folders = [
                folder for folder in folders if folder not in to_compact
            ]
            yield self.pending.read_folders(
                name, to_compact
            ), retained_folders, f"added{level + 1}-"

    def _new_folder(self, name: str, prefix: str = "") -> Location:
        return (self.base.root / name).unique_child(prefix)

    def _relative(self, folder: Location) -> str:
        return folder.path.removeprefix(f"{self.base.root}/")


class TableStore:
    """A folder of tables with atomic, versioned commits."""

    # Table name -> the column used for point lookups.
    lookup_keys: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: PathArgument):
        self.spark = spark
        self.root = Location.of(spark, root)
        self.versions = self.root / "_versions"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a committed version, by default the latest. Later commits do not affect it."""
        manifest_name = self.versions.last_child(
            "*.json" if version is None else f"{version:010d}.json"
        )
        if manifest_name is None:
            return Snapshot(self.root, 0, {}, {})
        manifest = json.loads((self.versions / manifest_name).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(
            self.root,
            int(manifest_name.removesuffix(".json")),
            tables,
            manifest["notes"],
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def folder(self, name: str) -> Location:
        """Return the latest folder committed through ``Transaction.replace_folder``."""
        return self.root / self.snapshot().tables[name].folders[0]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an error."""
        transaction = Transaction(self.snapshot(), self.lookup_keys)
        yield transaction
        if transaction.changed or transaction.notes != transaction.base.notes:
            self._publish(transaction.pending)

    def create_if_missing(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df`` unless it already exists."""
        with self.transaction() as transaction:
            if name not in transaction.base:
                transaction.replace(name, df)

    def obsolete_folders(self) -> list[str]:
        """List the folders the latest version does not reference. Delete them only while no job or reader is running."""
        referenced = {
            folder
            for table in self.snapshot().tables.values()
            for folder in table.folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        tables = self.root.children()
        obsolete = []
        for write_folder in (
            f"{table}/{name}"
            for table in tables
            for name in (self.root / table).children()
        ):
            folders = (
                [
                    f"{write_folder}/{name}"
                    for name in (self.root / write_folder).children()
                ]
                if write_folder in referenced_parents
                else [write_folder]
            )
            obsolete += [
                (self.root / folder).path
                for folder in folders
                if folder not in referenced
            ]
        return obsolete

    def _publish(self, snapshot: Snapshot) -> None:
        tables = {name: asdict(table) for name, table in snapshot.tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "notes": snapshot.notes}, indent=1
        )
        try:
            (self.versions / f"{snapshot.version:010d}.json").publish_text(
                manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job was writing"
            ) from exc
