"""Read landed files as a table of ``object_key``, ``landed_at`` and ``body``.

The readers add the two ``DELIVERY_POSITION`` columns, so jobs need not shuffle whole bodies or hold them in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    json_tuple,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from hirelake.operators.envelope_parts import split_envelopes, materialize_text_chunks
from hirelake.schemas import BYTE_RANGE, DELIVERY_POSITION, LANDED_FILES, Schema, to_ddl
from hirelake.session import settings
from hirelake.sources.files import Location, PathArgument, escape_glob
from hirelake.sources.scratch import Materialise, materialise
from hirelake.sources.tables import empty_table, read_table

# JSON files above this size are read in byte ranges of this size.
SPLIT_BYTES = 16 << 20

LISTED_FILE = {"file": "string", "modified_at": "timestamp", "length": "bigint"}

_BINARY_FILE = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_LANDED_FILES_WITH_POSITION = LANDED_FILES | DELIVERY_POSITION
_BYTE_ORDER_MARK = "\ufeff"


def read_landed(spark: SparkSession, folder: PathArgument) -> DataFrame:
    """Read the ``landed_files`` table from a folder."""
    return with_delivery_position(read_table(spark, folder, "landed_files"))


def with_delivery_position(scan_df: DataFrame) -> DataFrame:
    """Add the ``DELIVERY_POSITION`` columns to a direct scan of Parquet files."""
    return _with_default_position(scan_df, "_metadata.file_path", "_metadata.row_index")


@dataclass(frozen=True)
class LandedFiles:
    """Reader for the files under the given ``folders`` of a zone. Supports three formats.

    - ``*.json``: a single envelope delivered by an external tool. Its landing time is its modification time.
    - ``*.txt``: JSON Lines from the ingest job, with one envelope and its ``object_key`` per line.
    - ``*.parquet``: archived files, each stored as one row or, if large, as byte ranges.
    """

    root: Location
    folders: Sequence[str]
    key_prefix: str
    modified_after: str | None = None

    def listing(self) -> DataFrame:
        """List files as ``LISTED_FILE`` rows with paths relative to the zone root, without opening them."""
        if not self.folders:
            return empty_table(self.root.spark, LISTED_FILE)
        files_df = self._scan("binaryFile", "*", _BINARY_FILE)
        return files_df.select(
            self._within_zone(col("path")), "modificationTime", "length"
        ).toDF(*LISTED_FILE)

    def around(self, listing_df: DataFrame) -> "LandedFiles":
        """Return a reader narrowed to the folders and earliest modification time of the given ``listing`` rows.

        It also covers any other files in those folders that were modified at or after that time.
        Only one name per folder is collected to the driver, regardless of the file count.
        """
        parent_folder = regexp_replace("file", r"/?[^/]*\z", "")
        cutoff = (F.min("modified_at") - expr("INTERVAL 1 MICROSECOND")).cast("string")
        folders, modified_after = listing_df.agg(
            collect_set(parent_folder), cutoff
        ).first()
        return replace(
            self,
            folders=[(self.root / name).path for name in folders],
            modified_after=modified_after,
        )

    def whole(self) -> DataFrame:
        """Return one row per delivery, with its body verbatim and only the ``LANDED_FILES`` columns."""
        return self._in_rows(True).union(_reassemble_files(self._archived_ranges()))

    def small(self, split_bytes: int) -> DataFrame:
        """Like ``whole``, but exclude the files that ``keep_ranges`` returns."""
        return self._in_rows(col("length") <= split_bytes)

    def keep_ranges(self, split_bytes: int, materialise_fn: Materialise) -> DataFrame:
        """Materialise the ``BYTE_RANGE`` rows of JSON files over ``split_bytes`` and of files archived as ranges."""
        # Pin the split size so that a file's byte ranges, and the digest of its parts, depend only on the file.
        split_conf = {"maxPartitionBytes": split_bytes, "openCostInBytes": split_bytes}
        with settings(
            self.root.spark,
            {f"spark.sql.files.{name}": size for name, size in split_conf.items()},
        ):
            return materialize_text_chunks(
                self._byte_ranges(split_bytes).union(self._archived_ranges()),
                materialise_fn,
            )

    def any_large(self, split_bytes: int) -> bool:
        """Return whether ``keep_ranges`` has anything to materialise, without reading file bodies."""
        large_df = self._json_files(col("length") > split_bytes)
        return (
            not large_df.select("landed_at")
            .union(self._archived_ranges().select("landed_at"))
            .isEmpty()
        )

    def in_parts(
        self, split_bytes: int = SPLIT_BYTES, materialise_fn: Materialise = materialise
    ) -> DataFrame:
        """Read all files with their ``DELIVERY_POSITION`` columns, splitting large ones. See ``json_in_parts``."""
        return (
            self.json_in_parts(split_bytes, materialise_fn)
            .union(self.ingested())
            .union(self._archived())
        )

    def json_in_parts(
        self, split_bytes: int = SPLIT_BYTES, materialise_fn: Materialise = materialise
    ) -> DataFrame:
        """Read the ``*.json`` files. Large files are read in parallel into rows that each hold a subset of records.

        Files are classified as small or large by their listed length, so each is read only once.
        """
        small_df = self._json_files(col("length") <= split_bytes)
        if not self.any_large(split_bytes):
            return small_df
        ranges_df = self.keep_ranges(split_bytes, materialise_fn)
        return small_df.unionByName(
            split_envelopes(ranges_df, materialise_fn).withColumn(
                "stored_at", xxhash64("object_key")
            )
        )

    def ingested(self) -> DataFrame:
        """Read the envelopes written by the ingest job, using the run timestamp as ``landed_at``."""
        if not self.folders:
            return empty_table(self.root.spark, _LANDED_FILES_WITH_POSITION)
        header = concat(substring_index("body", ',"records":', 1), lit("}"))
        lines_df = _with_default_position(
            self._scan("text", "*.txt", {"body": "string"}), "_metadata.file_path"
        )
        parsed_df = lines_df.select(
            "*",
            json_tuple(header, "object_key", "ingested_at").alias(
                "object_key", "ingested_at"
            ),
        )
        return parsed_df.withColumn(
            "landed_at", col("ingested_at").try_cast("timestamp")
        ).select(*_LANDED_FILES_WITH_POSITION)

    def _in_rows(self, json_filter: Column | bool) -> DataFrame:
        return (
            self._json_files(json_filter)
            .union(self.ingested())
            .union(self._archived())
            .select(*LANDED_FILES)
        )

    def _archived(self) -> DataFrame:
        if not self.folders:
            return empty_table(self.root.spark, _LANDED_FILES_WITH_POSITION)
        archived_df = with_delivery_position(
            self._scan("parquet", "*.parquet", LANDED_FILES | BYTE_RANGE)
        )
        return archived_df.filter(col("offset").isNull()).select(
            *_LANDED_FILES_WITH_POSITION
        )

    def _archived_ranges(self) -> DataFrame:
        if not self.folders:
            return empty_table(self.root.spark, BYTE_RANGE)
        return self._scan("parquet", "*.parquet", BYTE_RANGE).filter(
            col("offset").isNotNull()
        )

    def _json_files(self, json_filter: Column | bool = True) -> DataFrame:
        if not self.folders:
            return empty_table(self.root.spark, _LANDED_FILES_WITH_POSITION)
        files_df = self._scan("binaryFile", "*.json", _BINARY_FILE).filter(
            lit(json_filter)
        )
        landed_df = files_df.select(
            self._key(col("path")), "modificationTime", col("content").cast("string")
        )
        return _with_default_position(landed_df.toDF(*LANDED_FILES), "object_key")

    def _byte_ranges(self, split_bytes: int) -> DataFrame:
        """Read large JSON files as byte ranges. A comma line separator lets Spark split even single-line files."""
        lines_df = self._scan("text", "*.json", {"text": "string"}, lineSep=",")
        path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
        fragments_df = lines_df.filter(col("_metadata.file_size") > split_bytes).select(
            "_metadata", struct(monotonically_increasing_id(), "text").alias("piece")
        )
        text = array_join(sort_array(collect_list("piece"))["text"], ",")
        return (
            fragments_df.groupBy("_metadata")
            .agg(text.alias("text"))
            .select(
                self._key(path).alias("object_key"),
                col("_metadata.file_modification_time").alias("landed_at"),
                col("_metadata.file_size").alias("size"),
                col("_metadata.file_block_start").alias("offset"),
                "text",
            )
        )

    def _scan(
        self, file_format: str, glob_pattern: str, schema: Schema, **options: str
    ) -> DataFrame:
        """Scan recursively without partition discovery, so files outside a daily partition do not break the read."""
        reader = self.root.spark.read.options(
            pathGlobFilter=glob_pattern, recursiveFileLookup=True, **options
        )
        if self.modified_after:
            reader.option("modifiedAfter", self.modified_after)
        return reader.load(
            [escape_glob(folder) for folder in self.folders],
            file_format,
            to_ddl(schema),
        )

    def _key(self, path: Column) -> Column:
        return concat(lit(self.key_prefix), self._within_zone(path))

    def _within_zone(self, path: Column) -> Column:
        return substr(path, lit(len(self.root.qualified()) + 2))


def _reassemble_files(ranges_df: DataFrame) -> DataFrame:
    """Reassemble file bodies from their byte ranges.

    The text reader drops a 3-byte BOM and a trailing comma, so the file size is used to detect and restore them.
    """
    text = array_join(sort_array(collect_list(struct("offset", "text")))["text"], ",")
    files_df = ranges_df.groupBy("object_key", "landed_at", "size").agg(
        text.alias("text")
    )
    missing_bytes = col("size") - octet_length("text")
    body = concat_ws(
        "",
        when(missing_bytes >= 3, _BYTE_ORDER_MARK),
        "text",
        when(missing_bytes % 3 == 1, ","),
    )
    return files_df.select("object_key", "landed_at", body.alias("body"))


def _with_default_position(files_df: DataFrame, *key_columns: str) -> DataFrame:
    return files_df.withColumns(
        {"stored_at": xxhash64(*key_columns), "first_record": lit(0)}
    )
