"""Lake retention and compaction jobs. Both publish a new copy and leave their input unchanged."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
)

from hirelake.functions.times import date_partition_columns
from hirelake.operators.groups import null_safe_join, deduplicate_wide_rows
from hirelake.operators.retention import (
    RetentionPolicy,
    postings_with_expiry,
    raw_files_with_expiry,
    inventory,
)
from hirelake.schemas import DAY_PARTITION, FEATURE_POSTINGS
from hirelake.session import run_concurrently
from hirelake.sources.files import PathArgument
from hirelake.sources.lake import Lake
from hirelake.sources.landed import SPLIT_BYTES
from hirelake.sources.scratch import scratch_tables
from hirelake.sources.store import TableStore
from hirelake.sources.zones import CuratedZone, RawZone, Zone

RETAINED_LAKE = "lake"
INVENTORY = "inventory"
COMPACTED_ZONE = "features"
COMPACTION_REPORT = "compaction_report"


def apply_retention(
    landed_files: DataFrame,
    processed: DataFrame,
    features: DataFrame,
    target: TableStore,
    retention: RetentionPolicy,
) -> DataFrame:
    """Publish a lake with only the unexpired partitions, and return an inventory of retained and expired ones.

    The lake is written to ``target.folder(RETAINED_LAKE)``. To expire partitions in place instead, pass the expired
    rows of ``operators.retention.inventory`` to the storage system's own lifecycle rules.
    """
    inventory_df = inventory(landed_files, processed, features, retention)
    return _publish_unexpired(
        landed_files, processed, features, inventory_df, target, retention
    )


def retain_lake(
    lake: Lake,
    target: TableStore,
    retention: RetentionPolicy,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Like ``apply_retention``, but for a lake's zones. Raw files are copied verbatim, large ones in byte ranges."""
    files = lake.raw.files()
    curated = (lake.processed.read(), lake.features.read())

    def copy_large_files(zone: RawZone) -> None:
        if files.any_large(split_bytes):
            files.keep_ranges(
                split_bytes,
                lambda ranges: zone.archive_ranges(
                    _unexpired_raw_files(ranges, retention)
                ),
            )

    inventory_df = inventory(files.whole(), *curated, retention)
    return _publish_unexpired(
        files.small(split_bytes),
        *curated,
        inventory_df,
        target,
        retention,
        copy_large_files
    )


def _publish_unexpired(
    landed_files: DataFrame,
    processed: DataFrame,
    features: DataFrame,
    inventory_df: DataFrame,
    target: TableStore,
    retention: RetentionPolicy,
    finalise_raw_zone: Callable[[RawZone], None] = lambda zone: None,
) -> DataFrame:
    is_retained = ~col("expired")
    with target.transaction() as transaction:
        lake = Lake(target.spark, transaction.replace_folder(RETAINED_LAKE))
        stored_inventory, *_ = run_concurrently(
            target.spark,
            lambda: transaction.replace(INVENTORY, inventory_df),
            lambda: lake.raw.archive(_unexpired_raw_files(landed_files, retention)),
            lambda: lake.processed.copy_in(
                postings_with_expiry(processed, retention).filter(is_retained)
            ),
            lambda: lake.features.copy_in(
                postings_with_expiry(features, retention).filter(is_retained)
            ),
        )
        # Run last, because byte ranges are written with session settings that are unsuitable for the other tables.
        finalise_raw_zone(lake.raw)
    return stored_inventory


def _unexpired_raw_files(files: DataFrame, retention: RetentionPolicy) -> DataFrame:
    return (
        raw_files_with_expiry(files, retention)
        .filter(~col("expired"))
        .withColumns(date_partition_columns("zone_date"))
    )


def compact_features(json_zone_path: PathArgument, target: TableStore) -> DataFrame:
    """Compact a JSON Lines features zone into a few Parquet files per day, and return a reconciliation report.

    Malformed lines and duplicate rows are dropped. The output is written to ``target.folder(COMPACTED_ZONE)``,
    replacing any previous version.
    """
    spark = target.spark
    with scratch_tables(
        spark, compression="zstd"
    ) as checkpoint, target.transaction() as transaction:
        lines = checkpoint(
            Zone(spark, json_zone_path).read_json_lines(FEATURE_POSTINGS)
        )
        zone = CuratedZone(
            spark, transaction.replace_folder(COMPACTED_ZONE), FEATURE_POSTINGS
        )
        zone.copy_in(deduplicate_wide_rows(lines.filter(~col("malformed")), checkpoint))
        return transaction.replace(
            COMPACTION_REPORT, _compaction_report(lines, zone.read())
        )


def _compaction_report(lines: DataFrame, compacted: DataFrame) -> DataFrame:
    input_stats = lines.groupBy(*DAY_PARTITION).agg(
        count("*").alias("lines_read"), count_if("malformed").alias("malformed")
    )
    metrics = {
        "rows_written": count("*"),
        "salaried": count("salary_avg"),
        "skill_mentions": F.sum(array_size(array_compact("skills"))),
        "files": count_distinct("file"),
    }
    output_stats = (
        compacted.withColumn("file", input_file_name())
        .groupBy(*DAY_PARTITION)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    duplicate_count = col("lines_read") - col("malformed") - col("rows_written")
    return (
        null_safe_join(input_stats, output_stats, list(DAY_PARTITION), "left")
        .fillna(0, list(metrics))
        .select(*input_stats.columns, duplicate_count.alias("repeats"), *metrics)
    )
