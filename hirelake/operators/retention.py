"""Identify the lake's date partitions that have exceeded their retention period."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, datediff, lit

from hirelake.functions.times import parse_partition_date, parse_object_key_date
from hirelake.schemas import DAY_PARTITION, RAW_PREFIX


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention period per zone, in days. Partitions exactly at the limit or without a date are retained."""

    today: date
    raw_days: int = 90
    curated_days: int = 365


def raw_files_with_expiry(
    landed_files: DataFrame, retention: RetentionPolicy
) -> DataFrame:
    """Filter landed files to the raw zone and add ``zone_date``, ``age_days`` and ``expired``."""
    raw_files = landed_files.filter(col("object_key").startswith(RAW_PREFIX))
    return _with_expiry(
        raw_files,
        parse_object_key_date(col("object_key")),
        retention.today,
        retention.raw_days,
    )


def postings_with_expiry(postings: DataFrame, retention: RetentionPolicy) -> DataFrame:
    """Add ``zone_date``, ``age_days`` and ``expired`` to the rows of a curated zone."""
    return _with_expiry(
        postings, parse_partition_date(), retention.today, retention.curated_days
    )


def _with_expiry(
    df: DataFrame, zone_date: Column, today: date, retention_days: int
) -> DataFrame:
    return (
        df.withColumn("zone_date", zone_date)
        .withColumn("age_days", datediff(lit(today), "zone_date"))
        .withColumn("expired", (col("age_days") > retention_days).eqNullSafe(True))
    )


def inventory(
    landed_files: DataFrame,
    processed: DataFrame,
    features: DataFrame,
    retention: RetentionPolicy,
) -> DataFrame:
    """Return the file count, age and expiry status for each zone and date."""

    def summarise_zone(zone: str, files: DataFrame, file_key: str) -> DataFrame:
        counts = files.groupBy("zone_date", "age_days", "expired").agg(
            count_distinct(file_key).alias("files")
        )
        return counts.select(
            lit(zone).alias("zone"), "zone_date", "files", "age_days", "expired"
        )

    def batches_with_expiry(postings: DataFrame) -> DataFrame:
        return postings_with_expiry(
            postings.select("batch_id", *DAY_PARTITION).distinct(), retention
        )

    return (
        summarise_zone(
            "raw", raw_files_with_expiry(landed_files, retention), "object_key"
        )
        .union(summarise_zone("processed", batches_with_expiry(processed), "batch_id"))
        .union(summarise_zone("features", batches_with_expiry(features), "batch_id"))
    )
