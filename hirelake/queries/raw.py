"""Queries that ingest, read, normalise and deduplicate raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from hirelake.functions.json_values import json_type
from hirelake.functions.times import parse_partition_date, parse_iso_timestamp
from hirelake.operators import accounting, dedup, envelopes, normalise
from hirelake.operators.dedup import RECORD_KEY
from hirelake.operators.ingest import validate_calls, run_totals
from hirelake.plans.ingest import ingest
from hirelake.plans.transform import seed_index, transform
from hirelake.queries.common import dry_run_dedup, dry_run
from hirelake.schemas import DEDUP_INDEX
from hirelake.sources.lake import Lake
from hirelake.sources.landed import read_landed
from hirelake.sources.scratch import materialise, scratch_tables, create_work_folder
from hirelake.sources.tables import empty_table, read_table

SALARY_COLUMNS = ("salary_min", "salary_max", "salary_avg")


def _read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.extract_records(read_landed(spark, folder))


def ingest_search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Write each successful job board response as a raw envelope, then read back and list the envelopes."""
    lake = Lake(spark, create_work_folder(spark, "ingest"))
    ingest(read_table(spark, folder, "search_responses"), lake)
    return envelopes.parse_envelopes(lake.raw.read_ingested()).select(
        "object_key",
        parse_iso_timestamp(col("ingested_at")).alias("ingested_at"),
        "search_query",
        "search_location",
        size("records").alias("record_count"),
    )


def ingest_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count API calls, failed or empty calls, and envelopes and records written for each ingest run."""
    return run_totals(validate_calls(read_table(spark, folder, "search_responses")))


def scan_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each raw file is malformed and whether its actual and declared record counts match."""
    return envelopes.describe_envelopes(read_landed(spark, folder))


def flatten_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Explode raw files into one row per record, with its JSON type and search parameters."""
    return _read_raw_records(spark, folder).select(
        *RECORD_KEY,
        "ingested_at",
        "search_query",
        "search_location",
        json_type("record").alias("json_type"),
    )


def normalise_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise raw records from all job boards to a common schema."""
    return normalise.with_text_columns(_read_raw_records(spark, folder)).select(
        *RECORD_KEY,
        *(
            "job_id",
            "source",
            "title",
            "company",
            "location",
            "description",
            "url",
            "salary_raw",
        ),
        *("ingested_at", "search_query", "search_location"),
    )


def parse_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record's free-text salary into a minimum, maximum and midpoint."""
    postings = normalise.with_salaries(
        normalise.with_text_columns(_read_raw_records(spark, folder))
    )
    return postings.select(*RECORD_KEY, "salary_raw", *SALARY_COLUMNS)


def parse_posted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record's posting date as a timestamp, retaining the text if parsing fails."""
    status = (
        when(col("posted_at").isNotNull(), "parsed")
        .when(col("unparsed_text").isNotNull(), "unparsed")
        .otherwise("missing")
    )
    postings = normalise.with_posted_dates(_read_raw_records(spark, folder))
    return postings.select(
        *RECORD_KEY, status.alias("status"), "posted_at", "unparsed_text"
    )


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily share of raw records per field and JSON type to detect source schema drift."""
    return envelopes.schema_drift(
        _read_raw_records(spark, folder), normalise.KNOWN_KEYS
    )


def fingerprint_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw record's deduplication fingerprint and landing time."""
    postings = normalise.with_text_columns(_read_raw_records(spark, folder))
    return dedup.with_fingerprints(postings).select(
        *RECORD_KEY, "landed_at", "fingerprint"
    )


def dedup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and retained occurrences per fingerprint over the full history, starting from an empty index."""
    with scratch_tables(spark) as checkpoint:
        occurrences = checkpoint(fingerprint_postings(spark, folder))
        deduplicated = dedup.deduplicate_occurrences(
            occurrences, empty_table(spark, DEDUP_INDEX), keep=checkpoint
        )
        return materialise(dedup.fingerprint_history(occurrences, deduplicated))


def dedup_against_index(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each raw record is retained by deduplication, starting from the stored index."""
    with scratch_tables(spark) as checkpoint:
        file_contents, deduplicated = dry_run_dedup(spark, folder, checkpoint)
        retained_keys = deduplicated.select(*RECORD_KEY, lit(True).alias("kept"))
        flagged = accounting.filter_record_rows(file_contents).join(
            retained_keys, RECORD_KEY, "left"
        )
        return materialise(
            flagged.select(
                *RECORD_KEY, "fingerprint", col("kept").isNotNull().alias("kept")
            )
        )


def update_dedup_index(spark: SparkSession, folder: str) -> DataFrame:
    """Process all raw files and store the unexpired entries as a new dedup index.

    Return every existing and new entry with its outcome.
    """
    with scratch_tables(spark) as checkpoint:
        file_contents, deduplicated = dry_run_dedup(spark, folder, checkpoint)
        index = read_table(spark, folder, "dedup_index")
        entries = materialise(
            dedup.updated_index(
                index, deduplicated, accounting.latest_landing_time(file_contents)
            )
        )
    seed_index(Lake(spark, create_work_folder(spark, "index")), entries.filter("live"))
    return entries


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetched, duplicate, written, invalid and loaded record counts for each raw file."""
    with scratch_tables(spark) as checkpoint:
        file_stats, _ = dry_run(spark, folder, checkpoint)
        return materialise(
            file_stats.select(
                "object_key",
                "status",
                *accounting.COUNT_COLUMNS,
                "invalid",
                "pass_rate",
                "loaded",
            )
        )


def transform_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform job with the stored index and return the deduplicated postings from the processed zone."""
    lake = Lake(spark, create_work_folder(spark, "transform"))
    seed_index(lake, read_table(spark, folder, "dedup_index"))
    transform(read_landed(spark, folder), lake)
    return lake.processed.read().select(
        col("batch_id").alias("object_key"),
        "record_pos",
        parse_partition_date().alias("zone_date"),
        *(
            "fingerprint",
            "job_id",
            "source",
            "title",
            "company",
            "location",
            *SALARY_COLUMNS,
        ),
        parse_iso_timestamp(col("posted_at")).alias("posted_at"),
    )
