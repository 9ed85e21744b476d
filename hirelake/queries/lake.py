"""Queries that read the lake zones directly, and lake maintenance jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import lake_reports
from hirelake.operators.groups import deduplicate_rows
from hirelake.operators.retention import RetentionPolicy
from hirelake.plans import catalog, lifecycle
from hirelake.queries.dates import LAKE_MONTH, LAKE_WEEK, RETENTION_DATE
from hirelake.schemas import DAY_PARTITION, ROW_KEY
from hirelake.sources.lake import Lake
from hirelake.sources.scratch import create_work_folder
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_star
from hirelake.sources.zones import day_partitions_between

ZONE_TABLES = ("landed_files", "processed_postings", "feature_postings")

# Per skill: postings loaded into the warehouse, mentions in the lake, and the latest week-over-week change.
SKILL_OUTLOOK = """
WITH loaded AS (
    SELECT skill_name, SUM(posting_count) AS loaded_postings FROM skill_demand_daily GROUP BY skill_name
), waiting AS (
    SELECT skill_name, COUNT(*) AS lake_mentions
    FROM feature_postings LATERAL VIEW EXPLODE(skills) AS skill_name
    WHERE skill_name IS NOT NULL
    GROUP BY skill_name
), moving AS (
    SELECT skill_name, MAX_BY(wow_change, week_start) AS latest_change FROM skill_momentum GROUP BY skill_name
)
SELECT skill_name, loaded_postings, lake_mentions, latest_change
FROM loaded FULL JOIN waiting USING (skill_name) LEFT JOIN moving USING (skill_name)
"""


def lake_top_skills_month(
    spark: SparkSession, folder: str, month: date = LAKE_MONTH
) -> DataFrame:
    """Return the ten most mentioned skills in the features zone for the given month."""
    return lake_reports.top_skills_of_month(
        read_table(spark, folder, "feature_postings"), month.year, month.month
    )


def lake_avg_salary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean salary per seniority level in the features zone."""
    return lake_reports.mean_salary_by_level(
        read_table(spark, folder, "feature_postings")
    )


def lake_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings and distinct companies per daily partition of the processed zone."""
    return lake_reports.daily_volume(read_table(spark, folder, "processed_postings"))


def lake_work_mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per work mode in the features zone."""
    return lake_reports.work_mode_counts(read_table(spark, folder, "feature_postings"))


def scan_zone_pruned(
    spark: SparkSession, folder: str, date_range: tuple[date, date] = LAKE_WEEK
) -> DataFrame:
    """Write the processed postings partitioned by day, then read a date range using partition pruning."""
    zone = Lake(spark, create_work_folder(spark, "zone")).processed
    zone.copy_in(deduplicate_rows(read_table(spark, folder, "processed_postings")))
    postings_df = zone.read(day_partitions_between(*date_range))
    return postings_df.select(
        *ROW_KEY,
        *DAY_PARTITION,
        "job_id",
        "title",
        "company",
        "salary_avg",
        "posted_at"
    )


def apply_retention(
    spark: SparkSession, folder: str, as_of: date = RETENTION_DATE
) -> DataFrame:
    """Copy the lake without its expired daily partitions, and return each partition's age and expiry status."""
    zone_dfs = (read_table(spark, folder, name) for name in ZONE_TABLES)
    return lifecycle.apply_retention(
        *zone_dfs,
        TableStore(spark, create_work_folder(spark, "retention")),
        RetentionPolicy(as_of)
    )


def adhoc_sql(
    spark: SparkSession, folder: str, statement: str = SKILL_OUTLOOK
) -> DataFrame:
    """Register the zones, star schema and reports as views, and run a SQL statement against them."""
    zone_dfs = (read_table(spark, folder, name) for name in ZONE_TABLES)
    history_df = read_table(spark, folder, "trend_skill_weekly")
    catalog.register(catalog.views(*zone_dfs, read_star(spark, folder), history_df))
    return spark.sql(statement)
