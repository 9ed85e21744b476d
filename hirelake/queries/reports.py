"""Reports on skills, salaries and employers from the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import reports, skill_sets
from hirelake.queries.dates import FRESHNESS_DATE
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_star
from hirelake.star import COMPANIES, JOB_SKILLS, POSTINGS, SKILLS, join_skill_names


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 skills by demand across all loaded postings."""
    return reports.top_skills(read_star(spark, folder))


def highest_paying_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 skills by average salary, among those with at least 5 postings that list a salary."""
    return reports.highest_paying_skills(read_star(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 skill pairs that most often co-occur in a posting."""
    return skill_sets.cooccurrence(
        join_skill_names(
            read_table(spark, folder, JOB_SKILLS), read_table(spark, folder, SKILLS)
        )
    )


def skill_demand_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posting count, average salary and remote posting count per load date and skill."""
    return reports.skill_demand_daily(read_star(spark, folder))


def work_mode_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand by work mode per month and skill, with the remote share for that month and the previous one."""
    return reports.work_mode_by_skill(read_star(spark, folder))


def median_salary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median salary per experience level."""
    return reports.median_salary_by_level(read_table(spark, folder, POSTINGS))


def salary_by_level_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, median, average and maximum salary per load date and experience level."""
    return reports.salary_by_level_daily(read_table(spark, folder, POSTINGS))


def work_mode_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of postings per work mode."""
    return reports.work_mode_share(read_table(spark, folder, POSTINGS))


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posting count, company count and average skill count for each of the latest 30 load dates."""
    return reports.daily_load_volume(read_table(spark, folder, POSTINGS))


def running_total_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running total of postings by load date."""
    return reports.running_total_jobs(read_table(spark, folder, POSTINGS))


def top_hiring_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time posting count, average salary and latest load date per company."""
    return reports.top_hiring_companies(
        read_table(spark, folder, POSTINGS), read_table(spark, folder, COMPANIES)
    )


def top_senior_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 companies by number of senior-level postings."""
    return reports.top_senior_employers(
        read_table(spark, folder, POSTINGS), read_table(spark, folder, COMPANIES)
    )


def warehouse_freshness(
    spark: SparkSession, folder: str, today: date = FRESHNESS_DATE
) -> DataFrame:
    """Return the days since the latest load and whether that meets the one-day freshness target."""
    return reports.warehouse_freshness(read_table(spark, folder, POSTINGS), today)
