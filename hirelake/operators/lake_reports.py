"""Reports that query the curated zones directly. These are upstream of the quality gate, so all rows are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, explode

from hirelake.schemas import DAY_PARTITION


def top_skills_of_month(
    features: DataFrame, year: int, month: int, limit: int = 10
) -> DataFrame:
    """Return the most frequently mentioned skills in a month. All other partitions are pruned."""
    return (
        features.filter(
            (col("year") == f"{year:04d}") & (col("month") == f"{month:02d}")
        )
        .select(explode("skills").alias("skill"))
        .filter(col("skill").isNotNull())
        .groupBy("skill")
        .agg(count("*").alias("demand_count"))
        .orderBy(desc("demand_count"), "skill")
        .limit(limit)
    )


def mean_salary_by_level(features: DataFrame) -> DataFrame:
    """Return the mean stated salary per seniority level, highest first."""
    return (
        features.filter(col("salary_avg").isNotNull())
        .groupBy("experience_level")
        .agg(
            F.round(avg("salary_avg")).alias("avg_salary"),
            count("*").alias("job_count"),
        )
        .orderBy(desc("avg_salary"), "experience_level")
    )


def daily_volume(processed: DataFrame) -> DataFrame:
    """Count postings and distinct companies per daily partition, newest first."""
    return (
        processed.groupBy(*DAY_PARTITION)
        .agg(
            count("*").alias("total_jobs"),
            count_distinct("company").alias("unique_companies"),
        )
        .orderBy(*map(desc, DAY_PARTITION))
    )


def work_mode_counts(features: DataFrame) -> DataFrame:
    """Count postings per work mode, most frequent first."""
    return features.groupBy("work_mode").count().orderBy(desc("count"), "work_mode")
