"""Hiring market analytics: approximate aggregates, repost detection, frequent skill sets and ML models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import models, reposts, sketches, skill_sets
from hirelake.queries.dates import TEST_FROM
from hirelake.session import run_concurrently
from hirelake.sources.scratch import materialise, scratch_tables, create_work_folder
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_star
from hirelake.star import JOB_SKILLS, POSTINGS, SKILLS, join_skill_names

logger = logging.getLogger(__name__)


def approx_salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the salary quartiles and 90th percentile per skill and experience level."""
    return sketches.salary_bands(read_star(spark, folder))


def approx_active_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct employer and posting counts over a rolling 30-day window ending on each landing date."""
    return sketches.active_companies(read_table(spark, folder, "feature_postings"))


def approx_top_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent employers and agencies in the features zone, with approximate counts."""
    return sketches.heavy_hitter_companies(
        read_table(spark, folder, "feature_postings")
    )


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group job IDs connected by shared URLs to detect reposts that fingerprinting misses."""
    with scratch_tables(spark) as checkpoint:
        return materialise(
            reposts.repost_groups(
                read_table(spark, folder, "feature_postings"), checkpoint
            )
        )


def frequent_skill_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skill sets with at least 1% support across postings, along with their lift."""
    job_skills = join_skill_names(
        read_table(spark, folder, JOB_SKILLS), read_table(spark, folder, SKILLS)
    )
    with scratch_tables(spark) as checkpoint:
        return materialise(skill_sets.frequent_sets(job_skills, keep=checkpoint))


def skill_learning_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank skills to learn, greedily choosing the one that covers the most additional postings at each step."""
    with scratch_tables(spark) as checkpoint:
        return skill_sets.learning_order(
            read_star(spark, folder).skill_postings(), checkpoint
        )


def predict_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each posting's salary. Store and log the test error of the model and the baseline."""
    postings = read_table(spark, folder, POSTINGS)
    job_skills = read_table(spark, folder, JOB_SKILLS)
    with scratch_tables(spark) as checkpoint:
        return _publish(
            spark,
            "salary-model",
            models.estimate_salaries(postings, job_skills, TEST_FROM, checkpoint),
        )


def infer_experience_level(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each posting's experience level. Store and log the test accuracy of the model and the baseline."""
    postings = read_table(spark, folder, POSTINGS)
    job_skills = read_table(spark, folder, JOB_SKILLS)
    with scratch_tables(spark) as checkpoint:
        return _publish(
            spark,
            "level-model",
            models.infer_levels(postings, job_skills, TEST_FROM, checkpoint),
        )


def cluster_skill_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster postings that list skills into role families. Store and log each cluster's size and skill shares."""
    postings = read_table(spark, folder, POSTINGS)
    job_skills = read_table(spark, folder, JOB_SKILLS)
    with scratch_tables(spark) as checkpoint:
        return _publish(
            spark,
            "role-families",
            models.cluster_profiles(postings, job_skills, keep=checkpoint),
        )


def _publish(spark: SparkSession, name: str, result: models.ModelResult) -> DataFrame:
    store = TableStore(spark, create_work_folder(spark, name))
    with store.transaction() as transaction:
        predictions, evaluation = run_concurrently(
            spark,
            lambda: transaction.replace("predictions", result.predictions),
            lambda: transaction.replace("evaluation", result.evaluation),
        )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s, stored in %s, begins: %s",
            name,
            store.root,
            [row.asDict() for row in evaluation.take(20)],
        )
    return predictions
