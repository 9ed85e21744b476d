"""Queries that extract skills, seniority and work mode from processed postings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import clean
from hirelake.functions.times import parse_partition_date, parse_iso_timestamp
from hirelake.operators import features
from hirelake.operators.groups import deduplicate_rows
from hirelake.operators.normalise import SOURCE_KEY, TEXT_KEYS
from hirelake.plans import features as feature_job
from hirelake.schemas import ROW_KEY
from hirelake.sources.lake import Lake
from hirelake.sources.scratch import create_work_folder
from hirelake.sources.tables import read_table
from hirelake.vocabulary import SKILL_TERMS, Labels, revise_terms

# A proposed revision of the skill vocabulary.
PROPOSED_SKILL_TERMS = revise_terms(
    SKILL_TERMS,
    add={
        "spark": ["spark"],
        "data_modeling": ["data modelling", "data models"],
        "flink": ["flink"],
        "trino": ["trino"],
    },
    remove={"aws": ["lambda", "glue"]},
)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_postings")


def _features_per_posting(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return the given features per posting, deduplicating after extraction to avoid shuffling the text."""
    return features.enrich(_texts(spark, folder)).select(*ROW_KEY, *columns).distinct()


def tag_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each processed posting with the skills it mentions."""
    return _features_per_posting(spark, folder, "skills", "skill_count")


def classify_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each processed posting's seniority level by matching patterns in its text."""
    return _features_per_posting(spark, folder, "experience_level")


def classify_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each processed posting as remote, hybrid or onsite by matching patterns in its text."""
    return _features_per_posting(spark, folder, "work_mode")


def build_search_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact text used for pattern matching on each posting, to help debug unexpected labels."""
    postings_df = deduplicate_rows(read_table(spark, folder, "processed_postings"))
    return postings_df.select(*ROW_KEY, features.search_text().alias("search_text"))


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the processed zone's text columns and convert blanks to null, since other writers may not do so."""
    postings_df = deduplicate_rows(read_table(spark, folder, "processed_postings"))
    return postings_df.select(
        *ROW_KEY, *(clean(name).alias(name) for name in (SOURCE_KEY, *TEXT_KEYS))
    )


def taxonomy_change_impact(
    spark: SparkSession,
    folder: str,
    old_terms: Labels = SKILL_TERMS,
    new_terms: Labels = PROPOSED_SKILL_TERMS,
) -> DataFrame:
    """Count the postings each skill would gain and lose if historical data were retagged with ``new_terms``."""
    return features.vocabulary_impact(_texts(spark, folder), old_terms, new_terms)


def extract_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job, and read the enriched postings back from the features zone."""
    lake = Lake(spark, create_work_folder(spark, "features"))
    feature_job.extract_features(read_table(spark, folder, "processed_postings"), lake)
    features_df = lake.features.read()
    return features_df.select(
        *ROW_KEY,
        parse_partition_date().alias("zone_date"),
        *(
            "job_id",
            "company",
            "salary_avg",
            "skills",
            "skill_count",
            "experience_level",
            "work_mode",
        ),
        parse_iso_timestamp(features_df.feature_extracted_at).alias(
            "feature_extracted_at"
        ),
    )
