"""Data quality checks for the features zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.operators import quality
from hirelake.operators.deliveries import (
    DELIVERY_RULES,
    FIELD_TYPES,
    parse_delivered_features,
    type_errors,
)
from hirelake.operators.quality import DEFAULT_RULES, QualityRules
from hirelake.plans.load import QUALITY_REPORTS, split_valid_rows
from hirelake.queries.common import loadable_features
from hirelake.schemas import ROW_KEY
from hirelake.sources.landed import read_landed
from hirelake.sources.scratch import create_work_folder
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table


def validate_postings(
    spark: SparkSession, folder: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Store valid and rejected rows separately, and return every row with its rule violations."""
    store = TableStore(spark, create_work_folder(spark, "validation"))
    valid_rows, rejected_rows = split_valid_rows(
        read_table(spark, folder, "feature_postings"), store, rules
    )
    return valid_rows.union(rejected_rows).select(
        *ROW_KEY, "job_id", "valid", "problems"
    )


def check_field_types(
    spark: SparkSession, folder: str, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Return every field with a JSON type mismatch in externally delivered feature files."""
    return type_errors(read_landed(spark, folder), field_types)


def check_freshness(
    spark: SparkSession, folder: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each posting's age at landing time, with a warning for stale, future or unparseable dates."""
    validated = quality.with_freshness(
        quality.validate(read_table(spark, folder, "feature_postings"), rules), rules
    )
    return validated.select(
        *ROW_KEY, col("freshness").alias("status"), "age_days", "warning"
    ).distinct()


def validate_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the quality gate for each external JSON feature file. Type mismatches also invalidate a row."""
    features = parse_delivered_features(read_landed(spark, folder))
    return quality.evaluate_quality_gate(features, DELIVERY_RULES).drop("landed_at")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows from batches that pass the quality gate."""
    return loadable_features(spark, folder).select(*ROW_KEY, "job_id").distinct()


def quality_report(
    spark: SparkSession, folder: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Store a quality report for each feature file.

    Return each report's row counts, gate result and the positions of the first errors and warnings.
    """
    reports = quality.quality_reports(
        read_table(spark, folder, "feature_postings"), rules
    )
    with TableStore(
        spark, create_work_folder(spark, "quality")
    ).transaction() as transaction:
        stored_reports = transaction.replace(QUALITY_REPORTS, reports)
    return stored_reports.select(
        *(
            "batch_id",
            "total",
            "valid",
            "invalid",
            "pass_rate",
            "accepted",
            "warning_count",
        ),
        col("errors.record_pos").alias("error_positions"),
        col("warnings.record_pos").alias("warning_positions"),
    )


def quality_problems_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations per rule, source and week to help diagnose drops in the pass rate."""
    return quality.problems_by_source(read_table(spark, folder, "feature_postings"))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitoring metrics that the loader emits for each feature file."""
    return quality.load_metrics(
        quality.evaluate_quality_gate(read_table(spark, folder, "feature_postings"))
    )
