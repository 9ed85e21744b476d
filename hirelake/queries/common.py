"""Setup steps shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import accounting, quality
from hirelake.operators.dedup import ARRIVAL_ORDER, deduplicate_occurrences
from hirelake.sources.lake import Lake
from hirelake.sources.landed import read_landed
from hirelake.sources.scratch import Materialise, materialise, create_work_folder
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_star


def create_lake_with_warehouse(spark: SparkSession, folder: str, purpose: str) -> Lake:
    """Create a lake and seed its warehouse with a copy of the star schema in ``folder``."""
    lake = Lake(spark, create_work_folder(spark, purpose))
    lake.warehouse.seed(read_star(spark, folder))
    return lake


def dry_run_dedup(
    spark: SparkSession, folder: str, persist: Materialise, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw file contents (deduplication columns plus ``columns``) and the deduplicated records."""
    raw_df = accounting.file_contents(read_landed(spark, folder), keep=persist)
    contents_df = persist(
        raw_df.select(*ARRIVAL_ORDER, "malformed", "fingerprint", *columns)
    )
    index_df = read_table(spark, folder, "dedup_index")
    return contents_df, deduplicate_occurrences(
        accounting.filter_record_rows(contents_df), index_df, keep=persist
    )


def dry_run(
    spark: SparkSession, folder: str, persist: Materialise
) -> tuple[DataFrame, DataFrame]:
    """Return each raw file's expected outcome and the deduplicated records, without writing to any zone."""
    contents_df, deduped_df = dry_run_dedup(
        spark, folder, persist, *quality.DEFAULT_RULES.required, *quality.SALARY_COLUMNS
    )
    gate_results_df = quality.evaluate_quality_gate(
        accounting.assign_batch_ids(contents_df, deduped_df)
    )
    outcomes_df = accounting.file_outcomes(
        accounting.transform_counts(contents_df, deduped_df), gate_results_df
    )
    return outcomes_df.withColumnRenamed("batch_id", "object_key"), deduped_df


def loadable_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid feature rows from batches that pass the quality gate."""
    features_df = read_table(spark, folder, "feature_postings")
    return quality.loadable_rows(
        features_df, materialise(quality.rejected_batches(features_df))
    )
