"""Queries that load, repair, export and audit the warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from hirelake.operators import audits, merge, quality, reports
from hirelake.operators.groups import with_group_min, deduplicate_rows
from hirelake.plans import chain
from hirelake.plans.export import (
    delivered_star,
    export_star,
    exported_profile,
    sync_star,
)
from hirelake.plans.load import load, load_delivered, reload_rejected
from hirelake.plans.reporting import SKILL_DEMAND, refresh_changed_months
from hirelake.plans.transform import seed_index
from hirelake.queries.common import (
    dry_run,
    create_lake_with_warehouse,
    loadable_features,
)
from hirelake.queries.dates import RELOAD_DATE, SECOND_LOAD_FROM, SECOND_SYNC_FROM
from hirelake.schemas import ROW_KEY
from hirelake.sources.database import Database, embedded_database
from hirelake.sources.landed import read_landed
from hirelake.sources.scratch import materialise, scratch_tables, create_work_folder
from hirelake.sources.store import TableStore, Transaction
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import Warehouse, load_outcomes_between, read_star
from hirelake.star import COMPANIES, JOB_SKILLS, POSTINGS, SKILLS

SERVING_URL_SETTING = "spark.hirelake.serving.url"

# Relaxed quality rules for reloading rejected batches.
RELAXED_RULES = quality.QualityRules(required=("job_id", "title"), min_pass_rate=0.7)


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job on the features zone, and return the updated fact table."""
    warehouse = create_lake_with_warehouse(spark, folder, "load").warehouse
    load(read_table(spark, folder, "feature_postings"), warehouse)
    return merge.postings_overview(warehouse.star())


def load_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job on JSON feature files from external tools, and return the updated fact table."""
    warehouse = create_lake_with_warehouse(spark, folder, "load").warehouse
    load_delivered(read_landed(spark, folder), warehouse)
    return merge.postings_overview(warehouse.star())


def raw_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three pipeline stages on the raw files, and return the updated fact table."""
    lake = create_lake_with_warehouse(spark, folder, "chain")
    seed_index(lake, read_table(spark, folder, "dedup_index"))
    chain.run_chain(read_landed(spark, folder), lake)
    return merge.postings_overview(lake.warehouse.star())


def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full rebuild from the raw files only, and return the rebuilt daily skill demand."""
    target = TableStore(spark, create_work_folder(spark, "rebuild"))
    return chain.rebuild(read_landed(spark, folder), target).reporting.read(
        SKILL_DEMAND
    )


def replay_rejected_files(
    spark: SparkSession, folder: str, company_field: str = "employer.name"
) -> DataFrame:
    """Replay the rejected raw files with a fallback company field, and report which files are recovered."""
    with scratch_tables(spark) as persist:
        outcomes_df, deduped_df = dry_run(spark, folder, persist)
        rejected_df = materialise(outcomes_df.filter(col("status") == "rejected"))
        replayed_df = chain.replay_rejected(
            read_landed(spark, folder),
            deduped_df.join(rejected_df, "object_key", "left_semi"),
            Warehouse(spark, create_work_folder(spark, "replay")),
            chain.Settings(fallbacks={"company": company_field}),
        )
    before_df = rejected_df.select(
        "object_key", (col("written") - col("invalid")).alias("valid_before")
    )
    return before_df.join(
        replayed_df.withColumnRenamed("batch_id", "object_key"), "object_key"
    ).select(
        "object_key",
        "total",
        "valid_before",
        col("valid").alias("valid_after"),
        "pass_rate",
        col("accepted").alias("recovered"),
        "loaded",
    )


def reload_rejected_batches(
    spark: SparkSession,
    folder: str,
    rules: quality.QualityRules = RELAXED_RULES,
    reload_date: date = RELOAD_DATE,
) -> DataFrame:
    """Run a load, reload the rejected batches under relaxed rules, and return the reload outcome per posting."""
    features_df = read_table(spark, folder, "feature_postings")
    warehouse = create_lake_with_warehouse(spark, folder, "reload").warehouse
    load(features_df, warehouse)
    snapshot_before = warehouse.snapshot()
    reload_rejected(features_df, warehouse, rules, reload_date)
    star = warehouse.star()
    outcomes_df = load_outcomes_between(snapshot_before, warehouse.snapshot())
    return merge.postings_overview(
        star.with_postings(star.postings.join(outcomes_df, "job_id")), "outcome"
    )


def _split_into_two_runs(
    spark: SparkSession, folder: str, cutoff: datetime
) -> list[DataFrame]:
    """Split the feature rows in two: batches that started landing before ``cutoff``, and all remaining rows."""
    run_number = when(
        col("batch_id").isNotNull() & (col("landed_at") < cutoff), 1
    ).otherwise(2)
    features_df = with_group_min(
        read_table(spark, folder, "feature_postings"), "batch_id", "run", run_number
    )
    return [features_df.filter(col("run") == number).drop("run") for number in (1, 2)]


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a load."""


def resume_failed_load(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Simulate a second load failing, resuming and rerunning, and return the warehouse totals after each phase."""

    def inject_failure(written_tables: list[str]) -> None:
        raise _InjectedFailure(f"stopped after writing {written_tables}")

    def run_interrupted_load() -> None:
        with suppress(_InjectedFailure):
            load(second_run_df, warehouse, on_written=inject_failure)

    first_run_df, second_run_df = _split_into_two_runs(spark, folder, cutoff)
    warehouse = Warehouse(spark, create_work_folder(spark, "drill"))
    phases = {
        "initial": lambda: warehouse.seed(read_star(spark, folder)),
        "first_run": lambda: load(first_run_df, warehouse),
        "stopped": run_interrupted_load,
        "resumed": lambda: load(second_run_df, warehouse),
        "repeated": lambda: load(second_run_df, warehouse),
    }
    phase_totals = []
    for phase, run_phase in phases.items():
        run_phase()
        phase_totals.append(
            audits.warehouse_totals(warehouse.star()).select(
                lit(phase).alias("phase"), "*"
            )
        )
    return reduce(DataFrame.union, phase_totals)


def refresh_reports_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the reporting tables before and after a load, and return the changes in daily skill demand."""
    lake = create_lake_with_warehouse(spark, folder, "refresh")
    refresh_changed_months(lake.warehouse, lake.reporting)
    before_df = lake.reporting.read(SKILL_DEMAND)
    load(read_table(spark, folder, "feature_postings"), lake.warehouse)
    refresh_changed_months(lake.warehouse, lake.reporting)
    return reports.diff_demand_reports(before_df, lake.reporting.read(SKILL_DEMAND))


def _write_with_new_rows(
    transaction: Transaction, table: str, existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Write the existing and new rows to a table, and return them with an ``is_new`` flag."""
    base_df = transaction.replace(table, existing_df)
    appended_df = transaction.append(table, new_df)
    return base_df.withColumn("is_new", lit(False)).unionByName(
        appended_df.withColumn("is_new", lit(True))
    )


def project_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows a load would apply, with the fact table's types and default values."""
    features_df = read_table(spark, folder, "feature_postings")
    valid_df = quality.loadable_rows(
        deduplicate_rows(features_df),
        materialise(quality.rejected_batches(features_df)),
    )
    return merge.to_fact_rows(valid_df).select(*ROW_KEY, *merge.NAMED_FACT_COLUMNS)


def upsert_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new companies from the accepted feature files, and return the updated company dimension."""
    companies_df = read_table(spark, folder, COMPANIES)
    with Warehouse(
        spark, create_work_folder(spark, "companies")
    ).transaction() as transaction:
        new_companies_df = merge.new_companies(
            merge.to_fact_rows(loadable_features(spark, folder)), companies_df
        )
        updated_df = _write_with_new_rows(
            transaction, COMPANIES, companies_df, new_companies_df
        )
    return updated_df.select("company_name", "company_id", "created_at", "is_new")


def upsert_dim_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new skills from the accepted feature files, and return the updated skill dimension."""
    skills_df = read_table(spark, folder, SKILLS)
    with Warehouse(
        spark, create_work_folder(spark, "skills")
    ).transaction() as transaction:
        updated_df = _write_with_new_rows(
            transaction,
            SKILLS,
            skills_df,
            merge.new_skills(loadable_features(spark, folder), skills_df),
        )
    return updated_df.select(
        "skill_name", "skill_id", "category", "created_at", "is_new"
    )


def link_job_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Add job-skill links from the accepted feature files, and return the append-only bridge table by skill name."""
    valid_df = loadable_features(spark, folder)
    skills_df = read_table(spark, folder, SKILLS)
    links_df = read_table(spark, folder, JOB_SKILLS)
    with Warehouse(
        spark, create_work_folder(spark, "links")
    ).transaction() as transaction:
        new_skills_df = merge.new_skills(
            valid_df, skills_df, above=links_df.agg(F.max("skill_id")).scalar()
        )
        skills_df = _write_with_new_rows(
            transaction, SKILLS, skills_df, new_skills_df
        ).drop("is_new")
        links_df = _write_with_new_rows(
            transaction,
            JOB_SKILLS,
            links_df,
            merge.new_links(valid_df, links_df, skills_df).drop("batch_id"),
        )
    return (
        links_df.join(skills_df, "skill_id")
        .groupBy("job_id", "skill_name")
        .agg(bool_and("is_new").alias("is_new"))
    )


@contextmanager
def _serving_database(
    spark: SparkSession, url: str | None, connections: int
) -> Iterator[Database]:
    url = url or spark.conf.get(SERVING_URL_SETTING, None)
    with (
        nullcontext(Database(url))
        if url
        else embedded_database(create_work_folder(spark, "serving"))
    ) as database:
        yield replace(database, connections=connections)


def export_serving_tables(
    spark: SparkSession, folder: str, url: str | None = None, connections: int = 8
) -> DataFrame:
    """Export the star schema to a database, then read it back and profile every column.

    The target is ``url``, falling back to the ``spark.hirelake.serving.url`` setting, then to an embedded database.
    """
    with _serving_database(spark, url, connections) as database:
        star = read_star(spark, folder)
        export_star(star, database)
        return materialise(exported_profile(star, database))


def sync_serving_database(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    connections: int = 8,
    cutoff: datetime = SECOND_SYNC_FROM,
) -> DataFrame:
    """Sync the warehouse to a database after each of two loads, and return both sync outcomes per posting.

    The target is chosen as in ``export_serving_tables``.
    """
    warehouse = create_lake_with_warehouse(spark, folder, "sync").warehouse
    initial_counts_df = merge.link_counts(warehouse.star()).withColumnRenamed(
        "link_count", "linked_before"
    )
    with _serving_database(spark, url, connections) as database:
        sync_star(warehouse, database)
        outcomes_by_sync = {}
        for name, features_df in zip(
            ("first_sync", "second_sync"), _split_into_two_runs(spark, folder, cutoff)
        ):
            load(features_df, warehouse)
            outcomes_by_sync[name] = sync_star(warehouse, database).postings

        serving_df = merge.postings_overview(delivered_star(warehouse.star(), database))
        links_added = col("link_count") - coalesce("linked_before", lit(0))
        serving_df = serving_df.join(initial_counts_df, "job_id", "left").select(
            *serving_df.columns, links_added.alias("links_added")
        )
        for name, outcomes_df in outcomes_by_sync.items():
            serving_df = serving_df.join(
                outcomes_df.withColumnRenamed("outcome", name), "job_id", "left"
            ).fillna("untouched", name)
        return materialise(serving_df)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of the star schema's primary key, unique, not-null and foreign key constraints."""
    return audits.constraint_violations(read_star(spark, folder))


def audit_upsert_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings whose salary midpoint or skill count is inconsistent with the underlying data after a reload."""
    return audits.upsert_drift(
        read_table(spark, folder, POSTINGS), read_table(spark, folder, JOB_SKILLS)
    )


def reconcile_lake_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each job ID as blocked by quality checks, not yet loaded, stale, in sync or only in the warehouse."""
    features_df = read_table(spark, folder, "feature_postings")
    rejected_df = materialise(quality.rejected_batches(features_df))
    return audits.reconcile(
        features_df, rejected_df, read_table(spark, folder, POSTINGS)
    )
