"""Load job: validate each features file and atomically merge the accepted ones into the warehouse."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when

from hirelake.operators import merge, quality
from hirelake.operators.accounting import loaded_row_count
from hirelake.operators.deliveries import DELIVERY_RULES, parse_delivered_features
from hirelake.operators.groups import deduplicate_rows, deduplicate_wide_rows
from hirelake.operators.lookups import (
    KeyLookup,
    with_shuffle_hint,
    parted,
    bloom_semi_join,
)
from hirelake.operators.quality import DEFAULT_RULES, QualityRules, validate
from hirelake.session import run_concurrently
from hirelake.sources.scratch import Materialise, scratch_tables
from hirelake.sources.store import Snapshot, TableStore, Transaction
from hirelake.sources.warehouse import (
    FOLD_EVERY,
    StoredStar,
    Warehouse,
    append_postings,
    increment_posting_count,
    compact_superseded,
    max_seeded_id,
    read_current_postings,
    mark_superseded,
)
from hirelake.star import COMPANIES, JOB_SKILLS, POSTINGS, SKILLS

logger = logging.getLogger(__name__)

QUALITY_REPORTS = "quality_reports"
LOAD_METRICS = "load_metrics"
LOAD_CHANGES = "load_changes"
VALIDATED_ROWS = "validated_postings"

FIRST_ATTEMPT = "first"

# Columns of a stored quality report that describe the batch's validation result.
QUALITY_REPORT_SCHEMA = {
    "batch_id": "string",
    "landed_at": "timestamp",
    **dict.fromkeys(("total", "valid", "invalid"), "bigint"),
    "pass_rate": "double",
    "accepted": "boolean",
    "attempt": "string",
}
CHANGES_SCHEMA = {
    "batch_id": "string",
    **dict.fromkeys(("inserted", "updated", "links_added"), "bigint"),
}

# Called with the names of tables as they are written. If it raises, the load aborts without committing.
ProgressCallback = Callable[[list[str]], None]


def log_progress(tables: list[str]) -> None:
    """Log the tables that a load has just written."""
    logger.info("wrote %s", " and ".join(tables))


def load(
    features: DataFrame,
    warehouse: Warehouse,
    rules: QualityRules = DEFAULT_RULES,
    attempt: str = FIRST_ATTEMPT,
    on_written: ProgressCallback = log_progress,
    load_date: date | None = None,
    in_landing_order: bool = False,
) -> DataFrame:
    """Validate and load the batches that the warehouse has not yet processed, and return their quality reports.

    The reports (with ``loaded`` and ``rejected`` row counts), load metrics and per-batch changes are committed
    atomically with the four tables. The reports also make the load idempotent: a redelivered batch adds no rows
    and never reverts a newer update. A rejected batch is revalidated only under a different ``attempt``.

    ``load_date`` defaults to each row's landing date. Incoming rows overwrite existing ones, unless
    ``in_landing_order`` is set and the existing row landed later. The input is read once.
    """
    with scratch_tables(
        warehouse.spark, compression="zstd"
    ) as checkpoint, warehouse.transaction() as transaction:
        existing_reports = transaction.base.read_or_empty(
            QUALITY_REPORTS, QUALITY_REPORT_SCHEMA
        )
        processed_batches = existing_reports.filter(
            col("accepted") | (col("attempt") == attempt)
        ).select("batch_id")
        fact_rows = merge.to_fact_rows(
            quality.with_freshness(validate(features, rules), rules)
        )
        dated = (
            fact_rows.withColumn("load_date", lit(load_date))
            if load_date
            else fact_rows
        )
        staged = checkpoint(
            dated.select(
                *merge.LOAD_ORDER,
                *merge.NAMED_FACT_COLUMNS,
                "skills",
                *quality.VALIDATION_COLUMNS,
            )
        )
        deduplicated = deduplicate_wide_rows(staged, checkpoint)

        outcome = {
            "loaded": loaded_row_count(),
            "rejected": col("total") - loaded_row_count(),
            "attempt": lit(attempt),
        }
        batches = checkpoint(staged.select("batch_id").distinct())
        processed_batches = bloom_semi_join(processed_batches, batches, batches.count())
        new_reports = quality.summarise_validation(deduplicated, rules).join(
            processed_batches, "batch_id", "left_anti"
        )
        reports = transaction.append(QUALITY_REPORTS, new_reports.withColumns(outcome))
        accepted_rows = _filter_accepted_rows(
            deduplicated, batches, reports, checkpoint
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.append(LOAD_METRICS, quality.load_metrics(reports)),
            lambda: _merge(
                transaction,
                accepted_rows,
                reports,
                in_landing_order,
                on_written,
                checkpoint,
            ),
        )
        if transaction.pending.version % FOLD_EVERY == 0:
            compact_superseded(transaction)
    return reports


def _filter_accepted_rows(
    validated: DataFrame,
    batches: DataFrame,
    reports: DataFrame,
    checkpoint: Materialise,
) -> DataFrame:
    """Return valid rows from accepted batches. Excluded batch ids are materialised so they can be broadcast if small."""
    excluded = batches.join(
        with_shuffle_hint(reports.filter("accepted")), "batch_id", "left_anti"
    )
    return (
        validated.filter("valid")
        .dropna(subset="record_pos")
        .join(checkpoint(excluded), "batch_id", "left_anti")
    )


def _merge(
    transaction: Transaction,
    incoming: DataFrame,
    reports: DataFrame,
    in_landing_order: bool,
    on_written: ProgressCallback,
    checkpoint: Materialise,
) -> None:
    """Merge rows into the star schema, writing dimensions first so that surrogate keys stay stable across retries.

    Incoming job ids are looked up in the fact and bridge tables. A small load reads only the pages containing them,
    and a load of any size writes little more than the changed rows. A large load shuffles by job id only the rows
    whose id is duplicated in the input or already exists in the warehouse.
    """
    id_counts = checkpoint(incoming.groupBy("job_id").count())
    incoming_ids = KeyLookup.of_stored(id_counts.select("job_id").dropna())
    if not incoming_ids.count:
        return
    base_snapshot = transaction.base
    base_star = StoredStar(transaction.base)
    max_seeded_skill_id = max_seeded_id(base_snapshot, "skill_id")
    (existing_postings, existing_links), company_ids, _ = run_concurrently(
        incoming.sparkSession,
        lambda: _fetch_existing_postings_and_links(
            base_snapshot, incoming_ids, checkpoint
        ),
        lambda: _upsert_companies(transaction, incoming, checkpoint),
        lambda: transaction.append(
            SKILLS,
            merge.new_skills(incoming, base_star.skills, above=max_seeded_skill_id),
        ),
    )
    on_written([COMPANIES, SKILLS])

    skills = StoredStar(transaction.pending).skills
    split = _make_conflict_splitter(
        incoming_ids,
        [id_counts.filter(col("count") > 1), existing_postings, existing_links],
        checkpoint,
    )
    conflicts, new_rows = split(incoming)
    merged = merge.upsert_postings(
        existing_postings, conflicts, company_ids, in_landing_order
    )
    upserted, added_links, _ = run_concurrently(
        incoming.sparkSession,
        lambda: append_postings(
            transaction,
            merged.unionByName(merge.insert_only_postings(new_rows, company_ids)),
        ),
        lambda: checkpoint(
            merge.new_links(conflicts, existing_links, skills).unionByName(
                merge.insert_only_links(new_rows, skills)
            )
        ),
        lambda: mark_superseded(transaction, existing_postings),
    )
    possible_updates, insert_only = split(upserted)
    inserted = possible_updates.join(
        with_shuffle_hint(existing_postings), "job_id", "left_anti"
    ).unionByName(insert_only)
    run_concurrently(
        incoming.sparkSession,
        lambda: transaction.append(JOB_SKILLS, added_links.drop("batch_id")),
        lambda: transaction.append(
            LOAD_CHANGES, merge.batch_changes(reports, inserted, added_links)
        ),
        lambda: increment_posting_count(
            transaction, upserted.count() - existing_postings.count()
        ),
    )
    on_written([POSTINGS, JOB_SKILLS])


def _make_conflict_splitter(
    incoming_ids: KeyLookup, conflict_dfs: list[DataFrame], checkpoint: Materialise
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into those whose job id may be in ``conflict_dfs`` and the rest.

    Splitting is not worth the overhead for a small load, so all its rows are treated as potential conflicts.
    """
    if incoming_ids.listed is not None:
        return lambda df: (df, df.limit(0))
    conflict_ids = checkpoint(
        reduce(
            DataFrame.union, (table.select("job_id") for table in conflict_dfs)
        ).distinct()
    )
    return partial(parted, keys=conflict_ids, count=conflict_ids.count())


def _fetch_existing_postings_and_links(
    snapshot: Snapshot, job_ids: KeyLookup, checkpoint: Materialise
) -> tuple[DataFrame, DataFrame]:
    """Fetch existing postings and links for ``job_ids`` in one Spark job, so the ids are distributed only once."""
    postings = read_current_postings(snapshot, rows_of=job_ids.rows_of)
    links = job_ids.rows_of(StoredStar(snapshot).links)
    matched = checkpoint(postings.unionByName(links, allowMissingColumns=True))
    is_link = col("written_in").isNull()
    return matched.filter(~is_link).select(postings.columns), matched.filter(
        is_link
    ).select(links.columns)


def _upsert_companies(
    transaction: Transaction, incoming: DataFrame, checkpoint: Materialise
) -> DataFrame:
    """Insert new companies and return ids for all incoming ones, without shuffling the rest of the dimension."""
    companies = StoredStar(transaction.base).companies
    incoming_companies = checkpoint(
        incoming.groupBy("company_name").agg(F.min("landed_at").alias("landed_at"))
    )
    candidates = bloom_semi_join(
        companies, incoming_companies.select("company_name"), incoming_companies.count()
    )
    existing = checkpoint(
        merge.min_id_per_name(candidates, "company_name", "company_id")
    )
    max_seeded_company_id = lit(max_seeded_id(transaction.base, "company_id"))
    max_id = greatest(
        companies.select(F.max("company_id")).scalar(), max_seeded_company_id
    )
    unmatched = incoming_companies.join(
        with_shuffle_hint(existing), "company_name", "left_anti"
    )
    inserted = transaction.append(
        COMPANIES, merge.new_companies(unmatched, existing.limit(0), above=max_id)
    )
    return existing.union(inserted.select(existing.columns))


def load_delivered(
    landed_files: DataFrame, warehouse: Warehouse, rules: QualityRules = DELIVERY_RULES
) -> DataFrame:
    """Run ``load`` on JSON features files delivered by external tools, also validating their field types."""
    with scratch_tables(warehouse.spark) as checkpoint:
        return load(
            parse_delivered_features(landed_files, checkpoint), warehouse, rules
        )


def reload_rejected(
    features: DataFrame, warehouse: Warehouse, rules: QualityRules, load_date: date
) -> DataFrame:
    """Revalidate rejected batches against ``rules``, load those that pass as of ``load_date``, and return the reports.

    Previously accepted batches are skipped. Batches that fail again can be retried with different rules;
    a second reload with the same rules is a no-op.
    """
    with scratch_tables(warehouse.spark) as checkpoint:
        rejected = KeyLookup.of(
            final_quality_reports(warehouse)
            .filter(~col("accepted"))
            .select("batch_id"),
            checkpoint,
        )
        return load(
            rejected.rows_of(features),
            warehouse,
            rules,
            attempt=f"reload under {rules}",
            load_date=load_date,
        )


def final_quality_reports(warehouse: Warehouse) -> DataFrame:
    """Return one quality report per batch: the accepted attempt, or else the one with the highest pass rate."""
    reports = warehouse.snapshot().read_or_empty(QUALITY_REPORTS, QUALITY_REPORT_SCHEMA)
    best_report = max_by(
        struct(*reports.columns), struct("accepted", "pass_rate", "attempt")
    )
    return (
        reports.groupBy("batch_id").agg(best_report.alias("report")).select("report.*")
    )


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return each batch's validation result with its insert, update and added-link counts across all attempts."""
    validation_results = final_quality_reports(warehouse).select(
        "batch_id", "total", "invalid", "accepted"
    )
    return validation_results.join(batch_changes(warehouse), "batch_id", "left").fillna(
        0
    )


def batch_changes(warehouse: Warehouse) -> DataFrame:
    """Sum the ``CHANGES_SCHEMA`` counts for each batch. Batches that made no changes may be absent."""
    _, *metric_columns = CHANGES_SCHEMA
    attempts = warehouse.snapshot().read_or_empty(LOAD_CHANGES, CHANGES_SCHEMA)
    return attempts.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def split_valid_rows(
    features: DataFrame, store: TableStore, rules: QualityRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate rows, write them with their validation errors, and return ``(clean, rejected)``."""
    status = when(col("valid"), "clean").otherwise("rejected")
    with store.transaction() as transaction:
        validated = validate(deduplicate_rows(features), rules)
        transaction.replace_slices(
            VALIDATED_ROWS, validated, status, ["clean", "rejected"]
        )
    snapshot = transaction.pending
    return snapshot.read(VALIDATED_ROWS, ["clean"]), snapshot.read(
        VALIDATED_ROWS, ["rejected"]
    )
