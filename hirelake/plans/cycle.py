"""End-to-end daily pipeline for one or more days: ingest, transform, features, load and daily insights."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date

from hirelake.functions.times import date_partition_columns
from hirelake.operators import insights, merge, mornings, quality
from hirelake.plans import chain
from hirelake.plans.ingest import ingest
from hirelake.plans.load import batch_changes, final_quality_reports
from hirelake.plans.reporting import DAILY_INSIGHT, refresh_changed_months
from hirelake.plans.transform import transformed_files
from hirelake.session import run_concurrently
from hirelake.sources.lake import Lake
from hirelake.sources.scratch import Materialise, scratch_tables
from hirelake.sources.store import Transaction
from hirelake.sources.warehouse import StoredStar, posting_count
from hirelake.sources.zones import collect_day_partitions

INSIGHT_TIME = time(8)

DAILY_POSTINGS = "daily_postings"
_COUNTS_SCHEMA = {
    "insight_date": "date",
    "postings_today": "bigint",
    "postings_total": "bigint",
}
_INSIGHT_SCHEMA = {
    "insight_date": "date",
    "headline": "string",
    "payload": "string",
    "generated_at": "timestamp",
}

# Insights store metadata: the warehouse version at the start of an unfinished cycle, and the last snapshot date.
_START_VERSION_KEY = "cycle_began_with_version"
_LAST_SNAPSHOT_KEY = "last_morning"


@dataclass(frozen=True)
class CycleReport:
    """All daily insights to date, the failed API calls, and the status of every raw file."""

    insights: DataFrame
    failed_calls: DataFrame
    files: DataFrame


def run_cycle(
    responses: DataFrame,
    landed_files: DataFrame,
    lake: Lake,
    settings: chain.Settings = chain.DEFAULT_SETTINGS,
    insight_time: time = INSIGHT_TIME,
) -> CycleReport:
    """Load job board responses and ``landed_files`` into the warehouse, and write an insight for each day they span.

    Each insight is a point-in-time view of exactly the files that landed before ``insight_time`` (UTC) on that
    day, even if this run loads later data. A landed file takes precedence over a response with the same key.
    An interrupted run is completed by the next one, and reruns are idempotent.
    """
    with lake.insights.transaction() as transaction:
        version = transaction.notes.setdefault(
            _START_VERSION_KEY, lake.warehouse.snapshot().version
        )
    existing_keys = landed_files.select("object_key").union(
        transformed_files(lake).select("object_key")
    )
    ingest_report = ingest(responses, lake, existing_keys)
    run_days = collect_day_partitions(
        responses.withColumns(date_partition_columns("run_at"))
    )
    ingested = lake.raw.read_ingested(run_days).join(
        landed_files, "object_key", "left_anti"
    )
    common_columns = [name for name in ingested.columns if name in landed_files.columns]
    files = chain.run_chain(
        landed_files.select(common_columns).union(ingested.select(common_columns)),
        lake,
        settings,
    )
    with scratch_tables(
        lake.spark
    ) as checkpoint, lake.insights.transaction() as transaction:
        rejected = checkpoint(
            final_quality_reports(lake.warehouse)
            .filter(~col("accepted"))
            .select("batch_id")
        )
        rows = quality.loadable_rows(
            chain.waiting_for_load(lake, version).rows(checkpoint),
            rejected,
            settings.quality,
        )
        loaded = merge.to_fact_rows(rows).withColumn(
            "seen_from", mornings.first_snapshot_date(insight_time)
        )
        run_concurrently(
            lake.spark,
            lambda: _write_daily_insights(transaction, lake, loaded, checkpoint),
            lambda: refresh_changed_months(lake.warehouse, lake.reporting),
        )
    return CycleReport(read_daily_insights(lake), ingest_report.failed_calls, files)


def read_daily_insights(lake: Lake) -> DataFrame:
    """Read the stored daily digests, joined with their posting counts."""
    snapshot = lake.insights.snapshot()
    digests = insights.unpacked(snapshot.read_or_empty(DAILY_INSIGHT, _INSIGHT_SCHEMA))
    return snapshot.read_or_empty(DAILY_POSTINGS, _COUNTS_SCHEMA).join(
        digests, "insight_date"
    )


def _write_daily_insights(
    transaction: Transaction, lake: Lake, loaded: DataFrame, checkpoint: Materialise
) -> None:
    """Write new daily insights, recomputing the latest stored one only if a new file landed before its cutoff.

    Older insights are never recomputed. Warehouse reads cover only the preceding two weeks of postings and their links.
    """
    base_snapshot = lake.warehouse.snapshot(transaction.notes.pop(_START_VERSION_KEY))
    base_star = StoredStar(base_snapshot)
    landing_date = to_date("landed_at")
    start, end = (
        transformed_files(lake).agg(F.min(landing_date), F.max(landing_date)).first()
    )
    if _LAST_SNAPSHOT_KEY in transaction.notes:
        start = date.fromisoformat(transaction.notes[_LAST_SNAPSHOT_KEY])
        if loaded.filter(col("seen_from") <= start).isEmpty():
            start += timedelta(days=1)
    if end is None or end < start:
        return

    loaded = loaded.withColumn("seen_from", greatest("seen_from", lit(start)))
    dates = insights.calendar(lake.spark, start, end)
    versions = checkpoint(mornings.posting_versions(base_star, loaded, start))
    activity = checkpoint(
        mornings.skill_activity(base_star, loaded, versions, start, checkpoint)
    )
    digests = insights.digests_of(
        dates, activity, mornings.same_day_postings(versions), datetime.now(UTC)
    )
    inserts = (
        loaded.select("batch_id", "seen_from")
        .distinct()
        .join(batch_changes(lake.warehouse), "batch_id")
    )
    counts = mornings.posting_counts(
        dates, posting_count(base_snapshot), inserts, versions
    )
    for name, df in {
        DAILY_INSIGHT: insights.packed(digests),
        DAILY_POSTINGS: counts,
    }.items():
        transaction.replace(name, transaction.base.overlaid(df, name, "insight_date"))
    transaction.notes[_LAST_SNAPSHOT_KEY] = end.isoformat()
