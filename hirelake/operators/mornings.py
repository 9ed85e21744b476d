"""Daily point-in-time snapshots of the warehouse, rebuilt from its initial state and the rows loaded in a period.

Each version of a posting is valid from the first snapshot after it landed until the next version supersedes it.
These validity intervals allow the metrics for all snapshots to be computed in one pass instead of one load per day.
"""

from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    to_date,
)

from hirelake.operators.insights import PRIOR_DAYS, activity_of
from hirelake.operators.lookups import KeyLookup
from hirelake.operators.merge import LOAD_ORDER, skill_mentions
from hirelake.sources.scratch import Materialise
from hirelake.star import StarSchema, join_skill_names

_VERSIONED_COLUMNS = ("load_date", "salary_avg", "experience_level", "work_mode")


def first_snapshot_date(cutoff: time) -> Column:
    """Return the first date whose daily ``cutoff`` time (UTC) falls after the row's ``landed_at``."""
    return date_add(
        to_date(
            col("landed_at")
            - timedelta(hours=cutoff.hour, minutes=cutoff.minute, seconds=cutoff.second)
        ),
        1,
    )


def posting_versions(
    initial_state: StarSchema, loaded: DataFrame, start_date: date
) -> DataFrame:
    """Return the posting versions used by snapshots from ``start_date`` on, valid over [``seen_from``, ``until``).

    ``loaded`` holds fact rows with a ``seen_from`` column. The window input has at most one row per posting and day.
    """
    recent = initial_state.loaded_between(
        start_date - timedelta(days=PRIOR_DAYS), date.max
    ).postings
    existing = recent.select(
        "job_id", date_sub(lit(start_date), 1).alias("seen_from"), *_VERSIONED_COLUMNS
    )
    latest = loaded.groupBy("job_id", "seen_from").agg(
        max_by(struct(*_VERSIONED_COLUMNS), struct(*LOAD_ORDER)).alias("row")
    )
    versions = existing.union(latest.select("job_id", "seen_from", "row.*"))
    return versions.withColumn(
        "until",
        lead("seen_from").over(Window.partitionBy("job_id").orderBy("seen_from")),
    )


def same_day_postings(versions: DataFrame) -> DataFrame:
    """Return the versions that are visible in the snapshot for their own load date."""
    return versions.filter(_is_visible_on(col("load_date")))


def skill_activity(
    initial_state: StarSchema,
    loaded: DataFrame,
    versions: DataFrame,
    start_date: date,
    materialise: Materialise,
) -> DataFrame:
    """Compute ``insights.skill_activity`` per snapshot. A posting counts once per skill linked as of that date.

    Existing links are fetched only for the postings in ``versions``.
    """
    matched_links = KeyLookup.of(versions.select("job_id"), materialise).rows_of(
        initial_state.links
    )
    existing_links = join_skill_names(matched_links, initial_state.skills).withColumn(
        "linked_from", lit(start_date)
    )
    added_links = skill_mentions(loaded).select("job_id", "skill_name", "seen_from")
    links = (
        existing_links.union(added_links)
        .groupBy("job_id", "skill_name")
        .agg(F.min("linked_from").alias("linked_from"))
    )
    intervals = versions.join(links, "job_id").withColumn(
        "seen_from", greatest("seen_from", "linked_from")
    )
    daily_counts = intervals.groupBy(
        "load_date", "skill_name", "seen_from", "until"
    ).count()
    return activity_of(daily_counts, _is_visible_on(col("insight_date")))


def posting_counts(
    dates: DataFrame, initial_total: int, inserts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute ``postings_today`` and ``postings_total`` per ``insight_date``. The window input has one row per day.

    The running total adds each batch's ``inserted`` count on its ``seen_from`` date.
    """
    postings_by_date = same_day_postings(versions).groupBy(
        col("load_date").alias("insight_date")
    )
    daily_inserts = inserts.groupBy(col("seen_from").alias("insight_date")).agg(
        F.sum("inserted").alias("inserted")
    )
    running_total = (
        F.sum("inserted").over(Window.orderBy("insight_date")) + initial_total
    )
    return (
        dates.join(
            postings_by_date.agg(count("*").alias("postings_today")),
            "insight_date",
            "left",
        )
        .join(daily_inserts, "insight_date", "left")
        .fillna(0)
        .select("insight_date", "postings_today", running_total.alias("postings_total"))
    )


def _is_visible_on(snapshot_date: Column) -> Column:
    return (col("seen_from") <= snapshot_date) & (
        col("until").isNull() | (snapshot_date < col("until"))
    )
