"""Weekly snapshots of skill demand.

Snapshots are persisted rather than derived, because reloading a posting moves it to a later week, so earlier
weeks cannot be reconstructed from the fact table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    struct,
    trunc,
)

from hirelake.functions.ratios import percentage, rounded_mean
from hirelake.schemas import TREND_SKILL_WEEKLY
from hirelake.star import StarSchema

TREND_KEY = ["week_start", "skill_name"]


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def weekly_demand(star: StarSchema) -> DataFrame:
    """Compute the posting count and mean salary per week and skill from the current fact table."""
    return (
        star.skill_postings()
        .groupBy(trunc("load_date", "week").alias("week_start"), "skill_name")
        .agg(
            count("*").cast(TREND_SKILL_WEEKLY["posting_count"]).alias("posting_count"),
            rounded_mean("salary_avg", 2)
            .cast(TREND_SKILL_WEEKLY["avg_salary"])
            .alias("avg_salary"),
        )
    )


def upsert_weekly_snapshot(
    history: DataFrame, star: StarSchema, today: date
) -> DataFrame:
    """Upsert the week-to-date snapshot into the history. Skills without postings this week keep their rows."""
    snapshot = weekly_demand(star.loaded_between(get_week_start(today), today))
    merged = _join_stored_and_fresh(history, snapshot).withColumn(
        "figures", coalesce("fresh", "stored")
    )
    return merged.select(*TREND_KEY, "figures.*")


def backfill_history(history: DataFrame, star: StarSchema) -> DataFrame:
    """Insert missing history rows, flagged ``backfilled``, and add each row's fact table count as ``count_now``."""
    merged = _join_stored_and_fresh(history, weekly_demand(star)).withColumn(
        "figures", coalesce("stored", "fresh")
    )
    return merged.select(
        *TREND_KEY,
        "figures.*",
        col("stored").isNull().alias("backfilled"),
        coalesce("fresh.posting_count", lit(0)).cast("bigint").alias("count_now"),
    )


def _join_stored_and_fresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    metrics = struct("posting_count", "avg_salary")
    return stored.select(*TREND_KEY, metrics.alias("stored")).join(
        fresh.select(*TREND_KEY, metrics.alias("fresh")), TREND_KEY, "full"
    )


def momentum(history: DataFrame) -> DataFrame:
    """Compute each skill's change in posting count since its previous snapshot, even across missing weeks."""
    prev_count = lag("posting_count").over(
        Window.partitionBy("skill_name").orderBy("week_start")
    )
    return (
        history.select(
            "skill_name", "week_start", "posting_count", prev_count.alias("prev_count")
        )
        .withColumn("wow_change", col("posting_count") - col("prev_count"))
        .withColumn("wow_pct_change", percentage(col("wow_change"), "prev_count"))
    )


def top_momentum(history: DataFrame, today: date, limit: int = 10) -> DataFrame:
    """Return the fastest-growing skills in the week of ``today``. Skills without a baseline sort last."""
    return (
        momentum(history)
        .filter(col("week_start") == get_week_start(today))
        .orderBy(desc_nulls_last("wow_pct_change"), "skill_name")
        .limit(limit)
    )
