"""Streaming aggregation of daily skill demand from feature files arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    to_date,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.quality import DEFAULT_RULES, QualityRules, is_valid
from hirelake.operators.reports import is_remote
from hirelake.schemas import ROW_KEY
from hirelake.sources.store import TableStore
from hirelake.streaming.runner import reading_once, start

COUNTED_ROWS = "counted_rows"
DEMAND = "skill_demand"
DEMAND_COLUMNS = {
    "landed_date": "date",
    "skill": "string",
    "posting_count": "bigint",
    "remote_count": "bigint",
    "avg_salary": "double",
}

# Decimal sums, unlike floating-point sums, do not depend on micro-batch boundaries.
_MONEY_TYPE = "decimal(38,12)"
_RUNNING_TOTALS = ("posting_count", "remote_count", "salaried", "salary_sum")


def start_skill_demand(
    features_df: DataFrame,
    store: TableStore,
    rules: QualityRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``current_demand(store)`` up to date from a stream of feature rows."""
    valid_df = features_df.filter(is_valid(rules)).select(
        *ROW_KEY,
        to_date("landed_at").alias("landed_date"),
        "skills",
        "work_mode",
        "salary_avg"
    )
    return start(
        valid_df,
        reading_once(lambda batch_df: _update_demand_totals(batch_df, store)),
        store.root / "_checkpoint",
        trigger_interval,
    )


def current_demand(store: TableStore) -> DataFrame:
    """Return the count, remote count and average salary of valid postings per landing date and skill."""
    return (
        store.snapshot().read_or_empty(DEMAND, DEMAND_COLUMNS).select(*DEMAND_COLUMNS)
    )


def _update_demand_totals(batch_df: DataFrame, store: TableStore) -> None:
    """Deduplicate a micro-batch against the rows already counted and add it to the running totals.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Counted rows are
    tracked in a table instead, and each micro-batch reads only its own landing dates. That table and the
    totals are committed atomically, which makes retries idempotent.
    """
    with store.transaction() as transaction:
        snapshot, new_df = transaction.base, batch_df.distinct()
        if COUNTED_ROWS in snapshot:
            dates = [
                day for (day,) in batch_df.select("landed_date").distinct().collect()
            ]
            counted_df = snapshot.read(COUNTED_ROWS).filter(
                col("landed_date").isin(dates)
            )
            new_df = new_df.join(counted_df, ROW_KEY, "left_anti")
        totals_df = _aggregate_demand(
            transaction.append(COUNTED_ROWS, new_df.sortWithinPartitions("landed_date"))
        )
        if DEMAND in snapshot:
            combined_df = totals_df.unionByName(
                snapshot.read(DEMAND).drop("avg_salary")
            )
            totals_df = combined_df.groupBy("landed_date", "skill").agg(
                *(F.sum(name).alias(name) for name in _RUNNING_TOTALS)
            )
        avg_salary = try_divide(col("salary_sum").cast("double"), "salaried")
        transaction.replace(DEMAND, totals_df.withColumn("avg_salary", avg_salary))


def _aggregate_demand(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("skill", explode(array_distinct("skills")))
        .filter(col("skill").isNotNull())
        .groupBy("landed_date", "skill")
        .agg(
            count("*").alias("posting_count"),
            count_if(is_remote()).alias("remote_count"),
            count("salary_avg").alias("salaried"),
            F.sum(col("salary_avg").cast(_MONEY_TYPE)).alias("salary_sum"),
        )
    )
