"""Deduplicate job postings within a time window.

The window starts at the last *retained* occurrence, and a dropped duplicate does not reset it: with 30 days,
occurrences on days 0, 20, 30, 40, 65 and 71 reduce to 0, 40 and 71. Each decision depends on the previous one, so
neither a ``lag`` nor a watermark can express the rule.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from hirelake.functions.times import MICROS_PER_DAY
from hirelake.operators.groups import top_n_per_group
from hirelake.sources.scratch import Materialise, materialise

DEDUP_DAYS = 30

# The columns that identify duplicate postings, in hash order.
FINGERPRINT_COLUMNS = ("title", "company", "location", "job_id")

RECORD_KEY = ["object_key", "record_pos"]
ARRIVAL_ORDER = ["landed_at", *RECORD_KEY]

# Maximum occurrences of one fingerprint processed per pass. The rest are deferred to the next pass.
OCCURRENCES_PER_PASS = 256


def with_fingerprints(postings: DataFrame) -> DataFrame:
    """Add a case-insensitive SHA-256 ``fingerprint`` to each posting. Null fields are hashed as ``none``."""
    fields = [coalesce(name, lit("none")) for name in FINGERPRINT_COLUMNS]
    return postings.withColumn("fingerprint", sha2(lower(concat_ws("|", *fields)), 256))


def deduplicate_occurrences(
    occurrences: DataFrame,
    index: DataFrame,
    days: int = DEDUP_DAYS,
    keep: Materialise = materialise,
    sightings_per_pass: int = OCCURRENCES_PER_PASS,
) -> DataFrame:
    """Return the ``fingerprint`` and arrival columns of retained occurrences, given the ``index`` of earlier runs.

    Each pass processes the earliest ``sightings_per_pass`` occurrences of each fingerprint. Spark applies that
    limit before the shuffle, so a skewed fingerprint with a third of all rows costs no more than any other.
    Fingerprints over the limit resume from their last retained occurrence in another pass, which advances them by
    at least one window: a daily run needs at most two passes, and a backfill one per window.
    """
    pending = occurrences.select("fingerprint", *ARRIVAL_ORDER)
    state = index
    pass_results = []
    while True:
        deduplicated = keep(
            _deduplicate_earliest(pending, state, days, sightings_per_pass)
        )
        pass_results.append(deduplicated.select("fingerprint", inline("kept")))
        state = deduplicated.filter("unfinished").select("fingerprint", "kept_at")
        if state.isEmpty():
            break
        remaining = pending.join(keep(state), "fingerprint").filter(
            is_expired("kept_at", "landed_at", days)
        )
        pending = keep(remaining.drop("kept_at"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, pass_results)


def _deduplicate_earliest(
    pending: DataFrame, state: DataFrame, days: int, limit: int
) -> DataFrame:
    earliest = (
        top_n_per_group(
            pending, ["fingerprint"], [col(name) for name in ARRIVAL_ORDER], limit
        )
        .groupBy("fingerprint")
        .agg(sort_array(collect_list(struct(*ARRIVAL_ORDER))).alias("seen"))
    )

    def last_kept_at(retained: Column) -> Column:
        return coalesce(try_element_at(retained, lit(-1))["landed_at"], "kept_at")

    def append_if_new(acc: Column, occurrence: Column) -> Column:
        is_new = coalesce(
            is_expired(last_kept_at(acc), occurrence["landed_at"], days), lit(True)
        )
        return when(is_new, concat(acc, array(occurrence))).otherwise(acc)

    return (
        earliest.join(state, "fingerprint", "left")
        .withColumn("kept", aggregate("seen", F.slice("seen", 1, 0), append_if_new))
        .select(
            "fingerprint",
            "kept",
            last_kept_at(col("kept")).alias("kept_at"),
            (size("seen") == limit).alias("unfinished"),
        )
    )


def is_expired(kept_at: Column | str, as_of: Column | str, days: int) -> Column:
    """Check whether an entry is more than ``days`` old. An entry of exactly that age has not expired."""
    return unix_micros(as_of) - unix_micros(kept_at) > days * MICROS_PER_DAY


def updated_index(
    index: DataFrame, retained: DataFrame, as_of: Column, days: int = DEDUP_DAYS
) -> DataFrame:
    """Return every index entry after a run: its ``kept_at``, ``outcome`` and whether it is ``live`` at ``as_of``."""
    latest = retained.groupBy("fingerprint").agg(F.max("landed_at").alias("renewed_at"))
    kept_at = coalesce("renewed_at", "kept_at")
    outcome = (
        when(col("kept_at").isNull(), "added")
        .when(col("renewed_at").isNull(), "unchanged")
        .otherwise("renewed")
    )
    return index.join(latest, "fingerprint", "full").select(
        "fingerprint",
        kept_at.alias("kept_at"),
        outcome.alias("outcome"),
        coalesce(~is_expired(kept_at, as_of, days), lit(True)).alias("live"),
    )


def fingerprint_history(occurrences: DataFrame, retained: DataFrame) -> DataFrame:
    """Summarise how often and when each fingerprint was seen and retained."""
    occurrence_stats = occurrences.groupBy("fingerprint").agg(
        count("*").alias("sightings"), F.max("landed_at").alias("last_seen_at")
    )
    retained_stats = retained.groupBy("fingerprint").agg(
        count("*").alias("times_kept"),
        F.min("landed_at").alias("first_kept_at"),
        F.max("landed_at").alias("last_kept_at"),
    )
    return occurrence_stats.join(retained_stats, "fingerprint").select(
        "fingerprint",
        "sightings",
        "times_kept",
        "first_kept_at",
        "last_kept_at",
        "last_seen_at",
    )
