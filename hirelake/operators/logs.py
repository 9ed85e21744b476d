"""Queries over the jobs' structured logs. Lines that are not a single JSON object are skipped.

Lines are projected to a few columns before deduplication, so the raw text is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    flatten,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    to_date,
    transform,
    try_multiply,
    when,
)

from hirelake.functions.evaluation import once
from hirelake.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    member,
    parse_members,
)

ERROR_LEVEL = "ERROR"

# The key that holds the metric definitions in the CloudWatch embedded metric format.
METRIC_METADATA = "_aws"


def _parse_matching_lines(lines: DataFrame, keyword: str) -> DataFrame:
    """Filter to lines that may contain ``keyword``, literally or JSON-escaped, and parse them into ``record``."""
    candidates = lines.filter(
        col("line").contains(keyword) | col("line").contains(r"\u00")
    )
    return candidates.withColumn("record", once(parse_members("line")))


def _field(name: Column | str) -> Column:
    return col("record")[name]


def recent_errors(lines: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest error records, newest first."""
    return (
        _parse_matching_lines(lines, ERROR_LEVEL)
        .select(
            "event_id",
            "logged_at",
            "function_name",
            as_string(_field("level")).alias("level"),
            as_string(_field("stage")).alias("stage"),
            as_number(_field("duration_ms")).alias("duration_ms"),
            as_string(_field("message")).alias("message"),
        )
        .filter(col("level") == ERROR_LEVEL)
        .distinct()
        .orderBy(desc("logged_at"), desc("event_id"))
        .limit(limit)
    )


def pass_rate_history(lines: DataFrame) -> DataFrame:
    """Return all records with a numeric pass rate, newest first."""
    return (
        _parse_matching_lines(lines, "pass_rate")
        .select(
            "event_id",
            "logged_at",
            as_number(_field("pass_rate")).alias("pass_rate"),
            as_integer(_field("invalid")).alias("invalid"),
        )
        .filter(col("pass_rate").isNotNull())
        .distinct()
        .orderBy(desc("logged_at"), desc("event_id"))
    )


def stage_runs(lines: DataFrame) -> DataFrame:
    """Aggregate runs, failures, durations and the last finish time by day and stage. Run counts include failed runs."""
    events = (
        _parse_matching_lines(lines, "stage")
        .select(
            "event_id",
            "logged_at",
            as_string(_field("stage")).alias("stage"),
            as_number(_field("duration_ms")).alias("duration_ms"),
            (as_string(_field("level")) == ERROR_LEVEL).alias("failed"),
        )
        .filter(col("stage").isNotNull())
        .distinct()
    )
    return events.groupBy(to_date("logged_at").alias("log_date"), "stage").agg(
        count("duration_ms").alias("runs"),
        count_if("failed").alias("failures"),
        avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.max(when(col("duration_ms").isNotNull(), col("logged_at"))).alias(
            "last_finished_at"
        ),
    )


def embedded_metrics(lines: DataFrame) -> DataFrame:
    """Extract one data point per event and declared metric with a numeric value, using its first declaration."""
    metadata = _field(METRIC_METADATA)
    micros = try_multiply(as_integer(member(metadata, "Timestamp")), lit(1_000))
    groups = _parse_matching_lines(lines, METRIC_METADATA).select(
        "event_id",
        "record",
        timestamp_micros(micros).alias("ts"),
        posexplode(member(metadata, "CloudWatchMetrics", "array<variant>")).alias(
            "group_pos", "group"
        ),
    )
    declarations = (
        groups.filter(col("ts").isNotNull())
        .select(
            "*",
            posexplode(member("group", "Metrics", "array<variant>")).alias(
                "metric_pos", "declared"
            ),
        )
        .withColumn("metric", as_string(member("declared", "Name")))
        .withColumn("value", as_number(_field(col("metric"))))
    )
    point = struct(
        "ts",
        "value",
        as_string(member("declared", "Unit")).alias("unit"),
        as_string(member("group", "Namespace")).alias("namespace"),
        _dimensions(col("group")).alias("dimensions"),
    )
    return (
        declarations.filter(col("value").isNotNull())
        .select(
            "event_id",
            "metric",
            point.alias("point"),
            struct("group_pos", "metric_pos").alias("position"),
        )
        .groupBy("event_id", "metric")
        .agg(min_by("point", "position").alias("point"))
        .select("event_id", "metric", "point.*")
    )


def _dimensions(group: Column) -> Column:
    """Format the string-valued keys of all the group's dimension sets as ``key=value`` pairs, sorted by key."""
    key_sets = array_compact(member(group, "Dimensions", "array<array<variant>>"))
    keys = sort_array(array_distinct(transform(flatten(key_sets), as_string)))
    return concat_ws(
        ",", transform(keys, lambda key: concat(key, lit("="), as_string(_field(key))))
    )
