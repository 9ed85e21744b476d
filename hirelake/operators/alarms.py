"""Alarms and dashboard series computed from metric data points. Periods with missing data never trigger an alarm."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from hirelake.functions.times import period_start
from hirelake.operators.groups import exact_quantiles


class Stage(StrEnum):
    """The function names under which the jobs report metrics."""

    INGEST = "ingestor"
    TRANSFORM = "transformer"
    FEATURES = "feature_extractor"
    LOAD = "loader"
    INSIGHTS = "insights"


STAGES = tuple(stage.value for stage in Stage)

# Metric names.
INVOCATIONS = "Invocations"
ERRORS = "Errors"
THROTTLES = "Throttles"
DURATION = "Duration"
PASS_RATE = "dq_pass_rate"
ROWS_LOADED = "rows_loaded"

# Aggregation period in seconds for each dashboard series.
DASHBOARD_PERIODS = {
    INVOCATIONS: 300,
    ERRORS: 300,
    ROWS_LOADED: 86_400,
    PASS_RATE: 3_600,
}

# A floating-point mean depends on summation order, so values within this tolerance count as equal to the threshold.
_MEAN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class AlarmRules:
    """Thresholds and evaluation periods for all alarms."""

    period_seconds: int = 300
    min_errors: float = 1
    duration_quantile: float = 0.99
    max_duration_ms: float = 170_000
    slow_periods: int = 3
    quality_period_seconds: int = 3_600
    min_pass_rate: float = 0.8


DEFAULT_ALARMS = AlarmRules()


def _filter_metric_points(points: DataFrame, *metrics: str) -> DataFrame:
    return points.filter(col("metric").isin(*metrics) & col("value").isNotNull())


def error_totals(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Sum errors and throttles separately into a ``total`` per function and period."""
    return (
        _filter_metric_points(points, ERRORS, THROTTLES)
        .filter(col("function_name").isNotNull())
        .groupBy(
            "function_name",
            "metric",
            period_start("ts", rules.period_seconds).alias("window_start"),
        )
        .agg(F.sum("value").alias("total"))
    )


def has_errors(rules: AlarmRules = DEFAULT_ALARMS) -> Column:
    """Return whether a row of ``error_totals`` breaches the alarm threshold."""
    return col("total") >= rules.min_errors


def error_alarms(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Return the periods in which a function's errors or throttles breached the threshold."""
    return error_totals(points, rules).filter(has_errors(rules))


def pass_rate_means(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Return the data point count and unweighted mean pass rate per period."""
    return (
        _filter_metric_points(points, PASS_RATE)
        .groupBy(period_start("ts", rules.quality_period_seconds).alias("window_start"))
        .agg(count("*").alias("points"), avg("value").alias("avg_pass_rate"))
    )


def has_low_quality(rules: AlarmRules = DEFAULT_ALARMS) -> Column:
    """Return whether a row of ``pass_rate_means`` breaches the alarm threshold."""
    return col("avg_pass_rate") < rules.min_pass_rate - _MEAN_TOLERANCE


def quality_alarms(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Return the periods in which the mean pass rate was below the threshold."""
    return pass_rate_means(points, rules).filter(has_low_quality(rules))


def latency_alarms(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Return the periods that complete ``rules.slow_periods`` consecutive breaches by the exact duration quantile."""
    durations = (
        _filter_metric_points(points, DURATION)
        .filter(col("function_name").isNotNull())
        .withColumn("window_start", period_start("ts", rules.period_seconds))
    )
    quantiles = exact_quantiles(
        durations, ["function_name", "window_start"], "value", rules.duration_quantile
    )
    lookback_window = (
        Window.partitionBy("function_name")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(
            -(rules.slow_periods - 1) * rules.period_seconds, Window.currentRow
        )
    )
    return (
        quantiles.filter(col("quantile") > rules.max_duration_ms)
        .withColumn("breaches", count("*").over(lookback_window))
        .filter(col("breaches") == rules.slow_periods)
        .select(
            "function_name",
            "window_start",
            col("quantile").alias("p99_ms"),
            col("n").alias("points"),
        )
    )


def alarm_episodes(points: DataFrame, rules: AlarmRules = DEFAULT_ALARMS) -> DataFrame:
    """Merge consecutive alarm periods into one row per alarm, function and episode."""

    def to_alarm_periods(
        alarms: DataFrame, alarm_name: Column, period_seconds: int
    ) -> DataFrame:
        return alarms.select(
            alarm_name.alias("alarm"),
            "function_name",
            unix_seconds("window_start").alias("start"),
            lit(period_seconds).cast("bigint").alias("seconds"),
        )

    error_type = when(col("metric") == ERRORS, "errors").otherwise("throttles")
    low_quality = quality_alarms(points, rules).withColumn(
        "function_name", lit(None).cast("string")
    )
    alarm_periods = (
        to_alarm_periods(error_alarms(points, rules), error_type, rules.period_seconds)
        .union(
            to_alarm_periods(
                latency_alarms(points, rules), lit("duration_p99"), rules.period_seconds
            )
        )
        .union(
            to_alarm_periods(
                low_quality, lit("data_quality_low"), rules.quality_period_seconds
            )
        )
    )
    # Gaps and islands: start - row_number * seconds is constant across consecutive periods, identifying the episode.
    row_number = F.row_number().over(
        Window.partitionBy("alarm", "function_name").orderBy("start")
    )
    return (
        alarm_periods.withColumn("spell", col("start") - row_number * col("seconds"))
        .groupBy("alarm", "function_name", "spell")
        .agg(
            timestamp_seconds(F.min("start")).alias("started_at"),
            timestamp_seconds(F.max(col("start") + col("seconds"))).alias("ended_at"),
            count("*").alias("periods"),
        )
        .drop("spell")
    )


def dashboard_series(points: DataFrame) -> DataFrame:
    """Aggregate invocations and errors per function, rows loaded and mean pass rate, each over its own period."""
    metric = col("metric")
    is_per_function = metric.isin(INVOCATIONS, ERRORS)
    period = coalesce(
        *(
            when(
                metric == name,
                struct(
                    period_start("ts", seconds).alias("start"),
                    lit(seconds).alias("length"),
                ),
            )
            for name, seconds in DASHBOARD_PERIODS.items()
        )
    )
    return (
        _filter_metric_points(points, *DASHBOARD_PERIODS)
        .filter(~is_per_function | col("function_name").isNotNull())
        .groupBy(
            "metric",
            when(is_per_function, col("function_name")).alias("function_name"),
            period["start"].alias("window_start"),
            period["length"].alias("period_seconds"),
        )
        .agg(
            when(metric == PASS_RATE, avg("value"))
            .otherwise(F.sum("value"))
            .alias("value")
        )
    )


def service_levels(
    points: DataFrame, stages: Sequence[str] = STAGES, min_pass_rate: float = 0.8
) -> DataFrame:
    """Evaluate the ``fresh``, ``complete`` and ``green`` SLOs for each day, including days without data."""
    metric, value = col("metric"), col("value")
    is_invocation = (metric == INVOCATIONS) & (value > 0)
    run_flags = [
        (count_if(is_invocation & (col("function_name") == stage)) > 0).cast("int")
        for stage in stages
    ]
    daily_metrics = (
        points.filter(value.isNotNull())
        .groupBy(to_date("ts").alias("service_date"))
        .agg(
            F.sum(when(metric == ROWS_LOADED, value)).alias("rows_loaded"),
            F.sum(when(metric == ERRORS, value)).alias("errors"),
            avg(when(metric == PASS_RATE, value)).alias("pass_rate"),
            reduce(add, run_flags).alias("stages_run"),
        )
    )
    date_spine = daily_metrics.agg(
        sequence(F.min("service_date"), F.max("service_date")).alias("dates")
    )
    return (
        date_spine.select(explode("dates").alias("service_date"))
        .join(daily_metrics, "service_date", "left")
        .withColumns(
            {
                name: coalesce(name, lit(0))
                for name in ("rows_loaded", "errors", "stages_run")
            }
        )
        .withColumns(
            {
                "fresh": col("rows_loaded") > 0,
                "complete": (
                    col("pass_rate") >= min_pass_rate - _MEAN_TOLERANCE
                ).eqNullSafe(True),
                "green": (col("stages_run") == len(stages)) & (col("errors") == 0),
            }
        )
    )
