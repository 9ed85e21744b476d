"""Job health queries over metrics and logs."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import alarms, logs
from hirelake.operators.alarms import DEFAULT_ALARMS, AlarmRules
from hirelake.plans import monitoring
from hirelake.sources.scratch import create_work_folder
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table


def error_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-minute windows in which a function had errors or was throttled."""
    return alarms.error_alarms(read_table(spark, folder, "metric_points"))


def latency_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Flag functions whose p99 duration is close to the timeout for three consecutive five-minute windows."""
    return alarms.latency_alarms(read_table(spark, folder, "metric_points"))


def quality_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly windows in which the mean pass rate fell below 80%."""
    return alarms.quality_alarms(read_table(spark, folder, "metric_points"))


def alarm_notifications(
    spark: SparkSession, folder: str, rules: AlarmRules = DEFAULT_ALARMS
) -> DataFrame:
    """Evaluate all alarms and write one notification per alarm episode (consecutive periods in alarm)."""
    store = TableStore(spark, create_work_folder(spark, "notifications"))
    return monitoring.evaluate_alarms(
        read_table(spark, folder, "metric_points"), store, rules
    )


def health_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate metrics into time series for the operations dashboard."""
    return alarms.dashboard_series(read_table(spark, folder, "metric_points"))


def daily_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Check each day against the SLOs: data loaded, quality threshold met and all stages run without errors."""
    return alarms.service_levels(read_table(spark, folder, "metric_points"))


def recent_error_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent error log records."""
    return logs.recent_errors(read_table(spark, folder, "log_lines"))


def pass_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass rate over time from all log records that report one."""
    return logs.pass_rate_history(read_table(spark, folder, "log_lines"))


def stage_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily run counts, failure counts and durations per stage."""
    return logs.stage_runs(read_table(spark, folder, "log_lines"))


def extract_embedded_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the metrics embedded in job logs and write them to a table of metric points."""
    store = TableStore(spark, create_work_folder(spark, "metrics"))
    return monitoring.collect_embedded_metrics(
        read_table(spark, folder, "log_lines"), store
    )
