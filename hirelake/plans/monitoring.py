"""Monitoring jobs. They write tables for alerting tools and dashboards, and do not send notifications."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from hirelake.operators.alarms import (
    DEFAULT_ALARMS,
    DURATION,
    ERRORS,
    INVOCATIONS,
    AlarmRules,
    alarm_episodes,
)
from hirelake.operators.logs import embedded_metrics
from hirelake.plans.load import LOAD_METRICS
from hirelake.schemas import METRIC_POINTS, to_ddl
from hirelake.sources.lake import Lake
from hirelake.sources.store import TableStore
from hirelake.sources.tables import literal_table

logger = logging.getLogger(__name__)

NOTIFICATIONS = "alarm_notifications"
EMBEDDED_METRICS = "embedded_metrics"


@contextmanager
def recorded_run(lake: Lake, job: str) -> Iterator[None]:
    """Record invocation, error and duration metrics for the job run inside the ``with`` block."""
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    errors = 1
    try:
        yield
        errors = 0
    finally:
        elapsed_ms = (time.monotonic() - timer_start) * 1_000
        metrics = [
            (INVOCATIONS, 1, "Count"),
            (ERRORS, errors, "Count"),
            (DURATION, elapsed_ms, "Milliseconds"),
        ]
        try:
            metrics_df = literal_table(
                lake.spark,
                METRIC_POINTS,
                [(started_at, *metric, job) for metric in metrics],
            )
            metrics_df.write.parquet(lake.run_metrics.unique_child().path)
        except Exception:
            # A monitoring error must not fail a successful job or mask a failed job's exception.
            logger.exception("could not record the run of %s", job)


def lake_metrics(lake: Lake) -> DataFrame:
    """Return the union of the lake's job run metrics and per-file load metrics."""
    reader = lake.spark.read.schema(to_ddl(METRIC_POINTS)).option(
        "recursiveFileLookup", True
    )
    load_metrics_df = (
        lake.warehouse.snapshot()
        .read_or_empty(LOAD_METRICS, METRIC_POINTS)
        .drop("batch_id")
    )
    return reader.parquet(lake.run_metrics.make_folder().path).unionByName(
        load_metrics_df, allowMissingColumns=True
    )


def evaluate_alarms(
    metrics_df: DataFrame, store: TableStore, rules: AlarmRules = DEFAULT_ALARMS
) -> DataFrame:
    """Write and return one notification per alarm episode (consecutive periods in alarm).

    The table is overwritten rather than appended to, because late-arriving data can extend, merge or remove episodes.
    """
    with store.transaction() as transaction:
        return transaction.replace(NOTIFICATIONS, alarm_episodes(metrics_df, rules))


def collect_embedded_metrics(logs_df: DataFrame, store: TableStore) -> DataFrame:
    """Append embedded metrics from log events not yet in the store, and return the full metrics table."""
    with store.transaction() as transaction:
        new_metrics_df = transaction.base.unlisted(
            embedded_metrics(logs_df), EMBEDDED_METRICS, "event_id"
        )
        transaction.append(EMBEDDED_METRICS, new_metrics_df)
    return transaction.pending.read(EMBEDDED_METRICS)
