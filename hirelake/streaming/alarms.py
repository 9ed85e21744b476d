"""Streaming queries that maintain alarm tables from metric points arriving in any order.

Spark's state store holds one aggregate row per window and series, regardless of the number of points. Every late
point must count, so state never expires and is kept in RocksDB on executor disks rather than on the heap. Each
micro-batch emits the windows it updated, which are upserted into the stored table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import alarms
from hirelake.operators.alarms import DEFAULT_ALARMS, AlarmRules
from hirelake.session import settings
from hirelake.sources.store import TableStore
from hirelake.streaming.runner import start

ALARMS = "alarms"
ERROR_ALARM = {
    "function_name": "string",
    "metric": "string",
    "window_start": "timestamp",
    "total": "double",
}
QUALITY_ALARM = {
    "window_start": "timestamp",
    "points": "bigint",
    "avg_pass_rate": "double",
}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    # Points are partially aggregated before the shuffle, so more partitions only add state files.
    "spark.sql.shuffle.partitions": 4,
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's changes instead of a full state snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_error_alarms(
    metrics_df: DataFrame,
    store: TableStore,
    rules: AlarmRules = DEFAULT_ALARMS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the store's table of error and throttle alarms."""
    key_cols = ["function_name", "metric", "window_start"]
    return _start_alarm_query(
        alarms.error_totals(metrics_df, rules),
        key_cols,
        alarms.has_errors(rules),
        store,
        trigger_interval,
    )


def start_quality_alarms(
    metrics_df: DataFrame,
    store: TableStore,
    rules: AlarmRules = DEFAULT_ALARMS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the store's table of pass-rate alarms. Late data can retract an alarm."""
    return _start_alarm_query(
        alarms.pass_rate_means(metrics_df, rules),
        ["window_start"],
        alarms.has_low_quality(rules),
        store,
        trigger_interval,
    )


def current_error_alarms(store: TableStore) -> DataFrame:
    """Return the error and throttle alarms as of the latest micro-batch."""
    return store.snapshot().read_or_empty(ALARMS, ERROR_ALARM)


def current_quality_alarms(store: TableStore) -> DataFrame:
    """Return the pass-rate alarms as of the latest micro-batch."""
    return store.snapshot().read_or_empty(ALARMS, QUALITY_ALARM)


def _start_alarm_query(
    windowed_df: DataFrame,
    key_cols: Sequence[str],
    alarm_condition: Column,
    store: TableStore,
    trigger_interval: str | None,
) -> StreamingQuery:
    def upsert_alarms(updates_df: DataFrame) -> None:
        with store.transaction() as transaction:
            transaction.replace(
                ALARMS,
                transaction.base.overlaid(updates_df, ALARMS, *key_cols).filter(
                    alarm_condition
                ),
            )

    with settings(windowed_df.sparkSession, STATE_SETTINGS):
        return start(
            windowed_df,
            upsert_alarms,
            store.root / "_checkpoint",
            trigger_interval,
            output_mode="update",
        )
