"""Tests for alarm intervals and the persisted monitoring tables."""

import json
from datetime import timedelta

from hirelake.operators.alarms import AlarmRules, service_levels
from hirelake.plans.monitoring import (
    NOTIFICATIONS,
    collect_embedded_metrics,
    evaluate_alarms,
)
from hirelake.schemas import LOG_LINES, METRIC_POINTS
from tests.support import DAY_ZERO, make_df, values


def minute(offset):
    return DAY_ZERO + timedelta(minutes=offset)


def test_late_metric_point_merges_alarm_intervals_with_custom_rules(spark, store):
    def make_points(metric, value, *minutes):
        return [
            {
                "ts": minute(offset),
                "metric": metric,
                "value": value,
                "function_name": "loader",
            }
            for offset in minutes
        ]

    rules = AlarmRules(
        period_seconds=60, min_errors=2, max_duration_ms=10, slow_periods=2
    )
    initial_points = (
        make_points("Errors", 2, 0, 2)
        + make_points("Errors", 1, 1)
        + make_points("Duration", 11, 0, 1, 2, 4)
    )
    duration_alarm = ("duration_p99", "loader", minute(1), minute(3), 2)
    assert values(
        evaluate_alarms(make_df(spark, METRIC_POINTS, initial_points), store, rules)
    ) == [
        duration_alarm,
        ("errors", "loader", minute(0), minute(1), 1),
        ("errors", "loader", minute(2), minute(3), 1),
    ]
    evaluate_alarms(
        make_df(spark, METRIC_POINTS, initial_points + make_points("Errors", 1, 1)),
        store,
        rules,
    )
    assert values(store.read(NOTIFICATIONS)) == [
        duration_alarm,
        ("errors", "loader", minute(0), minute(3), 3),
    ]


def test_collect_embedded_metrics_deduplicates_overlapping_logs(spark, store):
    record = {
        "_aws": {
            "Timestamp": 0,
            "CloudWatchMetrics": [{"Metrics": [{"Name": "rows"}]}],
        },
        "rows": 5,
    }
    for event_ids in ([1, 2], [2, 3]):
        logs_df = make_df(
            spark,
            LOG_LINES,
            [
                {"event_id": event_id, "line": json.dumps(record)}
                for event_id in event_ids
            ],
        )
        metrics_df = collect_embedded_metrics(logs_df, store)
    assert values(metrics_df, "event_id") == [1, 2, 3]


def test_service_levels_is_empty_without_metric_points(spark):
    assert service_levels(make_df(spark, METRIC_POINTS, [])).isEmpty()
