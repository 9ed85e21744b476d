"""Test reports and audits against hand-computed results, covering ties, nulls, half-up rounding and orphaned keys."""

import json
from datetime import date
from decimal import Decimal

import pytest

from hirelake.operators import (
    alarms,
    envelopes,
    lake_reports,
    logs,
    quality,
    reports,
    skill_sets,
    trends,
)
from hirelake.schemas import (
    FEATURE_POSTINGS,
    LANDED_FILES,
    LOG_LINES,
    METRIC_POINTS,
    TREND_SKILL_WEEKLY,
)
from hirelake.star import join_skill_names
from tests.support import (
    make_batch,
    day,
    to_dicts,
    make_df,
    make_raw_file,
    make_star_schema,
    utc,
    values,
)

OCTOBER = date(2024, 10, 5)
NOVEMBER = date(2024, 11, 5)
JANUARY = date(2025, 1, 5)

FACT_COLUMNS = (
    "job_id",
    "company_id",
    "load_date",
    "experience_level",
    "work_mode",
    "skill_count",
    "salary_avg",
)
FACT_ROWS = [
    ("a", 1, OCTOBER, "senior", "remote", 2, Decimal(1_000)),
    ("b", 2, NOVEMBER, "senior", "hybrid", 2, Decimal(1_001)),
    ("c", 1, NOVEMBER, None, "remote", 1, Decimal(3_001)),
    ("d", 99, NOVEMBER, "senior", None, 1, None),
    ("e", None, NOVEMBER, "Senior", "Remote", 1, None),
    ("f", 3, JANUARY, "mid", "remote", None, None),
]
# Company 99, skill 9 and job "gone" are orphaned foreign keys.
COMPANY_IDS = {"beta": 1, "Beta": 2, "Ceres": 3}
SKILL_IDS = {"sql": 1, "dbt": 2, "SQL": 3}
JOB_SKILL_IDS = {
    "a": [1, 2],
    "b": [1, 2],
    "c": [3],
    "d": [1, 9],
    "e": [3],
    "f": [2],
    "gone": [1, 2, 3],
}


def df_from_tuples(spark, schema, columns, rows):
    return make_df(spark, schema, (dict(zip(columns, row)) for row in rows))


def to_tuples(df):
    return [tuple(row.values()) for row in to_dicts(df)]


@pytest.fixture(scope="module")
def star(spark):
    return make_star_schema(
        spark,
        dim_company=[
            {"company_id": company_id, "company_name": name}
            for name, company_id in COMPANY_IDS.items()
        ],
        dim_skill=[
            {"skill_id": skill_id, "skill_name": name}
            for name, skill_id in SKILL_IDS.items()
        ],
        fact_job_posting=[dict(zip(FACT_COLUMNS, row)) for row in FACT_ROWS],
        bridge_job_skill=[
            {"job_id": job_id, "skill_id": skill_id}
            for job_id, ids in JOB_SKILL_IDS.items()
            for skill_id in ids
        ],
    )


def test_skill_reports(star):
    assert to_tuples(reports.top_skills(star)) == [("dbt", 3), ("sql", 3), ("SQL", 2)]
    assert to_tuples(reports.highest_paying_skills(star, min_postings=2)) == [
        ("dbt", 1_001, 2),
        ("sql", 1_001, 2),
    ]
    pairs_df = skill_sets.cooccurrence(
        join_skill_names(star.links, star.skills), limit=2
    )
    assert to_tuples(pairs_df) == [("dbt", "sql", 3), ("SQL", "dbt", 1)]


def test_work_mode_by_skill_compares_only_to_previous_calendar_month(star):
    assert values(reports.work_mode_by_skill(star)) == [
        (date(2024, 10, 1), "dbt", 1, 0, 0, 0, 100, None),
        (date(2024, 10, 1), "sql", 1, 0, 0, 0, 100, None),
        (date(2024, 11, 1), "SQL", 1, 0, 0, 1, 50, None),
        (date(2024, 11, 1), "dbt", 0, 1, 0, 0, 0, 100),
        (date(2024, 11, 1), "sql", 0, 1, 0, 1, 0, 100),
        (date(2025, 1, 1), "dbt", 1, 0, 0, 0, 100, None),
    ]


def test_posting_reports(star):
    assert to_tuples(reports.median_salary_by_level(star.postings)) == [
        (None, 3_001, 1),
        ("senior", 1_000.5, 2),
    ]
    expected_shares = [
        ("remote", 3, 50),
        (None, 1, 16.7),
        ("Remote", 1, 16.7),
        ("hybrid", 1, 16.7),
    ]
    assert to_tuples(reports.work_mode_share(star.postings)) == expected_shares
    assert to_tuples(reports.daily_load_volume(star.postings, 2)) == [
        (JANUARY, 1, 1, None),
        (NOVEMBER, 4, 3, 1.3),
    ]
    assert values(reports.running_total_jobs(star.postings)) == [
        (OCTOBER, 1, 1),
        (NOVEMBER, 4, 5),
        (JANUARY, 1, 6),
    ]


def test_employer_reports(star):
    assert to_tuples(reports.top_senior_employers(star.postings, star.companies)) == [
        ("Beta", 1),
        ("beta", 1),
    ]
    assert to_tuples(reports.top_hiring_companies(star.postings, star.companies)) == [
        ("beta", 2, 2_001, NOVEMBER),
        ("Beta", 1, 1_001, NOVEMBER),
        ("Ceres", 1, None, JANUARY),
    ]


def test_lake_reports_count_all_rows_by_partition(spark):
    columns = (
        "year",
        "month",
        "day",
        "company",
        "experience_level",
        "work_mode",
        "salary_avg",
        "skills",
    )
    rows = [
        ("2025", "01", "31", "Beta", None, "remote", 2.0, ["sql", "sql", None]),
        ("2025", "01", "31", "", None, None, 3.0, ["dbt", "Sql"]),
        ("2025", "01", "31", "Beta", "unknown", None, -0.5, None),
        ("2025", "02", "01", None, "mid", "remote", None, ["dbt", "dbt"]),
    ]
    features_df = df_from_tuples(spark, FEATURE_POSTINGS, columns, rows)
    assert to_tuples(
        lake_reports.top_skills_of_month(features_df, 2025, 1, limit=2)
    ) == [("sql", 2), ("Sql", 1)]
    assert to_tuples(lake_reports.mean_salary_by_level(features_df)) == [
        (None, 3, 2),
        ("unknown", -1, 1),
    ]
    assert to_tuples(lake_reports.daily_volume(features_df)) == [
        ("2025", "02", "01", 1, 0),
        ("2025", "01", "31", 3, 2),
    ]
    assert to_tuples(lake_reports.work_mode_counts(features_df)) == [
        (None, 2),
        ("remote", 2),
    ]


def test_momentum_skips_missing_weeks_and_pct_change_is_null_for_zero_or_missing_baseline(
    spark,
):
    earliest_week = date(2024, 6, 3)
    previous_week = date(2024, 12, 16)
    current_week = date(2024, 12, 23)
    rows = [
        (earliest_week, "falling", 16),
        (previous_week, "rising", 16),
        (previous_week, "from zero", 0),
    ]
    rows += [
        (current_week, "falling", 15),
        (current_week, "rising", 17),
        (current_week, "from zero", 4),
        (current_week, "a", 1),
    ]
    history_df = df_from_tuples(spark, TREND_SKILL_WEEKLY, TREND_SKILL_WEEKLY, rows)
    assert values(trends.momentum(history_df))[1] == (
        "falling",
        earliest_week,
        16,
        None,
        None,
        None,
    )
    assert to_tuples(trends.top_momentum(history_df, date(2024, 12, 29))) == [
        ("rising", current_week, 17, 16, 1, 6.3),
        ("falling", current_week, 15, 16, -1, -6.3),
        ("a", current_week, 1, None, None, None),
        ("from zero", current_week, 4, 0, 4, None),
    ]


def test_dashboard_series_uses_per_metric_aggregation_period(spark):
    points = [
        *[("10:04:59", "Errors", 1.0, "loader")] * 2,
        ("10:05:00", "Errors", 0.0, "loader"),
        ("10:05:00", "Invocations", 1.0, None),
        ("10:05:00", "Invocations", None, "loader"),
        ("10:00:00", "dq_pass_rate", 0.5, None),
        ("10:59:59", "dq_pass_rate", 1.0, "loader"),
        ("23:59:59", "rows_loaded", 7.0, None),
    ]
    rows = [(utc(f"2025-04-01T{time}"), *rest) for time, *rest in points]
    series_df = alarms.dashboard_series(
        df_from_tuples(
            spark, METRIC_POINTS, ("ts", "metric", "value", "function_name"), rows
        )
    )
    assert values(series_df) == [
        ("Errors", "loader", utc("2025-04-01T10:00"), 300, 2),
        ("Errors", "loader", utc("2025-04-01T10:05"), 300, 0),
        ("dq_pass_rate", None, utc("2025-04-01T10:00"), 3_600, 0.75),
        ("rows_loaded", None, utc("2025-04-01T00:00"), 86_400, 7),
    ]


def test_log_reports_ignore_nested_and_wrongly_typed_fields(spark):
    records = [
        {"stage": "load", "duration_ms": 10, "pass_rate": 0.5, "invalid": 3},
        {
            "stage": "load",
            "duration_ms": 15,
            "level": "ERROR",
            "pass_rate": 1,
            "invalid": "0",
        },
        {"stage": "load", "duration_ms": "99", "level": "error", "pass_rate": "0.9"},
        {
            "stage": "Load",
            "level": "ERROR",
            "context": {"pass_rate": 0.1, "duration_ms": 5},
        },
    ]
    rows = [
        (i, day(i / 24), "loader", json.dumps(record))
        for i, record in enumerate(records)
    ]
    logs_df = df_from_tuples(
        spark,
        LOG_LINES,
        LOG_LINES,
        [*rows, rows[0], (9, day(0), "loader", "stage and pass_rate")],
    )
    assert to_tuples(logs.pass_rate_history(logs_df)) == [
        (1, day(1 / 24), 1, None),
        (0, day(0), 0.5, 3),
    ]
    assert to_tuples(logs.recent_errors(logs_df)) == [
        (3, day(3 / 24), "loader", "ERROR", "Load", None, None),
        (1, day(1 / 24), "loader", "ERROR", "load", 15, None),
    ]
    assert values(logs.stage_runs(logs_df)) == [
        (day(0).date(), "Load", 0, 1, None, None, None),
        (day(0).date(), "load", 2, 1, 12.5, 15, day(1 / 24)),
    ]


def test_schema_drift_reports_share_of_daily_json_objects(spark):
    raw_file = make_raw_file(
        "first", [{"id": 1}, {"id": "1", "pay": None}, {}, {}, "no object"], day(0)
    )
    records_df = envelopes.extract_records(
        make_df(
            spark,
            LANDED_FILES,
            [raw_file, raw_file, make_raw_file("next", [{"id": 2.5}], day(1))],
        )
    )
    assert values(envelopes.schema_drift(records_df, ["id"])) == [
        (day(0).date(), "id", "number", 1, 0.25, True, day(0).date()),
        (day(0).date(), "id", "string", 1, 0.25, True, day(0).date()),
        (day(0).date(), "pay", "null", 1, 0.25, False, day(0).date()),
        (day(1).date(), "id", "number", 1, 1, True, day(0).date()),
    ]


def test_quality_issues_are_counted_by_week_and_source(spark):
    accepted_batch = make_batch(
        "accepted", [{"source": "board"}] * 4 + [{"source": "board", "title": ""}]
    )
    rejected_batch = make_batch(
        "rejected",
        [{"source": "board", "title": None, "company": None}] * 3
        + [{"salary_min": 999.0}],
    )
    assert values(
        quality.problems_by_source(
            make_df(spark, FEATURE_POSTINGS, accepted_batch * 2 + rejected_batch)
        )
    ) == [
        (date(2025, 1, 13), None, "salary_min_out_of_bounds", 1, 1, 1, 1, 1),
        (date(2025, 1, 13), "board", "missing_company", 3, 8, 0.375, 1, 1),
        (date(2025, 1, 13), "board", "missing_title", 4, 8, 0.5, 2, 1),
    ]
