"""Edge-case rows added to the generated tables. All are synthetic, and some are intentionally malformed."""

import json
import math
from datetime import date
from decimal import Decimal

from tests.support import make_batch, day, make_raw_file, utc

_RAW_POSTING = {
    "id": 7,
    "title": "Lead",
    "company": "Zeta",
    "description": "SQL and dbt",
    "salary": "90k - 110.5k",
}
_POSTING_WITH_ALIASES = {
    "id": "r",
    "title": "Junior",
    "employer": {"name": "\u2003Ypsilon "},
}


def _landed_file(key: str, body: str | None) -> dict:
    return {"object_key": key, "landed_at": day(3), "body": body}


def _log_line(event_id: int, record: dict | str) -> dict:
    line = record if isinstance(record, str) else json.dumps(record)
    return {
        "event_id": event_id,
        "logged_at": utc("2025-04-21T00:00"),
        "function_name": "loader",
        "line": line,
    }


def _metric_point(
    time: str, metric: str, value: float | None, function_name: str | None = "loader"
) -> dict:
    return {
        "ts": utc(f"2025-04-25T{time}"),
        "metric": metric,
        "value": value,
        "function_name": function_name,
    }


def _search_response(
    response_id: int, term: str, status: int | None, body: str | None
) -> dict:
    search_params = {"search_term": term, "search_location": "a/b~*é c"}
    return {
        "response_id": response_id,
        "run_at": day(0),
        "http_status": status,
        "body": body,
        **search_params,
    }


_CURATED_ROWS = [
    *make_batch(
        "odd/copies",
        [{"skills": ["sql", "sql", None, ""], "company": "\u00a0"}] * 2,
        day(1),
    )
    * 3,
    *make_batch(
        "odd/four-of-five",
        [{"job_id": "twin", "salary_avg": 1000.005}] * 4 + [{"title": ""}],
        day(2),
    ),
    *make_batch(
        "odd/three-of-four", [{"job_id": "held"}] * 3 + [{"company": None}], day(2)
    ),
    *make_batch(
        "odd/same-instant",
        [{"job_id": "twin", "title": "Other", "work_mode": "remote"}],
        day(2),
    ),
    *make_batch(
        "odd/reload",
        [{"job_id": "orphan", "skills": ["brand new"]}, {"job_id": "steady"}],
        day(60),
    ),
    *make_batch(
        "odd/numbers",
        [{"salary_min": math.nan, "salary_max": 5e4}, {"salary_max": math.inf}],
        day(3),
    ),
    *make_batch(
        "odd/long", [{"title": None}] * 60 + [{"posted_at": "2025"}] * 260, day(4)
    ),
    *make_batch(
        "odd/no-such-day",
        [{"month": "02", "day": "30", "posted_at": "2025-01-15T06:00+05:30"}],
    ),
    *make_batch("odd/no-text", [{"title": None, "description": "", "location": None}]),
]

EDGE_CASE_ROWS = {
    "search_responses": [
        _search_response(-1, " twice\t", 200, '[{"id": 1}]'),
        _search_response(-2, "twice", 299, '[\n{"id": 1},\r\n2]'),
        _search_response(-3, "trailing", 200, "[1] and more"),
        _search_response(-4, "redirected", 300, "[1]"),
        _search_response(-5, "silent", None, None),
    ],
    "landed_files": [
        *(
            make_raw_file(
                f"again{day_offset}", [_RAW_POSTING, _RAW_POSTING], day(day_offset)
            )
            for day_offset in (0, 20, 30, 40, 65, 71)
        ),
        *[
            make_raw_file(
                "twice",
                [_POSTING_WITH_ALIASES, _POSTING_WITH_ALIASES | {"id": "s"}],
                query=5,
                count="2",
            )
        ]
        * 2,
        make_raw_file("elements", [None, "text", 3, [], {}]),
        _landed_file("raw/undated.json", '{"records": {"not": "a list"}, "count": 0}'),
        _landed_file(
            "raw/year=2025/month=02/day=30/trailing.json",
            '{"records": [{"id": 1}]} and more',
        ),
        _landed_file(
            "raw/year=2025/month=01/day=18/quoted.json", json.dumps('{"records": []}')
        ),
        _landed_file("raw/year=2025/month=01/day=18/absent.json", None),
        _landed_file("features/cut.json", '{"records": [{"job_id": "1"'),
        _landed_file("features/empty.json", '{"records": []}'),
        _landed_file(
            "features/skills.json",
            '{"records": [{"job_id": "1", "title": "a", "company": "b", "skills": [1]}]}',
        ),
        _landed_file(
            "features/typed.json",
            '{"records": [{"job_id": 1, "salary_min": true, "salary_max": ""}, 2]}',
        ),
    ],
    "processed_postings": _CURATED_ROWS,
    "feature_postings": _CURATED_ROWS,
    "dim_company": [
        {"company_id": company_id, "company_name": "Acme", "created_at": day(-99)}
        for company_id in (-1, 0)
    ],
    "dim_skill": [{"skill_id": 900, "skill_name": "sql", "created_at": day(-99)}],
    "fact_job_posting": [
        {
            "job_id": "orphan",
            "company_id": 10**12,
            "load_date": date(2024, 6, 1),
            "salary_avg": Decimal("1000.50"),
        },
        {
            "job_id": "bare",
            "load_date": date(2024, 12, 29),
            "salary_avg": Decimal("77777.77"),
        },
        {
            "job_id": "steady",
            "load_date": date(2024, 12, 30),
            "experience_level": "unknown",
            "work_mode": "unknown",
            "skill_count": 0,
        },
    ],
    "bridge_job_skill": [
        {"job_id": "orphan", "skill_id": 1},
        {"job_id": "orphan", "skill_id": 5000},
        {"job_id": "twin", "skill_id": 2},
        {"job_id": "odd/copies-0", "skill_id": 900},
        *[{"job_id": "steady", "skill_id": 2}] * 2,
    ],
    "trend_skill_weekly": [
        {"week_start": date(2024, 12, 23), "skill_name": "Lonely", "posting_count": 0},
        {"week_start": date(2024, 1, 1), "skill_name": "Lonely", "posting_count": 16},
    ],
    "log_lines": [
        *[
            _log_line(
                -1, {"level": "ERROR", "stage": 5, "duration_ms": "12", "message": None}
            )
        ]
        * 2,
        _log_line(
            -2,
            r'{"level": "\u0045RROR", "stage": "escaped", "pass_rate": 1, "invalid": 2.5}',
        ),
        _log_line(-3, '{"level": "ERROR", "stage": "trailing"} and more'),
        _log_line(
            -4, {"nested": {"level": "ERROR", "pass_rate": 0.5}, "pass_rate": True}
        ),
        _log_line(
            -5,
            {
                "_aws": {
                    "Timestamp": 1,
                    "CloudWatchMetrics": [
                        "not an entry",
                        {
                            "Dimensions": [["b", "a"], ["a", "n", 1], "c"],
                            "Metrics": [{"Name": "x.y"}, {}],
                        },
                        {
                            "Namespace": "Later",
                            "Metrics": [
                                {"Name": "x.y", "Unit": "Count"},
                                {"Name": "a"},
                            ],
                        },
                    ],
                },
                **{"x.y": 2, "a": "first", "b": "", "c": "unlisted", "n": 3},
            },
        ),
    ],
    "metric_points": [
        *[_metric_point("10:04:59.999999", "Errors", 0.5)] * 2,
        _metric_point("10:05", "Errors", 1),
        _metric_point("10:10", "errors", 1),
        _metric_point("10:10", "Errors", 1, None),
        *(
            _metric_point(f"11:{minute:02d}", "Duration", 170_001)
            for minute in (0, 5, 10, 15, 25, 30)
        ),
        _metric_point("11:20", "Duration", None),
        *(
            _metric_point("12:00", "dq_pass_rate", rate, None)
            for rate in (0.7, 0.9, 0.8)
        ),
    ],
}
