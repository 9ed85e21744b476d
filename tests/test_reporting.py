"""Edge case tests for reports, trends and the daily digest."""

import json
from datetime import date, timedelta
from decimal import Decimal

from hirelake.operators import reports, trends
from tests.support import make_star_from_postings, values

TODAY = date(2025, 1, 15)


def aged(days_ago, *skills, **columns):
    return {"load_date": TODAY - timedelta(days=days_ago), "skills": skills, **columns}


def test_average_salary_avoids_double_rounding(spark):
    salaries = [Decimal("1000.50")] * 29_999 + [Decimal("1000.49")]
    postings_df = make_star_from_postings(
        spark, [aged(0, salary_avg=salary) for salary in salaries]
    ).postings
    assert values(
        reports.salary_by_level_daily(postings_df), "median_salary", "avg_salary"
    ) == [(1001, 1000)]


def test_empty_warehouse_fails_freshness_check(spark):
    assert values(
        reports.warehouse_freshness(make_star_from_postings(spark, []).postings, TODAY)
    ) == [(None, None, False)]
