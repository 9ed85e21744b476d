"""Tests for row-level validation, freshness checks and the batch quality gate."""

import math
from datetime import timedelta

from hirelake.operators import quality
from hirelake.operators.deliveries import DELIVERY_RULES, parse_delivered_features
from hirelake.operators.quality import QualityRules
from hirelake.schemas import FEATURE_POSTINGS, LANDED_FILES
from tests.support import DAY_ZERO, make_batch, to_dicts, make_df, make_raw_file, values


def rows_of(spark, postings):
    return make_df(spark, FEATURE_POSTINGS, make_batch("file", postings))


def test_validation_errors_are_reported_in_fixed_order(spark):
    cases = [
        (
            {
                "salary_min": 1_000,
                "salary_max": 2_000_000,
                "title": " ",
                "posted_at": "never",
            },
            [],
        ),
        (
            {"job_id": None, "title": "", "company": None},
            ["missing_job_id", "missing_title", "missing_company"],
        ),
        ({"salary_min": 120_000, "salary_max": 90_000}, ["min_above_max"]),
        (
            {"salary_min": 5, "salary_max": 10},
            ["salary_min_out_of_bounds", "salary_max_out_of_bounds"],
        ),
        ({"salary_avg": 99_000_000}, ["salary_avg_out_of_bounds"]),
        ({"salary_min": math.nan, "salary_max": 90_000}, ["salary_min_out_of_bounds"]),
    ]
    results = to_dicts(
        quality.validate(rows_of(spark, [posting for posting, _ in cases])).orderBy(
            "record_pos"
        )
    )
    assert [(row["valid"], row["problems"]) for row in results] == [
        (not codes, codes) for _, codes in cases
    ]


def test_quality_rules_are_configurable(spark):
    rules = QualityRules(
        required=["url"], max_salary=10_000, max_age_days=None, min_pass_rate=0.5
    )
    df = rows_of(
        spark,
        [{"url": "u", "title": None, "posted_at": "never"}, {"salary_avg": 20_000}],
    )
    (report,) = to_dicts(quality.quality_reports(df, rules))
    assert (report["accepted"], report["warning_count"]) == (True, 0)
    assert report["errors"] == [
        {
            "record_pos": 1,
            "job_id": "file-1",
            "problems": ["missing_url", "salary_avg_out_of_bounds"],
        }
    ]


def test_age_is_rounded_down_to_whole_days(spark):
    ages = [
        timedelta(0),
        timedelta(days=91, microseconds=-1),
        timedelta(days=91),
        timedelta(seconds=-1),
    ]
    date_strings = [(DAY_ZERO - age).isoformat() for age in ages] + [
        "yesterday",
        "2025-01-15\n",
        "",
        None,
    ]
    postings = [{"posted_at": text} for text in date_strings] + [
        {"posted_at": "yesterday", "title": None}
    ]
    results = to_dicts(
        quality.with_freshness(quality.validate(rows_of(spark, postings))).orderBy(
            "record_pos"
        )
    )
    assert [(row["freshness"], row["age_days"], row["warning"]) for row in results] == [
        ("fresh", 0, False),
        ("fresh", 90, False),
        ("stale", 91, True),
        ("future", -1, True),
        ("unreadable", None, True),
        ("unreadable", None, True),
        ("missing", None, False),
        ("missing", None, False),
        ("unreadable", None, False),
    ]


def test_quality_gate_uses_rounded_pass_rate_per_batch_and_ignores_duplicates(spark):
    def make_rows(batch_id, valid_count, invalid_count):
        return make_batch(
            batch_id, [{}] * valid_count + [{"title": None}] * invalid_count
        )

    invalid_duplicates = make_rows("a", 4, 1)[4:] * 50
    rows = (
        make_rows("a", 4, 1)
        + invalid_duplicates
        + make_rows("b", 3, 1)
        + make_rows("c", 1, 31)
        + make_rows("d", 3203, 801)
    )
    results_df = quality.evaluate_quality_gate(make_df(spark, FEATURE_POSTINGS, rows))
    assert values(results_df, "batch_id", "total", "pass_rate", "accepted") == [
        ("a", 5, 0.8, True),
        ("b", 4, 0.75, False),
        ("c", 32, 0.0312, False),
        ("d", 4004, 0.8, True),
    ]


def test_delivered_rows_with_wrong_json_types_fail_validation(spark):
    valid_record = {
        "job_id": "1",
        "title": "Engineer",
        "company": "Acme",
        "salary_min": 80_000,
        "location": None,
    }
    overrides = [{}, {"salary_avg": "lots"}, {"salary_min": True}, {"job_id": 1}]
    file = make_raw_file(
        "file", [valid_record | override for override in overrides]
    ) | {"object_key": "features/a.json"}
    # The second file is intentionally truncated.
    landed_df = make_df(
        spark,
        LANDED_FILES,
        [file, file | {"object_key": "features/b.json", "body": "{"}],
    )
    results = to_dicts(
        quality.validate(parse_delivered_features(landed_df), DELIVERY_RULES).orderBy(
            "batch_id", "record_pos"
        )
    )
    assert [row["problems"] for row in results] == [
        [],
        ["salary_avg_wrong_type"],
        ["salary_min_wrong_type"],
        ["job_id_wrong_type"],
        ["missing_job_id", "missing_title", "missing_company", "envelope_wrong_type"],
    ]
