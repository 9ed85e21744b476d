"""Tests for normalising raw records into postings: field mapping, cleaning, and salary and date parsing."""

import json

import pytest

from hirelake.operators.envelopes import describe_envelopes, extract_records
from hirelake.operators.normalise import normalise
from hirelake.schemas import LANDED_FILES
from tests.support import DAY_ZERO, to_dicts, make_df, make_raw_file

SALARY_CASES = {
    "$80,000 – $100,000": (80_000, 100_000, 90_000),
    "$80,000 - $100,000": (80_000, 100_000, 90_000),
    "80000-100000": (80_000, 100_000, 90_000),
    "$80k-$100k": (80_000, 100_000, 90_000),
    "80k for 40hrs/week": (80_000, 80_000, 80_000),
    "$1.2M": (1_200_000, 1_200_000, 1_200_000),
    "10k": (10_000, 10_000, 10_000),
    "$50K": (50_000, 50_000, 50_000),
    "70\u00a0k": (70_000, 70_000, 70_000),
    "80k-100k": (80_000, 80_000, 80_000),
    "80000 -100000": (80_000, 80_000, 80_000),
    "80-100k": (100_000, 100_000, 100_000),
    "$90,000 + 401k": (90_000, 401_000, 245_500),
    "$5,000 monthly": (5e9, 5e9, 5e9),
    "12,00,000": (1_200_000, 1_200_000, 1_200_000),
    "1000.25 to 2000": (1000.25, 2000, round(1500.125, 2)),
    "1002.67 to 1002.68": (1002.67, 1002.68, round((1002.67 + 1002.68) / 2, 2)),
    "9" * 400: (float("inf"),) * 3,
    95_000: (95_000, 95_000, 95_000),
    **dict.fromkeys(
        ["-100000", "5+ years, 40 hrs/week", "$45/hr", "Competitive", "", None],
        (None,) * 3,
    ),
}

DATE_CASES = {
    "2025-01-15T06:00:00Z": "2025-01-15T06:00:00+00:00",
    "2025-01-15T06:00:00+05:30": "2025-01-15T00:30:00+00:00",
    "2025-01-15T06:00-0330": "2025-01-15T09:30:00+00:00",
    "2025-01-15T06:00-00:30": "2025-01-15T06:30:00+00:00",
    "2025-01-15T06:00Z": "2025-01-15T06:00:00+00:00",
    "2025-01-15T23:00:00+23:00": "2025-01-15T00:00:00+00:00",
    "2025-01-15 06:00:00.1234567": "2025-01-15T06:00:00.123456+00:00",
    "2020-W53-7": "2021-01-03T00:00:00+00:00",
    "1500-03-01": "1500-03-01T00:00:00+00:00",
    1736922600: "2025-01-15T06:30:00+00:00",
    1736922600.25: "2025-01-15T06:30:00.250000+00:00",
    -1.5: "1969-12-31T23:59:58.500000+00:00",
    1736922600000: "1736922600000",
    **dict.fromkeys(
        [
            "2025-01-15",
            " 2025-01-15\n",
            "2025/01/15",
            "2025-1-15",
            "20250115",
            "2025-W03-3",
        ],
        "2025-01-15T00:00:00+00:00",
    ),
    **{
        text: text
        for text in [
            "yesterday",
            "2025",
            "2025-01",
            "06:00:00",
            "2025-02-30",
            "2025-W53-1",
            "2025/01-15",
        ]
        + [
            "1736922600",
            "0000-01-01",
            "2025-01-15T24:00:00",
            "2025-01-15T06:00:00+24:00",
        ]
    },
    **dict.fromkeys([None, "", " ", 0], None),
}


def postings(spark, records, fallbacks=None, **envelope):
    landed_df = make_df(
        spark, LANDED_FILES, [make_raw_file("file", records, **envelope)]
    )
    return to_dicts(
        normalise(extract_records(landed_df), fallbacks).orderBy("record_pos")
    )


def test_parses_salaries(spark):
    rows = postings(spark, [{"salary": text} for text in SALARY_CASES])
    assert {
        text: (row["salary_min"], row["salary_max"], row["salary_avg"])
        for text, row in zip(SALARY_CASES, rows)
    } == SALARY_CASES


def test_normalises_dates_to_utc_and_preserves_unparseable_values(spark):
    rows = postings(spark, [{"postedAt": value} for value in DATE_CASES])
    assert {
        value: row["posted_at"] for value, row in zip(DATE_CASES, rows)
    } == DATE_CASES


def test_falls_back_to_second_key_only_when_first_value_is_falsy(spark):
    falsy_values = [None, "", 0, 0.0, False, [], {}]
    truthy_cases = {
        "0": "0",
        "false": "false",
        "[]": "[]",
        12: "12",
        "\t A b\u00a0": "A b",
        "  ": None,
    }
    rows = postings(
        spark,
        [
            {"id": raw_id, "jobId": "second"}
            for raw_id in [*falsy_values, *truthy_cases]
        ],
    )
    assert [row["job_id"] for row in rows] == ["second"] * len(falsy_values) + list(
        truthy_cases.values()
    )


def test_source_defaults_only_when_key_is_absent(spark):
    rows = postings(
        spark,
        [{}, "not an object", {"Source": "x"}, {"source": None}, {"source": " x "}],
        query=" q ",
    )
    assert [row["source"] for row in rows] == ["apify", "apify", "apify", None, "x"]
    assert {row["search_query"] for row in rows} == {" q "}


def test_fallback_path_fills_only_missing_values_and_only_with_strings(spark):
    names = [("Own", "Other"), (" ", " Other "), (None, 5)]
    records = [
        {"company": primary, "employer": {"name": fallback}}
        for primary, fallback in names
    ]
    rows = postings(spark, records, {"company": "employer.name"})
    assert [row["company"] for row in rows] == ["Own", "Other", None]
    with pytest.raises(ValueError, match="employer"):
        postings(spark, records, {"employer": "name"})


def test_envelope_must_be_a_single_json_object(spark):
    # Synthetic file bodies, most of them intentionally malformed.
    well_formed = [
        "{}",
        ' \n{\n"records": []\n}\n',
        '{"count": 1, "count": 2}',
        '{"records": 5}',
    ]
    malformed = [
        None,
        "",
        "[]",
        "null",
        json.dumps("{}"),
        '{"records": [',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},",
    ]
    files = [
        {"object_key": f"raw/{i:02d}", "landed_at": DAY_ZERO, "body": body}
        for i, body in enumerate(well_formed + malformed)
    ]
    rows = to_dicts(
        describe_envelopes(make_df(spark, LANDED_FILES, files)).orderBy("object_key")
    )
    assert [row["malformed"] for row in rows] == [False] * len(well_formed) + [
        True
    ] * len(malformed)
    assert rows[2]["declared_count"] == 2
