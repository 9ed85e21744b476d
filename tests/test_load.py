"""Tests for warehouse upserts and the operations that depend on them."""

from datetime import date
from decimal import Decimal

import pytest
from hirelake.operators.merge import to_fact_rows, new_companies, postings_overview
from hirelake.operators.quality import QualityRules
from hirelake.plans.load import (
    LOAD_METRICS,
    load,
    load_delivered,
    load_log,
    reload_rejected,
)
from hirelake.schemas import DIM_COMPANY, FEATURE_POSTINGS, LANDED_FILES
from hirelake.sources.tables import read_parquet
from hirelake.sources.warehouse import SUPERSEDED
from hirelake.star import JOB_SKILLS, POSTINGS
from tests.support import (
    DAY_ZERO,
    make_batch,
    day,
    make_df,
    make_raw_file,
    make_star_schema,
    stop,
    values,
)

STORED_TABLES = {
    "dim_company": [{"company_id": 3, "company_name": "Acme", "created_at": day(-400)}],
    "dim_skill": [{"skill_id": 1, "skill_name": "sql", "created_at": day(-400)}],
    "fact_job_posting": [
        {
            "job_id": "untouched",
            "company_id": 9_000,
            "load_date": date(2024, 7, 1),
            "salary_avg": Decimal(5_000),
        },
        {
            "job_id": "reloaded",
            "title": "First title",
            "company_id": 3,
            "salary_min": Decimal(50_000),
            "salary_avg": Decimal(60_000),
            "load_date": date(2024, 8, 1),
        },
    ],
    "bridge_job_skill": [
        {"job_id": "untouched", "skill_id": 1},
        {"job_id": "reloaded", "skill_id": 1},
    ],
}

FEATURE_ROWS = [
    *make_batch(
        "b",
        [
            {
                "job_id": "new",
                "title": "Second title",
                "salary_avg": 1000.005,
                "skills": ["dbt"],
            }
        ],
    ),
    *make_batch(
        "a",
        [
            {
                "job_id": "new",
                "title": "Ünïcode  ",
                "company": " ",
                "posted_at": "2025-01-01T00:00:00.123456Z",
            },
            {
                "job_id": "reloaded",
                "company": " acme ",
                "location": "Pune",
                "skills": ["dbt", "dbt", None],
            },
        ],
    ),
    *make_batch(
        "rejected", [{"company": "Never Seen", "skills": ["cobol"]}, {"title": None}]
    ),
]


def test_load_scans_input_fact_and_bridge_tables_once(
    spark, lake, tmp_path, written_plans
):
    make_df(spark, FEATURE_POSTINGS, FEATURE_ROWS).write.parquet(f"{tmp_path}/input")
    lake.warehouse.seed(make_star_schema(spark, **STORED_TABLES))
    seed_snapshot = lake.warehouse.snapshot()
    load(read_parquet(spark, tmp_path / "input", FEATURE_POSTINGS), lake.warehouse)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    for path in (
        f"{tmp_path}/input",
        *seed_snapshot.folders(POSTINGS),
        *seed_snapshot.folders(JOB_SKILLS),
    ):
        assert sum(path in scan for scan in scans) == 1


def test_compacts_only_month_partitions_with_high_superseded_ratio(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("hirelake.plans.load.FOLD_EVERY", 2)
    month_sizes = {6: 1, 7: 4, 8: 5}
    seed_rows = [
        {"job_id": f"{m}-{n}", "load_date": date(2024, m, 1)}
        for m, size in month_sizes.items()
        for n in range(size)
    ]
    lake.warehouse.seed(make_star_schema(spark, fact_job_posting=seed_rows))
    seed_partitions = lake.warehouse.snapshot().slices(POSTINGS)
    load(
        make_df(
            spark,
            FEATURE_POSTINGS,
            make_batch("file", [{"job_id": f"{month}-0"} for month in month_sizes]),
        ),
        lake.warehouse,
    )

    partitions, superseded = (
        lake.warehouse.snapshot().slices(name) for name in (POSTINGS, SUPERSEDED)
    )
    assert list(partitions) == ["2024-07", "2024-08", "2025-01"] and list(
        superseded
    ) == ["2024-08"]
    assert (
        partitions["2024-07"] != seed_partitions["2024-07"]
        and partitions["2024-08"] == seed_partitions["2024-08"]
    )
    expected = [
        (
            row["job_id"],
            DAY_ZERO.date() if row["job_id"][-1] == "0" else row["load_date"],
        )
        for row in seed_rows
    ]
    assert values(lake.warehouse.star().postings, "job_id", "load_date") == expected


def test_rejected_batches_are_revalidated_when_rules_change(spark, lake):
    rows = make_batch(
        "old",
        [{"job_id": "job", "salary_avg": 1_000}, {"company": None}, {"title": None}],
        day(0),
    )
    rows += make_batch(
        "newer",
        [{"job_id": "job", "salary_avg": 2_000}] * 4 + [{"company": None}],
        day(1),
    )
    features_df = make_df(
        spark, FEATURE_POSTINGS, rows + make_batch("hopeless", [{"title": None}])
    )
    relaxed_rules = QualityRules(required=("job_id", "title"), min_pass_rate=0.6)
    load(features_df, lake.warehouse)
    report = reload_rejected(
        features_df, lake.warehouse, relaxed_rules, date(2025, 2, 1)
    )
    assert values(report, "batch_id", "pass_rate", "loaded") == [
        ("hopeless", 0, 0),
        ("old", 0.6667, 2),
    ]
    assert reload_rejected(
        features_df, lake.warehouse, relaxed_rules, date(2025, 2, 2)
    ).isEmpty()
    assert values(
        postings_overview(lake.warehouse.star()),
        "job_id",
        "company_name",
        "salary_avg",
        "load_date",
    ) == [
        ("job", "Acme", 1_000, date(2025, 2, 1)),
        ("old-1", "Unknown", None, date(2025, 2, 1)),
    ]
    log_rows = values(load_log(lake.warehouse), "batch_id", "inserted", "updated")
    assert log_rows == [("hopeless", 0, 0), ("newer", 1, 3), ("old", 1, 1)]


def test_load_delivered_reports_every_file_and_rejects_type_mismatches(spark, lake):
    valid_record = {
        "title": "Analyst",
        "company": "Beta",
        "skills": ["sql", None],
        "skill_count": 1,
        "work_mode": "remote",
    }
    type_mismatches = [
        {"skills": [1, True]},
        {"skills": "sql"},
        {"work_mode": ["x"]},
        {"skill_count": 1.5},
        {"url": 7},
    ]
    records = [valid_record | {"job_id": "good"}] * 20 + [
        valid_record | {"job_id": "bad"} | override for override in type_mismatches
    ]
    files = [
        make_raw_file(name, file_records) | {"object_key": f"features/{name}"}
        for name, file_records in {"a": records, "b": []}.items()
    ]
    report = load_delivered(make_df(spark, LANDED_FILES, files), lake.warehouse)

    columns = ("total", "invalid", "pass_rate", "accepted", "loaded")
    assert values(report, *columns) == [(0, 0, 1, True, 0), (25, 5, 0.8, True, 20)]
    assert values(report, "errors.problems") == [
        [],
        [[f"{name}_wrong_type" for name in override] for override in type_mismatches],
    ]
    metrics = values(
        lake.warehouse.read(LOAD_METRICS).filter("batch_id = 'features/b'"),
        "metric",
        "value",
    )
    assert metrics == [
        ("dq_invalid_records", 0),
        ("dq_pass_rate", 1),
        ("rows_loaded", 0),
    ]
    assert values(lake.warehouse.star().postings, "job_id", "work_mode") == [
        ("good", "remote")
    ]
    assert values(lake.warehouse.star().skills, "skill_name") == ["sql"]


def test_many_new_companies_get_distinct_ids(spark):
    df = make_df(
        spark,
        FEATURE_POSTINGS,
        make_batch("file", [{"company": f"C{i}"} for i in range(5_000)]),
    )
    assert (
        len(
            set(
                values(
                    new_companies(to_fact_rows(df), make_df(spark, DIM_COMPANY, [])),
                    "company_id",
                )
            )
        )
        == 5_000
    )
