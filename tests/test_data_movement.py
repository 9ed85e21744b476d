"""Tests for shuffle and broadcast behaviour, using Spark's physical plans and metrics."""

import re
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from hirelake.operators.lookups import MAX_IN_LIST_KEYS
from hirelake.operators.merge import postings_overview
from hirelake.operators.quality import DEFAULT_RULES
from hirelake.plans.lifecycle import compact_features
from hirelake.plans.load import (
    QUALITY_REPORTS,
    QUALITY_REPORT_SCHEMA,
    load,
    load_log,
    reload_rejected,
)
from hirelake.queries.loads import _split_into_two_runs
from hirelake.schemas import DAY_PARTITION, FEATURE_POSTINGS, PROCESSED_POSTINGS
from hirelake.session import setting
from hirelake.sources.scratch import materialise
from hirelake.sources.warehouse import Warehouse, read_current_postings, mark_superseded
from tests.support import (
    make_batch,
    day,
    make_df,
    get_physical_plan,
    make_star_schema,
    values,
)
from tests.test_pruning import executed_nodes

NO_BROADCASTS = ("spark.sql.autoBroadcastJoinThreshold", -1)
EXCHANGE_ROW_METRICS = {
    "Exchange": "shuffleRecordsWritten",
    "BroadcastExchange": "numOutputRows",
}


@contextmanager
def counting_moves():
    """Yield a function that counts shuffled and broadcast rows, optionally only those with a given column.

    Each written DataFrame is executed one extra time to collect its metrics.
    """
    exchanges = []
    original_write = ClassicDataFrame.write.fget

    def write(df):
        df._jdf.collect()
        for node in executed_nodes(df._jdf.queryExecution().executedPlan()):
            if metric := EXCHANGE_ROW_METRICS.get(node.nodeName()):
                exchanges.append(
                    (node.schema().toDDL(), node.metrics().apply(metric).value())
                )
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(write)):
        yield lambda column="": sum(
            row_count for schema_ddl, row_count in exchanges if column in schema_ddl
        )


@pytest.fixture(scope="module")
def increment(spark, tmp_path_factory):
    """Load two rows into a warehouse seeded with many postings and companies and one superseded row."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    ids = range(3_000)
    companies = [{"company_id": n, "company_name": f"C{n}"} for n in ids]
    postings = [
        {"job_id": str(n), "company_id": n, "load_date": date(2024, 7, 1)} for n in ids
    ]
    warehouse.seed(
        make_star_schema(spark, dim_company=companies, fact_job_posting=postings)
    )
    with warehouse.transaction() as transaction:
        mark_superseded(
            transaction, read_current_postings(transaction.base).filter("job_id = '0'")
        )
    before = warehouse.snapshot()
    rows = make_batch("file", [{"job_id": "1"}, {"job_id": "new", "company": "C7"}])
    with setting(spark, *NO_BROADCASTS), counting_moves() as count_exchanged:
        load(make_df(spark, FEATURE_POSTINGS, rows), warehouse)
    return SimpleNamespace(warehouse=warehouse, before=before, moved=count_exchanged)


def test_incremental_load_does_not_shuffle_or_broadcast_existing_postings_or_companies(
    increment,
):
    assert increment.moved() < 300
    star = increment.warehouse.star()
    assert values(
        star.postings.filter("load_date > '2025-01-01'"), "job_id", "company_id"
    ) == [("1", 1), ("new", 7)]
    assert values(star.companies.filter("company_id >= 3000"), "company_name") == [
        "Acme"
    ]


def broadcast_join_keys(plans):
    """Return the first join key of each broadcast hash join in the given plans."""
    return {
        key for plan in plans for key in re.findall(r"BroadcastHashJoin \[(\w+)#", plan)
    }


def test_load_does_not_broadcast_small_fact_or_bridge_tables(
    spark, lake, written_plans
):
    seed_tables = {
        "dim_skill": [{"skill_id": 1, "skill_name": "sql"}],
        "fact_job_posting": [{"job_id": "old", "load_date": date(2024, 7, 1)}],
        "bridge_job_skill": [{"job_id": "old", "skill_id": 1}],
    }
    lake.warehouse.seed(make_star_schema(spark, **seed_tables))
    load(
        make_df(
            spark,
            FEATURE_POSTINGS,
            make_batch("file", [{"job_id": "old", "skills": ["sql"]}]),
        ),
        lake.warehouse,
    )
    assert "skill_name" in broadcast_join_keys(
        written_plans
    ) and "job_id" not in broadcast_join_keys(written_plans)


def test_pending_batch_lookup_does_not_broadcast_stage_log(spark, store):
    store.create_if_missing("log", spark.range(3).toDF("batch_id"))
    pending_df = store.snapshot().unlisted(
        spark.range(5).toDF("batch_id"), "log", "batch_id"
    )
    assert values(pending_df, "batch_id") == [
        3,
        4,
    ] and "Broadcast" not in get_physical_plan(pending_df)


def test_reload_shuffles_only_rejected_batches(spark, lake, monkeypatch):
    reports = [
        {"batch_id": "good", "accepted": True},
        {"batch_id": "bad", "accepted": False},
    ]
    lake.warehouse.create_if_missing(
        QUALITY_REPORTS, make_df(spark, QUALITY_REPORT_SCHEMA, reports)
    )
    features_df = make_df(
        spark,
        FEATURE_POSTINGS,
        make_batch("good", [{}] * 500) + make_batch("bad", [{}] * 2),
    )
    monkeypatch.setattr(
        "hirelake.plans.load.load", lambda df, *_, **__: materialise(df)
    )
    with setting(spark, *NO_BROADCASTS), counting_moves() as count_exchanged:
        reloaded_df = reload_rejected(
            features_df, lake.warehouse, DEFAULT_RULES, date(2025, 2, 1)
        )
    assert count_exchanged("title") <= 2 and values(reloaded_df, "job_id") == [
        "bad-0",
        "bad-1",
    ]


def test_overview_shuffles_postings_once_per_join_key(spark, increment):
    with setting(spark, *NO_BROADCASTS), counting_moves() as count_exchanged:
        overview_df = materialise(postings_overview(increment.warehouse.star()))
    assert overview_df.count() == 3_000 and count_exchanged("title") < 2.1 * 3_000


def test_split_into_two_runs_joins_only_batches_spanning_cutoff(spark, tmp_path):
    rows = [row for n in range(100) for row in make_batch(f"file{n}", [{}], day(n))]
    rows += make_batch("slow", [{"landed_at": day(0)}, {"landed_at": day(300)}])
    make_df(spark, FEATURE_POSTINGS, rows).write.parquet(
        str(tmp_path / "feature_postings.parquet")
    )
    runs = _split_into_two_runs(spark, str(tmp_path), day(98))
    with counting_moves() as count_exchanged:
        first_df, second_df = map(materialise, runs)
    assert (
        count_exchanged() <= 2
        and first_df.count() == 100
        and values(second_df, "batch_id") == ["file98", "file99"]
    )


def test_large_load_shuffles_only_duplicate_and_existing_job_ids(spark, lake):
    seed_tables = {
        "dim_company": [
            {"company_id": company_id, "company_name": "Acme"} for company_id in (5, 4)
        ],
        "dim_skill": [{"skill_id": 1, "skill_name": "sql"}],
        "fact_job_posting": [
            {"job_id": "stored", "title": "Old", "load_date": date(2024, 7, 1)}
        ],
        "bridge_job_skill": [{"job_id": "linked", "skill_id": 1}],
    }
    lake.warehouse.seed(make_star_schema(spark, **seed_tables))
    rows = make_batch(
        "many", [{"skills": ["sql", "dbt", None, "sql"]}] * MAX_IN_LIST_KEYS
    )
    conflicts = [
        {"job_id": job_id, "salary_avg": 1_000, "skills": ["sql"]}
        for job_id in ("stored", "linked", "twice")
    ]
    rows += make_batch("odd", conflicts) + make_batch(
        "newer", [{"job_id": "twice", "title": "Later", "salary_avg": 2_000}], day(1)
    )
    with counting_moves() as count_exchanged:
        load(
            make_df(
                spark, FEATURE_POSTINGS, rows + make_batch("odd", conflicts, day(2))
            ),
            lake.warehouse,
        )
    assert count_exchanged("title") < 100 and count_exchanged("skill_id") < 200

    star = lake.warehouse.star()
    assert values(
        star.postings.filter("salary_avg > 0"),
        "job_id",
        "title",
        "company_id",
        "salary_avg",
    ) == [
        ("linked", "Engineer", 4, 1_000),
        ("stored", "Old", None, 1_000),
        ("twice", "Engineer", 4, 2_000),
    ]
    assert (star.postings.filter("company_id = 4").count(), star.links.count()) == (
        MAX_IN_LIST_KEYS + 2,
        2 * MAX_IN_LIST_KEYS + 3,
    )
    assert values(
        load_log(lake.warehouse), "batch_id", "inserted", "updated", "links_added"
    ) == [
        ("many", MAX_IN_LIST_KEYS, 0, 2 * MAX_IN_LIST_KEYS),
        ("newer", 0, 1, 0),
        ("odd", 2, 1, 2),
    ]


def test_compaction_shuffles_only_redelivered_batches_twice(spark, store, tmp_path):
    df = make_df(
        spark,
        FEATURE_POSTINGS,
        make_batch("once", [{}] * 500) + make_batch("twice", [{}] * 5) * 2,
    )
    df.write.partitionBy(*DAY_PARTITION).json(
        str(tmp_path / "json"), compression="gzip"
    )
    with counting_moves() as count_exchanged:
        report = compact_features(tmp_path / "json", store)
    assert count_exchanged("title") <= 515 and values(
        report, "lines_read", "repeats", "rows_written"
    ) == [(510, 5, 505)]


def test_small_day_partition_writes_one_file_when_shuffle_partitions_exceed_cores(
    spark, lake
):
    df = make_df(spark, PROCESSED_POSTINGS, make_batch("file", [{}] * 50))
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", num_partitions), setting(
        spark, *NO_BROADCASTS
    ):
        lake.processed.append_chosen(df, df)
    assert len(lake.processed.read().inputFiles()) == 1
