"""Use Spark metrics to check that the cost of incremental processing scales with the data changed."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date
from threading import Lock
from unittest.mock import patch

import pytest
from pyspark.sql.functions import add_months, col, explode, format_string, lit
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from hirelake.operators.lookups import (
    MAX_IN_LIST_KEYS,
    KeyLookup,
    bloom_semi_join,
    bloom_anti_join,
)
from hirelake.plans import cycle
from hirelake.plans.load import load
from hirelake.schemas import FACT_JOB_POSTING, FEATURE_POSTINGS
from hirelake.sources.scratch import materialise
from hirelake.sources.warehouse import posting_count
from hirelake.star import JOB_SKILLS, POSTINGS, StarSchema
from tests.support import make_batch, make_df, make_star_schema, values

STORED_POSTINGS, LINKS_EACH = 240_000, 2


def job_id(number):
    return f"job-{number:07d}"


@pytest.fixture
def seeded(spark, lake):
    """Seed even job IDs across three months, two files per month, so every file spans the full ID range."""
    ids_df = spark.range(0, 2 * STORED_POSTINGS, 2).repartition(2)
    ids_df = ids_df.withColumn("job_id", format_string("job-%07d", "id"))
    column_exprs = {
        "job_id": col("job_id"),
        "salary_avg": 1_000 + col("id") % 7,
        "load_date": add_months(lit(date(2024, 7, 1)), (col("id") % 3).cast("int")),
    }
    columns = (
        column_exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in FACT_JOB_POSTING.items()
    )
    links_df = ids_df.select(
        "job_id", explode(lit([1, 2]).cast("array<bigint>")).alias("skill_id")
    )
    skills = [
        {"skill_id": skill_id, "skill_name": name}
        for skill_id, name in enumerate(("sql", "dbt"), 1)
    ]
    tables = make_star_schema(spark, dim_skill=skills).by_name() | {
        POSTINGS: ids_df.select(*columns),
        JOB_SKILLS: links_df,
    }
    lake.warehouse.seed(StarSchema(tables.get))
    return lake


def executed_nodes(node):
    yield node
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
        yield from executed_nodes(
            node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
        )
    for i in range(node.children().size()):
        yield from executed_nodes(node.children().apply(i))


@contextmanager
def measuring(snapshot):
    """Count scanned and shuffled rows for each write that reads the snapshot's fact or bridge table.

    Each matching query is executed one extra time to collect its metrics.
    """
    row_counts = Counter()
    lock = Lock()
    original_write = ClassicDataFrame.write.fget

    def get_table_name(file):
        return next(
            (
                name
                for name in (POSTINGS, JOB_SKILLS)
                for folder in snapshot.folders(name)
                if folder in file
            ),
            None,
        )

    def write_with_metrics(df):
        if any(map(get_table_name, df.inputFiles())):
            df.collect()
            with lock:
                for node in executed_nodes(df._jdf.queryExecution().executedPlan()):
                    if node.nodeName().startswith("Scan parquet"):
                        name = get_table_name(
                            node.relation().location().rootPaths().head().toString()
                        )
                        row_counts[name] += (
                            node.metrics().apply("numOutputRows").value()
                        )
                    elif node.nodeName() == "Exchange":
                        row_counts["shuffled"] += (
                            node.metrics().apply("shuffleRecordsWritten").value()
                        )
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(write_with_metrics)):
        yield row_counts


def test_small_load_scans_small_fraction_of_fact_and_bridge_tables(spark, seeded):
    rng = random.Random(0)
    snapshot = seeded.warehouse.snapshot()

    def load_and_measure_scans(batch_id, job_numbers):
        postings = [
            {"job_id": job_id(number), "skills": ["sql", "git"]}
            for number in job_numbers
        ]
        with measuring(snapshot) as row_counts:
            load(
                make_df(spark, FEATURE_POSTINGS, make_batch(batch_id, postings)),
                seeded.warehouse,
            )
        return row_counts[POSTINGS] / STORED_POSTINGS, row_counts[JOB_SKILLS] / (
            STORED_POSTINGS * LINKS_EACH
        )

    # These IDs fall within the Parquet pages' min/max ranges, so only the Bloom filters can rule them out.
    assert (
        max(
            load_and_measure_scans(
                "new", rng.sample(range(1, 2 * STORED_POSTINGS, 2), 500)
            )
        )
        < 0.1
    )
    assert all(
        0 < fraction < 0.1
        for fraction in load_and_measure_scans(
            "reloaded", [4, 100_000, *range(400_000, 400_200, 2)]
        )
    )
    star = seeded.warehouse.star()
    assert (
        star.postings.count()
        == posting_count(seeded.warehouse.snapshot())
        == STORED_POSTINGS + 500
    )
    assert star.links.count() == STORED_POSTINGS * LINKS_EACH + 2 * 500 + 102


@pytest.mark.parametrize("count", [0, 70, MAX_IN_LIST_KEYS + 1])
def test_key_lookup_returns_exactly_the_matching_rows(spark, count):
    edge_case_keys = ["", "it's", "back\\slash", "${env:HOME}", "é漢", "\x00"]
    all_keys = [*edge_case_keys, *map(str, range(5_000))]
    rows = [{"key": key} for key in [None, *all_keys]]
    df, keys_df = (
        make_df(spark, {"key": "string"}, data) for data in (rows, rows[: count + 1])
    )
    matched_df = KeyLookup.of(keys_df.union(keys_df), materialise).rows_of(
        materialise(df)
    )
    assert values(matched_df, "key") == sorted(all_keys[:count])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    keys_df = spark.range(20_000)
    matched_count = bloom_semi_join(df, keys_df, 20_000).count()
    unmatched_df = bloom_anti_join(df, keys_df, 20_000)
    assert (
        20_000 <= matched_count < 24_000
        and unmatched_df.filter("id >= 20000").count() == 400_000 - matched_count
    )
