"""Test sketches against exact results, search algorithms against brute force, and models on held-out postings."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from hirelake.operators import models, reposts, sketches, skill_sets
from hirelake.queries import market
from hirelake.schemas import FEATURE_POSTINGS
from tests.support import (
    make_batch,
    data_folder,
    day,
    to_dicts,
    make_df,
    run_duckdb_sql,
    make_star_from_postings,
    values,
)


@pytest.fixture
def tables():
    return data_folder("sf0.01")


def test_salary_bands_rank_error_is_within_one_percent(spark):
    rng = random.Random(5)
    salaries = {
        "senior": [Decimal(round(rng.lognormvariate(11, 0.5))) for _ in range(8_000)],
        "mid": [Decimal(50_000)] * 300 + [Decimal(60_000)] * 100,
        None: [Decimal(1)],
    }
    postings = [
        {"experience_level": level, "salary_avg": salary, "skills": ["sql"]}
        for level, amounts in salaries.items()
        for salary in [*amounts, None]
    ]
    bands = {
        row["experience_level"]: row
        for row in to_dicts(
            sketches.salary_bands(make_star_from_postings(spark, postings))
        )
    }
    for level, amounts in salaries.items():
        assert bands[level]["postings"] == len(amounts)
        for name, quantile in sketches.SALARY_BANDS.items():
            assert sum(amount < bands[level][name] for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= bands[level][name] for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)


def test_approx_active_companies_is_within_five_percent_of_exact(spark, tables):
    exact_counts = run_duckdb_sql(
        tables,
        """SELECT landed_date, count(DISTINCT nullif(company, '')), count(DISTINCT nullif(job_id, ''))
        FROM (SELECT DISTINCT landed_at::DATE AS landed_date FROM feature_postings)
        JOIN feature_postings ON landed_at::DATE BETWEEN landed_date - 29 AND landed_date GROUP BY 1 ORDER BY 1""",
    )
    assert values(market.approx_active_companies(spark, tables)) == [
        (landed_date, *(pytest.approx(count, rel=0.05) for count in counts))
        for landed_date, *counts in (row.values() for row in exact_counts.to_pylist())
    ]


def test_active_companies_uses_thirty_day_window_and_ignores_blanks(spark):
    companies = {-40: None, 0: "Acme", 29: "acme", 30: ""}
    rows = [
        row
        for offset, name in companies.items()
        for row in make_batch("file", [{"company": name}], day(offset))
    ]
    actual = values(
        sketches.active_companies(make_df(spark, FEATURE_POSTINGS, rows * 2))
    )
    assert actual == [
        (day(offset).date(), count, 1) for offset, count in zip(companies, (0, 1, 2, 1))
    ]


def test_heavy_hitters_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    company = (
        when(bucket < 333, " Agency\t")
        .when(bucket < 338, "On the threshold")
        .when(bucket < 341, "Too small")
        .otherwise(col("id").cast("string"))
    )
    companies_df = spark.range(200_000, numPartitions=5).select(
        company.alias("company")
    )
    blanks_df = make_df(spark, {"company": "string"}, [{"company": " "}, {}])
    assert values(sketches.heavy_hitter_companies(companies_df.union(blanks_df))) == [
        ("Agency", pytest.approx(66_600, abs=100), 200_000),
        ("On the threshold", pytest.approx(1_000, abs=100), 200_000),
    ]
    assert sketches.heavy_hitter_companies(blanks_df).isEmpty()


def test_repost_groups_match_brute_force_on_chain_hub_and_edge_cases(spark):
    rng = random.Random(2)
    chain = [f"chain {i}" for i in rng.sample(range(1_000), 60)]
    listings = [
        (job, f"step {i + offset}") for i, job in enumerate(chain) for offset in (0, 1)
    ]
    listings += [(f"spoke {i}", "hub") for i in range(300)]
    listings += [
        (f"job {rng.randrange(80)}", f"url {rng.randrange(80)}") for _ in range(70)
    ]
    listings += [
        ("alone", None),
        ("Alone", None),
        ("blank", ""),
        ("Blank", ""),
        ("", "hub"),
        (None, "step 0"),
    ]
    rows = [
        {"job_id": job, "url": url, "landed_at": day(rng.randrange(99))}
        for job, url in listings
    ]

    groups = []
    for job, url in filter(lambda listing: listing[0], listings):
        nodes = {job, ("url", url)} if url else {job}
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    expected = []
    for group in groups:
        jobs = {node for node in group if isinstance(node, str)}
        first_landed_at = min(row["landed_at"] for row in rows if row["job_id"] in jobs)
        expected += [(job, min(jobs), len(jobs), first_landed_at) for job in jobs]

    assert values(
        reposts.repost_groups(make_df(spark, FEATURE_POSTINGS, rows * 2))
    ) == sorted(expected)


def test_frequent_sets_support_threshold_is_inclusive(spark):
    job_skills = [("a", "b", "c")] * 7 + [("d", "e")] * 6 + [("f",)] * 687
    links_df = make_star_from_postings(
        spark, [{"skills": skills} for skills in job_skills]
    ).skill_postings()
    assert values(skill_sets.frequent_sets(links_df), "skill_set") == [
        "a,b",
        "a,b,c",
        "a,c",
        "b,c",
    ]
    assert skill_sets.frequent_sets(links_df.limit(0)).isEmpty()


def test_learning_order_matches_brute_force(spark):
    rng = random.Random(4)
    job_skills = [
        set(rng.sample(["a", "B", "c", "é", ""], rng.randint(2, 4))) for _ in range(40)
    ]
    job_skills += [{"x", "y"}, set()]
    skill_counts = Counter(skill for required in job_skills for skill in required)

    def count_covered(skills):
        return sum(
            bool(required) and required <= set(skills) for required in job_skills
        )

    learned, expected = [], []
    while remaining := skill_counts.keys() - learned:
        best = min(
            remaining,
            key=lambda skill: (
                -count_covered([*learned, skill]),
                -skill_counts[skill],
                skill,
            ),
        )
        learned.append(best)
        expected.append(
            (
                len(learned),
                best,
                count_covered(learned) - count_covered(learned[:-1]),
                count_covered(learned),
            )
        )

    links_df = make_star_from_postings(
        spark, [{"skills": required} for required in job_skills]
    ).skill_postings()
    assert values(skill_sets.learning_order(links_df)) == expected


def test_salary_model_beats_level_mean_baseline_on_test_split(spark, tables):
    pdf = market.predict_salary(spark, tables).toPandas().astype({"salary_avg": float})
    pdf = pdf.merge(
        pd.read_parquet(f"{tables}/fact_job_posting.parquet")[
            ["job_id", "experience_level"]
        ],
        "outer",
    )
    pdf = pdf.fillna({"experience_level": "none"})
    train, test = (pdf[pdf.split == name] for name in ("train", "test"))
    baseline = test.experience_level.map(
        train.groupby("experience_level").salary_avg.mean()
    )
    assert pdf.predicted_salary.notna().all()
    assert (test.predicted_salary - test.salary_avg).abs().mean() <= 0.9 * (
        baseline - test.salary_avg
    ).abs().mean()


def test_level_model_beats_majority_class_baseline_on_test_split(spark, tables):
    pdf = market.infer_experience_level(spark, tables).toPandas()
    train, test = (pdf[pdf.split == name] for name in ("train", "test"))
    baseline = (test.experience_level == train.experience_level.mode()[0]).mean()
    assert set(pdf.predicted_level) <= set(models.LEVELS)
    assert (test.experience_level == test.predicted_level).mean() >= baseline + 0.2


def test_rare_skill_affects_salary_estimate_among_many_more_frequent_features(spark):
    def make_posting(index, salary, *skills):
        title = " ".join(f"w{index % 300}x{word}" for word in range(5))
        return {
            "title": title,
            "salary_avg": salary,
            "skills": skills,
            "load_date": date(2024, 1, 1),
        }

    postings = [make_posting(0, None), make_posting(0, None, "rare")] + [
        make_posting(i, Decimal(200_000), "rare") for i in (1, 2, 3)
    ]
    star = make_star_from_postings(
        spark, postings + [make_posting(i, Decimal(50_000)) for i in range(1_800)]
    )
    predictions_df = models.estimate_salaries(
        star.postings, star.links, date(2024, 12, 1)
    ).predictions
    without_skill, with_skill = values(
        predictions_df.where("split = 'unlabelled'"), "job_id", "predicted_salary"
    )
    assert with_skill[1] > 1.01 * without_skill[1]


def test_clusters_explain_at_least_forty_percent_of_skill_variance(spark, tables):
    clusters = (
        market.cluster_skill_profiles(spark, tables).toPandas().set_index("job_id")
    )
    links = pd.read_parquet(f"{tables}/bridge_job_skill.parquet")
    profiles = pd.crosstab(links.job_id, links.skill_id).loc[clusters.index]
    within_cluster_sse = (
        ((profiles - profiles.groupby(clusters.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (profiles.sum(axis=1) == clusters.link_count).all()
    assert (
        clusters.cluster_id.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    )


@pytest.mark.parametrize("labelled", [0, 1, 12])
def test_models_score_every_posting_with_little_or_no_training_data(spark, labelled):
    labelled_postings = [
        {
            "salary_avg": Decimal(50_000 * (i % 3)),
            "experience_level": models.LEVELS[i % 2],
            "skills": ["sql"],
        }
        for i in range(labelled)
    ]
    star = make_star_from_postings(
        spark,
        [
            {"load_date": date(2024, 1, 1), **posting}
            for posting in [*labelled_postings, {}]
        ],
    )
    model_args = (star.postings, star.links, date(2024, 12, 1))
    salaries = values(
        models.estimate_salaries(*model_args).predictions, "predicted_salary"
    )
    levels = values(models.infer_levels(*model_args).predictions, "predicted_level")
    assert len(salaries) == len(levels) == labelled + 1
    assert all(0 <= salary <= 100_001 for salary in salaries) and set(levels) <= set(
        models.LEVELS
    )
    assert (
        values(
            models.cluster_profiles(*model_args[:2], restarts=1).predictions,
            "cluster_id",
        )
        == [0] * labelled
    )
