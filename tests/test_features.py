"""Tests for extracting skills, seniority and work mode from text."""

import random

import pytest

from hirelake.operators.features import SEARCHED_COLUMNS, enrich, vocabulary_impact
from hirelake.schemas import PROCESSED_POSTINGS
from hirelake.vocabulary import DEFAULT_VOCABULARY, SKILL_TERMS, Vocabulary
from tests.support import make_batch, to_dicts, make_df, values

SKILL_CASES = {
    "Python, PySpark, AWS Lambda and Apache Airflow": [
        "airflow",
        "aws",
        "python",
        "spark",
    ],
    "Docker": ["docker"],
    "containerization, containerised": ["docker"],
    "a shipping container, decontainerized": [],
    "Spark, JavaScript, pipelines": [],
    "Apache \n\u00a0Spark SQL": ["spark", "sql"],
    "data modeling": ["data_modeling"],
    "data modelling": [],
    "javaño python3 _git 𠀀scala": [],
    "(k8s)/😀kafka": ["kafka", "kubernetes"],
    "filler " * 20_000 + "dbt": ["dbt"],
    "": [],
}

LEVEL_CASES = {
    **dict.fromkeys(
        [
            "Junior Engineer",
            "Entry-Level",
            "entrylevel",
            "0 – 2 years",
            "senior or graduate",
        ],
        "entry",
    ),
    **dict.fromkeys(["Senior, 3+ years", "25 years", "2-5 years", "mid\rlevel"], "mid"),
    **dict.fromkeys(
        ["5+ years", "3-5 years", "Senior Manager", "Sr. Analyst"], "senior"
    ),
    **dict.fromkeys(["Head \t of Data", "VP"], "manager"),
    **dict.fromkeys(
        ["10 years", "leadership", "entry\nlevel", "Data Engineer"], "unknown"
    ),
}

MODE_CASES = {
    **dict.fromkeys(
        ["Fully remote position", "not remote", "hybrid or work  from home"], "remote"
    ),
    "Hybrid – 3 days onsite": "hybrid",
    **dict.fromkeys(["In-office, Bangalore", "on site", "in person"], "onsite"),
    "remotely": "unknown",
}


def enriched(spark, postings, vocabulary=DEFAULT_VOCABULARY):
    df = make_df(
        spark,
        PROCESSED_POSTINGS,
        make_batch("file", [{"title": None, **posting} for posting in postings]),
    )
    return to_dicts(enrich(df, vocabulary).orderBy("record_pos"))


@pytest.mark.parametrize(
    ("column", "examples"),
    [
        ("skills", SKILL_CASES),
        ("experience_level", LEVEL_CASES),
        ("work_mode", MODE_CASES),
    ],
)
def test_extracts_features_from_description(spark, column, examples):
    rows = enriched(spark, [{"description": text} for text in examples])
    assert [row[column] for row in rows] == list(examples.values())


def test_every_term_maps_to_its_skill(spark):
    pairs = [
        (skill, term.replace("*", "ed"))
        for skill, terms in SKILL_TERMS.items()
        for term in terms
    ]
    rows = enriched(spark, [{"title": term.upper()} for _, term in pairs])
    assert [
        pair for pair, row in zip(pairs, rows) if pair[0] not in row["skills"]
    ] == []


def test_phrase_matching_spans_columns_and_ignores_search_location(spark):
    (row,) = enriched(
        spark,
        [dict(zip(SEARCHED_COLUMNS, ["on", "", "site"]), search_location="Remote")],
    )
    assert row["work_mode"] == "onsite"


def test_overlapping_terms_match_per_term_reference_search(spark):
    terms = {
        "one": ["a"],
        "two": ["a b"],
        "three": ["a b c", "c a"],
        "stem": ["ab*"],
        "symbols": ["C++"],
        "none": [],
    }
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "ab", "abc", "c++", "ba"], k=5))
        for _ in range(300)
    ]

    def contains_term(text, term):
        suffixes = [""] if term.endswith("*") else [" ", "+"]
        return any(
            f" {term.lower().rstrip('*')}{suffix}" in f" {text} " for suffix in suffixes
        )

    rows = enriched(
        spark, [{"title": text} for text in texts], Vocabulary(skills=terms, levels={})
    )
    assert [row["skills"] for row in rows] == [
        sorted(
            skill
            for skill in terms
            if any(contains_term(text, term) for term in terms[skill])
        )
        for text in texts
    ]


def test_vocabulary_impact_includes_dropped_and_unmatched_skills(spark):
    postings_df = make_df(
        spark,
        PROCESSED_POSTINGS,
        make_batch("file", [{"title": "a b"}, {"title": "c"}]) * 2,
    )
    impact_df = vocabulary_impact(
        postings_df, {"kept": ["a"], "dropped": ["b"]}, {"kept": ["c"], "unused": ["z"]}
    )
    assert values(impact_df) == [
        ("dropped", 1, 0, 0, 1),
        ("kept", 1, 1, 1, 1),
        ("unused", 0, 0, 0, 0),
    ]
