"""DuckDB reference SQL for the feature queries, using one regex match per label."""

from collections.abc import Iterable

from hirelake.queries.common_sql import (
    WHITESPACE_PATTERN,
    strip_to_null,
    build_statement,
)
from hirelake.queries.features import PROPOSED_SKILL_TERMS
from hirelake.vocabulary import LEVEL_PATTERNS, MODE_PATTERNS, SKILL_TERMS, Labels

_SEARCH_TEXT = "lower(concat_ws(' ', nullif(title, ''), nullif(description, ''), nullif(location, '')))"


def _matches_any(patterns: Iterable[str]) -> str:
    combined_pattern = "|".join(patterns).replace(r"\s", WHITESPACE_PATTERN)
    return rf"regexp_matches(search_text, '(^|[^\pL\pN_])({combined_pattern})($|[^\pL\pN_])')"


def _extract_skills(terms: Labels) -> str:
    def to_regex(term: str) -> str:
        return term.replace("*", r"[\pL\pN_]*").replace(" ", r"\s+")

    cases = (
        f"CASE WHEN {_matches_any(map(to_regex, terms[skill]))} THEN '{skill}' END"
        for skill in sorted(terms)
    )
    return f"list_filter([{', '.join(cases)}], lambda skill: skill IS NOT NULL)"


def _first_matching_label(label_patterns: Labels) -> str:
    branches = " ".join(
        f"WHEN {_matches_any(patterns)} THEN '{label}'"
        for label, patterns in label_patterns.items()
    )
    return f"CASE {branches} ELSE 'unknown' END"


def enriched(postings_sql: str) -> str:
    """Build the ``enriched`` CTE, which adds feature columns to the given postings."""
    return f"""
enriched AS (
    SELECT *, {_extract_skills(SKILL_TERMS)} AS skills, len(skills) AS skill_count,
           {_first_matching_label(LEVEL_PATTERNS)} AS experience_level, {_first_matching_label(MODE_PATTERNS)} AS work_mode
    FROM (SELECT *, {_SEARCH_TEXT} AS search_text FROM {postings_sql})
)"""


_ENRICHED = enriched("(SELECT DISTINCT * FROM processed_postings)")

TAG_SKILLS = build_statement(
    _ENRICHED, "SELECT batch_id, record_pos, skills, skill_count FROM enriched"
)

CLASSIFY_EXPERIENCE = build_statement(
    _ENRICHED, "SELECT batch_id, record_pos, experience_level FROM enriched"
)

CLASSIFY_WORK_MODE = build_statement(
    _ENRICHED, "SELECT batch_id, record_pos, work_mode FROM enriched"
)

BUILD_SEARCH_TEXT = build_statement(
    _ENRICHED, "SELECT batch_id, record_pos, search_text FROM enriched"
)

_TEXT_COLUMNS = (
    "source",
    "job_id",
    "title",
    "company",
    "location",
    "description",
    "url",
    "salary_raw",
)

CLEAN_TEXT_COLUMNS = f"""
SELECT DISTINCT batch_id, record_pos, {", ".join(f"{strip_to_null(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM processed_postings
"""

TAXONOMY_CHANGE_IMPACT = build_statement(
    _ENRICHED,
    f"twice AS MATERIALIZED (SELECT skills, {_extract_skills(PROPOSED_SKILL_TERMS)} AS revised FROM enriched)",
    f"""
SELECT skill, count(*) FILTER (skill IN skills) AS postings_before,
       count(*) FILTER (skill IN revised) AS postings_after,
       count(*) FILTER (skill IN revised AND skill NOT IN skills) AS gained,
       count(*) FILTER (skill IN skills AND skill NOT IN revised) AS lost
FROM (SELECT unnest({list(PROPOSED_SKILL_TERMS)}) AS skill) LEFT JOIN twice ON true GROUP BY skill""",
)

EXTRACT_FEATURES = build_statement(
    _ENRICHED,
    """
SELECT batch_id, record_pos, landed_at::DATE AS zone_date, job_id, company, salary_avg, skills, skill_count,
       experience_level, work_mode, landed_at AS feature_extracted_at
FROM enriched""",
)
