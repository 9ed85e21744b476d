"""Keywords and patterns for extracting skills, seniority level and work mode from a posting."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Labels = Mapping[str, Sequence[str]]

UNKNOWN = "unknown"

# Skill -> keywords, matched as whole words or phrases. A trailing * matches any word with that prefix.
SKILL_TERMS: Labels = {
    "python": ("python", "pyspark"),
    "sql": ("sql", "postgres", "postgresql", "mysql", "tsql"),
    "spark": ("apache spark", "pyspark", "spark sql"),
    "aws": ("aws", "amazon web", "lambda", "s3", "glue", "redshift", "athena"),
    "azure": ("azure", "synapse", "data factory"),
    "gcp": ("gcp", "google cloud", "bigquery", "dataflow"),
    "airflow": ("airflow",),
    "dbt": ("dbt", "data build tool"),
    "kafka": ("kafka",),
    "docker": ("docker", "containeris*", "containeriz*"),
    "kubernetes": ("kubernetes", "k8s"),
    "snowflake": ("snowflake",),
    "databricks": ("databricks",),
    "pandas": ("pandas",),
    "git": ("git", "github", "gitlab"),
    "java": ("java",),
    "scala": ("scala",),
    "terraform": ("terraform", "iac"),
    "etl": ("etl", "elt", "pipeline"),
    "data_modeling": ("data model", "data modeling", "dimensional", "star schema"),
}

# Seniority level -> regex patterns. The first matching level takes precedence.
LEVEL_PATTERNS: Labels = {
    "entry": (
        "junior",
        "entry.?level",
        "graduate",
        "fresher",
        r"0.?[-–]?\s*2\s*years?",
    ),
    "mid": ("mid.?level", r"2.?[-–]?\s*5\s*years?", r"3\+?\s*years?"),
    "senior": ("senior", "sr", "lead", "principal", r"5\+?\s*years?", r"7\+?\s*years?"),
    "manager": ("manager", "director", "vp", r"head\s+of"),
}

# Work mode -> regex patterns. The first matching mode takes precedence.
MODE_PATTERNS: Labels = {
    "remote": ("remote", r"work\s+from\s+home", "wfh"),
    "hybrid": ("hybrid",),
    "onsite": ("on.?site", "in.?office", r"in\s+person"),
}


@dataclass(frozen=True)
class Vocabulary:
    """Keywords and patterns for feature extraction, matched against lower-cased text."""

    skills: Labels = field(default_factory=lambda: SKILL_TERMS)
    levels: Labels = field(default_factory=lambda: LEVEL_PATTERNS)
    modes: Labels = field(default_factory=lambda: MODE_PATTERNS)

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        """Parse a JSON object with the optional keys ``skills``, ``levels`` and ``modes``."""
        return cls(**json.loads(text))


DEFAULT_VOCABULARY = Vocabulary()


def revise_terms(terms: Labels, add: Labels, remove: Labels) -> Labels:
    """Return a copy of ``terms`` with the given terms added and removed. ``add`` may introduce new skills."""
    return {
        skill: tuple(
            term
            for term in (*terms.get(skill, ()), *add.get(skill, ()))
            if term not in remove.get(skill, ())
        )
        for skill in {**terms, **add}
    }
