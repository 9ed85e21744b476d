"""The star schema: one fact table, two dimensions and a bridge table from postings to skills."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

COMPANIES = "dim_company"
SKILLS = "dim_skill"
POSTINGS = "fact_job_posting"
JOB_SKILLS = "bridge_job_skill"


class StarSchema:
    """The four warehouse tables, each loaded lazily by name through ``read_table``."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    @property
    def companies(self) -> DataFrame:
        """The company dimension."""
        return self._read(COMPANIES)

    @property
    def skills(self) -> DataFrame:
        """The skill dimension."""
        return self._read(SKILLS)

    @property
    def postings(self) -> DataFrame:
        """The fact table."""
        return self._read(POSTINGS)

    @property
    def links(self) -> DataFrame:
        """The bridge table from postings to skills."""
        return self._read(JOB_SKILLS)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by table name."""
        return {
            name: self._read(name) for name in (COMPANIES, SKILLS, POSTINGS, JOB_SKILLS)
        }

    def with_postings(self, postings_df: DataFrame) -> "StarSchema":
        """Return a copy of the star schema with ``postings_df`` as its fact table."""
        return StarSchema(
            lambda name: postings_df if name == POSTINGS else self._read(name)
        )

    def narrowed(self, job_filter: Callable[[DataFrame], DataFrame]) -> "StarSchema":
        """Return the star schema with a ``job_id`` filter applied to the fact and bridge tables."""
        return StarSchema(
            lambda name: (
                job_filter(self._read(name))
                if name in (POSTINGS, JOB_SKILLS)
                else self._read(name)
            )
        )

    def loaded_between(self, start_date: date, end_date: date) -> "StarSchema":
        """Return the star schema with postings filtered to an inclusive load date range."""
        return self.with_postings(
            self.postings.filter(col("load_date").between(start_date, end_date))
        )

    def skill_postings(self) -> DataFrame:
        """Return one row per posting and linked skill, with ``skill_name``. Orphaned bridge rows are dropped."""
        return self.links.join(self.postings, "job_id").join(
            self.skills.select("skill_id", "skill_name"), "skill_id"
        )


def join_skill_names(job_skills_df: DataFrame, skills_df: DataFrame) -> DataFrame:
    """Return ``job_id`` and ``skill_name`` for the bridge rows that match the skill dimension.

    No join in this library forces a broadcast. Spark broadcasts a dimension while its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
    """
    return job_skills_df.join(skills_df, "skill_id").select("job_id", "skill_name")
