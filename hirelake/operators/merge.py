"""Idempotent, set-based upserts into the star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)

from hirelake.functions.text import clean
from hirelake.functions.times import parse_iso_timestamp
from hirelake.operators.lookups import with_shuffle_hint
from hirelake.schemas import (
    DIM_COMPANY,
    DIM_SKILL,
    FACT_JOB_POSTING,
    POSTING_LINEAGE,
    ROW_KEY,
)
from hirelake.star import StarSchema, join_skill_names
from hirelake.vocabulary import UNKNOWN

UNKNOWN_COMPANY = "Unknown"

LOAD_ORDER = ["landed_at", *ROW_KEY]

# A reload overwrites these columns, nulls included. All others keep the values of the first load.
RELOADED_COLUMNS = (
    "salary_avg",
    "experience_level",
    "work_mode",
    "skill_count",
    "feature_extracted_at",
    "load_date",
)
FIRST_LOAD_COLUMNS = tuple(
    name for name in FACT_JOB_POSTING if name not in ("job_id", *RELOADED_COLUMNS)
)
NAMED_FACT_COLUMNS = tuple(
    "company_name" if name == "company_id" else name for name in FACT_JOB_POSTING
)

# Surrogate keys are generated in this many interleaved sequences to avoid a single-partition window.
_ID_SEQUENCES = 1024

_ADDED_LINK_COLUMNS = ("job_id", "skill_id", "batch_id")


def to_fact_rows(features: DataFrame) -> DataFrame:
    """Cast feature rows to the fact table's types, with ``company_name`` in place of the surrogate key.

    A salary that overflows the money type becomes null; the default quality rules reject such rows anyway.
    """
    salary_cols = ("salary_min", "salary_max", "salary_avg")
    timestamp_cols = ("posted_at", "ingested_at", "feature_extracted_at")
    return features.withColumns(
        {
            "company_name": _company_name(),
            "experience_level": coalesce("experience_level", lit(UNKNOWN)),
            "work_mode": coalesce("work_mode", lit(UNKNOWN)),
            "skill_count": coalesce("skill_count", lit(0)),
            "load_date": to_date("landed_at"),
            **{
                name: col(name).try_cast(FACT_JOB_POSTING[name]) for name in salary_cols
            },
            **{name: parse_iso_timestamp(col(name)) for name in timestamp_cols},
        }
    )


def _company_name() -> Column:
    return coalesce(clean("company"), lit(UNKNOWN_COMPANY))


def new_companies(
    rows: DataFrame, companies: DataFrame, above: Column | int = 0
) -> DataFrame:
    """Return dimension rows for companies in the fact ``rows`` with no exact name match in ``companies``.

    New ids are greater than both the existing ids and ``above``. Pass the highest id referenced by any posting so
    that an orphaned foreign key is never reused for a new company.
    """
    return _new_dimension_rows(
        rows, companies, "company_name", "company_id", above
    ).select(*DIM_COMPANY)


def new_skills(
    rows: DataFrame, skills: DataFrame, above: Column | int = 0
) -> DataFrame:
    """Return dimension rows for skills missing from ``skills``, assigning ids as in ``new_companies``."""
    new_rows = _new_dimension_rows(
        skill_mentions(rows), skills, "skill_name", "skill_id", above
    )
    return new_rows.withColumn("category", lit(None).cast("string")).select(*DIM_SKILL)


def skill_mentions(rows: DataFrame) -> DataFrame:
    """Explode ``skills`` into one row per non-null ``skill_name``."""
    return rows.withColumn("skill_name", explode("skills")).filter(
        col("skill_name").isNotNull()
    )


def min_id_per_name(dimension: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Deduplicate a dimension by name, keeping the lowest id, which is the one new rows reference."""
    return dimension.groupBy(name_col).agg(F.min(id_col).alias(id_col))


def _new_dimension_rows(
    rows: DataFrame,
    dimension: DataFrame,
    name_col: str,
    id_col: str,
    above: Column | int,
) -> DataFrame:
    next_id = greatest(dimension.select(F.max(id_col)).scalar(), lit(above), lit(0)) + 1
    new_members = (
        rows.groupBy(name_col)
        .agg(F.min("landed_at").alias("created_at"))
        .join(dimension.select(name_col), name_col, "left_anti")
        .withColumn("sequence", pmod(xxhash64(name_col), lit(_ID_SEQUENCES)))
    )
    row_index = (
        row_number()
        .over(Window.partitionBy("sequence").orderBy(name_col))
        .cast("bigint")
        - 1
    )
    numbered = new_members.withColumn(
        "offset", row_index * _ID_SEQUENCES + col("sequence")
    )
    return numbered.withColumn(id_col, next_id + col("offset"))


def new_links(incoming: DataFrame, links: DataFrame, skills: DataFrame) -> DataFrame:
    """Return bridge rows missing from ``links``, each with the ``batch_id`` in which it first appears.

    ``skills`` must contain every incoming skill name. If a name has several ids, an existing link to any of them
    counts as a match, and new links use the lowest.
    """
    link_keys = ["job_id", "skill_id"]
    skill_ids = min_id_per_name(skills, "skill_name", "skill_id")
    candidates, existing = (
        df.join(skill_ids, "skill_name")
        for df in (skill_mentions(incoming), join_skill_names(links, skills))
    )
    earliest = candidates.groupBy(link_keys).agg(
        F.min(struct("landed_at", "batch_id"))["batch_id"].alias("batch_id")
    )
    return earliest.join(with_shuffle_hint(existing), link_keys, "left_anti")


def upsert_postings(
    target: DataFrame,
    incoming: DataFrame,
    companies: DataFrame,
    in_landing_order: bool = False,
) -> DataFrame:
    """Return the upserted state of each posting in ``incoming``. ``companies`` must contain every incoming company.

    Incoming fact rows are applied in load order on top of ``target``. With ``in_landing_order``, they are merged as
    if they had been loaded together with the rows that produced ``target``. Only the first and last incoming row
    per posting matter. Both are selected with partial aggregation before the shuffle, so a hot key such as a
    placeholder id causes no skew.
    """
    insert_values = struct("first_origin", *FIRST_LOAD_COLUMNS)
    update_values = struct("latest_origin", *RELOADED_COLUMNS)
    sort_key = struct(*LOAD_ORDER, "company_id")
    changes = (
        incoming.withColumns(dict.fromkeys(POSTING_LINEAGE, struct(*LOAD_ORDER)))
        .join(companies.select("company_name", "company_id"), "company_name")
        .groupBy("job_id")
        .agg(
            min_by(insert_values, sort_key).alias("first"),
            max_by(update_values, sort_key).alias("last"),
        )
    )
    existing = target.select(
        "job_id", insert_values.alias("original"), update_values.alias("current")
    )
    initial = coalesce("original", "first")
    latest = col("last")
    if in_landing_order:
        initial = when(
            col("first.first_origin") < col("original.first_origin"), col("first")
        ).otherwise(initial)
        latest = when(
            col("current.latest_origin") > latest["latest_origin"], col("current")
        ).otherwise(latest)
    return (
        changes.join(with_shuffle_hint(existing), "job_id", "left")
        .select("job_id", initial.alias("kept"), latest.alias("renewed"))
        .select("job_id", "kept.*", "renewed.*")
    )


def insert_only_postings(incoming: DataFrame, companies: DataFrame) -> DataFrame:
    """Insert-only variant of ``upsert_postings`` for new, unique job ids. Names in ``companies`` must be unique."""
    with_lineage = incoming.withColumns(
        dict.fromkeys(POSTING_LINEAGE, struct(*LOAD_ORDER))
    )
    with_company_id = with_lineage.join(
        companies.select("company_name", "company_id"), "company_name"
    )
    return with_company_id.select(*FACT_JOB_POSTING, *POSTING_LINEAGE)


def insert_only_links(incoming: DataFrame, skills: DataFrame) -> DataFrame:
    """Insert-only variant of ``new_links`` for unique job ids with no existing links."""
    exploded = skill_mentions(incoming.withColumn("skills", array_distinct("skills")))
    return exploded.join(
        min_id_per_name(skills, "skill_name", "skill_id"), "skill_name"
    ).select(*_ADDED_LINK_COLUMNS)


def batch_changes(
    reports: DataFrame, new_postings: DataFrame, added_links: DataFrame
) -> DataFrame:
    """Split each reported batch's ``loaded`` count into ``inserted`` and ``updated``, and count ``links_added``."""
    postings_added = with_shuffle_hint(
        new_postings.groupBy("first_origin.batch_id").agg(count("*").alias("inserted"))
    )
    links_added = with_shuffle_hint(
        added_links.groupBy("batch_id").agg(count("*").alias("links_added"))
    )
    counts = (
        reports.join(postings_added, "batch_id", "left")
        .join(links_added, "batch_id", "left")
        .fillna(0)
    )
    return counts.select(
        "batch_id",
        "inserted",
        (col("loaded") - col("inserted")).alias("updated"),
        "links_added",
    )


def link_counts(star: StarSchema) -> DataFrame:
    """Count the distinct skill names of each linked job id as ``link_count``."""
    by_posting = (
        join_skill_names(star.links, star.skills)
        .repartition("job_id")
        .groupBy("job_id")
    )
    return by_posting.agg(count_distinct("skill_name").alias("link_count"))


def postings_overview(star: StarSchema, *extra_cols: str) -> DataFrame:
    """Return the fact table without surrogate keys, including ``company_name``, ``link_count`` and ``extra_cols``.

    Companies are joined last so that all joins on job id reuse one shuffle of the postings.
    """
    return (
        star.postings.join(link_counts(star), "job_id", "left")
        .join(star.companies, "company_id", "left")
        .select(
            *NAMED_FACT_COLUMNS,
            coalesce("link_count", lit(0)).alias("link_count"),
            *extra_cols
        )
    )
