"""DuckDB SQL equivalents of the load and audit queries.

The values of new surrogate keys are unspecified, so results use natural keys (names) instead.
"""

from hirelake.queries.common_sql import (
    strip_to_null,
    parse_iso_timestamp,
    json_string,
    pass_rate,
    build_statement,
)
from hirelake.queries.dates import RELOAD_DATE, SECOND_LOAD_FROM, SECOND_SYNC_FROM
from hirelake.queries.features_sql import enriched
from hirelake.queries.quality_sql import (
    VALIDATED_DELIVERIES,
    VALIDATED_FEATURES,
    quality_gate_ctes,
)
from hirelake.queries.raw_sql import VALIDATED_FILES, EMPTY_INDEX, kept
from hirelake.queries.reports_sql import SKILL_DEMAND_DAILY, daily_demand_sql
from hirelake.schemas import TABLES
from hirelake.star import COMPANIES, JOB_SKILLS, POSTINGS, SKILLS


def _incoming_cte(posted_at_expr: str, feature_extracted_at_expr: str) -> str:
    return f"""
incoming AS (
    SELECT batch_id, record_pos, landed_at, skills, job_id, source, title,
           coalesce({strip_to_null("company")}, 'Unknown') AS company_name, location, url,
           salary_min::VARCHAR::DECIMAL(12, 2) AS salary_min, salary_max::VARCHAR::DECIMAL(12, 2) AS salary_max,
           salary_avg::VARCHAR::DECIMAL(12, 2) AS salary_avg,
           coalesce(experience_level, 'unknown') AS experience_level, coalesce(work_mode, 'unknown') AS work_mode,
           coalesce(skill_count, 0) AS skill_count, {posted_at_expr} AS posted_at,
           {parse_iso_timestamp("ingested_at")} AS ingested_at, {feature_extracted_at_expr} AS feature_extracted_at,
           landed_at::DATE AS load_date
    FROM loadable
), mentions AS (
    SELECT * FROM (SELECT batch_id, landed_at, job_id, unnest(skills) AS skill_name FROM loadable)
    WHERE skill_name IS NOT NULL
)"""


def raw_to_incoming_ctes(
    index_table: str = "dedup_index", landed: str = "landed_files"
) -> str:
    """Build the CTEs that transform raw files into ``incoming`` fact rows and their skill ``mentions``."""
    enrichment_ctes = enriched("(SELECT *, object_key AS batch_id FROM kept)")
    dedup_ctes = kept(index_table).replace("landed_files", landed)
    return ", ".join(
        [
            dedup_ctes,
            enrichment_ctes,
            quality_gate_ctes("enriched"),
            _incoming_cte("posted_at", "landed_at"),
        ]
    )


def _merge_ctes(
    onto_stored: bool = True, incoming: str = "incoming", first_by: str = ""
) -> str:
    return f"""
versions AS (
    SELECT * EXCLUDE (company_id, created_at) FROM fact_job_posting LEFT JOIN dim_company USING (company_id)
    WHERE {onto_stored}
    UNION ALL BY NAME SELECT * FROM {incoming}
), ordered AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS loads,
           row_number() OVER (PARTITION BY job_id ORDER BY {first_by}landed_at NULLS FIRST, batch_id, record_pos) turn
    FROM versions
), stored_links AS (
    SELECT job_id, skill_name FROM bridge_job_skill JOIN dim_skill USING (skill_id) WHERE {onto_stored}
), links AS (
    FROM stored_links UNION ALL (SELECT job_id, skill_name FROM mentions EXCEPT FROM stored_links)
), merged AS (
    SELECT job_id, a.source, a.title, a.company_name, a.location, a.url, a.salary_min, a.salary_max,
           z.salary_avg, z.experience_level, z.work_mode, z.skill_count, a.posted_at, a.ingested_at,
           z.feature_extracted_at, z.load_date, coalesce(link_count, 0) AS link_count
    FROM ordered a JOIN ordered z USING (job_id)
    LEFT JOIN (SELECT job_id, count(DISTINCT skill_name) AS link_count FROM links GROUP BY job_id) USING (job_id)
    WHERE a.turn = 1 AND z.turn = z.loads
)"""


_INCOMING_WITH_PARSED_TIMESTAMPS = _incoming_cte(
    parse_iso_timestamp("posted_at"), parse_iso_timestamp("feature_extracted_at")
)
_FEATURES_TO_INCOMING_CTES = f"{VALIDATED_FEATURES}, {_INCOMING_WITH_PARSED_TIMESTAMPS}"

PROJECT_FACT_ROWS = build_statement(
    _FEATURES_TO_INCOMING_CTES, "SELECT * EXCLUDE (landed_at, skills) FROM incoming"
)

LOAD_STAR_SCHEMA = build_statement(
    _FEATURES_TO_INCOMING_CTES, _merge_ctes(), "SELECT * FROM merged"
)

LOAD_DELIVERED_FILES = build_statement(
    VALIDATED_DELIVERIES,
    _INCOMING_WITH_PARSED_TIMESTAMPS,
    _merge_ctes(),
    "SELECT * FROM merged",
)

RAW_TO_WAREHOUSE = build_statement(
    raw_to_incoming_ctes(), _merge_ctes(), "SELECT * FROM merged"
)

_MERGED_DEMAND = daily_demand_sql("merged JOIN links USING (job_id)")

REBUILD_FROM_RAW = build_statement(
    raw_to_incoming_ctes(EMPTY_INDEX), _merge_ctes(onto_stored=False), _MERGED_DEMAND
)

REFRESH_REPORTS_AFTER_LOAD = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    _merge_ctes(),
    f"earlier AS ({SKILL_DEMAND_DAILY}), later AS ({_MERGED_DEMAND})",
    """
SELECT load_date, skill_name, coalesce(earlier.posting_count, 0) AS count_before,
       coalesce(later.posting_count, 0) AS count_after, later.avg_salary, later.remote_count,
       CASE WHEN count_before = 0 THEN 'added' WHEN count_after = 0 THEN 'removed'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged' ELSE 'updated' END AS outcome
FROM earlier FULL JOIN later USING (load_date, skill_name)""",
)

REPLAY_REJECTED_FILES = build_statement(
    VALIDATED_FILES,
    f"""
SELECT batch_id AS object_key, total, valid AS valid_before,
       valid + count(*) FILTER (
           problems = ['missing_company'] AND {strip_to_null(json_string("record", "'$.employer.name'"))} IS NOT NULL
       ) AS valid_after,
       {pass_rate("valid_after", "total")} AS pass_rate, {pass_rate("valid_after", "total")} >= 0.8 AS recovered,
       CASE WHEN recovered THEN valid_after ELSE 0 END AS loaded
FROM checked JOIN verdicts USING (batch_id) WHERE NOT accepted GROUP BY batch_id, total, valid""",
)

RELOAD_REJECTED_BATCHES = build_statement(
    VALIDATED_FEATURES.replace("loadable AS", "loaded_first AS"),
    f"""
again AS (
    SELECT *, ['missing_company'] @> problems AS passes FROM checked ANTI JOIN loaded_first USING (batch_id)
), loadable AS (
    FROM loaded_first
    UNION ALL
    SELECT * EXCLUDE (passes) FROM again WHERE passes AND batch_id IN (
        SELECT batch_id FROM again GROUP BY batch_id HAVING {pass_rate("count_if(passes)", "count(*)")} >= 0.7
    )
)""",
    _INCOMING_WITH_PARSED_TIMESTAMPS,
    f"""
dated AS (
    SELECT incoming.* REPLACE (CASE WHEN accepted THEN load_date ELSE DATE '{RELOAD_DATE}' END AS load_date),
           NOT accepted AS reloaded
    FROM incoming JOIN verdicts USING (batch_id)
)""",
    _merge_ctes(incoming="dated", first_by="reloaded NULLS FIRST, "),
    """
FROM merged JOIN (
    SELECT job_id, CASE count(*) FILTER (reloaded) WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted'
                        ELSE 'updated' END AS outcome
    FROM versions GROUP BY job_id
) USING (job_id)""",
)

_FIRST_RUN_PREDICATE = f"batch_id IN (SELECT batch_id FROM verdicts WHERE ts < TIMESTAMPTZ '{SECOND_LOAD_FROM}')"


def _totals_after(phase: str, loaded_predicate: str) -> str:
    return f"""
SELECT '{phase}' AS phase,
       (SELECT count(*) FROM dim_company) + (
           SELECT count(DISTINCT company_name) FROM incoming ANTI JOIN dim_company USING (company_name)
           WHERE {loaded_predicate}) AS companies,
       (SELECT count(*) FROM dim_skill) + (
           SELECT count(DISTINCT skill_name) FROM mentions ANTI JOIN dim_skill USING (skill_name)
           WHERE {loaded_predicate}) AS skills,
       count(*) AS postings,
       (SELECT count(*) FROM bridge_job_skill) + (
           SELECT count(DISTINCT (job_id, skill_name)) FROM mentions
           ANTI JOIN (FROM bridge_job_skill JOIN dim_skill USING (skill_id)) USING (job_id, skill_name)
           WHERE {loaded_predicate}) AS links,
       sum(salary_avg) AS salary_sum, max(load_date) AS last_load_date
FROM (
    FROM ordered WHERE batch_id IS NULL OR {loaded_predicate}
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {_FIRST_RUN_PREDICATE} NULLS LAST, turn DESC) = 1
)"""


_LOADED_BY_PHASE = {
    "initial": "false",
    "first_run": _FIRST_RUN_PREDICATE,
    "stopped": _FIRST_RUN_PREDICATE,
    "resumed": "true",
    "repeated": "true",
}

RESUME_FAILED_LOAD = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    _merge_ctes(),
    " UNION ALL ".join(
        _totals_after(phase, predicate) for phase, predicate in _LOADED_BY_PHASE.items()
    ),
)

COMPANIES_AFTER_LOAD = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    """
SELECT company_name, company_id, created_at, false AS is_new FROM dim_company
UNION ALL
SELECT company_name, NULL, min(landed_at), true FROM incoming ANTI JOIN dim_company USING (company_name)
GROUP BY company_name""",
)

SKILLS_AFTER_LOAD = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    """
SELECT skill_name, skill_id, category, created_at, false AS is_new FROM dim_skill
UNION ALL
SELECT skill_name, NULL, NULL, min(landed_at), true FROM mentions ANTI JOIN dim_skill USING (skill_name)
GROUP BY skill_name""",
)

LINK_JOB_SKILLS = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    "stored AS (SELECT DISTINCT job_id, skill_name FROM bridge_job_skill JOIN dim_skill USING (skill_id))",
    """
SELECT *, false AS is_new FROM stored
UNION ALL SELECT *, true FROM (SELECT job_id, skill_name FROM mentions EXCEPT FROM stored)""",
)

EXPORT_SERVING_TABLES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({column}) AS filled,
       count(DISTINCT {column}) AS distinct_values
FROM {table}"""
    for table in (COMPANIES, SKILLS, POSTINGS, JOB_SKILLS)
    for column in TABLES[table]
)

SYNC_SERVING_DATABASE = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    f"""
in_runs AS (
    SELECT incoming.*, CASE WHEN ts < TIMESTAMPTZ '{SECOND_SYNC_FROM}' THEN 1 ELSE 2 END AS run
    FROM incoming JOIN verdicts USING (batch_id)
)""",
    _merge_ctes(incoming="in_runs", first_by="run NULLS FIRST, "),
    """
states AS (
    SELECT job_id, arg_max(state, turn) FILTER (run IS NULL) AS given,
           arg_max(state, turn) FILTER (run IS DISTINCT FROM 2) AS after_first, arg_max(state, turn) AS after_second
    FROM (SELECT *, (salary_avg, experience_level, work_mode, skill_count, feature_extracted_at, load_date) AS state
          FROM ordered)
    GROUP BY job_id
)""",
    """
SELECT merged.*, link_count - coalesce(linked_before, 0) AS links_added,
       CASE WHEN given IS NOT DISTINCT FROM after_first THEN 'untouched' WHEN given IS NULL THEN 'inserted'
            ELSE 'updated' END AS first_sync,
       CASE WHEN after_first IS NOT DISTINCT FROM after_second THEN 'untouched' WHEN after_first IS NULL THEN 'inserted'
            ELSE 'updated' END AS second_sync
FROM merged JOIN states USING (job_id)
LEFT JOIN (SELECT job_id, count(DISTINCT skill_name) AS linked_before FROM stored_links GROUP BY ALL) USING (job_id)""",
)

AUDIT_CONSTRAINTS = """
SELECT 'dim_company' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT company_id) AS violations
FROM dim_company
UNION ALL SELECT 'dim_company', 'unique_name', count(company_name) - count(DISTINCT company_name)
FROM dim_company
UNION ALL SELECT 'dim_company', 'not_null', count(*)
FROM dim_company WHERE company_name IS NULL OR created_at IS NULL
UNION ALL SELECT 'dim_skill', 'primary_key', count(*) - count(DISTINCT skill_id) FROM dim_skill
UNION ALL SELECT 'dim_skill', 'unique_name', count(skill_name) - count(DISTINCT skill_name) FROM dim_skill
UNION ALL SELECT 'dim_skill', 'not_null', count(*) FROM dim_skill WHERE skill_name IS NULL OR created_at IS NULL
UNION ALL SELECT 'fact_job_posting', 'primary_key', count(*) - count(DISTINCT job_id) FROM fact_job_posting
UNION ALL SELECT 'fact_job_posting', 'not_null', count(*) - count(load_date) FROM fact_job_posting
UNION ALL SELECT 'fact_job_posting', 'company_exists', count(company_id)
FROM fact_job_posting ANTI JOIN dim_company USING (company_id)
UNION ALL SELECT 'bridge_job_skill', 'primary_key', count(*) - count(DISTINCT skill_id || ' ' || job_id)
FROM bridge_job_skill
UNION ALL SELECT 'bridge_job_skill', 'job_exists', count(job_id)
FROM bridge_job_skill ANTI JOIN fact_job_posting USING (job_id)
UNION ALL SELECT 'bridge_job_skill', 'skill_exists', count(skill_id)
FROM bridge_job_skill ANTI JOIN dim_skill USING (skill_id)
"""

AUDIT_UPSERT_DRIFT = """
SELECT job_id, load_date, skill_count, coalesce(links, 0) AS link_count,
       coalesce(salary_avg < salary_min OR salary_avg > salary_max, false) AS outside_range,
       (salary_avg IS NULL) != (coalesce(salary_min, salary_max) IS NULL) AS half_missing,
       link_count != coalesce(skill_count, 0) AS links_differ
FROM fact_job_posting
LEFT JOIN (SELECT job_id, count(*) AS links FROM bridge_job_skill GROUP BY job_id) USING (job_id)
WHERE outside_range OR half_missing OR links_differ
"""

RECONCILE_LAKE_WAREHOUSE = build_statement(
    _FEATURES_TO_INCOMING_CTES,
    "in_lake AS (SELECT job_id, count(*) AS seen FROM checked WHERE job_id != '' GROUP BY job_id)",
    """
latest AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS usable FROM incoming
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landed_at DESC, batch_id DESC, record_pos DESC) = 1
)""",
    """
SELECT job_id, coalesce(seen, 0) AS lake_rows, coalesce(usable, 0) AS loadable_rows,
       CASE WHEN lake_rows = 0 THEN 'warehouse_only' WHEN loadable_rows = 0 THEN 'held_back'
            WHEN fact.load_date IS NULL THEN 'not_loaded'
            WHEN (latest.salary_avg, latest.experience_level, latest.work_mode, latest.skill_count)
                 IS DISTINCT FROM (fact.salary_avg, fact.experience_level, fact.work_mode, fact.skill_count)
            THEN 'out_of_date' ELSE 'in_step' END AS status
FROM in_lake LEFT JOIN latest USING (job_id) FULL JOIN fact_job_posting fact USING (job_id)""",
)
