"""DuckDB SQL for the final output of each stream. Most match the output of the corresponding batch job."""

from hirelake.queries import health_sql, loads_sql
from hirelake.queries.common_sql import build_statement
from hirelake.queries.features_sql import enriched
from hirelake.queries.quality_sql import VALIDATED_FEATURES
from hirelake.queries.raw_sql import POSTINGS, kept

STREAM_DEDUP = build_statement(
    kept(),
    "SELECT object_key, record_pos, fingerprint, job_id, landed_at AS kept_at FROM kept",
)

STREAM_ENRICH = build_statement(
    POSTINGS,
    enriched("postings"),
    """
SELECT object_key, record_pos, job_id, title, company, salary_avg, posted_at, skills, experience_level, work_mode
FROM enriched""",
)

STREAM_SKILL_DEMAND = build_statement(
    VALIDATED_FEATURES,
    """
SELECT landed_at::DATE AS landed_date, skill, count(*) AS posting_count,
       count(*) FILTER (work_mode = 'remote') AS remote_count, avg(salary_avg) AS avg_salary
FROM (SELECT *, unnest(list_distinct(skills)) AS skill FROM checked WHERE is_valid) GROUP BY ALL""",
)

STREAM_GATED_LOAD = loads_sql.LOAD_STAR_SCHEMA

STREAM_RAW_TO_WAREHOUSE = loads_sql.RAW_TO_WAREHOUSE

STREAM_CONTINUOUS_CHAIN = build_statement(
    loads_sql.raw_to_incoming_ctes(),
    """
inserts AS (
    SELECT batch_id FROM incoming ANTI JOIN fact_job_posting USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landed_at, batch_id, record_pos) = 1
), new_links AS (
    SELECT batch_id FROM mentions
    ANTI JOIN (FROM bridge_job_skill JOIN dim_skill USING (skill_id)) USING (job_id, skill_name)
    QUALIFY row_number() OVER (PARTITION BY job_id, skill_name ORDER BY landed_at, batch_id) = 1
)""",
    """
SELECT batch_id AS object_key, total, invalid, accepted, coalesce(new_postings, 0) AS inserted,
       CASE WHEN accepted THEN valid - inserted ELSE 0 END AS updated, coalesce(links, 0) AS links_added
FROM verdicts
LEFT JOIN (SELECT batch_id, count(*) AS new_postings FROM inserts GROUP BY batch_id) USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS links FROM new_links GROUP BY batch_id) USING (batch_id)""",
)

STREAM_ERROR_ALARMS = health_sql.ERROR_ALARMS

STREAM_QUALITY_ALARMS = health_sql.QUALITY_ALARMS
