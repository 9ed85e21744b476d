"""DuckDB reference SQL for the lake queries."""

from hirelake.queries.common_sql import SKILL_POSTINGS
from hirelake.queries.dates import LAKE_MONTH, LAKE_WEEK, RETENTION_DATE
from hirelake.queries.trends_sql import SKILL_MOMENTUM


def _parse_partition_date(path_expr: str) -> str:
    partition_prefix = (
        rf"regexp_extract({path_expr}, '^year=\d{{4}}/month=\d\d/day=\d\d/')"
    )
    return f"try_strptime({partition_prefix}, 'year=%Y/month=%m/day=%d/')::DATE"


_PARTITION_DATE = _parse_partition_date(
    "format('year={}/month={}/day={}/', year, month, day)"
)

LAKE_TOP_SKILLS_MONTH = f"""
SELECT skill, count(*) AS demand_count
FROM (SELECT unnest(skills) AS skill FROM feature_postings WHERE year || '-' || month = '{LAKE_MONTH:%Y-%m}')
WHERE skill IS NOT NULL GROUP BY skill ORDER BY demand_count DESC, skill LIMIT 10
"""

LAKE_AVG_SALARY_BY_LEVEL = """
SELECT experience_level, round(avg(salary_avg)) AS avg_salary, count(salary_avg) AS job_count
FROM feature_postings GROUP BY experience_level HAVING job_count > 0
"""

LAKE_DAILY_VOLUME = """
SELECT year, month, day, count(*) AS total_jobs, count(DISTINCT company) AS unique_companies
FROM processed_postings GROUP BY ALL
"""

LAKE_WORK_MODE_COUNTS = (
    "SELECT work_mode, count(*) AS count FROM feature_postings GROUP BY ALL"
)

SCAN_ZONE_PRUNED = f"""
SELECT DISTINCT batch_id, record_pos, year, month, day, job_id, title, company, salary_avg, posted_at
FROM processed_postings WHERE {_PARTITION_DATE} BETWEEN '{LAKE_WEEK[0]}' AND '{LAKE_WEEK[1]}'
"""

APPLY_RETENTION = f"""
SELECT zone, zone_date, count(DISTINCT file) AS files, DATE '{RETENTION_DATE}' - zone_date AS age_days,
       coalesce(age_days > CASE zone WHEN 'raw' THEN 90 ELSE 365 END, false) AS expired
FROM (
    SELECT 'raw' AS zone, {_parse_partition_date("object_key[5:]")} AS zone_date, object_key AS file
    FROM landed_files WHERE starts_with(object_key, 'raw/')
    UNION ALL SELECT 'processed', {_PARTITION_DATE}, batch_id FROM processed_postings
    UNION ALL SELECT 'features', {_PARTITION_DATE}, batch_id FROM feature_postings
) GROUP BY zone, zone_date
"""

ADHOC_SQL = f"""
SELECT skill_name, loaded_postings, lake_mentions, latest_change
FROM (SELECT skill_name, count(*) AS loaded_postings FROM {SKILL_POSTINGS} GROUP BY ALL)
FULL JOIN (
    SELECT skill_name, count(*) AS lake_mentions FROM (SELECT unnest(skills) AS skill_name FROM feature_postings)
    WHERE skill_name IS NOT NULL GROUP BY ALL
) USING (skill_name)
LEFT JOIN (
    SELECT skill_name, last(wow_change ORDER BY week_start) AS latest_change FROM ({SKILL_MOMENTUM}) GROUP BY ALL
) USING (skill_name)
"""
