"""DuckDB SQL equivalents of the warehouse reports."""

from hirelake.queries.common_sql import (
    MEAN_SALARY,
    MEDIAN_SALARY,
    SKILL_POSTINGS,
    percent,
    rounded_quotient,
)
from hirelake.queries.dates import FRESHNESS_DATE


def daily_demand_sql(skill_postings: str) -> str:
    """Build the daily skill demand query over a relation with one row per posting and skill."""
    return f"""
SELECT load_date, skill_name, count(*) AS posting_count, {MEAN_SALARY} AS avg_salary,
       count(*) FILTER (work_mode = 'remote') AS remote_count
FROM {skill_postings} GROUP BY load_date, skill_name
"""


SKILL_DEMAND_DAILY = daily_demand_sql(SKILL_POSTINGS)

TOP_SKILLS = f"""
SELECT skill_name, count(*) AS demand FROM {SKILL_POSTINGS}
GROUP BY skill_name ORDER BY demand DESC, skill_name LIMIT 10
"""

HIGHEST_PAYING_SKILLS = f"""
SELECT skill_name, {MEAN_SALARY} AS avg_salary, count(*) AS postings FROM {SKILL_POSTINGS}
WHERE salary_avg IS NOT NULL
GROUP BY skill_name HAVING postings >= 5 ORDER BY avg_salary DESC, skill_name LIMIT 15
"""

SKILL_COOCCURRENCE = """
WITH named AS (SELECT job_id, skill_name FROM bridge_job_skill JOIN dim_skill USING (skill_id))
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(DISTINCT job_id) AS together
FROM named a JOIN named b USING (job_id) WHERE a.skill_name < b.skill_name
GROUP BY ALL ORDER BY together DESC, skill_a, skill_b LIMIT 20
"""

WORK_MODE_BY_SKILL = f"""
WITH monthly AS (
    SELECT date_trunc('month', load_date)::DATE AS month_start, skill_name,
           count(*) FILTER (work_mode = 'remote') AS remote, count(*) FILTER (work_mode = 'hybrid') AS hybrid,
           count(*) FILTER (work_mode = 'onsite') AS onsite, count(*) - remote - hybrid - onsite AS unstated,
           {percent("remote", "count(*)")} AS remote_pct
    FROM {SKILL_POSTINGS} GROUP BY month_start, skill_name
)
SELECT monthly.*, earlier.remote_pct AS prev_remote_pct
FROM monthly LEFT JOIN monthly earlier
  ON earlier.skill_name = monthly.skill_name AND earlier.month_start + INTERVAL 1 MONTH = monthly.month_start
"""

MEDIAN_SALARY_BY_LEVEL = f"""
SELECT experience_level, {MEDIAN_SALARY} AS median_salary, count(salary_avg) AS postings
FROM fact_job_posting GROUP BY experience_level HAVING postings > 0
"""

SALARY_BY_LEVEL_DAILY = f"""
SELECT load_date, experience_level, count(salary_avg) AS posting_count,
       round(min(salary_avg))::DOUBLE AS min_salary, round({MEDIAN_SALARY}) AS median_salary,
       {MEAN_SALARY} AS avg_salary, round(max(salary_avg))::DOUBLE AS max_salary
FROM fact_job_posting GROUP BY load_date, experience_level HAVING posting_count > 0
"""

WORK_MODE_SHARE = f"""
SELECT work_mode, count(*) AS postings, {percent("count(*)", "any_value(total)")} AS pct
FROM (SELECT work_mode, count(*) OVER () AS total FROM fact_job_posting) GROUP BY work_mode
"""

DAILY_LOAD_VOLUME = f"""
SELECT load_date, count(*) AS jobs_loaded, count(DISTINCT company_id) AS companies,
       {rounded_quotient("sum(skill_count)", "count(skill_count)", 1)} AS avg_skills_per_job
FROM fact_job_posting GROUP BY load_date ORDER BY load_date DESC LIMIT 30
"""

RUNNING_TOTAL_JOBS = """
SELECT DISTINCT load_date, count(*) OVER (PARTITION BY load_date) AS jobs,
       count(*) OVER (ORDER BY load_date) AS running_jobs
FROM fact_job_posting
"""

TOP_HIRING_COMPANIES = f"""
SELECT company_name, count(*) AS open_postings, {MEAN_SALARY} AS avg_salary, max(load_date) AS last_seen
FROM fact_job_posting JOIN dim_company USING (company_id) GROUP BY company_name
"""

TOP_SENIOR_EMPLOYERS = """
SELECT company_name, count(*) AS senior_roles FROM fact_job_posting JOIN dim_company USING (company_id)
WHERE experience_level = 'senior' GROUP BY company_name ORDER BY senior_roles DESC, company_name LIMIT 10
"""

WAREHOUSE_FRESHNESS = f"""
SELECT max(load_date) AS last_load_date, DATE '{FRESHNESS_DATE}' - last_load_date AS lag_days,
       coalesce(lag_days <= 1, false) AS on_time
FROM fact_job_posting
"""
