"""DuckDB SQL equivalents of the trend and digest queries."""

from hirelake.queries.common_sql import (
    MEDIAN_SALARY,
    SKILL_POSTINGS,
    percent,
    rounded_quotient,
    build_statement,
)
from hirelake.queries.dates import REPORT_DATE
from hirelake.queries.loads_sql import raw_to_incoming_ctes
from hirelake.queries.raw_sql import INGESTED_RESPONSES

_TODAY = f"DATE '{REPORT_DATE}'"
_WEEK_START = f"date_trunc('week', {_TODAY})"


def _weekly_demand_cte(condition: str) -> str:
    return f"""
weekly AS (
    SELECT date_trunc('week', load_date)::DATE AS week_start, skill_name, count(*) AS posting_count,
           {rounded_quotient("sum(salary_avg)", "count(salary_avg)", 2)}::DECIMAL(12, 2) AS avg_salary
    FROM {SKILL_POSTINGS} WHERE {condition} GROUP BY week_start, skill_name
)"""


def _momentum_sql(history_table: str) -> str:
    return f"""
SELECT later.skill_name, later.week_start, later.posting_count, earlier.posting_count AS prev_count,
       later.posting_count - prev_count AS wow_change,
       {percent("wow_change::BIGINT", "prev_count::BIGINT")} AS wow_pct_change
FROM {history_table} later ASOF LEFT JOIN {history_table} earlier
  ON earlier.skill_name = later.skill_name AND later.week_start > earlier.week_start
"""


_UPSERTED = f"""{_weekly_demand_cte(f"load_date BETWEEN {_WEEK_START} AND {_TODAY}")},
upserted AS (FROM weekly UNION ALL FROM trend_skill_weekly ANTI JOIN weekly USING (week_start, skill_name))"""

SNAPSHOT_SKILL_WEEKLY = build_statement(_UPSERTED, "SELECT * FROM upserted")

BACKFILL_SKILL_WEEKLY = build_statement(
    _weekly_demand_cte("true"),
    """
SELECT stored.*, false AS backfilled, coalesce(weekly.posting_count, 0) AS count_now
FROM trend_skill_weekly stored LEFT JOIN weekly USING (week_start, skill_name)
UNION ALL SELECT *, true, posting_count FROM weekly ANTI JOIN trend_skill_weekly USING (week_start, skill_name)""",
)

SKILL_MOMENTUM = _momentum_sql("trend_skill_weekly")

TOP_MOMENTUM_THIS_WEEK = build_statement(
    _UPSERTED,
    f"""
SELECT * FROM ({_momentum_sql("upserted")}) WHERE week_start = {_WEEK_START}
ORDER BY wow_pct_change DESC NULLS LAST, skill_name LIMIT 10""",
)


def _digest_ctes(dates_sql: str) -> str:
    return f"""
calendar AS ({dates_sql}), seen AS (FROM calendar, fact_job_posting), seen_links AS (FROM calendar, {SKILL_POSTINGS}),
{_DIGEST_METRICS}"""


# CTEs that compute one digest per ``calendar`` date. They require ``seen`` (the postings visible on each date)
# and ``seen_links`` (the same postings, with one row per job-skill link).
_DIGEST_METRICS = f"""
leaders AS (
    SELECT insight_date, skill_name, count(*) AS demand FROM seen_links WHERE load_date = insight_date
    GROUP BY insight_date, skill_name
    QUALIFY row_number() OVER (PARTITION BY insight_date ORDER BY demand DESC, skill_name) <= 5
), growth AS (
    SELECT insight_date, skill_name, count(*) FILTER (load_date >= insight_date - 7) AS current_count,
           count(*) - current_count AS prior_count,
           {percent("current_count - prior_count", "greatest(prior_count, 1)")} AS pct_change
    FROM seen_links WHERE load_date BETWEEN insight_date - 14 AND insight_date
    GROUP BY insight_date, skill_name
), risers AS (
    FROM growth WHERE current_count >= 3
    QUALIFY row_number() OVER (PARTITION BY insight_date ORDER BY pct_change DESC, skill_name) <= 5
), shares AS (
    SELECT insight_date, {percent("count(*) FILTER (work_mode = 'remote')", "count(*)")} AS remote_share_pct
    FROM seen WHERE load_date = insight_date GROUP BY insight_date
), medians AS (
    SELECT insight_date, experience_level, round({MEDIAN_SALARY}) AS median_salary
    FROM seen WHERE load_date = insight_date AND salary_avg IS NOT NULL GROUP BY insight_date, experience_level
), figures AS MATERIALIZED (
    SELECT insight_date,
        (SELECT coalesce(list({{'skill': skill_name, 'demand': demand}} ORDER BY demand DESC, skill_name), [])
         FROM leaders WHERE insight_date = calendar.insight_date) AS top_skills,
        (SELECT coalesce(list({{'skill': skill_name, 'current': current_count, 'prior': prior_count,
                               'pct_change': pct_change}} ORDER BY pct_change DESC, skill_name), [])
         FROM risers WHERE insight_date = calendar.insight_date) AS rising_skills,
        remote_share_pct,
        (SELECT coalesce(list({{'level': experience_level, 'median_salary': median_salary}}
                              ORDER BY median_salary DESC, experience_level NULLS LAST), [])
         FROM medians WHERE insight_date = calendar.insight_date) AS median_salary_by_level
    FROM calendar LEFT JOIN shares USING (insight_date)
), digests AS (
    SELECT insight_date, coalesce(nullif(concat_ws(' | ',
        'Top skill today: ' || top_skills[1].skill || ' (' || top_skills[1].demand || ' postings)',
        CASE WHEN rising_skills[1].pct_change > 0 THEN
            printf('Fastest riser: %s (+%.1f%% WoW)', rising_skills[1].skill, rising_skills[1].pct_change) END,
        printf('Remote share: %.1f%%', remote_share_pct)
    ), ''), 'No new job-market activity today.') AS headline, * EXCLUDE (insight_date)
    FROM figures
)"""


_TODAY_DIGEST = _digest_ctes(f"SELECT {_TODAY} AS insight_date")

DAILY_DIGEST = build_statement(_TODAY_DIGEST, "SELECT * FROM digests")

RISING_SKILLS = build_statement(
    _TODAY_DIGEST, "SELECT * EXCLUDE (insight_date) FROM risers"
)

TOP_SKILLS_TODAY = build_statement(
    _TODAY_DIGEST, "SELECT skill_name, demand FROM leaders NATURAL JOIN calendar"
)

REMOTE_SHARE_TODAY = build_statement(
    _TODAY_DIGEST, "SELECT remote_share_pct FROM digests"
)

MEDIAN_SALARY_TODAY = build_statement(
    _TODAY_DIGEST,
    "SELECT experience_level, median_salary FROM medians NATURAL JOIN calendar",
)

BACKFILL_DAILY_INSIGHTS = build_statement(
    _digest_ctes(
        """SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS insight_date
        FROM fact_job_posting"""
    ),
    """
SELECT insight_date, headline, remote_share_pct,
       top_skills[1].skill AS top_skill, top_skills[1].demand AS top_demand,
       rising_skills[1].skill AS top_riser, rising_skills[1].pct_change AS riser_pct_change,
       median_salary_by_level[1].level AS best_paid_level,
       median_salary_by_level[1].median_salary AS best_median_salary
FROM digests""",
)

SEARCH_TO_INSIGHTS = build_statement(
    f"""
all_files AS (
    SELECT object_key, landed_at::TIMESTAMPTZ AS landed_at, body FROM landed_files
    UNION ALL
    SELECT object_key, ingested_at::TIMESTAMPTZ, '{{"records":' || body || '}}'
    FROM ({INGESTED_RESPONSES}) ANTI JOIN landed_files USING (object_key)
)""",
    raw_to_incoming_ctes(landed="all_files"),
    """
calendar AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS insight_date
    FROM files
), seen AS MATERIALIZED (
    SELECT insight_date, job_id, load_date, salary_avg, experience_level, work_mode
    FROM calendar, (FROM fact_job_posting UNION ALL BY NAME FROM incoming)
    WHERE landed_at IS NULL OR landed_at < insight_date + INTERVAL 8 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY insight_date, job_id ORDER BY landed_at DESC NULLS LAST, batch_id DESC, record_pos DESC
    ) = 1
), seen_links AS (
    SELECT DISTINCT insight_date, job_id, load_date, skill_name
    FROM seen
    JOIN (FROM bridge_job_skill JOIN dim_skill USING (skill_id) UNION ALL BY NAME FROM mentions) USING (job_id)
    WHERE landed_at IS NULL OR landed_at < insight_date + INTERVAL 8 HOURS
)""",
    _DIGEST_METRICS,
    """
SELECT insight_date,
       (SELECT count(*) FROM seen WHERE insight_date = digests.insight_date AND load_date = insight_date)
           AS postings_today,
       (SELECT count(*) FROM seen WHERE insight_date = digests.insight_date) AS postings_total,
       * EXCLUDE (insight_date)
FROM digests""",
)
