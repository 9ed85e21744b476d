"""DuckDB SQL equivalents of the market queries that have exact results."""

REPOST_GROUPS = """
WITH RECURSIVE listings AS (SELECT DISTINCT job_id, url FROM feature_postings WHERE job_id != ''),
edges AS (
    SELECT DISTINCT a.job_id, b.job_id AS neighbour FROM listings a JOIN listings b USING (url) WHERE url != ''
), reached(job_id, origin) AS (
    SELECT job_id, job_id FROM listings
    UNION SELECT neighbour, origin FROM reached JOIN edges USING (job_id) WHERE origin < neighbour
)
SELECT job_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       min(landed_at) OVER (PARTITION BY group_id) AS first_landed_at
FROM (SELECT job_id, min(origin) AS group_id FROM reached GROUP BY job_id)
JOIN (SELECT job_id, min(landed_at) AS landed_at FROM feature_postings GROUP BY job_id) USING (job_id)
"""

FREQUENT_SKILL_SETS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT job_id, skill_name FROM bridge_job_skill JOIN dim_skill USING (skill_id)
), weighted AS (
    SELECT *, count(DISTINCT job_id) OVER () AS total, count(*) OVER (PARTITION BY skill_name) / total AS share
    FROM named
), subsets(job_id, members, by_chance, total) AS (
    SELECT job_id, [skill_name], share, total FROM weighted
    UNION ALL
    SELECT job_id, list_append(members, skill_name), by_chance * share, subsets.total
    FROM subsets JOIN weighted USING (job_id) WHERE skill_name > members[-1]
)
SELECT array_to_string(members, ',') AS skill_set, len(members) AS set_size, count(*) AS postings,
       postings / total AS support, support / any_value(by_chance) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members, total HAVING 100 * postings >= total
"""
