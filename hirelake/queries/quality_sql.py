"""DuckDB SQL equivalents of the data quality queries."""

from hirelake.queries.common_sql import (
    parse_iso_timestamp,
    json_integer,
    json_number,
    json_type_name,
    pass_rate,
    build_statement,
)


def quality_gate_ctes(source_table: str) -> str:
    """Build the CTEs ``checked`` (row validation), ``verdicts`` (batch results) and ``loadable`` (rows to load)."""
    return f"""
checked AS (
    SELECT *, list_filter([
        CASE WHEN coalesce(job_id, '') = '' THEN 'missing_job_id' END,
        CASE WHEN coalesce(title, '') = '' THEN 'missing_title' END,
        CASE WHEN coalesce(company, '') = '' THEN 'missing_company' END,
        CASE WHEN salary_min > salary_max AND NOT isnan(salary_min) THEN 'min_above_max' END,
        CASE WHEN salary_min NOT BETWEEN 1000 AND 2000000 THEN 'salary_min_out_of_bounds' END,
        CASE WHEN salary_avg NOT BETWEEN 1000 AND 2000000 THEN 'salary_avg_out_of_bounds' END,
        CASE WHEN salary_max NOT BETWEEN 1000 AND 2000000 THEN 'salary_max_out_of_bounds' END
    ], lambda code: code IS NOT NULL) AS problems, len(problems) = 0 AS is_valid
    FROM {source_table}
), verdicts AS (
    SELECT batch_id, min(landed_at) AS ts, count(*) AS total, count(*) FILTER (is_valid) AS valid,
           total - valid AS invalid, {pass_rate("valid", "total")} AS pass_rate, pass_rate >= 0.8 AS accepted
    FROM checked GROUP BY batch_id
), loadable AS (
    SELECT checked.* FROM checked JOIN verdicts USING (batch_id) WHERE is_valid AND accepted
)"""


VALIDATED_FEATURES = quality_gate_ctes("(SELECT DISTINCT * FROM feature_postings)")

_FRESHNESS_CTE = f"""
aged AS (
    SELECT *, floor((epoch_us(landed_at) - epoch_us({parse_iso_timestamp("posted_at")})) / 86400e6)::INT AS age_days,
           CASE WHEN coalesce(posted_at, '') = '' THEN 'missing' WHEN age_days IS NULL THEN 'unreadable'
                WHEN age_days < 0 THEN 'future' WHEN age_days <= 90 THEN 'fresh' ELSE 'stale' END AS status,
           is_valid AND status IN ('unreadable', 'future', 'stale') AS warning
    FROM checked
)"""

VALIDATE_POSTINGS = build_statement(
    VALIDATED_FEATURES,
    "SELECT batch_id, record_pos, job_id, is_valid AS valid, problems FROM checked",
)

CHECK_FRESHNESS = build_statement(
    VALIDATED_FEATURES,
    _FRESHNESS_CTE,
    "SELECT batch_id, record_pos, status, age_days, warning FROM aged",
)

QUALITY_GATE = build_statement(
    VALIDATED_FEATURES, "SELECT batch_id, record_pos, job_id FROM loadable"
)

QUALITY_REPORT = build_statement(
    VALIDATED_FEATURES,
    _FRESHNESS_CTE,
    """
SELECT batch_id, total, valid, invalid, pass_rate, accepted, count(*) FILTER (warning) AS warning_count,
       coalesce(list(record_pos ORDER BY record_pos) FILTER (NOT is_valid), [])[:50] AS error_positions,
       coalesce(list(record_pos ORDER BY record_pos) FILTER (warning), [])[:50] AS warning_positions
FROM aged JOIN verdicts USING (batch_id) GROUP BY batch_id, total, valid, invalid, pass_rate, accepted""",
)

QUALITY_PROBLEMS_BY_SOURCE = build_statement(
    VALIDATED_FEATURES,
    """
weekly AS (
    SELECT date_trunc('week', landed_at)::DATE AS week_start, source, batch_id, accepted, problems,
           count(*) OVER (PARTITION BY week_start, source) AS checked
    FROM checked JOIN verdicts USING (batch_id)
)""",
    """
SELECT week_start, source, problem, count(*) AS failed, checked, failed / checked AS failure_rate,
       count(DISTINCT batch_id) AS batches, count(DISTINCT batch_id) FILTER (NOT accepted) AS rejected_batches
FROM (SELECT *, unnest(problems) AS problem FROM weekly) GROUP BY week_start, source, problem, checked""",
)

LOAD_METRICS = build_statement(
    VALIDATED_FEATURES,
    """
SELECT batch_id, 'dq_pass_rate' AS metric, ts, pass_rate AS value, 'None' AS unit FROM verdicts
UNION ALL SELECT batch_id, 'dq_invalid_records', ts, invalid, 'Count' FROM verdicts
UNION ALL SELECT batch_id, 'rows_loaded', ts, valid, 'Count' FROM verdicts WHERE accepted
UNION ALL SELECT batch_id, 'dq_batch_rejected', ts, 1, 'Count' FROM verdicts WHERE NOT accepted""",
)

_DELIVERED_RECORDS = f"""
delivered AS (
    SELECT object_key, landed_at, generate_subscripts(records, 1) - 1 AS record_pos, unnest(records) AS record
    FROM (SELECT DISTINCT object_key, landed_at, json_extract(try_cast(body AS JSON), '$.records[*]') AS records
          FROM landed_files WHERE starts_with(object_key, 'features/'))
), expectations AS (
    SELECT unnest(['job_id', 'title', 'company', 'location', 'posted_at', 'source']) AS field,
           'string' AS expected
    UNION ALL SELECT unnest(['salary_min', 'salary_max', 'salary_avg']), 'number'
), mistyped AS (
    SELECT object_key, record_pos, field, expected, {json_type_name("json_type(record, field)")} AS actual
    FROM delivered, expectations WHERE actual NOT IN (expected, 'null')
)"""

CHECK_FIELD_TYPES = build_statement(_DELIVERED_RECORDS, "SELECT * FROM mistyped")

_PASSTHROUGH_TEXT_FIELDS = (
    "source",
    "title",
    "company",
    "location",
    "url",
    "experience_level",
    "work_mode",
)
_PASSTHROUGH_TIMESTAMP_FIELDS = ("posted_at", "ingested_at", "feature_extracted_at")


def _is_null_or_type(field: str, expected_type: str) -> str:
    return (
        f"coalesce(json_type(record, '{field}'), 'NULL') IN ('NULL', '{expected_type}')"
    )


# Rows with a type mismatch get a null job_id so they fail validation. A malformed file counts as one invalid row.
VALIDATED_DELIVERIES = f"""{_DELIVERED_RECORDS},
typed AS (
    SELECT object_key AS batch_id, record_pos, landed_at,
           CASE WHEN (object_key, record_pos) NOT IN (SELECT object_key, record_pos FROM mistyped)
                 AND {" AND ".join(_is_null_or_type(name, "VARCHAR") for name in _PASSTHROUGH_TEXT_FIELDS + _PASSTHROUGH_TIMESTAMP_FIELDS)}
                 AND {_is_null_or_type("skills", "ARRAY")}
                 AND ['VARCHAR', 'NULL'] @> json_type(record, '$.skills[*]')
                 AND ({_is_null_or_type("skill_count", "NULL")} OR abs({json_integer("record", "'skill_count'")}) < 2 ^ 31)
                THEN record ->> 'job_id' END AS job_id,
           {", ".join(f"record ->> '{name}' AS {name}" for name in _PASSTHROUGH_TEXT_FIELDS + _PASSTHROUGH_TIMESTAMP_FIELDS)},
           {json_number("record", "'salary_min'")} AS salary_min,
           {json_number("record", "'salary_max'")} AS salary_max,
           {json_number("record", "'salary_avg'")} AS salary_avg,
           record ->> '$.skills[*]' AS skills, try_cast(record ->> 'skill_count' AS INT) AS skill_count
    FROM delivered
    UNION ALL BY NAME
    SELECT DISTINCT object_key AS batch_id, landed_at FROM landed_files
    WHERE starts_with(object_key, 'features/') AND json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT'
), {quality_gate_ctes("typed")}"""

VALIDATE_DELIVERED_FILES = build_statement(
    VALIDATED_DELIVERIES,
    """
SELECT * EXCLUDE (ts) FROM verdicts
UNION ALL
SELECT DISTINCT object_key, 0, 0, 0, 1.0, true FROM landed_files ANTI JOIN verdicts ON batch_id = object_key
WHERE starts_with(object_key, 'features/')""",
)
