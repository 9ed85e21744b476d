"""DuckDB SQL equivalents of the raw file queries."""

from hirelake.queries.common_sql import (
    WHITESPACE_PATTERN,
    strip_to_null,
    parse_iso_timestamp,
    json_integer,
    json_number,
    json_string,
    json_type_name,
    build_statement,
    strip_whitespace,
)
from hirelake.queries.quality_sql import quality_gate_ctes

_FALSY_JSON_VALUES = """('null', '""', '0', '0.0', 'false', '[]', '{}')"""


def _field_with_fallback(field: str, fallback_field: str) -> str:
    return f"""(CASE WHEN (record -> '$.{field}')::VARCHAR NOT IN {_FALSY_JSON_VALUES}
        THEN record -> '$.{field}' ELSE record -> '$.{fallback_field}' END)"""


def _text(field: str, fallback_field: str) -> str:
    return strip_to_null(
        f"json_extract_string({_field_with_fallback(field, fallback_field)}, '$')"
    )


RECORDS = f"""
files AS (
    SELECT object_key, landed_at, count(*) AS deliveries, try_cast(body AS JSON) AS envelope,
           json_type(envelope) IS DISTINCT FROM 'OBJECT' AS malformed
    FROM landed_files WHERE starts_with(object_key, 'raw/') GROUP BY object_key, landed_at, body
), envelopes AS (
    SELECT * EXCLUDE (envelope), json_extract(envelope, '$.records[*]') AS elements,
           {json_string("envelope", "'$.ingested_at'")} AS ingested_at,
           {json_string("envelope", "'$.query'")} AS search_query,
           {json_string("envelope", "'$.location'")} AS search_location,
           {json_integer("envelope", "'$.count'")} AS declared_count
    FROM files
), records AS (
    SELECT object_key, landed_at, ingested_at, search_query, search_location,
           generate_subscripts(elements, 1) - 1 AS record_pos, unnest(elements) AS record
    FROM envelopes
)"""

POSTINGS = rf"""{RECORDS},
texts AS MATERIALIZED (
    SELECT *, {_text("id", "jobId")} AS job_id,
           CASE WHEN json_exists(record, '$.source') THEN {strip_to_null("(record ->> '$.source')")}
                ELSE 'apify' END AS source,
           {_text("title", "jobTitle")} AS title,
           {_text("company", "companyName")} AS company,
           {_text("location", "jobLocation")} AS location,
           {_text("description", "jobDescription")} AS description,
           {_text("url", "jobUrl")} AS url,
           {_text("salary", "salaryRange")} AS salary_raw,
           {_field_with_fallback("posted_at", "postedAt")} AS posted
    FROM records
), tokens AS MATERIALIZED (
    SELECT *, {json_number("posted", "'$'")} AS seconds,
           CASE WHEN posted::VARCHAR NOT IN {_FALSY_JSON_VALUES} THEN {strip_to_null("(posted ->> '$')")} END AS said,
           list_transform(
               regexp_extract_all(
                   regexp_replace(salary_raw, '(\d)-', '\1;', 'g'), '-?\d[\d,]*(\.\d+)?({WHITESPACE_PATTERN}*[kKmM])?'
               ),
               lambda token: {{
                   'number': regexp_replace(token, '[^0-9.]', '', 'g')::DOUBLE,
                   'factor': CASE WHEN token[1] = '-' THEN NULL WHEN lower(token[-1]) = 'k' THEN 1e3
                                  WHEN lower(token[-1]) = 'm' THEN 1e6 ELSE 1 END
               }}
           ) AS numbers
    FROM texts
), postings AS (
    SELECT *, [n.number * n.factor FOR n IN numbers IF n.factor > 1 OR n.number >= 1000] AS amounts,
           list_min(amounts) AS salary_min, list_max(amounts) AS salary_max,
           printf('%.2f', (salary_min + salary_max) / 2)::DOUBLE AS salary_avg,
           CASE WHEN said IS NULL OR seconds >= 253402300800 THEN NULL
                WHEN seconds IS NOT NULL THEN to_timestamp(seconds)
                WHEN regexp_full_match(said, '\d{{8}}') THEN try_strptime(said, '%Y%m%d')
                WHEN regexp_full_match(said, '\d{{4}}-W\d\d-\d')
                     AND strftime(try_strptime(said, '%G-W%V-%u'), '%G-W%V-%u') = said
                     THEN try_strptime(said, '%G-W%V-%u')
                WHEN regexp_full_match(said, '\d{{4}}[-/]\d+[-/]\d+')
                     THEN try_strptime(said, ['%Y-%m-%d', '%Y/%m/%d'])
                ELSE {parse_iso_timestamp("said")} END AS posted_at,
           sha256(lower(concat_ws('|', coalesce(title, 'none'), coalesce(company, 'none'),
                                  coalesce(location, 'none'), coalesce(job_id, 'none')))) AS fingerprint
    FROM tokens
)"""

EMPTY_INDEX = "(SELECT NULL::VARCHAR AS fingerprint, NULL::TIMESTAMPTZ AS kept_at)"


def kept(index_table: str = "dedup_index") -> str:
    """Build the ``POSTINGS`` CTEs followed by ``kept``, which holds the deduplicated postings."""
    return f"""{POSTINGS},
admissions(fingerprint, landed_at) AS (
    SELECT fingerprint, min(landed_at) FROM postings LEFT JOIN {index_table} USING (fingerprint)
    WHERE kept_at IS NULL OR kept_at < landed_at - INTERVAL 720 HOURS GROUP BY fingerprint
    UNION ALL
    SELECT fingerprint, min(later.landed_at) FROM admissions JOIN postings later USING (fingerprint)
    WHERE later.landed_at > admissions.landed_at + INTERVAL 720 HOURS GROUP BY fingerprint
), kept AS (
    SELECT * FROM postings JOIN admissions USING (fingerprint, landed_at)
    QUALIFY row_number() OVER (PARTITION BY fingerprint, landed_at ORDER BY object_key, record_pos) = 1
)"""


VALIDATED_FILES = (
    f"""{kept()}, {quality_gate_ctes("(SELECT *, object_key AS batch_id FROM kept)")}"""
)

INGESTED_RESPONSES = f"""
SELECT 'raw/' || strftime(run_at, 'year=%Y/month=%m/day=%d/') || url_encode(replace(term, ' ', '_')) || '_'
       || url_encode(replace(place, ' ', '_')) || strftime(run_at, '_%H%M%S.json') AS object_key,
       run_at AS ingested_at, term AS search_query, place AS search_location, record_count, body
FROM (SELECT *, {strip_whitespace("search_term")} AS term, {strip_whitespace("search_location")} AS place,
             json_array_length(try_cast(body AS JSON)) AS record_count FROM search_responses)
WHERE http_status BETWEEN 200 AND 299 AND record_count > 0
QUALIFY response_id = max(response_id) OVER (PARTITION BY object_key)
"""

INGEST_SEARCH_GRID = f"SELECT * EXCLUDE (body) FROM ({INGESTED_RESPONSES})"

INGEST_RUN_TOTALS = f"""
SELECT run_at, count(*) AS calls,
       calls - count(*) FILTER (
           http_status BETWEEN 200 AND 299 AND json_array_length(try_cast(body AS JSON)) > 0
       ) AS failed_calls,
       coalesce(any_value(landed), 0) AS envelopes, coalesce(any_value(records), 0)::BIGINT AS total_records
FROM search_responses LEFT JOIN (
    SELECT ingested_at AS run_at, count(*) AS landed, sum(record_count) AS records
    FROM ({INGEST_SEARCH_GRID}) GROUP BY ALL
) USING (run_at) GROUP BY run_at
"""

SCAN_RAW_ZONE = build_statement(
    RECORDS,
    r"""
SELECT object_key, deliveries,
       try_strptime(regexp_extract(object_key, '^raw/(year=\d{4}/month=\d\d/day=\d\d)/', 1),
                    'year=%Y/month=%m/day=%d')::DATE AS zone_date,
       malformed, ingested_at, search_query, search_location, declared_count,
       CASE WHEN NOT malformed THEN len(elements) END AS record_count,
       CASE WHEN NOT malformed THEN coalesce(declared_count = record_count, false) END AS count_matches
FROM envelopes""",
)

FLATTEN_ENVELOPES = build_statement(
    RECORDS,
    f"""
SELECT object_key, record_pos, ingested_at, search_query, search_location,
       coalesce({json_type_name("json_type(record)")}, 'null') AS json_type
FROM records""",
)

NORMALISE_POSTINGS = build_statement(
    POSTINGS,
    """
SELECT object_key, record_pos, job_id, source, title, company, location, description, url, salary_raw,
       ingested_at, search_query, search_location
FROM texts""",
)

PARSE_SALARIES = build_statement(
    POSTINGS,
    "SELECT object_key, record_pos, salary_raw, salary_min, salary_max, salary_avg FROM postings",
)

PARSE_POSTED_DATES = build_statement(
    POSTINGS,
    """
SELECT object_key, record_pos,
       CASE WHEN said IS NULL THEN 'missing' WHEN posted_at IS NULL THEN 'unparsed' ELSE 'parsed' END AS status,
       posted_at, CASE WHEN status = 'unparsed' THEN said END AS unparsed_text
FROM postings""",
)

RAW_SCHEMA_DRIFT = build_statement(
    RECORDS,
    """
objects AS (
    SELECT landed_at::DATE AS landed_date, record, count(*) OVER (PARTITION BY landed_date) AS of_day
    FROM records WHERE json_type(record) = 'OBJECT'
)""",
    f"""
members AS (
    SELECT landed_date, of_day, field, {json_type_name("json_type(record, '/' || field)")} AS json_type
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM objects)
)""",
    """
SELECT landed_date, field, json_type, count(*) AS records, count(*) / of_day AS share,
       field IN ('id', 'jobId', 'title', 'jobTitle', 'company', 'companyName', 'location', 'jobLocation',
                 'description', 'jobDescription', 'url', 'jobUrl', 'salary', 'salaryRange', 'posted_at',
                 'postedAt', 'source') AS known,
       min(landed_date) OVER (PARTITION BY field, json_type) AS first_seen
FROM members GROUP BY landed_date, field, json_type, of_day""",
)

FINGERPRINT_POSTINGS = build_statement(
    POSTINGS, "SELECT object_key, record_pos, landed_at, fingerprint FROM postings"
)

DEDUP_HISTORY = build_statement(
    kept(EMPTY_INDEX),
    """
SELECT postings.fingerprint, count(*) AS sightings, count(kept.landed_at) AS times_kept,
       min(kept.landed_at) AS first_kept_at, max(kept.landed_at) AS last_kept_at,
       max(postings.landed_at) AS last_seen_at
FROM postings LEFT JOIN kept USING (object_key, record_pos) GROUP BY ALL""",
)

DEDUP_AGAINST_INDEX = build_statement(
    kept(),
    """
SELECT object_key, record_pos, postings.fingerprint, kept.fingerprint IS NOT NULL AS kept
FROM postings LEFT JOIN kept USING (object_key, record_pos)""",
)

UPDATE_DEDUP_INDEX = build_statement(
    kept(),
    "renewals AS (SELECT fingerprint, max(landed_at) AS renewed_at FROM kept GROUP BY ALL)",
    "clock AS (SELECT max(landed_at) - INTERVAL 720 HOURS AS cutoff FROM files WHERE NOT malformed)",
    """
SELECT fingerprint, coalesce(renewed_at, kept_at) AS kept_at,
       CASE WHEN kept_at IS NULL THEN 'added' WHEN renewed_at IS NULL THEN 'unchanged'
            ELSE 'renewed' END AS outcome,
       coalesce(coalesce(renewed_at, kept_at) >= (SELECT cutoff FROM clock), true) AS live
FROM dedup_index FULL JOIN renewals USING (fingerprint)""",
)

RUN_SUMMARY = build_statement(
    VALIDATED_FILES,
    """
SELECT object_key,
       CASE WHEN malformed THEN 'malformed' WHEN len(elements) = 0 THEN 'empty'
            WHEN total IS NULL THEN 'all_duplicates' WHEN accepted THEN 'loaded' ELSE 'rejected' END AS status,
       coalesce(len(elements), 0) AS fetched, fetched - coalesce(total, 0) AS duplicates,
       coalesce(total, 0) AS written, coalesce(invalid, 0) AS invalid, pass_rate,
       CASE WHEN accepted THEN valid ELSE 0 END AS loaded
FROM envelopes LEFT JOIN verdicts ON batch_id = object_key""",
)

TRANSFORM_RAW_FILES = build_statement(
    kept(),
    """
SELECT object_key, record_pos, landed_at::DATE AS zone_date, fingerprint, job_id, source, title, company,
       location, salary_min, salary_max, salary_avg, posted_at
FROM kept""",
)
