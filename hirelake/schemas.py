"""Schemas for all stored tables, as ordered ``column: Spark type`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The prefix of a landed file's object key identifies its zone.
RAW_PREFIX = "raw/"
FEATURES_PREFIX = "features/"

DAY_PARTITION = {"year": "string", "month": "string", "day": "string"}

# Postings in a curated zone are keyed by source file and record position; rows with the same key are duplicates.
ROW_KEY = ["batch_id", "record_pos"]
ROW_LINEAGE = {"batch_id": "string", "record_pos": "int", "landed_at": "timestamp"}

SEARCH_RESPONSES = {
    "response_id": "bigint",
    "run_at": "timestamp",
    "search_term": "string",
    "search_location": "string",
    "http_status": "int",
    "body": "string",
}

LANDED_FILES = {"object_key": "string", "landed_at": "timestamp", "body": "string"}

# Optional columns for landed files. ``stored_at`` distinguishes deliveries of the same file. A large file is split
# across several rows, where each body is an envelope of records starting at index ``first_record``.
DELIVERY_POSITION = {"stored_at": "bigint", "first_record": "int"}

# One chunk of a large file of ``size`` bytes. Excludes the comma separating it from the chunk at the next ``offset``.
BYTE_RANGE = {
    "object_key": "string",
    "landed_at": "timestamp",
    "size": "bigint",
    "offset": "bigint",
    "text": "string",
}

DEDUP_INDEX = {"fingerprint": "string", "kept_at": "timestamp"}

POSTING = {
    "job_id": "string",
    "source": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "description": "string",
    "url": "string",
    "salary_raw": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_avg": "double",
    "posted_at": "string",
    "ingested_at": "string",
    "search_query": "string",
    "search_location": "string",
}

FEATURES = {
    "experience_level": "string",
    "work_mode": "string",
    "skills": "array<string>",
    "skill_count": "int",
    "feature_extracted_at": "string",
}

PROCESSED_POSTINGS = ROW_LINEAGE | POSTING | {"fingerprint": "string"} | DAY_PARTITION
FEATURE_POSTINGS = (
    ROW_LINEAGE | POSTING | {"fingerprint": "string"} | FEATURES | DAY_PARTITION
)

DIM_COMPANY = {
    "company_id": "bigint",
    "company_name": "string",
    "created_at": "timestamp",
}

DIM_SKILL = {
    "skill_id": "bigint",
    "skill_name": "string",
    "category": "string",
    "created_at": "timestamp",
}

FACT_JOB_POSTING = {
    "job_id": "string",
    "source": "string",
    "title": "string",
    "company_id": "bigint",
    "location": "string",
    "url": "string",
    "salary_min": "decimal(12,2)",
    "salary_max": "decimal(12,2)",
    "salary_avg": "decimal(12,2)",
    "experience_level": "string",
    "work_mode": "string",
    "skill_count": "int",
    "posted_at": "timestamp",
    "ingested_at": "timestamp",
    "feature_extracted_at": "timestamp",
    "load_date": "date",
}

# The source feature rows for a stored posting's first and latest values. Null for seeded postings.
POSTING_LINEAGE = dict.fromkeys(
    ("first_origin", "latest_origin"),
    "struct<landed_at: timestamp, batch_id: string, record_pos: int>",
)

BRIDGE_JOB_SKILL = {"job_id": "string", "skill_id": "bigint"}

TREND_SKILL_WEEKLY = {
    "week_start": "date",
    "skill_name": "string",
    "posting_count": "int",
    "avg_salary": "decimal(12,2)",
}

LOG_LINES = {
    "event_id": "bigint",
    "logged_at": "timestamp",
    "function_name": "string",
    "line": "string",
}

METRIC_POINTS = {
    "ts": "timestamp",
    "metric": "string",
    "value": "double",
    "unit": "string",
    "function_name": "string",
}

TABLES: Mapping[str, Schema] = {
    "search_responses": SEARCH_RESPONSES,
    "landed_files": LANDED_FILES,
    "dedup_index": DEDUP_INDEX,
    "processed_postings": PROCESSED_POSTINGS,
    "feature_postings": FEATURE_POSTINGS,
    "dim_company": DIM_COMPANY,
    "dim_skill": DIM_SKILL,
    "fact_job_posting": FACT_JOB_POSTING,
    "bridge_job_skill": BRIDGE_JOB_SKILL,
    "trend_skill_weekly": TREND_SKILL_WEEKLY,
    "log_lines": LOG_LINES,
    "metric_points": METRIC_POINTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
