"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_to_null(expr: str) -> str:
    """Build SQL that strips surrounding whitespace and converts an empty result to null."""
    return f"nullif({strip_whitespace(expr)}, '')"


def json_string(document: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, or null for any other type."""
    return f"CASE WHEN json_type({document}, {path}) = 'VARCHAR' THEN json_extract_string({document}, {path}) END"


def json_number(document: str, path: str) -> str:
    """Build SQL that extracts the JSON number at ``path``, or null for any other type."""
    return f"""CASE WHEN json_type({document}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract_string({document}, {path}) AS DOUBLE) END"""


def json_integer(document: str, path: str) -> str:
    """Build SQL that extracts the JSON integer at ``path``, or null for any other type."""
    return f"""CASE WHEN json_type({document}, {path}) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, {path}) AS BIGINT) END"""


def json_type_name(duckdb_type: str) -> str:
    """Build SQL that maps a ``json_type`` result to the standard JSON type name."""
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
        WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower({duckdb_type}) END"""


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO-8601 date, with optional time and offset, as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    with_seconds = rf"regexp_replace({expr}, '^(.{{16}})([Z+-])', '\1:00\2')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({with_seconds} AS TIMESTAMPTZ) END"


def rounded_quotient(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that divides counts or monetary amounts in integer arithmetic, rounding half away from zero."""
    cents = f"(({numerator}) * 100)::HUGEINT"
    scale_factor = 10**decimals
    scaled = f"(2 * abs({cents}) * {scale_factor} + 100 * abs({denominator})) // nullif(200 * abs({denominator}), 0)"
    return (
        f"((sign({cents}) * sign({denominator}) * ({scaled}))::DOUBLE / {scale_factor})"
    )


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to one decimal place."""
    return rounded_quotient(f"100 * ({numerator})", denominator, 1)


def pass_rate(valid: str, total: str) -> str:
    """Build SQL for ``valid / total``, rounded half to even at four decimal places."""
    return f"(round_even(10000 * ({valid}) / nullif({total}, 0), 0) / 10000)"


MEAN_SALARY = rounded_quotient("sum(salary_avg)", "count(salary_avg)", 0)
MEDIAN_SALARY = "(median((salary_avg * 100)::BIGINT) / 100)"
SKILL_POSTINGS = "bridge_job_skill JOIN dim_skill USING (skill_id) JOIN fact_job_posting USING (job_id)"
