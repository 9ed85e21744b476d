"""Parse and type-check JSON feature files from external tools, in which any field may have the wrong type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    inline,
    lit,
    struct,
    when,
)

from hirelake.functions.json_values import as_integer, as_number, json_type, member
from hirelake.operators.envelopes import extract_records
from hirelake.operators.quality import SALARY_COLUMNS, QualityRules
from hirelake.schemas import FEATURES, FEATURES_PREFIX, POSTING
from hirelake.sources.scratch import Materialise, materialise

# Feature record field -> expected JSON type. Missing and null values are allowed.
FIELD_TYPES: Mapping[str, str] = {
    "job_id": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "salary_min": "number",
    "salary_max": "number",
    "salary_avg": "number",
    "posted_at": "string",
    "source": "string",
}

# Adds the other fields that a load stores and therefore validates. The skills array may contain nulls.
LOADED_TYPES: Mapping[str, str] = {
    **FIELD_TYPES,
    **dict.fromkeys(
        ("url", "ingested_at", "feature_extracted_at", "experience_level", "work_mode"),
        "string",
    ),
    "skills": "strings",
    "skill_count": "integer",
}

# Sentinel in ``wrong_types`` for a file that is not a single JSON object.
ENVELOPE = "envelope"

DELIVERY_RULES = QualityRules(typed_fields=(*LOADED_TYPES, ENVELOPE))


def type_errors(
    landed: DataFrame, field_types: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Return one row per delivered record and field whose value is neither null nor of the expected type."""
    fields = [
        struct(
            lit(name).alias("field"),
            lit(dtype).alias("expected"),
            member("record", name).alias("value"),
        )
        for name, dtype in field_types.items()
    ]
    return (
        extract_records(landed, FEATURES_PREFIX)
        .select("object_key", "record_pos", inline(array(*fields)))
        .withColumn("actual", json_type("value"))
        .filter(~col("actual").isin(col("expected"), "null"))
        .drop("value")
    )


def parse_delivered_features(
    landed: DataFrame, materialise_fn: Materialise = materialise
) -> DataFrame:
    """Parse delivered records into feature rows, listing fields with a type mismatch in ``wrong_types``.

    A malformed file yields one invalid row, so the quality gate rejects it. A file without records yields a row with
    a null position, so the quality gate reports it too.
    """
    columns = {
        name: member("record", name, dtype)
        for name, dtype in (POSTING | FEATURES).items()
    }
    columns |= {name: as_number(member("record", name)) for name in SALARY_COLUMNS}
    mismatches = (
        when(_is_mistyped(member("record", name), dtype), name)
        for name, dtype in LOADED_TYPES.items()
    )
    return extract_records(
        landed, FEATURES_PREFIX, materialise_fn, keep_empty_files=True
    ).select(
        col("object_key").alias("batch_id"),
        when(col("malformed"), 0).otherwise(col("record_pos")).alias("record_pos"),
        "landed_at",
        *(column.alias(name) for name, column in columns.items()),
        array_compact(array(*mismatches, when(col("malformed"), ENVELOPE))).alias(
            "wrong_types"
        ),
    )


def _is_mistyped(value: Column, expected_type: str) -> Column:
    if expected_type == "strings":
        elements = value.try_cast("array<variant>")
        return _is_mistyped(value, "array") | exists(
            elements, lambda element: _is_mistyped(element, "string")
        )
    if expected_type == "integer":
        return (json_type(value) != "null") & as_integer(value).try_cast("int").isNull()
    return ~json_type(value).isin(expected_type, "null")
