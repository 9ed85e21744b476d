"""Convert job board API responses into raw envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    format_string,
    lit,
    max_by,
    regexp_replace,
    struct,
    to_json,
    when,
)

from hirelake.functions.evaluation import once
from hirelake.functions.json_values import array_length
from hirelake.functions.text import encode_file_name_part, strip
from hirelake.functions.times import date_partition_columns, format_iso_timestamp
from hirelake.schemas import DAY_PARTITION

_CALL_KEY = ["object_key", "response_id"]


def validate_calls(responses: DataFrame) -> DataFrame:
    """Add each call's ``object_key``, ``record_count`` and ``failure`` reason, which is null on success."""
    status = col("http_status")
    record_count = col("record_count")
    failure = (
        when(status.isNull(), "no_answer")
        .when(~status.between(200, 299), "http_error")
        .when(record_count.isNull(), "not_a_json_array")
        .when(record_count == 0, "no_records")
    )
    object_key = format_string(
        "raw/%s/%s_%s_%s.json",
        date_format("run_at", "'year='yyyy'/month='MM'/day='dd"),
        encode_file_name_part("search_term"),
        encode_file_name_part("search_location"),
        date_format("run_at", "HHmmss"),
    )
    return (
        responses.withColumn("record_count", once(array_length("body")))
        .withColumns(
            {
                "search_term": strip("search_term"),
                "search_location": strip("search_location"),
            }
        )
        .withColumns({"failure": failure, "object_key": object_key})
    )


def superseded_calls(calls: DataFrame) -> DataFrame:
    """Return the successful calls superseded by a later successful call with the same ``object_key``."""
    successes = calls.filter(col("failure").isNull()).select(_CALL_KEY)
    return successes.join(
        successes.groupBy("object_key").agg(F.max("response_id")).toDF(*_CALL_KEY),
        _CALL_KEY,
        "left_anti",
    )


def envelopes(calls: DataFrame, superseded: DataFrame) -> DataFrame:
    """Build a single-line JSON envelope, with date partition columns, for each successful call not in ``superseded``.

    The response array is embedded as raw text to preserve key order and number formats. In valid JSON,
    line breaks only occur between tokens, so they can safely be replaced with spaces.
    """
    latest = calls.filter(col("failure").isNull()).join(
        superseded, _CALL_KEY, "left_anti"
    )
    header = struct(
        "object_key",
        format_iso_timestamp("run_at").alias("ingested_at"),
        col("search_term").alias("query"),
        col("search_location").alias("location"),
        col("record_count").alias("count"),
    )
    body = concat(
        regexp_replace(to_json(header), r"\}\z", ',"records":'),
        regexp_replace("body", r"[\r\n]", " "),
        lit("}"),
    )
    return latest.withColumns(
        {"body": body, **date_partition_columns("run_at")}
    ).select("object_key", "body", *DAY_PARTITION)


def run_totals(calls: DataFrame) -> DataFrame:
    """Count the calls, failed calls, and landed envelopes and records for each run."""
    succeeded = col("failure").isNull()
    per_key = calls.groupBy("run_at", "object_key").agg(
        count("*").alias("calls"),
        count("failure").alias("failed_calls"),
        max_by("record_count", when(succeeded, col("response_id"))).alias("records"),
    )
    return per_key.groupBy("run_at").agg(
        F.sum("calls").alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
        count("records").alias("envelopes"),
        coalesce(F.sum("records"), lit(0)).alias("total_records"),
    )
