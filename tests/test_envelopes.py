"""Tests for parsing raw files of any size, including scan and shuffle costs. All bodies are synthetic."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    format_string,
    lit,
    repeat,
    spark_partition_id,
)

from hirelake.functions.json_values import (
    array_length,
    json_type,
    member,
    parse_members,
)
from hirelake.operators import quality
from hirelake.operators.envelopes import describe_envelopes, extract_records
from hirelake.schemas import LANDED_FILES
from hirelake.sources.landed import with_delivery_position
from hirelake.sources.scratch import materialise
from tests.support import (
    DAY_ZERO,
    make_df,
    get_physical_plan,
    make_raw_file,
    stop,
    values,
)


def make_landed_file(spark, *fragments):
    """Build one landed file from ``(text, repeat_count)`` record fragments. The body is assembled in Spark."""
    fragment_cols = (
        repeat(lit(text), (col("id") + repeat_count).cast("int"))
        for text, repeat_count in fragments
    )
    body = concat(lit('{"query": "large", "records": ['), *fragment_cols, lit("]}"))
    key = format_string("raw/%d.json", "id")
    return spark.range(1).select(
        key.alias("object_key"), lit(DAY_ZERO).alias("landed_at"), body.alias("body")
    )


def nested(depth):
    return "[" * depth + "]" * depth


def test_file_over_variant_size_limit_yields_all_records_across_partitions(spark):
    record = json.dumps({"id": 1, "description": "x" * 10_000})
    records_df = extract_records(
        make_landed_file(spark, (f"{record},", 14_000), (record, 1))
    )
    result_df = records_df.select(
        member("record", "id", "int").alias("id"), spark_partition_id().alias("task")
    )
    record_count, task_count = result_df.agg(
        F.sum("id"), count_distinct("task")
    ).first()
    assert record_count == 14_001 and task_count > 1


def test_parses_records_with_long_strings_and_deep_nesting(spark):
    fragments = [
        ('{"id": 1, "text": "', 1),
        ("x", 21_000_000),
        (f'"}}, {{"id": 2, "deep": {nested(1_100)}}}, 3', 1),
    ]
    landed_df = make_landed_file(spark, *fragments)
    assert values(
        describe_envelopes(landed_df), "malformed", "search_query", "record_count"
    ) == [(False, "large", 3)]
    assert values(
        extract_records(landed_df).select(member("record", "id", "int").alias("id")),
        "id",
    ) == [None, 1, 2]
    assert (
        landed_df.select(array_length(concat(lit("["), "body", lit("]")))).first()[0]
        == 1
    )


def test_field_over_variant_size_limit_does_not_affect_other_fields_or_records(spark):
    landed_df = make_landed_file(
        spark,
        ('{"id": 1}, {"id": 2, "text": "', 1),
        ("x", 135_000_000),
        ('"}, {"id": 3}', 1),
    )
    result_df = extract_records(landed_df).select(
        "record_pos", "search_query", member("record", "id", "int").alias("id")
    )
    assert values(result_df) == [(0, "large", 1), (1, "large", 2), (2, "large", 3)]


def test_deep_nesting_preserves_types_and_does_not_mask_syntax_errors(spark):
    deep_array = nested(5_000)
    landed_df = make_landed_file(
        spark,
        (
            f'{deep_array}, "{{}}", null, {{"employer": {{"name": "Beta", "more": {deep_array}}}}}',
            1,
        ),
    )
    result_df = extract_records(landed_df).select(
        "record_pos", json_type("record"), member("record", "employer.name", "string")
    )
    assert values(result_df) == [
        (0, "array", None),
        (1, "string", None),
        (2, "null", None),
        (3, "object", "Beta"),
    ]

    # All but the first two inputs are intentionally malformed.
    texts = [
        f" [{deep_array}, 1] ",
        f'{{"a": 1, "b": {deep_array}}}',
        f"[{deep_array}",
        f"{deep_array}, {deep_array}",
        f'{deep_array}, "a": 1',
        f"{deep_array}]",
    ]
    input_df = make_df(
        spark,
        {"place": "int", "text": "string"},
        ({"place": n, "text": t} for n, t in enumerate(texts)),
    )
    parsed_df = input_df.select(
        "place", array_length("text"), parse_members("text")["a"].cast("int")
    )
    assert values(parsed_df) == [
        (0, 2, None),
        (1, None, 1),
        *((position, None, None) for position in range(2, 6)),
    ]


def test_file_bodies_are_scanned_once_and_not_shuffled(spark):
    landed_df = materialise(
        make_df(
            spark,
            LANDED_FILES,
            [make_raw_file("once", [1]), *[make_raw_file("twice", [1, 2])] * 2],
        )
    )
    records_df = extract_records(with_delivery_position(landed_df))
    plan = get_physical_plan(records_df)
    assert sum("body" in line for line in plan.splitlines() if "FileScan" in line) == 1
    assert "Exchange hashpartitioning" not in plan and values(
        records_df, "record_pos"
    ) == [0, 0, 1]
    assert (
        get_physical_plan(extract_records(landed_df)).count("FileScan") == 1
        and extract_records(landed_df).count() == 3
    )
