"""Tests comparing the non-recursive JSON splitter and byte-range reads with Python's parser. All JSON is synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, to_json

from hirelake.functions import json_text
from hirelake.operators.envelopes import describe_envelopes, extract_records
from hirelake.sources.scratch import materialise
from tests.support import to_dicts, make_df, values

TRICKY_STRINGS = [
    "",
    "a",
    '","',
    "\\",
    '\\"',
    "],[",
    "}, {",
    '"records":[',
    "é,漢,🙂",
    " , , ",
    "line\nbreak",
]

# Intentionally malformed in ways that splitting at a comma could mask.
MALFORMED_ENVELOPES = [
    '{"records": [, 1, 2, 3, 4, 5, 6, 7, 8, 9]}',
    '{"records":                 [        , 1, 2, 3]}',
    '{                           , "records": [1, 2, 3]}',
    '{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9,              ]}',
    '{"records": [1, 2, 3, 4,                    , 6, 7, 8]}',
    '{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9]},',
    '{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9],             }',
    '{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9}}',
    '{"records": [1, 2, 3, 4, 5, 6]}, {"records": [7, 8, 9]}',
    '{"records": [1, 2, 3, 4, 5, 6]}\n{"records": [7, 8, 9]}',
    '[{"records": [1, 2, 3]}, {"records": [4, 5, 6, 7, 8, 9]}]',
    '{"records": [1, 2, 3, 4, "a, b, c, d, e, f, g, h, i]}',
    '﻿{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9]}',
]
EDGE_CASE_ENVELOPES = [
    '{"records": [1, 2, 3, 4, 5, 6], "query": "a", "records": [7, 8, 9, 10, 11, 12], "query": 5, "count": 6}',
    '{"query": "a, b, c, d", "records": [1, 2, 3, 4, 5, 6, 7, 8, 9], "records": {"a": 1, "b": 2, "c": 3, "d": 4}}',
    '{"other": [1, 2, 3, 4, 5, 6, 7], "record\\u0073" : [ "a, b, c, d, e, f" , {"records": [1, 2, 3, 4]} ] }\n',
    '{"location": "only, a, header, and, no, records", "more": {"query": "no", "records": [1, 2, 3, 4, 5]}}',
    '{"records": [1, 2, 3, 4, 5, 6, 7, 8, 9], "records": [], "ingested_at": "late, but, still, counted"}',
    '{"records": ["a string without any comma that runs through several ranges"]}',
]


def random_value(rng, depth=0):
    kind = rng.randrange(6 if depth < 4 else 3)
    if kind < 3:
        return rng.choice([*TRICKY_STRINGS, None, True, 12])
    items = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return items if kind == 3 else {rng.choice(TRICKY_STRINGS): item for item in items}


def written(rng, value):
    return json.dumps(
        value, indent=rng.choice([None, 1, "\t"]), ensure_ascii=rng.random() < 0.5
    )


def random_envelope(rng):
    members = [
        ("records", [random_value(rng) for _ in range(rng.randrange(12))]),
        ("count", rng.randrange(12)),
    ]
    members += [
        (key, random_value(rng, 3))
        for key in ("query", "location", "ingested_at", "other")
    ]
    return written(rng, dict(rng.sample(members, 5)))


def truncate_depth(value, max_depth):
    if isinstance(value, dict):
        return (
            {key: truncate_depth(item, max_depth - 1) for key, item in value.items()}
            if max_depth
            else None
        )
    if isinstance(value, list):
        return (
            [truncate_depth(item, max_depth - 1) for item in value]
            if max_depth
            else None
        )
    return value


def test_children_and_truncate_to_depth_match_python_parser(spark):
    rng, text_col = random.Random(1), col("text")
    df = make_df(
        spark,
        {"text": "string"},
        ({"text": written(rng, random_value(rng))} for _ in range(400)),
    )
    split_df = df.select(
        text_col,
        json_text.children(text_col).alias("parts"),
        json_text.truncate_to_depth(text_col, 2).alias("top"),
    )
    for row in to_dicts(split_df):
        value = json.loads(row["text"])
        if isinstance(value, dict):
            assert [
                json.loads(f"{{{part}}}").popitem() for part in row["parts"]
            ] == list(value.items())
        else:
            assert list(map(json.loads, row["parts"])) == (
                value if isinstance(value, list) else []
            )
        assert json.loads(row["top"]) == truncate_depth(value, 2)


def write_raw_file(lake, name, body):
    path = Path(lake.raw.root.path, "year=2025/month=01/day=15", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode())
    return f"raw/year=2025/month=01/day=15/{name}"


def parsed(body):
    try:
        return value if isinstance(value := json.loads(body), dict) else None
    except ValueError:
        return None


@pytest.mark.parametrize(("split_bytes", "files"), [(11, 2), (150, 14)])
def test_byte_range_reads_match_whole_file_parsing(lake, split_bytes, files):
    rng = random.Random(split_bytes)
    valid_bodies = [random_envelope(rng) for _ in range(files)]
    bodies = [
        *MALFORMED_ENVELOPES,
        *EDGE_CASE_ENVELOPES,
        *valid_bodies,
        *(body[: rng.randrange(len(body))] for body in valid_bodies[::3]),
    ]
    envelopes = {
        write_raw_file(lake, f"{i} a+b%2B.json", body): parsed(body)
        for i, body in enumerate(bodies)
    }
    parts_df = materialise(lake.raw.files().in_parts(split_bytes))
    assert parts_df.count() > len(bodies)

    def get_field(envelope, key, expected_type):
        return (
            envelope[key]
            if envelope and type(envelope.get(key)) is expected_type
            else None
        )

    records_by_key = {
        key: get_field(envelope, "records", list) or []
        for key, envelope in envelopes.items()
    }
    columns = (
        "object_key",
        "deliveries",
        "malformed",
        "ingested_at",
        "search_query",
        "search_location",
    )
    assert values(
        describe_envelopes(parts_df), *columns, "declared_count", "record_count"
    ) == sorted(
        (
            *(key, 1, envelope is None),
            *(
                get_field(envelope, name, str)
                for name in ("ingested_at", "query", "location")
            ),
            get_field(envelope, "count", int),
            None if envelope is None else len(records_by_key[key]),
        )
        for key, envelope in envelopes.items()
    )
    records = values(
        extract_records(parts_df).select("object_key", "record_pos", to_json("record"))
    )
    expected = [
        (key, *record)
        for key in sorted(records_by_key)
        for record in enumerate(records_by_key[key])
    ]
    assert [
        (key, position, json.loads(text)) for key, position, text in records
    ] == expected
