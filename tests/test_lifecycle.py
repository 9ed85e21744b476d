"""Tests for retention and compaction."""

import json
from pathlib import Path

from pyspark.sql.functions import col

from hirelake.operators.retention import RetentionPolicy
from hirelake.plans.catalog import lake_views
from hirelake.plans.lifecycle import (
    COMPACTED_ZONE,
    RETAINED_LAKE,
    apply_retention,
    compact_features,
    retain_lake,
)
from hirelake.schemas import FEATURE_POSTINGS, LANDED_FILES, PROCESSED_POSTINGS
from hirelake.sources.lake import Lake
from hirelake.sources.zones import CuratedZone
from tests.support import make_batch, day, make_df, make_raw_file, utc, values


def test_retention_keeps_unexpired_partitions_intact_and_drops_expired(spark, store):
    undated_file = {
        "object_key": "raw/undated.json",
        "landed_at": day(-999),
        "body": None,
    }
    files = [
        make_raw_file("expired", [], day(-3)),
        undated_file,
        make_raw_file("on the limit", [1], day(-2)),
    ]
    postings = (
        make_batch("expired", [{}], day(-6))
        + make_batch("on the limit", [{}], day(-5)) * 2
    )
    zone_dfs = [make_df(spark, LANDED_FILES, files)]
    zone_dfs += [
        make_df(spark, schema, postings)
        for schema in (PROCESSED_POSTINGS, FEATURE_POSTINGS)
    ]
    for today in (day(-9), day(0)):
        apply_retention(
            *zone_dfs, store, RetentionPolicy(today.date(), raw_days=2, curated_days=5)
        )

    retained_lake = Lake(spark, store.folder(RETAINED_LAKE))
    assert values(retained_lake.raw.read()) == [
        tuple(file.values()) for file in files[1:]
    ]
    for zone in (retained_lake.processed, retained_lake.features):
        assert values(zone.read(), "batch_id") == ["on the limit"] * 2


def test_large_raw_files_retained_in_byte_ranges_are_unchanged_and_queryable(
    spark, lake, store
):
    records = [{"id": i, "title": f'Analyst, "é{i}"'} for i in range(600)]
    large_file = make_raw_file("large", records, query="at the end")
    # Intentionally malformed: prefixed with a byte order mark and truncated after a comma.
    malformed_file = make_raw_file("broken", []) | {
        "body": "\ufeff" + large_file["body"].rpartition(",")[0] + ","
    }
    files = [
        make_raw_file("expired", records, day(-3)),
        malformed_file,
        large_file,
        make_raw_file("small", records[:1]),
    ]
    for file in files:
        path = Path(lake.raw.root.path, file["object_key"].removeprefix("raw/"))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())

    report = retain_lake(
        lake, store, RetentionPolicy(day(0).date(), raw_days=2), split_bytes=8_000
    )
    assert values(report, "files", "expired") == [(1, True), (3, False)]
    retained_lake = Lake(spark, store.folder(RETAINED_LAKE))
    assert values(retained_lake.raw.read()) == values(lake.raw.read())[1:]
    assert values(retained_lake.raw.files().small(8_000), "object_key") == [
        files[-1]["object_key"]
    ]

    envelopes_df = lake_views(retained_lake, split_bytes=8_000)["raw_envelopes"]
    assert values(envelopes_df.filter("malformed"), "object_key") == [
        malformed_file["object_key"]
    ]
    parts = values(
        envelopes_df.filter("query = 'at the end'").select(
            "first_record", col("records")["title"]
        )
    )
    actual = [
        record for offset, titles in parts for record in enumerate(titles, offset)
    ]
    assert len(parts) > 2 and actual == [
        (record["id"], record["title"]) for record in records
    ]


def test_compaction_preserves_values_and_is_idempotent(spark, store, tmp_path):
    row = {
        "batch_id": "b",
        "record_pos": 0,
        "landed_at": "2025-01-15T06:00:00.123456Z",
        "title": "",
        "skills": [],
    }
    other_row = {
        "batch_id": "b",
        "record_pos": 1,
        "salary_avg": 0.1 + 0.2,
        "skills": ["sql", None],
    }
    # The last three lines are intentionally corrupt.
    lines = [
        *map(json.dumps, [row, row, other_row]),
        '{"batch_id": "b", "record_pos": 2, "tit',
        "plain text",
        "{}",
    ]
    partition_dir = tmp_path / "json/year=2025/month=01/day=05"
    partition_dir.mkdir(parents=True)
    for i, line in enumerate(lines):
        (partition_dir / f"{i}.json").write_text(line)

    for _ in range(2):
        report = compact_features(tmp_path / "json", store)
    assert values(report) == [("2025", "01", "05", 6, 3, 1, 2, 1, 1, 1)]
    zone = CuratedZone(spark, store.folder(COMPACTED_ZONE), FEATURE_POSTINGS)
    assert (
        len(
            list(
                Path(zone.root.path).glob(
                    "year=2025/month=01/day=05/write_id=*/*.zstd.parquet"
                )
            )
        )
        == 1
    )
    assert values(
        zone.read(), "record_pos", "landed_at", "title", "salary_avg", "skills"
    ) == [
        (0, utc("2025-01-15T06:00:00.123456"), "", None, []),
        (1, None, None, 0.1 + 0.2, ["sql", None]),
    ]
