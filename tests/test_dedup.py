"""Tests for fingerprinting and deduplication within a 30-day window."""

import hashlib
import random
from datetime import timedelta

import pytest

from hirelake.operators.dedup import (
    FINGERPRINT_COLUMNS,
    deduplicate_occurrences,
    with_fingerprints,
)
from hirelake.schemas import DEDUP_INDEX
from tests.support import day, to_dicts, make_df, values

OCCURRENCES = {
    "fingerprint": "string",
    "landed_at": "timestamp",
    "object_key": "string",
    "record_pos": "int",
}


def make_occurrence(fingerprint, day_offset, file_prefix="f", position=0):
    return dict(
        zip(
            OCCURRENCES,
            (fingerprint, day(day_offset), f"{file_prefix}{day_offset}", position),
        )
    )


def kept(spark, occurrences, index, **options):
    index_rows = [
        {"fingerprint": fingerprint, "kept_at": kept_at}
        for fingerprint, kept_at in index.items()
    ]
    occurrences_df = make_df(spark, OCCURRENCES, occurrences).repartition(3)
    return deduplicate_occurrences(
        occurrences_df, make_df(spark, DEDUP_INDEX, index_rows), **options
    )


def test_fingerprints_ignore_case_and_encode_nulls_as_none(spark):
    rows = [
        {"title": "Ingénieur", "company": "ACME"},
        {"title": "INGÉNIEUR", "company": "acme", "job_id": "None"},
    ]
    fingerprinted = to_dicts(
        with_fingerprints(
            make_df(spark, dict.fromkeys(FINGERPRINT_COLUMNS, "string"), rows)
        )
    )
    expected = hashlib.sha256("ingénieur|acme|none|none".encode()).hexdigest()
    assert [row["fingerprint"] for row in fingerprinted] == [expected, expected]


def test_dropped_duplicate_does_not_reset_dedup_window(spark):
    occurrences = [
        make_occurrence("advert", day_offset) for day_offset in (0, 20, 30, 40, 65, 71)
    ]
    assert values(kept(spark, occurrences, {}), "landed_at") == [
        day(0),
        day(40),
        day(71),
    ]


def test_index_entry_expires_immediately_after_dedup_window(spark):
    index = {
        "on the limit": day(0),
        "just lapsed": day(0) - timedelta(microseconds=1),
        "ahead": day(99),
    }
    assert values(
        kept(spark, [make_occurrence(key, 30) for key in index], index), "fingerprint"
    ) == ["just lapsed"]


@pytest.mark.parametrize("sightings_per_pass", [1, 7, 256])
def test_dedup_matches_sequential_reference_on_skewed_data(spark, sightings_per_pass):
    rng = random.Random(sightings_per_pass)
    fingerprints = ["dominant"] * 30 + [f"advert {i}" for i in range(40)]
    occurrences = [
        make_occurrence(
            rng.choice(fingerprints), rng.randrange(180) / 2, rng.choice("aB"), position
        )
        for position in range(900)
    ]
    index = {
        fingerprint: day(-rng.randrange(40))
        for fingerprint in sorted(set(fingerprints))[::2]
    }

    expected = []
    for fingerprint in set(fingerprints):
        window_end = index.get(fingerprint, day(-999)) + timedelta(days=25)
        for occurrence in sorted(
            tuple(row.values())
            for row in occurrences
            if row["fingerprint"] == fingerprint
        ):
            if occurrence[1] > window_end:
                expected.append(occurrence)
                window_end = occurrence[1] + timedelta(days=25)

    assert values(
        kept(spark, occurrences, index, days=25, sightings_per_pass=sightings_per_pass)
    ) == sorted(expected)
