"""Tests for ingesting job board responses into the raw zone."""

import json
from pathlib import Path

from hirelake.plans.ingest import ingest
from hirelake.schemas import SEARCH_RESPONSES
from hirelake.sources.boards import fetch_search_grid, make_url_fetcher
from tests.support import DAY_ZERO, to_dicts, make_df, values


def test_ingest_writes_records_verbatim_and_is_idempotent(spark, lake):
    records = '[{"z": 1.0, "a": 1e400, "big": 12345678901234567890123, "text": "line\\nbreak é"},\n null]'
    responses = [
        (200, '[{"superseded": true}]'),
        (200, records),
        (500, "[1]"),
        (200, "[]"),
        (200, "<html>"),
    ]
    search_params = {
        "run_at": DAY_ZERO,
        "search_term": " C++ dev",
        "search_location": "São Paulo",
    }
    response_rows = [
        {
            "response_id": response_id,
            "http_status": status,
            "body": body,
            **search_params,
        }
        for response_id, (status, body) in enumerate(responses)
    ]
    for _ in range(2):
        report = ingest(make_df(spark, SEARCH_RESPONSES, response_rows), lake)

    (file,) = to_dicts(lake.raw.read())
    assert (
        file["object_key"]
        == "raw/year=2025/month=01/day=15/C%2B%2B_dev_S%C3%A3o_Paulo_060000.json"
    )
    assert file["landed_at"] == DAY_ZERO
    envelope = json.loads(file["body"])
    assert (envelope["query"], envelope["count"]) == ("C++ dev", 2)
    assert repr(envelope["records"]) == repr(json.loads(records))
    assert values(report.runs) == [(DAY_ZERO, 5, 3, 1, 2)]
    assert values(report.failed_calls, "failure") == [
        "http_error",
        "no_records",
        "not_a_json_array",
    ]


def test_search_grid_is_fetched_once_and_isolates_request_failures(spark, tmp_path):
    response_file = tmp_path / "Data Engineer-Remote-7.json"
    response_file.write_text("[1]")
    fetch = make_url_fetcher(
        f"{tmp_path.as_uri()}/{{term}}-{{location}}-{{limit}}.json"
    )
    responses_df = fetch_search_grid(
        spark, fetch, DAY_ZERO, [" Data Engineer"], ["Nowhere", "Remote"], max_results=7
    )
    response_file.write_text("[2]")
    failed, succeeded = to_dicts(responses_df.orderBy("response_id"))
    assert (failed["search_location"], failed["http_status"]) == ("Nowhere", None)
    assert list(succeeded.values()) == [
        1,
        DAY_ZERO,
        "Data Engineer",
        "Remote",
        200,
        "[1]",
    ]


def test_raw_zone_reads_externally_written_files_with_original_keys(lake):
    keys = ["raw/stray.json", "raw/year=2025/month=01/day=15/C%2B%2B a+b.json"]
    for key in keys:
        path = Path(lake.root.path) / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text('{\n"records": ["é"]}', encoding="utf-8")
    assert values(lake.raw.read(), "object_key", "body") == [
        (key, '{\n"records": ["é"]}') for key in keys
    ]
    assert values(lake.raw.read(["2025/01/15", "2025/01/16"]), "object_key") == keys[1:]
