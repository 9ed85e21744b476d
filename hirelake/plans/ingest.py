"""Ingest job: write job board API responses to the raw zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.operators.ingest import (
    envelopes,
    validate_calls,
    run_totals,
    superseded_calls,
)
from hirelake.session import run_concurrently
from hirelake.sources.lake import Lake
from hirelake.sources.scratch import scratch_tables

RUN_LOG = "runs"
FAILED_CALLS = "failed_calls"


@dataclass(frozen=True)
class IngestReport:
    """Totals for every run to date, and the failed API calls with their failure reasons."""

    runs: DataFrame
    failed_calls: DataFrame


def ingest(
    responses: DataFrame, lake: Lake, existing_keys: DataFrame | None = None
) -> IngestReport:
    """Write each successful response as one JSON envelope. Failed calls are non-fatal, and reruns are idempotent.

    Key conflicts are resolved without the response bodies, so the bodies are shuffled only once, into their date
    partition. Responses whose ``object_key`` is in ``existing_keys`` are skipped.
    """
    with scratch_tables(
        lake.spark
    ) as checkpoint, lake.ingest_state.transaction() as transaction:
        validated = validate_calls(responses)
        calls = checkpoint(validated.drop("body"))
        snapshot = transaction.base
        failed = calls.filter(col("failure").isNotNull()).drop(
            "record_count", "object_key"
        )
        excluded = superseded_calls(calls)
        if existing_keys is not None:
            excluded = excluded.union(
                calls.join(existing_keys, "object_key", "left_semi").select(
                    excluded.columns
                )
            )
        run_concurrently(
            lake.spark,
            lambda: lake.raw.append_envelopes(
                envelopes(validated, checkpoint(excluded))
            ),
            lambda: transaction.replace(
                RUN_LOG, snapshot.overlaid(run_totals(calls), RUN_LOG, "run_at")
            ),
            lambda: transaction.append(
                FAILED_CALLS,
                snapshot.unlisted(failed, FAILED_CALLS, "run_at", "response_id"),
            ),
        )
    return IngestReport(
        transaction.pending.read(RUN_LOG), transaction.pending.read(FAILED_CALLS)
    )
