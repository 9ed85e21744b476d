"""Record counts and load status for each raw file, from landing to the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from hirelake.operators.dedup import RECORD_KEY, with_fingerprints
from hirelake.operators.envelopes import FILE_KEY, extract_records
from hirelake.operators.lookups import with_shuffle_hint
from hirelake.operators.normalise import Fallbacks, normalise
from hirelake.sources.scratch import Materialise, materialise

COUNT_COLUMNS = ("fetched", "duplicates", "written")


def file_contents(
    raw_df: DataFrame,
    fallbacks: Fallbacks | None = None,
    keep: Materialise = materialise,
    key: Sequence[str] = FILE_KEY,
) -> DataFrame:
    """Return one normalised, fingerprinted row per raw record, plus a placeholder row per file without records."""
    return with_fingerprints(
        normalise(
            extract_records(raw_df, keep=keep, keep_empty_files=True, key=key),
            fallbacks,
        )
    )


def filter_record_rows(contents: DataFrame) -> DataFrame:
    """Drop the placeholder rows from the output of ``file_contents``."""
    return contents.filter(col("record_pos").isNotNull())


def latest_landing_time(contents: DataFrame) -> Column:
    """Return the run's end time: the latest ``landed_at`` of its well-formed files, or null if there are none."""
    return contents.filter(~col("malformed")).select(F.max("landed_at")).scalar()


def assign_batch_ids(contents: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the deduplicated records with one batch per raw file, renaming ``object_key`` to ``batch_id``."""
    return contents.join(deduplicated, RECORD_KEY, "left_semi").withColumnRenamed(
        "object_key", "batch_id"
    )


def transform_counts(contents: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the ``batch_id``, ``malformed`` flag and ``COUNT_COLUMNS`` for each raw file."""
    file_stats = contents.groupBy("object_key").agg(
        bool_or("malformed").alias("malformed"), count("record_pos").alias("fetched")
    )
    written_count = coalesce("count", lit(0))
    return (
        file_stats.join(
            with_shuffle_hint(deduplicated.groupBy("object_key").count()),
            "object_key",
            "left",
        )
        .withColumns(
            {"duplicates": col("fetched") - written_count, "written": written_count}
        )
        .select(col("object_key").alias("batch_id"), "malformed", *COUNT_COLUMNS)
    )


def file_outcomes(counts: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Add quality gate results and a ``status`` to ``transform_counts``. Files pending validation are ``waiting``."""
    status = (
        when(col("malformed"), "malformed")
        .when(col("fetched") == 0, "empty")
        .when(col("written") == 0, "all_duplicates")
        .when(col("accepted"), "loaded")
        .when(~col("accepted"), "rejected")
        .otherwise("waiting")
    )
    batch_quality = quality_results.select(
        "batch_id", "valid", "invalid", "pass_rate", "accepted"
    )
    return (
        counts.join(batch_quality, "batch_id", "left")
        .withColumns(
            {
                "status": status,
                "invalid": coalesce("invalid", lit(0)),
                "loaded": loaded_row_count(),
            }
        )
        .drop("valid", "accepted")
    )


def loaded_row_count() -> Column:
    """Return the number of rows loaded into the warehouse: ``valid`` if the batch was accepted, otherwise 0."""
    return when(col("accepted"), col("valid")).otherwise(0)
