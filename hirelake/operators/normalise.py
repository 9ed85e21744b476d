"""Normalise each job board's JSON records to a common posting schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, coalesce, col, when

from hirelake.functions.json_values import as_number, as_string, has_value, member
from hirelake.functions.salary import midpoint, extract_salary_amounts
from hirelake.functions.text import clean
from hirelake.functions.times import board_instant, epoch_instant, format_iso_timestamp

# Posting column -> its preferred and alternative key in the source JSON.
TEXT_KEYS = {
    "job_id": ("id", "jobId"),
    "title": ("title", "jobTitle"),
    "company": ("company", "companyName"),
    "location": ("location", "jobLocation"),
    "description": ("description", "jobDescription"),
    "url": ("url", "jobUrl"),
    "salary_raw": ("salary", "salaryRange"),
}
DATE_KEYS = ("posted_at", "postedAt")
SOURCE_KEY = "source"
KNOWN_KEYS = (
    *(key for keys in TEXT_KEYS.values() for key in keys),
    *DATE_KEYS,
    SOURCE_KEY,
)

# Used only when the source key is absent from the record.
DEFAULT_SOURCE = "apify"

# Posting column -> dotted path of a string field to use when the standard keys yield no value.
Fallbacks = Mapping[str, str]


def normalise(records: DataFrame, fallbacks: Fallbacks | None = None) -> DataFrame:
    """Replace the ``record`` column with the posting columns of the processed zone.

    ``posted_at`` becomes an ISO string in UTC, or keeps the source text if it cannot be parsed.
    """
    postings = with_posted_dates(with_salaries(with_text_columns(records, fallbacks)))
    posted_at = coalesce(format_iso_timestamp("posted_at"), "unparsed_text")
    return postings.withColumn("posted_at", posted_at).drop("record", "unparsed_text")


def with_text_columns(
    records: DataFrame, fallbacks: Fallbacks | None = None
) -> DataFrame:
    """Add ``source`` and the ``TEXT_KEYS`` columns, trimmed and with empty strings converted to null.

    The key is chosen before cleaning, so a whitespace-only preferred value takes precedence and becomes null.
    """
    columns = {
        name: clean(_first_with_value(*keys)) for name, keys in TEXT_KEYS.items()
    }
    has_source_key = member("record", SOURCE_KEY).isNotNull()
    source = clean(member("record", SOURCE_KEY, "string"))
    columns["source"] = when(has_source_key, source).otherwise(DEFAULT_SOURCE)
    for name, path in (fallbacks or {}).items():
        if name not in columns:
            raise ValueError(
                f"{name!r} is not one of the text columns {sorted(columns)}"
            )
        columns[name] = coalesce(
            columns[name], clean(as_string(member("record", path)))
        )
    return records.withColumns(columns)


def _first_with_value(preferred_key: str, alternative_key: str) -> Column:
    return when(
        has_value("record", preferred_key), member("record", preferred_key, "string")
    ).otherwise(member("record", alternative_key, "string"))


def with_salaries(postings: DataFrame) -> DataFrame:
    """Add the minimum and maximum amounts parsed from ``salary_raw``, and their midpoint."""
    return (
        postings.withColumn("amounts", extract_salary_amounts("salary_raw"))
        .withColumns(
            {"salary_min": array_min("amounts"), "salary_max": array_max("amounts")}
        )
        .withColumn("salary_avg", midpoint(col("salary_min"), col("salary_max")))
        .drop("amounts")
    )


def with_posted_dates(records: DataFrame) -> DataFrame:
    """Add the ``posted_at`` timestamp, or ``unparsed_text`` if a date is present but cannot be parsed.

    JSON numbers are treated as epoch seconds; numeric strings never are.
    """
    raw_date = coalesce(
        *(when(has_value("record", key), member("record", key)) for key in DATE_KEYS)
    )
    value = col("posted_value")
    text = col("posted_text")
    seconds = col("posted_seconds")
    timestamp = when(seconds.isNull(), board_instant(text)).otherwise(
        epoch_instant(seconds)
    )
    return (
        records.withColumn("posted_value", raw_date)
        .withColumns(
            {
                "posted_text": clean(value.try_cast("string")),
                "posted_seconds": as_number(value),
            }
        )
        .withColumn("posted_at", timestamp)
        .withColumn("unparsed_text", when(col("posted_at").isNull(), text))
        .drop("posted_value", "posted_text", "posted_seconds")
    )
