"""Default dates for the predefined queries."""

from datetime import UTC, date, datetime

# Date of the latest warehouse load, and the as-of date for the freshness check.
REPORT_DATE = date(2024, 12, 29)
FRESHNESS_DATE = date(2024, 12, 30)

# Train/test split: models train on earlier loads and are tested on loads from this date onwards.
TEST_FROM = date(2024, 12, 1)

# The month and week that lake queries filter on, and the as-of date for partition retention.
LAKE_MONTH = date(2025, 1, 1)
LAKE_WEEK = (date(2025, 1, 27), date(2025, 2, 2))
RETENTION_DATE = date(2025, 4, 20)

# Cutoff for the failure recovery simulation: files that landed earlier are loaded first, then the rest.
SECOND_LOAD_FROM = datetime(2025, 3, 1, tzinfo=UTC)

# Date on which rejected batches are reloaded.
RELOAD_DATE = date(2025, 4, 21)

# The serving database is synced after loading the files that landed before this cutoff, and again after the rest.
SECOND_SYNC_FROM = datetime(2025, 4, 14, tzinfo=UTC)
