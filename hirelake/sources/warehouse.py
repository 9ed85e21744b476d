"""Storage for the star schema.

The dimension and bridge tables are append-only. The fact table is merge-on-read: a load appends changed postings
to their ``load_date`` month partition and marks the rows they replace as superseded, which readers filter out.
A partition is compacted only once a large fraction of its rows is superseded.

Fact and bridge files are sorted by ``job_id`` and have Bloom filters on it, so that a small load
reads only the pages that contain its postings.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, when

from hirelake.operators.lookups import with_shuffle_hint
from hirelake.schemas import FACT_JOB_POSTING, POSTING_LINEAGE, TABLES
from hirelake.session import run_concurrently
from hirelake.sources.files import PathArgument
from hirelake.sources.store import Snapshot, TableStore, Transaction
from hirelake.sources.tables import read_table
from hirelake.star import COMPANIES, JOB_SKILLS, POSTINGS, SKILLS, StarSchema

SUPERSEDED = "superseded_postings"

# A stored fact row is identified by its job id and the warehouse version that wrote it.
STORED_POSTING = FACT_JOB_POSTING | POSTING_LINEAGE | {"written_in": "bigint"}
_ROW_VERSION_KEY = ["job_id", "written_in"]

# Every FOLD_EVERY versions, compact the months whose fraction of superseded rows is at least COMPACTION_THRESHOLD.
FOLD_EVERY = 16
COMPACTION_THRESHOLD = 0.25

_MAX_SEEDED_IDS_KEY = "highest_seeded_ids"
_POSTING_COUNT_KEY = "posting_count"


def read_star(spark: SparkSession, folder: PathArgument) -> StarSchema:
    """Read the star schema from a folder of plain Parquet tables."""
    return StarSchema(partial(read_table, spark, folder))


def load_month() -> Column:
    """Return the month partition expression for the fact and reporting tables."""
    return date_format("load_date", "yyyy-MM")


def read_current_postings(
    snapshot: Snapshot,
    months: Collection[str] | None = None,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the current fact rows, including the loader's internal columns, optionally limited to ``months``.

    ``rows_of`` filters by ``job_id``. It runs before the anti join with superseded rows, so only matches are shuffled.
    """
    postings_df = snapshot.read_or_empty(POSTINGS, STORED_POSTING, months)
    superseded_df = snapshot.read_or_empty(SUPERSEDED, STORED_POSTING, months)
    if rows_of:
        postings_df = rows_of(postings_df)
        superseded_df = with_shuffle_hint(rows_of(superseded_df))
    # Row versions are superseded in order. With job_id as the only equi-join key, later joins on it avoid a shuffle.
    is_superseded = (col("job_id") == col("hidden_id")) & (
        col("written_in") <= col("hidden_through")
    )
    return postings_df.join(
        superseded_df.select(_ROW_VERSION_KEY).toDF("hidden_id", "hidden_through"),
        is_superseded,
        "left_anti",
    )


def load_outcomes_between(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Return each job id's load ``outcome`` between two snapshots: ``inserted``, ``updated`` or ``untouched``."""
    previous_df = read_current_postings(earlier).select(
        "job_id", col("written_in").alias("written_then")
    )
    outcome = (
        when(col("written_then").isNull(), "inserted")
        .when(col("written_then") == col("written_in"), "untouched")
        .otherwise("updated")
    )
    return (
        read_current_postings(later)
        .join(previous_df, "job_id", "left")
        .select("job_id", outcome.alias("outcome"))
    )


def folders_by_month(snapshot: Snapshot) -> dict[str, list[str]]:
    """Map each month to its fact and superseded-row folders, which change whenever it gains or loses a posting."""
    superseded = snapshot.slices(SUPERSEDED)
    return {
        month: folders + superseded.get(month, [])
        for month, folders in snapshot.slices(POSTINGS).items()
    }


def max_seeded_id(snapshot: Snapshot, id_col: str) -> int:
    """Return the highest ``company_id`` or ``skill_id`` in the seeded fact and bridge rows, including orphaned keys."""
    return snapshot.notes.get(_MAX_SEEDED_IDS_KEY, {}).get(id_col) or 0


def posting_count(snapshot: Snapshot) -> int:
    """Return the number of current fact rows. Every load maintains it in the snapshot metadata to avoid a scan."""
    stored_count = snapshot.notes.get(_POSTING_COUNT_KEY)
    return (
        read_current_postings(snapshot).count()
        if stored_count is None
        else stored_count
    )


def increment_posting_count(transaction: Transaction, inserted_count: int) -> None:
    """Increase ``posting_count`` by the number of postings a load inserted."""
    transaction.notes[_POSTING_COUNT_KEY] = (
        posting_count(transaction.base) + inserted_count
    )


def append_postings(transaction: Transaction, postings_df: DataFrame) -> DataFrame:
    """Append fact rows with their lineage columns and return the written rows, read back from storage."""
    versioned_df = postings_df.withColumn(
        "written_in", lit(transaction.pending.version)
    )
    typed_df = versioned_df.select(
        *(col(name).cast(dtype) for name, dtype in STORED_POSTING.items())
    )
    folders = transaction.append_slices(POSTINGS, typed_df, load_month())
    return transaction.pending.read_folders(POSTINGS, folders)


def mark_superseded(transaction: Transaction, superseded_df: DataFrame) -> None:
    """Mark rows from ``read_current_postings`` as superseded, excluding them from reads of later versions."""
    transaction.append_slices(
        SUPERSEDED, superseded_df.select(*_ROW_VERSION_KEY, "load_date"), load_month()
    )


def compact_superseded(
    transaction: Transaction, threshold: float = COMPACTION_THRESHOLD
) -> None:
    """Rewrite the months whose fraction of superseded rows is at least ``threshold``, dropping those rows."""
    snapshot = transaction.pending
    if not (affected_months := snapshot.slices(SUPERSEDED)):
        return
    superseded_counts, total_counts = (
        dict(
            snapshot.read(name, affected_months).groupBy(load_month()).count().collect()
        )
        for name in (SUPERSEDED, POSTINGS)
    )
    if months_to_compact := [
        month
        for month in superseded_counts
        if superseded_counts[month] >= threshold * total_counts[month]
    ]:
        current_df = read_current_postings(snapshot, months_to_compact).select(
            *STORED_POSTING
        )
        transaction.replace_slices(
            POSTINGS, current_df, load_month(), months_to_compact
        )
        transaction.drop_slices(SUPERSEDED, months_to_compact)


class StoredStar(StarSchema):
    """A star schema backed by a warehouse snapshot, optionally limited to the postings of the given months."""

    def __init__(self, snapshot: Snapshot, months: Collection[str] | None = None):
        def read(name: str) -> DataFrame:
            if name == POSTINGS:
                return read_current_postings(snapshot, months).select(*FACT_JOB_POSTING)
            return snapshot.read_or_empty(name, TABLES[name])

        super().__init__(read)
        self._snapshot = snapshot
        self._months = snapshot.slices(POSTINGS) if months is None else months

    def loaded_between(self, start_date: date, end_date: date) -> StarSchema:
        """Return the star schema with postings filtered to an inclusive load date range, pruning other months."""
        months = [
            month
            for month in self._months
            if start_date.isoformat()[:7] <= month <= end_date.isoformat()[:7]
        ]
        return StarSchema.loaded_between(
            StoredStar(self._snapshot, months), start_date, end_date
        )


class Warehouse(TableStore):
    """A table store that commits the star schema and the loader's log tables atomically."""

    lookup_keys = dict.fromkeys((POSTINGS, SUPERSEDED, JOB_SKILLS), "job_id")

    def star(self) -> StarSchema:
        """Return the star schema at the latest version. Tables that were never written are empty."""
        return StoredStar(self.snapshot())

    def seed(self, star: StarSchema) -> None:
        """Initialise the warehouse with a copy of existing tables. Do nothing if it already has a committed version."""
        with self.transaction() as transaction:
            if transaction.base.version == 0:
                postings_df = star.postings.withColumns(
                    dict.fromkeys(POSTING_LINEAGE, lit(None))
                )
                foreign_keys_df = postings_df.select("company_id").unionByName(
                    star.links, allowMissingColumns=True
                )
                max_ids, row_count, *_ = run_concurrently(
                    self.spark,
                    foreign_keys_df.agg(
                        *(
                            F.max(id_col).alias(id_col)
                            for id_col in ("company_id", "skill_id")
                        )
                    ).first,
                    postings_df.count,
                    lambda: append_postings(transaction, postings_df),
                    lambda: transaction.replace(JOB_SKILLS, star.links),
                    lambda: transaction.replace(COMPANIES, star.companies),
                    lambda: transaction.replace(SKILLS, star.skills),
                )
                transaction.notes |= {
                    _MAX_SEEDED_IDS_KEY: max_ids.asDict(),
                    _POSTING_COUNT_KEY: row_count,
                }
