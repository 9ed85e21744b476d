"""Tests for atomic commits, data lake zones and scratch storage."""

from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, inline, size

from hirelake.functions.times import date_partition_columns
from hirelake.schemas import LANDED_FILES, PROCESSED_POSTINGS
from hirelake.session import setting
from hirelake.sources.files import Location
from hirelake.sources.scratch import materialise, scratch_tables, get_checkpoint_folder
from hirelake.sources.store import ConcurrentWriteError
from hirelake.sources.zones import WRITE_ID, day_partitions_between
from tests.support import (
    SimulatedCrash,
    make_batch,
    day,
    make_df,
    get_physical_plan,
    make_raw_file,
    stop,
    values,
)


def test_transactions_are_atomic_and_reads_are_snapshot_isolated(spark, store):
    store.create_if_missing("a", spark.range(1))
    initial_df = store.read("a")
    with pytest.raises(SimulatedCrash), store.transaction() as transaction:
        transaction.replace("a", spark.range(2))
        stop()
    with store.transaction() as transaction:
        transaction.append("a", spark.range(5, 6))
        transaction.replace("b", spark.range(1))
        assert list(store.snapshot().tables) == ["a"] and values(
            store.read("a"), "id"
        ) == [0]
    assert values(store.read("a"), "id") == [0, 5] and "b" in store.snapshot()
    assert values(initial_df, "id") == [0]


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.replace("a", spark.range(2))
        store.create_if_missing("a", spark.range(1))
    assert store.read("a").count() == 1


def test_appended_folders_are_compacted_and_only_unreferenced_folders_are_obsolete(
    spark, store, monkeypatch
):
    monkeypatch.setattr("hirelake.sources.store.MERGE_FOLDERS", 2)
    store.create_if_missing("appended", spark.range(-1, 0))
    initial_folders = store.snapshot().tables["appended"].folders
    for start in range(5):
        with store.transaction() as transaction:
            assert values(
                transaction.append("appended", spark.range(start, start + 1)), "id"
            ) == [start]
            transaction.replace_slices(
                "sliced", spark.range(start, start + 2), col("id")
            )
    *unchanged_folders, _compacted_folder, _latest_folder = (
        store.snapshot().tables["appended"].folders
    )
    assert unchanged_folders == initial_folders
    assert values(store.read("appended"), "id") == [-1, 0, 1, 2, 3, 4]
    assert values(store.read("sliced"), "id") == [0, 1, 2, 3, 4, 5]

    active_files = {
        Path(urlparse(file).path)
        for name in ("appended", "sliced")
        for file in store.read(name).inputFiles()
    }
    obsolete_files = {
        file
        for folder in store.obsolete_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert (
        obsolete_files == set(Path(store.root.path).rglob("*.parquet")) - active_files
    )


def test_appended_folders_are_compacted_per_partition(spark, store, monkeypatch):
    monkeypatch.setattr("hirelake.sources.store.MERGE_FOLDERS", 2)
    for df in (spark.range(2), spark.range(2, 3)):
        previous_partitions = store.snapshot().slices("sliced")
        with store.transaction() as transaction:
            transaction.append_slices("sliced", df, col("id") % 2)
    partitions = store.snapshot().slices("sliced")
    assert len(partitions["0"]) == 1 and partitions["1"] == previous_partitions["1"]
    assert values(store.snapshot().read("sliced", ["0"]), "id") == [0, 2]
    assert values(store.snapshot(1).read("sliced"), "id") == [0, 1]


def test_orphaned_staging_folder_is_obsolete_and_ignored_by_readers(lake):
    staging_folder = Path(lake.processed.root.path) / "_tmp-killed"
    (staging_folder / "year=2025").mkdir(parents=True)
    assert (
        lake.obsolete_folders() == [str(staging_folder)] and lake.processed.is_empty()
    )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as checkpoint:
        file = Path(urlparse(checkpoint(spark.range(1)).inputFiles()[0]).path)
        assert file.is_relative_to(
            urlparse(get_checkpoint_folder(spark).qualified()).path
        )
    assert not file.exists()


def test_checkpoint_folder_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_zone_read_prunes_partitions_outside_date_range(spark, lake):
    rows = [
        row
        for offset in (0, 1, 2, 40)
        for row in make_batch(f"file{offset}", [{"title": ""}], day(offset))
    ]
    lake.processed.append(make_df(spark, PROCESSED_POSTINGS, rows))
    for file in Path(lake.processed.root.path).rglob("*.parquet"):
        if "day=16" not in file.parts:
            # Corrupt the file so the read fails if its partition is not pruned.
            file.write_text("not Parquet")
    result_df = lake.processed.read(
        day_partitions_between(date(2025, 1, 16), date(2025, 1, 16))
    )
    assert values(result_df, "batch_id", "month", "title", "url") == [
        ("file1", "01", "", None)
    ]
    assert lake.processed.read(
        day_partitions_between(date(2025, 1, 20), date(2025, 2, 3))
    ).isEmpty()


def test_retry_completes_interrupted_append_and_lists_writes_from_both_attempts(
    spark, lake, monkeypatch
):
    lake.processed.append(
        make_df(spark, PROCESSED_POSTINGS, make_batch("file0", [{}] * 5))
    )
    rows = [
        row for i in range(6) for row in make_batch(f"file{i}", [{}] * 5, day(i / 2))
    ]
    move_fns = iter([Location.move_to, Location.move_to, stop])
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(
            Location, "move_to", lambda source, target: next(move_fns)(source, target)
        )
        lake.processed.append(make_df(spark, PROCESSED_POSTINGS, rows))
    expected = [(f"file{i}", 5) for i in range(6)]
    assert values(lake.processed.read().groupBy("batch_id").count()) == expected[:4]

    summary_df = lake.processed.append(make_df(spark, PROCESSED_POSTINGS, rows))
    assert (
        values(lake.processed.read().groupBy("batch_id").count())
        == values(summary_df, "batch_id", "rows")
        == expected
    )
    assert lake.processed.read_writes(summary_df.select(inline("writes"))).count() == 30


def test_append_chosen_shuffles_rows_once_and_splits_large_batch_across_files(
    spark, lake, written_plans
):
    df = materialise(
        make_df(
            spark,
            PROCESSED_POSTINGS,
            make_batch("large", [{}] * 900) + make_batch("small", [{}] * 9, day(1)),
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for step in (6, 3):
            summary_df = lake.processed.append_chosen(
                df, df.filter(col("record_pos") % step == 0), rows_per_file=40
            )
    expected = values(df.filter("record_pos % 3 = 0"))
    assert values(lake.processed.read()) == expected
    assert values(summary_df.select("batch_id", "rows", size("writes"))) == [
        ("large", 300, 2),
        ("small", 3, 2),
    ]
    file_counts = [
        len(
            list(
                Path(lake.processed.root.path).glob(
                    f"*/*/day={day_of_month}/*/*.parquet"
                )
            )
        )
        for day_of_month in (15, 16)
    ]
    assert file_counts[0] > 4 and file_counts[1] == 2

    # Expect three exchanges: one for the rows, one for the keys and one to build the Bloom filter.
    exchanges = [
        line for line in written_plans[-1].splitlines() if " Exchange " in line
    ]
    assert "SortMergeJoin" in written_plans[-1] and len(exchanges) == 3
    assert sum("hashpartitioning(year" in line for line in exchanges) == 2
    assert lake.processed.append_chosen(df, df.limit(0)).isEmpty()


def test_append_to_existing_partition_uses_one_move_and_read_prunes_by_write_id(
    spark, lake
):
    lake.processed.append(make_df(spark, PROCESSED_POSTINGS, make_batch("early", [{}])))
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 1):
        with patch.object(
            Location, "move_to", autospec=True, side_effect=Location.move_to
        ) as mock_move:
            summary_df = lake.processed.append(
                make_df(spark, PROCESSED_POSTINGS, make_batch("late", [{}] * 6))
            )
    assert values(summary_df.select("batch_id", "rows", size("writes"))) == [
        ("early", 1, 1),
        ("late", 6, 1),
    ]
    late_df = lake.processed.read_writes(
        summary_df.filter("batch_id = 'late'").select(inline("writes"))
    )
    assert mock_move.call_count == 1 and values(late_df, "batch_id") == ["late"] * 6
    assert (
        WRITE_ID
        in get_physical_plan(late_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_archive_moves_files_into_existing_partition_concurrently(
    spark, lake, monkeypatch
):
    def archive(file_count):
        landed_df = make_df(
            spark, LANDED_FILES, [make_raw_file(str(i), []) for i in range(file_count)]
        )
        lake.raw.archive(landed_df.withColumns(date_partition_columns("landed_at")))

    archive(1)
    original_move = Location.move_to
    barrier = Barrier(6, timeout=60)

    def move_after_barrier(source, target):
        barrier.wait()
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_after_barrier)
    with setting(spark, "spark.sql.files.maxRecordsPerFile", 1):
        archive(6)
    assert lake.raw.read().count() == lake.raw.files().listing().count() == 7
