"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet rather than cached. They survive executor loss,
downstream steps benefit from column pruning, and Spark has accurate size statistics when planning
broadcast joins.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import Location

Materialise = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """This library's part of ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
        root = sc.getCheckpointDir()
    return Location.of(spark, root) / "hirelake"


def create_work_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique shared folder that outlives the call, for output that the caller will read lazily."""
    return get_checkpoint_folder(spark).unique_child(f"{prefix}-")


def write_and_read(rows: DataFrame, folder: Location, **options: object) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    rows.write.options(**options).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The files remain in the shared checkpoint folder."""
    return write_and_read(rows, create_work_folder(rows.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession, **options: object) -> Iterator[Materialise]:
    """Yield a function like ``materialise`` whose files are deleted on exit.

    Results must be consumed inside the ``with`` block. ``options`` are passed to the Parquet writer.
    """
    with get_checkpoint_folder(spark).temporary_child() as folder:
        yield lambda rows: write_and_read(rows, folder.unique_child(), **options)
