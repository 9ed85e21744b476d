"""Session setup for the corpus operators: package distribution, Arrow batch size and scratch tables."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from hirelake.session import configure, setting
from hirelake.sources.scratch import Materialise, scratch_tables, create_work_folder

# Approximate Arrow batch size for Python tasks. A single large document can exceed it.
BATCH_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "hirelake.zip"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to the executors. Idempotent."""
    if configure(spark).conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if not any(path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles):
        archive = create_work_folder(spark, "library") / _ARCHIVE
        archive.write_bytes(_zip_package())
        spark.sparkContext.addPyFile(archive.qualified())
    return spark


@contextmanager
def steps(spark: SparkSession, **options: object) -> Iterator[Materialise]:
    """Yield a function that checkpoints a DataFrame to a scratch table, releasing its shuffle files once written."""
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), scratch_tables(
        spark, **options
    ) as checkpoint:
        yield checkpoint


def _zip_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
