"""Shared pytest fixtures for the Spark session and storage."""

import pytest
from pyspark.sql import SparkSession

from hirelake.session import STARTUP_TUNING, configure
from hirelake.sources.lake import Lake
from hirelake.sources.store import TableStore
from tests.support import recording_writes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = configure(
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_TUNING)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def written_plans():
    plans = []
    with recording_writes(plans.append):
        yield plans
