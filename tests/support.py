"""Helpers for building test DataFrames and comparing results with DuckDB."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.schemas import TABLES, Schema, to_ddl
from hirelake.star import StarSchema

DAY_ZERO = datetime(2025, 1, 15, 6, tzinfo=UTC)


def data_folder(scale: str) -> str:
    """Return the directory of generated test tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after ``DAY_ZERO``."""
    return DAY_ZERO + timedelta(days=offset)


def utc(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: Schema, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries. Missing columns are null."""
    return spark.createDataFrame(arrow_table(schema, records))


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect rows in order as dictionaries, with UTC timestamps regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several (all columns by default)."""
    rows = [tuple(row.values()) for row in to_dicts(df.select(*columns or "*"))]
    return sorted(
        (row[0] for row in rows) if len(columns) == 1 else rows, key=_sort_key
    )


def make_raw_file(
    name: str, records: list, landed_at: datetime = DAY_ZERO, **envelope_fields
) -> dict:
    """Build a landed-file row containing one well-formed envelope."""
    body = {
        "ingested_at": landed_at.isoformat(),
        "count": len(records),
        "records": records,
        **envelope_fields,
    }
    key = f"raw/year={landed_at:%Y}/month={landed_at:%m}/day={landed_at:%d}/{name}.json"
    return {"object_key": key, "landed_at": landed_at, "body": json.dumps(body)}


def make_batch(
    batch_id: str, postings: list[dict], landed_at: datetime = DAY_ZERO
) -> list[dict]:
    """Build the rows of one curated file. Each posting overrides a set of valid defaults."""
    partition = {
        "year": f"{landed_at:%Y}",
        "month": f"{landed_at:%m}",
        "day": f"{landed_at:%d}",
    }
    defaults = {
        "batch_id": batch_id,
        "landed_at": landed_at,
        "title": "Engineer",
        "company": "Acme",
        **partition,
    }
    return [
        {
            **defaults,
            "record_pos": position,
            "job_id": f"{batch_id}-{position}",
            **posting,
        }
        for position, posting in enumerate(postings)
    ]


def make_star_schema(spark: SparkSession, **records: list[dict]) -> StarSchema:
    """Build a star schema from rows keyed by stored table name. Omitted tables are empty."""
    return StarSchema(lambda name: make_df(spark, TABLES[name], records.get(name, [])))


def make_star_from_postings(spark: SparkSession, postings: list[dict]) -> StarSchema:
    """Build a star schema from fact rows with ``skills`` lists. Job IDs default to the row index."""
    skill_names = sorted(
        {name for posting in postings for name in posting.get("skills", ())}
    )
    return make_star_schema(
        spark,
        dim_skill=[
            {"skill_id": skill_names.index(name), "skill_name": name}
            for name in skill_names
        ],
        fact_job_posting=[
            {"job_id": str(index), **posting} for index, posting in enumerate(postings)
        ],
        bridge_job_skill=[
            {"job_id": str(index), "skill_id": skill_names.index(name)}
            for index, posting in enumerate(postings)
            for name in posting.get("skills", ())
        ],
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    """Raise ``SimulatedCrash``. Patch this over any step to simulate a crash at that point."""
    raise SimulatedCrash


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes(record: Callable[[str], object]) -> Iterator[None]:
    """Call ``record`` with the physical plan of every write in the block, including scratch tables."""
    original_write = ClassicDataFrame.write.fget

    def write(df: DataFrame) -> DataFrameWriter:
        record(get_physical_plan(df))
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(write)):
        yield


def run_duckdb_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order and rows match, ignoring row order.

    Doubles are compared with a relative tolerance of 1e-12.
    """
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return isinstance(a, tuple) and all(map(_values_match, a, b))


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, (float, Decimal)) and math.isnan(value):
        return (2, 0)
    return (0, 0) if value is None else (1, value)
