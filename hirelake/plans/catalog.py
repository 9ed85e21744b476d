"""Catalog of the views that analysts query with SQL."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from hirelake.functions.times import date_partition_columns, parse_object_key_date
from hirelake.operators import reports, trends
from hirelake.operators.envelopes import (
    filter_by_prefix,
    deduplicate_deliveries,
    parse_envelopes,
)
from hirelake.plans.monitoring import lake_metrics
from hirelake.plans.reporting import (
    SALARY_BY_LEVEL,
    SKILL_DEMAND,
    TRENDS,
    trend_history,
)
from hirelake.schemas import LANDED_FILES
from hirelake.sources.lake import Lake
from hirelake.star import POSTINGS, StarSchema

# Job board record fields that the raw view exposes as typed columns.
RAW_RECORD_FIELDS = (
    "id",
    "title",
    "company",
    "location",
    "description",
    "salary",
    "posted_at",
    "source",
    "url",
)

# Aliases that dashboards on the serving database use for the reporting views.
SERVING_NAMES = {
    "mv_skill_demand_daily": SKILL_DEMAND,
    "mv_salary_by_level": SALARY_BY_LEVEL,
    "v_top_hiring_companies": "top_hiring_companies",
    "v_skill_momentum": "skill_momentum",
}


def views(
    landed_files: DataFrame,
    processed: DataFrame,
    features: DataFrame,
    star: StarSchema,
    history: DataFrame,
) -> dict[str, DataFrame]:
    """Return lazily evaluated views of the three zones, the star schema and the reports, keyed by name."""
    return {
        "landed_files": landed_files.select(*LANDED_FILES),
        "raw_envelopes": _raw_view(landed_files),
        "processed_postings": processed,
        "feature_postings": features,
        **star.by_name(),
        TRENDS: history,
        SKILL_DEMAND: reports.skill_demand_daily(star),
        SALARY_BY_LEVEL: reports.salary_by_level_daily(star.postings),
        "top_hiring_companies": reports.top_hiring_companies(
            star.postings, star.companies
        ),
        "skill_momentum": trends.momentum(history),
    }


def lake_views(
    lake: Lake, raw_days: Collection[str] | None = None, split_bytes: int | None = None
) -> dict[str, DataFrame]:
    """Return ``views`` of the lake's current state, plus its stored reports, insights, job logs and metrics.

    Filters on ``year``, ``month`` and ``day`` prune curated zone partitions; ``raw_days`` prunes the raw zone.

    If ``split_bytes`` is set, larger raw files are split eagerly so that files of any size can be queried. Each then
    has several rows in ``raw_envelopes``, with the same header and the records starting at offset ``first_record``.
    """
    zones = (lake.raw.read(raw_days), lake.processed.read(), lake.features.read())
    views_by_name = views(*zones, lake.warehouse.star(), trend_history(lake.trends))
    if split_bytes:
        views_by_name["raw_envelopes"] = _raw_view(
            lake.raw.files(days=raw_days).in_parts(split_bytes)
        )
    views_by_name["metric_points"] = lake_metrics(lake)
    for snapshot in (store.snapshot() for store in lake.stores()):
        views_by_name |= {
            name: snapshot.read(name) for name in snapshot.tables if name != POSTINGS
        }
    return views_by_name


def register(
    views_by_name: Mapping[str, DataFrame], aliases: Mapping[str, str] | None = None
) -> None:
    """Register temporary views for ``spark.sql``, including the aliases that existing queries use."""
    aliased_views = {
        alias: views_by_name[name]
        for alias, name in {**SERVING_NAMES, **(aliases or {})}.items()
    }
    for name, view in {**views_by_name, **aliased_views}.items():
        view.createOrReplaceTempView(name)


def _raw_view(landed_files: DataFrame) -> DataFrame:
    fields_ddl = ", ".join(f"{name}: string" for name in RAW_RECORD_FIELDS)
    return (
        parse_envelopes(
            deduplicate_deliveries(filter_by_prefix(landed_files)).drop("stored_at")
        )
        .withColumnsRenamed(
            {
                "search_query": "query",
                "search_location": "location",
                "declared_count": "count",
            }
        )
        .withColumn("json_records", col("records"))
        .withColumn(
            "records",
            transform("records", lambda value: value.try_cast(f"struct<{fields_ddl}>")),
        )
        .withColumns(date_partition_columns(parse_object_key_date(col("object_key"))))
    )
