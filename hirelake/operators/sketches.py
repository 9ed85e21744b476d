"""Approximate reports for tables too large for exact percentiles and distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_date,
)

from hirelake.functions.evaluation import once
from hirelake.functions.text import clean, null_if_empty
from hirelake.star import StarSchema

SALARY_BANDS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def salary_bands(star: StarSchema, accuracy: int = 1_000) -> DataFrame:
    """Estimate salary quantiles per skill and experience level, with a relative rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        col("salary_avg").cast("double"), list(SALARY_BANDS.values()), accuracy
    )
    return (
        star.skill_postings()
        .filter(col("salary_avg").isNotNull())
        .groupBy("skill_name", "experience_level")
        .agg(count("*").alias("postings"), quantiles.alias("bands"))
        .withColumns(
            {name: col("bands")[index] for index, name in enumerate(SALARY_BANDS)}
        )
        .drop("bands")
    )


def active_companies(
    features: DataFrame, window_days: int = 30, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct companies and postings over the trailing ``window_days`` for each landing date.

    The input is scanned once to build daily HyperLogLog sketches, which are then unioned for each window.
    The default precision has a standard error of 0.8%.
    """
    metric_columns = {"companies": "company", "postings": "job_id"}
    daily_sketches = features.groupBy(to_date("landed_at").alias("day")).agg(
        *(
            hll_sketch_agg(null_if_empty(column), precision_bits).alias(name)
            for name, column in metric_columns.items()
        )
    )
    return (
        daily_sketches.withColumn(
            "landed_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("landed_date")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
            F.max("day").alias("latest_day"),
        )
        .filter(col("latest_day") == col("landed_date"))
        .drop("latest_day")
    )


def heavy_hitter_companies(
    features: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Estimate row counts for companies with at least ``min_share`` of the rows that have a company name.

    A frequent-items sketch avoids shuffling the long tail. Estimates are off by at most ``max_error`` times
    the total row count, so companies up to ``2 * max_error`` below ``min_share`` may also be returned.
    """
    # The sketch's error is at most ``3.5 / max_items_tracked`` of the total row count.
    max_items_tracked = int(4 / max_error)
    share_threshold = min_share - max_error
    companies = features.select(once(clean("company")).alias("company")).filter(
        col("company").isNotNull()
    )
    partial_sketches = (
        companies.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            _sketch_function("accumulate", "company", max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        _sketch_function("combine", "sketch", max_items_tracked).alias("sketch"),
        F.sum("rows").alias("total_postings"),
    )
    return (
        merged.select(
            inline(_sketch_function("estimate", "sketch", int(2 / share_threshold))),
            "total_postings",
        )
        .filter(col("count") >= col("total_postings") * share_threshold)
        .select(
            col("item").alias("company"),
            col("count").alias("postings"),
            "total_postings",
        )
    )


def _sketch_function(operation: str, column: str, size: int) -> Column:
    return call_function(f"approx_top_k_{operation}", col(column), lit(size))
