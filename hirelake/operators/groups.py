"""Grouping and aggregation helpers for data with null keys and heavy skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    when,
)

from hirelake.operators.lookups import parted
from hirelake.schemas import ROW_KEY
from hirelake.sources.scratch import Materialise, materialise

# Resolution of the log-scale histogram used for exact quantiles: values within about 0.4% share a bin.
_BINS_PER_E_FOLD = 256

# A row's bit in its bitmask. Positions within a batch are dense, so 64 of them share one mask.
_POSITION_BIT = "coalesce(shiftleft(1L, record_pos & 63), 0L)"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"other_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so no task receives an entire skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def with_group_min(df: DataFrame, key: str, name: str, value: Column) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as column ``name``. Rows with a null key use their own value.

    Only groups with differing values are joined. If there are few, Spark broadcasts them and ``df`` is not shuffled.
    """
    values_differ = (F.min(value) < F.max(value)) | (F.count(value) < F.count("*"))
    groups = df.groupBy(key).agg(
        F.min(value).alias(name), values_differ.alias("disagree")
    )
    mixed_groups = materialise(groups.filter("disagree").drop("disagree"))
    return df.join(mixed_groups, key, "left").withColumn(name, coalesce(name, value))


def with_position(
    df: DataFrame, order: Sequence[str], materialise_fn: Materialise
) -> DataFrame:
    """Add a global 0-based ``position`` in the given order. Only per-partition row counts go to a single task."""
    # monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID in the upper bits.
    ordered = materialise_fn(
        df.orderBy(*order).withColumn("position", monotonically_increasing_id())
    )
    indexed = ordered.withColumns(
        {"range": shiftright("position", 33), "position": col("position") % (1 << 33)}
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        indexed.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    return indexed.join(offsets, "range").select(
        *df.columns, (col("before") + col("position")).alias("position")
    )


def deduplicate_rows(postings: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each row in a curated zone. Faster than ``dropDuplicates`` on wide rows."""
    return top_n_per_group(postings, ROW_KEY, [col("landed_at")], 1).drop("place")


def deduplicate_wide_rows(
    postings: DataFrame, materialise_fn: Materialise
) -> DataFrame:
    """Apply ``deduplicate_rows`` to wide rows, shuffling only the batches with duplicates and a few others."""
    distinct_count = greatest(bit_count(bit_or(expr(_POSITION_BIT))), lit(1))
    blocks = postings.groupBy("batch_id", shiftright("record_pos", 6)).agg(
        (F.count("*") > distinct_count).alias("copies")
    )
    batches_with_duplicates = materialise_fn(
        blocks.filter("copies").select("batch_id").distinct()
    )
    if not (count := batches_with_duplicates.count()):
        return postings
    candidate_rows, unique_rows = parted(postings, batches_with_duplicates, count)
    return unique_rows.union(materialise_fn(deduplicate_rows(candidate_rows)))


def count_distinct_rows(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's earliest ``landed_at`` and its distinct row count for each named condition.

    Positions within a batch are dense, so 64 of them share one bitmask. Duplicates set the same bit, and
    the shuffle carries about one row per batch instead of one per posting.
    """
    bit = expr(_POSITION_BIT)
    masks = [
        bit_or(when(condition, bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    earliest = F.min("landed_at").alias("landed_at")
    blocks = df.groupBy(
        *dict.fromkeys([*keys, "batch_id"]), shiftright("record_pos", 6)
    ).agg(earliest, *masks)
    return blocks.groupBy(*keys).agg(
        earliest, *(F.sum(bit_count(name)).alias(name) for name in conditions)
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as ``times``."""
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("times"))
    )


def quantile_neighbours(
    counts: DataFrame, keys: Sequence[str], value: str, fraction: float
) -> DataFrame:
    """Find the two values that bound the exact quantile for each group of ``value_counts``.

    Returns ``n``, ``total``, ``least`` and ``greatest``, the values ``below`` and ``above`` at position
    ``fraction * (n - 1)``, and the interpolation ``weight`` of the upper value.

    Spark's ``percentile`` holds a whole group in one task. Here a coarse histogram locates the one or two
    bins that contain the position, and only their distinct values are ranked.
    """
    magnitude = log1p(least(F.abs(col(value).cast("double")), lit(1e308)))
    bin_index = floor(
        when(col(value) < 0, -magnitude).otherwise(magnitude) * _BINS_PER_E_FOLD
    )
    binned = counts.withColumn("bin", bin_index)
    histogram = binned.groupBy(*keys, "bin").agg(
        F.sum("times").alias("in_bin"),
        F.sum(col(value) * col("times")).alias("total"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )

    group_window = Window.partitionBy(*keys)
    position = lit(fraction) * (col("n") - 1)
    lower_rank = floor(position)
    upper_rank = ceil(position)
    target_bins = histogram.withColumns(
        {
            "n": F.sum("in_bin").over(group_window),
            "total": F.sum("total").over(group_window),
            "least": F.min("least").over(group_window),
            "greatest": F.max("greatest").over(group_window),
            "before_bin": F.sum("in_bin").over(group_window.orderBy("bin"))
            - col("in_bin"),
        }
    ).filter(
        (col("before_bin") <= upper_rank)
        & (col("before_bin") + col("in_bin") > lower_rank)
    )

    cumulative_count = col("before_bin") + F.sum("times").over(
        Window.partitionBy(*keys, "bin").orderBy(value)
    )
    ranked = null_safe_join(binned, target_bins, [*keys, "bin"]).withColumn(
        "ranks_so_far", cumulative_count
    )
    return ranked.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("n", "total", "least", "greatest")),
        F.min(when(col("ranks_so_far") > lower_rank, col(value))).alias("below"),
        F.min(when(col("ranks_so_far") > upper_rank, col(value))).alias("above"),
        F.max(position - lower_rank).alias("weight"),
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``quantile_neighbours`` plus the ``median``, which stays an exact decimal for monetary values."""
    return medians_from_counts(value_counts(df, keys, value), keys, value)


def medians_from_counts(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute ``exact_medians`` from precomputed ``value_counts``."""
    neighbours = quantile_neighbours(counts, keys, value, 0.5)
    return neighbours.withColumn("median", (col("below") + col("above")) / 2)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fraction: float
) -> DataFrame:
    """Return ``quantile_neighbours`` plus the linearly interpolated ``quantile``."""
    below, above = col("below"), col("above")
    quantile = when(below == above, below).otherwise(
        below + (above - below) * col("weight")
    )
    return quantile_neighbours(
        value_counts(df, keys, value), keys, value, fraction
    ).withColumn("quantile", quantile)


def apply_deltas(
    totals: DataFrame, removed: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update per-group ``totals`` by subtracting ``removed`` and adding ``added``, which share its schema.

    The first non-key column must be the row count. Groups with no rows left are dropped.
    """
    measures = {name: dtype for name, dtype in totals.dtypes if name not in keys}
    combined = totals.unionByName(added).unionByName(
        removed.withColumns({name: -col(name) for name in measures})
    )
    updated = combined.groupBy(*keys).agg(
        *(F.sum(name).cast(dtype).alias(name) for name, dtype in measures.items())
    )
    return updated.filter(col(next(iter(measures))) > 0)
