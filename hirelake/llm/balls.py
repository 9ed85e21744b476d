"""Collapse dense clusters of near-duplicate embeddings into bounding balls, one row each.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a centroid are
linked to each other and need no pairwise comparison. Between two balls, either all pairs are linked or none are,
unless the angle between their centroids is within their combined radii of the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from hirelake.functions.evaluation import bind_once
from hirelake.sources.scratch import Materialise

# Safety margin added to every radius, in radians. Well above the floating-point error of a computed angle.
_MARGIN = 1e-6


def build_tight_balls(
    nodes: DataFrame,
    group_cols: Sequence[str],
    max_radius: float,
    checkpoint: Materialise,
) -> tuple[DataFrame, DataFrame]:
    """Group nodes by ``group_cols`` and build a ball from those within ``max_radius`` of each group's mean direction.

    ``nodes`` has ``node``, ``copies`` and ``embedding``. The first result has one row per ``ball``, identified by its
    smallest node id, with the grouping columns, its centroid as ``embedding``, its ``radius`` and total ``copies``.
    The second has each member's ``node``, ``ball`` and number of ``links`` within the ball.
    """
    group_cols = list(group_cols)
    normalised = checkpoint(
        nodes.withColumn("unit", _l2_normalise(col("embedding"))).drop("embedding")
    )
    sums = (
        normalised.select(*group_cols, posexplode("unit"))
        .groupBy(*group_cols, "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroid = sort_array(collect_list(struct("pos", "total")))["total"].cast(
        "array<float>"
    )
    centroids = checkpoint(
        sums.groupBy(group_cols)
        .agg(centroid.alias("embedding"))
        .withColumn("axis", _l2_normalise(col("embedding")))
    )

    radius = acos(least(_dot(col("unit"), col("axis")), lit(1.0))) + _MARGIN
    distances = normalised.join(centroids, group_cols).select(
        *group_cols, "node", "copies", radius.alias("radius")
    )
    inliers = checkpoint(distances).filter(col("radius") <= max_radius)
    agg_exprs = (
        F.min("node").alias("ball"),
        F.max("radius").alias("radius"),
        F.sum("copies").alias("copies"),
    )
    balls = checkpoint(
        inliers.groupBy(group_cols).agg(*agg_exprs).join(centroids, group_cols)
    )
    members = inliers.join(
        balls.select(*group_cols, "ball", col("copies").alias("all")), group_cols
    )
    return balls, checkpoint(
        members.select("node", "ball", (col("all") - col("copies")).alias("links"))
    )


def _l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit length, dividing by its max absolute value first to avoid overflow and underflow."""

    def divide(values: Column, scalar: Column) -> Column:
        return bind_once(
            scalar.cast("double"),
            lambda divisor: transform(values, lambda x: x / divisor),
        )

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return bind_once(scaled, lambda vec: divide(vec, sqrt(_dot(vec, vec))))


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
