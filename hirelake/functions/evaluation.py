"""Helpers that prevent Spark from re-evaluating an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def once(value: Column) -> Column:
    """Evaluate ``value`` exactly once per row. Use at the top level of ``select`` or ``withColumn``.

    Predicate pushdown inlines a column's expression into every filter that references it. Spark cannot inline
    through a generator, so the value is wrapped in one that yields a single row.
    """
    return explode(array(value))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
