"""Optimizer barriers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(column: Column) -> Column:
    """Return ``column`` unchanged while blocking predicate pushdown. Use only as a top-level column expression.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It cannot push a filter on a generator's output below the generator, even one that yields a single row.
    """
    return explode(array(column))


def bind_once(column: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(column)``, evaluating ``column`` once even if a lambda in ``func`` references it per element."""
    return transform(array(column), lambda x: func(x))[0]
