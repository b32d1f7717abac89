"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst's predicate pushdown inlines projected expressions into filters, but it doesn't inline a
    generator's output. Use at most one such column per ``select``.
    """
    return explode(array(expr))


def evaluate_fields_once(struct: Column) -> Column:
    """Like ``once``, but expand a struct into one column per field."""
    return inline(array(struct))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once. Use in array lambdas, which lack subexpression elimination."""
    return transform(array(expr), lambda x: body(x))[0]
