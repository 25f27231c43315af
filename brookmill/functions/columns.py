"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, lit, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero. The ``/`` operator would cast them to doubles."""
    return call_function("div", dividend, lit(divisor))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` for use in ``withColumn`` so that it is not inlined into downstream filters.

    The optimizer copies an expression into every predicate that references its column, which repeats an expensive
    parse several times per row. It does not inline through a generator, and this one yields exactly one row.
    """
    return explode(array(expr))
