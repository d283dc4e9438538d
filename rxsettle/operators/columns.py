"""Column projection helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(rows: DataFrame, columns: Iterable[str], **derived: Column) -> DataFrame:
    """Select ``columns`` in order, using the expressions in ``derived`` where provided."""
    return (rows.withColumns(derived) if derived else rows).selectExpr(*columns)


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Predicate pushdown inlines a derived column's expression at every reference in a filter.
    Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def count_by_condition(rows: DataFrame, **conditions: str) -> dict[str, int]:
    """Count the rows matching each condition in a single pass."""
    count_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    ]
    return rows.selectExpr(*count_exprs).first().asDict()
