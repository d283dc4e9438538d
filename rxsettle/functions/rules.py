"""Helpers for evaluating named rules. A rule whose condition is null does not match."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule."""
    case_expr = F.when(F.lit(False), "")
    for name, condition in rules.items():
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, in order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null."""
    return all_matching_rules({name: F.isnull(name) for name in columns})


def translate_code(code: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up ``code`` in a small static mapping, returning null if it is not found."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), code)
