"""Define and validate file layouts: field names, data types and mandatory fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.functions.dates import business_time_to_instant


class LayoutError(ValueError):
    """Raised when rows violate an enforced layout."""


@dataclass(frozen=True)
class Field:
    """A field in a file layout.

    ``reported_as`` names the source column under which a derived field's violations are reported.
    With exact types, ``is_instant`` converts a wall-clock time to the corresponding instant.
    """

    name: str
    data_type: str = "string"
    mandatory: bool = False
    max_length: int | None = None
    reported_as: str | None = None
    is_instant: bool = False


Layout = Sequence[Field]


def names(layout: Layout) -> list[str]:
    return [field.name for field in layout]


def conform(df: DataFrame, layout: Layout, exact_types: bool = False) -> DataFrame:
    """Add missing layout fields as typed nulls; with ``exact_types``, also cast existing ones."""
    dtypes = dict(df.dtypes)
    column_exprs = {}
    for field in layout:
        if field.name not in dtypes:
            column_exprs[field.name] = F.expr(f"CAST(NULL AS {field.data_type})")
        elif exact_types and dtypes[field.name] != field.data_type:
            column_exprs[field.name] = F.col(field.name).cast(field.data_type)
        if exact_types and field.is_instant:
            column_exprs[field.name] = business_time_to_instant(
                column_exprs.get(field.name, F.col(field.name))
            )
    return df.withColumns(column_exprs)


def is_valid_row(df: DataFrame, layout: Layout) -> Column:
    """Return a boolean column that is true for rows that pass every layout check."""
    any_violation = " OR ".join(
        condition for _, _, condition in _build_checks(df, layout)
    )
    return F.expr(f"({any_violation}) IS NOT TRUE")


def find_violations(df: DataFrame, layout: Layout, keys: Sequence[str]) -> DataFrame:
    """Return one row per violation, with the source row's ``keys``, ``field_name`` and ``rule``."""
    checks = _build_checks(df, layout)
    stack_args = ", ".join(
        f"'{column}', '{rule}', {condition}" for column, rule, condition in checks
    )
    stack_expr = f"stack({len(checks)}, {stack_args}) AS (field_name, rule, _broken)"
    invalid_df = df.filter(~is_valid_row(df, layout))
    return invalid_df.selectExpr(*keys, stack_expr).filter("_broken").drop("_broken")


def violations(df: DataFrame, layout: Layout, file_keys: Sequence[str]) -> DataFrame:
    """Count violations per file, field and rule in a single pass."""
    counts_sql = ", ".join(
        f"struct('{column}' AS field_name, '{rule}' AS rule, count_if({condition}) AS violations)"
        for column, rule, condition in _build_checks(df, layout)
    )
    return (
        df.groupBy(*file_keys)
        .agg(
            F.expr(f"array({counts_sql})").alias("_counts"),
            F.count("*").alias("file_lines"),
        )
        .select(*file_keys, F.inline("_counts"), "file_lines")
        .filter("violations > 0")
    )


def raise_on_violations(violation_counts: DataFrame) -> None:
    """Raise ``LayoutError`` if a ``violations`` result has rows. The message omits field values."""
    totals = (
        violation_counts.groupBy("field_name", "rule")
        .agg(F.sum("violations"))
        .collect()
    )
    if totals:
        messages = (
            f"{name} breaks rule {rule} {count} times" for name, rule, count in totals
        )
        raise LayoutError("; ".join(sorted(messages)))


def _build_checks(df: DataFrame, layout: Layout) -> list[tuple[str, str, str]]:
    """Return a (column, rule, SQL violation condition) tuple for each layout check.

    Rule ``null`` flags a missing mandatory value. Rule ``range`` flags a value that cannot be cast
    losslessly to the field's type, because it is too large or has too many decimals. Rule
    ``length`` flags a string longer than the field's ``max_length``.
    """
    dtypes = dict(df.dtypes)
    checks = []
    for field in layout:
        column = field.reported_as or field.name
        if field.mandatory:
            checks.append((column, "null", f"{field.name} IS NULL"))
        if dtypes.get(field.name, field.data_type) != field.data_type:
            is_lossless = (
                f"try_cast({field.name} AS {field.data_type}) <=> {field.name}"
            )
            checks.append((column, "range", f"NOT ({is_lossless})"))
        if field.max_length is not None:
            checks.append(
                (column, "length", f"length({field.name}) > {field.max_length}")
            )
    return checks
