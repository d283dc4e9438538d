"""Column expressions for parsing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsettle.functions.text import is_full_match


def parse_digits(
    text: Column | str, data_type: str, max_digits: int | None = None
) -> Column:
    """Parse a string of ASCII digits, returning null for any other input or on overflow."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = f"[0-9]{{1,{max_digits}}}" if max_digits else "[0-9]+"
    return F.when(is_full_match(text, pattern), text).try_cast(data_type)


def parse_thousandths(text: Column | str) -> Column:
    """Parse digits with three implied decimal places as decimal(10,3)."""
    return (parse_digits(text, "decimal(10,0)") * F.expr("0.001BD")).cast(
        "decimal(10,3)"
    )


def format_thousandths(text: Column | str) -> Column:
    """Format up to ten digits with three implied decimal places, e.g. as ``0000030.000``."""
    with_point = F.overlay(F.lpad(text, 10, "0"), F.lit("."), 8, 0)
    return F.when(is_full_match(text, "[0-9]{1,10}"), with_point)


def parse_implied_decimal(text: Column, width: int, scale: int) -> Column:
    """Parse a fixed-width number with an explicit or implied decimal point.

    An explicit point takes precedence, and decimal places beyond ``scale`` are truncated. Without
    one, the point is implied after the first ``width - scale`` digits.
    """
    with_point = F.when(text.contains("."), text).otherwise(
        F.overlay(text, F.lit("."), width - scale + 1, 0)
    )
    truncated = F.left(with_point, F.instr(with_point, ".") + scale)
    validated = F.when(is_full_match(text, r"[0-9]+\.?[0-9]*|\.[0-9]+"), truncated)
    return validated.try_cast(f"decimal({width - 1 + scale},{scale})")


def signed(amount: Column, is_negative: Column) -> Column:
    """Return ``amount``, negated where ``is_negative`` is true."""
    return F.when(is_negative, -amount).otherwise(amount)
