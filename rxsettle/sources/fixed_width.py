"""Parse fixed-width text into typed columns using a declared layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.functions.dates import parse_compact_date
from rxsettle.functions.numbers import parse_digits, parse_implied_decimal
from rxsettle.functions.rules import first_matching_rule


@dataclass(frozen=True)
class FixedWidthField:
    """A field in a fixed-width layout.

    ``kind`` is string, int, bigint, date (``yyyyMMdd``) or decimal with ``scale`` implied places.
    """

    name: str
    width: int
    kind: str = "string"
    scale: int = 0

    def parse(self, text: Column) -> Column:
        """Parse trimmed ``text``, returning null if invalid. Empty numeric fields become zero."""
        if self.kind == "string":
            return text
        if self.kind == "date":
            return parse_compact_date(text)
        numeric_text = F.when(text == "", "0").otherwise(text)
        if self.kind == "decimal":
            return parse_implied_decimal(numeric_text, self.width, self.scale)
        return parse_digits(numeric_text, self.kind)


# Layout of a 305-character claim line.
CLAIM_LINE_LAYOUT = (
    FixedWidthField("record_id", 3),
    FixedWidthField("sequence_no", 7, "int"),
    FixedWidthField("response_cd", 2),
    FixedWidthField("adj_deletioncode", 1),
    FixedWidthField("date_of_service", 8, "date"),
    FixedWidthField("pres_serviceref_no", 12, "bigint"),
    FixedWidthField("fill_number", 2, "int"),
    FixedWidthField("service_provider_id_qual", 2),
    FixedWidthField("service_provider_id", 15),
    FixedWidthField("alter_service_provid_qual", 2),
    FixedWidthField("alter_service_provid_id", 15),
    FixedWidthField("prescriber_id_qual", 2),
    FixedWidthField("prescriber_id", 35),
    FixedWidthField("filler_1", 40),
    FixedWidthField("product_service_id", 40),
    FixedWidthField("qty_dispensed", 10, "decimal", 3),
    FixedWidthField("days_supply", 3, "int"),
    FixedWidthField("indicator", 1),
    FixedWidthField("filler_2", 40),
    FixedWidthField("orgi_submit_cont", 5),
    FixedWidthField("claim_control_no", 40),
    FixedWidthField("card_holder_id", 20),
)


def parse_fixed_width(lines: DataFrame, layout: Sequence[FixedWidthField]) -> DataFrame:
    """Parse ``body`` into columns and add ``unparsable_field``: the first invalid field, or null.

    Short lines are treated as space-padded, and characters beyond the layout are ignored. ASCII
    lines are sliced by byte offset to avoid rescanning from the start of the line for each field.
    """
    offsets = accumulate((field.width for field in layout), initial=1)
    field_exprs = (
        f"""trim(coalesce(string(substring(ascii, {start}, {field.width})),
                          substring(body, {start}, {field.width}), '')) AS {field.name}"""
        for field, start in zip(layout, offsets)
    )
    ascii_bytes = F.expr("IF(length(body) = octet_length(body), binary(body), NULL)")
    sliced_df = lines.withColumn("ascii", ascii_bytes).selectExpr(
        *lines.columns, *field_exprs
    )
    typed_cols = {f.name: f.parse(F.col(f.name)) for f in layout if f.kind != "string"}
    unparsable_field = first_matching_rule(
        {name: F.isnull(name) for name in typed_cols}
    )
    return sliced_df.withColumns(typed_cols).withColumn(
        "unparsable_field", unparsable_field
    )
