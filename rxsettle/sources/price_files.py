"""Parse pipe-delimited negotiated price files. Fields are positional; headers are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.functions.dates import parse_compact_date
from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import is_blank, is_full_match, zero_pad
from rxsettle.operators.columns import project

AMOUNT_TYPE = "decimal(14,6)"
# The fields of a price line and their types, in file order.
PRICE_FIELDS = {
    "ipay_year": "string",
    "drug_id": "string",
    "drug_name": "string",
    "active_ingredient": "string",
    "ndc_9": "string",
    "ndc_cd": "string",
    "xref_ndc_11": "string",
    "mfp_eff_dt": "date",
    "mfp_end_dt": "date",
    "mfp_per_30": AMOUNT_TYPE,
    "mfp_per_unit": AMOUNT_TYPE,
    "mfp_per_pkg": AMOUNT_TYPE,
    "asof_dt": "date",
    "type_of_update": "string",
    "remarks": "string",
}
PRICE_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    map(" ".join, PRICE_FIELDS.items())
)
DATE_FIELDS = [name for name, data_type in PRICE_FIELDS.items() if data_type == "date"]
AMOUNT_FIELDS = [
    name for name, data_type in PRICE_FIELDS.items() if data_type == AMOUNT_TYPE
]
AMOUNT_PATTERN = r"[0-9]{1,8}(\.[0-9]{1,6})?"
# Sentinel value for empty dates.
OPEN_END_DATE = "2262-04-11"
NDC_WIDTH = 11


def validate_price_files(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``record_count``, ``sound`` flag and ``extra_aggs`` for each ``.psv`` file.

    ``sound`` is true if the file has at least one data line and all its data lines are valid.
    """
    return (
        _parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if("is_data").alias("record_count"),
            F.expr("bool_or(is_data) AND bool_and(NOT is_data OR well_formed)").alias(
                "sound"
            ),
            *extra_aggs,
        )
    )


def find_invalid_price_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines in ``.psv`` files.

    ``faulty_field`` names the first invalid field, or is ``field_count`` if the line has the wrong
    number of fields.
    """
    invalid_df = _parse_lines(lines).filter("is_data AND NOT well_formed")
    return invalid_df.select("file_name", "line_no", "faulty_field", "body")


def parse_price_rows(lines: DataFrame) -> DataFrame:
    """Parse ``.psv`` data lines into typed rows. Results are only reliable for valid files."""
    open_end_date = F.lit(OPEN_END_DATE).cast("date")
    return project(
        _parse_lines(lines).filter("is_data"),
        ["file_name", "line_no", *PRICE_FIELDS],
        ndc_cd=zero_pad("ndc_cd", NDC_WIDTH),
        **{name: F.coalesce(f"parsed_{name}", open_end_date) for name in DATE_FIELDS},
        **{name: F.col(f"parsed_{name}") for name in AMOUNT_FIELDS},
    )


def get_current_prices(lines: DataFrame) -> DataFrame:
    """Return the prices from the latest valid file, determined by file name order."""
    latest_file = (
        validate_price_files(lines).filter("sound").select(F.max("file_name")).scalar()
    )
    return parse_price_rows(lines.filter(F.col("file_name") == latest_file))


def _parse_lines(lines: DataFrame) -> DataFrame:
    fields = (
        f"nullif(get(parts, {i}), '') AS {name}" for i, name in enumerate(PRICE_FIELDS)
    )
    date_cols = {f"parsed_{name}": parse_compact_date(name) for name in DATE_FIELDS}
    amount_cols = {
        f"parsed_{name}": F.when(is_full_match(name, AMOUNT_PATTERN), F.col(name)).cast(
            AMOUNT_TYPE
        )
        for name in AMOUNT_FIELDS
    }
    rejection_rules = {"field_count": F.size("parts") != len(PRICE_FIELDS)} | {
        name: F.expr(f"{name} IS NOT NULL AND parsed_{name} IS NULL")
        for name, data_type in PRICE_FIELDS.items()
        if data_type != "string"
    }
    is_data = (F.col("line_no") != 1) & ~is_blank("body")
    return (
        lines.filter(F.col("file_name").endswith(".psv"))
        .withColumns({"is_data": is_data, "parts": F.split("body", r"\|")})
        .selectExpr("*", *fields)
        .withColumns({**date_cols, **amount_cols})
        .withColumn("faulty_field", first_matching_rule(rejection_rules))
        .withColumn("well_formed", F.isnull("faulty_field"))
    )
