from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxsettle.functions import claims, dates, numbers, text
from rxsettle.run import DEFAULT_RUN, Run
from tests.builders import create_dataframe

# Case name -> (column expression, {input: expected output}). Malformed inputs are synthetic.
CASES = {
    "zero_pad": (
        lambda x: text.zero_pad(x, 4),
        {"7": "0007", "12345": "12345", None: None},
    ),
    "is_blank": (text.is_blank, {None: True, "  ": True, "\t": False, " ": False}),
    "is_special": (
        text.is_special,
        {"a-1. B": False, "": False, "a\n": True, "é": True},
    ),
    "name_slug": (text.name_slug, {"Sud-Est SANTÉ": "sud_est_santé", None: ""}),
    "name_without_separators": (lambda x: text.name_slug(x, ""), {"A-B C": "abc"}),
    "hyphenate_date": (dates.hyphenate_date, {"20220101": "2022-01-01", None: None}),
    "compact_date": (
        dates.parse_compact_date,
        {
            "20240229": date(2024, 2, 29),
            "20230229": None,
            "00000101": None,
            "20240229\n": None,
        },
    ),
    "us_date": (
        dates.parse_us_date,
        {"2/03/2026": date(2026, 2, 3), "13/1/2026": None, "1/1/26": None},
    ),
    "compact_timestamp": (
        lambda x: dates.parse_compact_timestamp(F.lit("20260308"), x),
        {
            "023000": datetime(2026, 3, 8, 2, 30),
            "240000": None,
            "235960": None,
            "1200": None,
        },
    ),
    "business_time": (
        lambda x: dates.utc_to_business_time(x.cast("timestamp_ntz")),
        {
            "2026-03-08 06:59:00": datetime(2026, 3, 8, 1, 59),
            "2026-03-08 07:00:00": datetime(2026, 3, 8, 3),
        },
    ),
    "microsecond_round_trip": (
        lambda x: dates.from_microseconds(
            dates.to_microseconds(x.cast("timestamp_ntz"))
        ),
        {
            "9999-12-31 23:59:59.999999": datetime.max,
            "1969-12-31 00:00:00": datetime(1969, 12, 31),
        },
    ),
    "digits": (
        lambda x: numbers.parse_digits(x, "int"),
        {"007": 7, "2147483648": None, "+1": None, " 1": None, "": None},
    ),
    "thousandths": (
        numbers.parse_thousandths,
        {"30500": Decimal("30.5"), "1" * 11: None},
    ),
    "printed_thousandths": (
        numbers.format_thousandths,
        {"30000": "0000030.000", "3x": None},
    ),
    "implied_decimal": (
        lambda x: numbers.parse_implied_decimal(x, 10, 3),
        {
            "0000030500": Decimal("30.5"),
            "305": Decimal(305),
            "1.9999": Decimal("1.999"),
            ".": None,
        },
    ),
    "signed": (
        lambda x: numbers.signed(F.lit(10), x == "1"),
        {"1": -10, "0": 10, None: 10},
    ),
    "claim_number": (
        lambda x: claims.claim_number(F.lit("4"), date(2026, 7, 1), x.cast("bigint")),
        {"12345": "40-2026182-00-012-345", "1234567890": "40-2026182-1234-567-890"},
    ),
    "claim_type": (
        claims.claim_type,
        {" ": "O", "A": "A", "  ": None, "d": None, None: None},
    ),
    "flag": (claims.parse_flag, {"Y": True, "N": False, "": False, "y": None}),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, expected = CASES[name]
    input_df = create_dataframe(spark, "x string", [(value,) for value in expected])
    assert dict(input_df.select("x", expression(F.col("x"))).collect()) == expected


def test_path_component_sanitizes_unsafe_names(spark):
    safe_names = ["D1", "santé,_inc.-7", "two words", "5%", ""]
    unsafe_names = ["..", "a/b", "_hidden", "a*", "a:b", "n" * 300]
    names_df = create_dataframe(
        spark, "x string", [(name,) for name in safe_names + unsafe_names]
    )
    components = dict(names_df.select("x", text.path_component(F.col("x"))).collect())
    assert [components[name] for name in safe_names] == safe_names
    assert all(components[name].removeprefix("%").isalnum() for name in unsafe_names)
    assert len(set(components.values())) == len(components)


def test_run_timestamp_uses_new_york_timezone():
    assert (
        Run.at(datetime(2026, 7, 1, 10, 30, tzinfo=timezone.utc)).stamp
        == "20260701_063000"
    )
    assert (
        Run.at(datetime(2026, 1, 1, 3, tzinfo=timezone.utc)).stamp == "20251231_220000"
    )


def test_run_rejects_path_as_environment_name():
    with pytest.raises(ValueError):
        Run(DEFAULT_RUN.time, "../prod")
