"""Parse the bank's CSV reports of failed payments. Fields are positional; headers are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.functions.dates import parse_us_date
from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import is_blank
from rxsettle.operators.columns import project, with_pushdown_barrier
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.skew import estimate_group_sizes
from rxsettle.sources.file_names import FEEDBACK_FILE
from rxsettle.sources.schemas import text_columns

# The fields of a feedback line, in file order.
FEEDBACK_FIELDS = """
    payee_id reason_txt pymt_pref_cd pymt_acct_num pymt_routing_num hold_dt release_dt
""".split()


def validate_feedback(
    lines: DataFrame, payee_banks: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each line with its parsed fields, ``extra_cols`` and a validation ``outcome``.

    The outcome is ``misnamed_file``, ``no_data`` (headers and blank lines), ``unknown_payee`` or
    ``valid``. Invalid dates become null and do not cause the record to be rejected.
    """
    record = F.from_csv("body", text_columns(FEEDBACK_FIELDS), {"escape": '"'})
    records = with_pushdown_barrier(lines, "record", record).select("*", "record.*")
    payees = payee_banks.selectExpr("payeeid AS payee_id", "true AS known").distinct()
    # Splitting off the first field is enough to detect skewed payees without a full CSV parse.
    approx_payee_id = F.btrim(F.substring_index("body", ",", 1), F.lit('"')).alias(
        "payee_id"
    )
    sizes = estimate_group_sizes(lines.select(approx_payee_id), ["payee_id"])
    rejection_rules = {
        "misnamed_file": ~FEEDBACK_FILE.accepted,
        "no_data": (F.col("line_no") == 1) | is_blank("body"),
        "unknown_payee": F.isnull("known"),
    }
    return project(
        salted_lookup_join(
            records, payees, ["payee_id"], ["file_name", "line_no"], sizes=sizes
        ),
        [
            "file_name",
            "line_no",
            "landed_ts",
            "body",
            *FEEDBACK_FIELDS,
            "outcome",
            *extra_cols,
        ],
        hold_dt=parse_us_date("hold_dt"),
        release_dt=parse_us_date("release_dt"),
        outcome=first_matching_rule(rejection_rules, "valid"),
    )
