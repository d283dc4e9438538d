"""Layout, placeholders, file naming and sort order shared by notice and result files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.codes import Transaction
from rxsettle.functions.claims import NPI_QUALIFIERS, map_payment_method
from rxsettle.functions.text import path_component
from rxsettle.job import Summary
from rxsettle.operators.layout import (
    Field,
    find_violations,
    conform,
    is_valid_row,
    names,
    violations,
)
from rxsettle.run import Run
from rxsettle.sinks.outbound import OutboundJob, release_files, stage_files
from rxsettle.sources.schemas import CLAIM_KEY, REPLY_ERROR_COLUMNS
from rxsettle.sources.tables import Tables

MFR_DRUG_KEY = ["mfr_id", "drug_id"]
PLACEHOLDER_CLAIM_NUMBER = "999999999999999"
MONEY_TYPE = "decimal(11,2)"

# The layout agreed with manufacturers, in file order: claim, reply and payment fields.
CLAIM_LAYOUT = (
    Field("medicare_src_of_coverage", mandatory=True),
    Field("srvc_dt", "date", mandatory=True),
    Field("rx_srvc_ref_num", mandatory=True),
    Field("fill_num", "tinyint", mandatory=True),
    Field("srvc_prvdr_id_qualifier", mandatory=True),
    Field("srvc_prvdr_id", mandatory=True, reported_as="srvc_npi_num"),
    Field("prescriber_id", mandatory=True),
    Field("ndc_cd", mandatory=True),
    Field("quantity_dispensed", "decimal(10,3)", mandatory=True),
    Field("days_supply", "bigint", mandatory=True),
    Field("indicator_340b_yn", "boolean"),
    Field("orig_submitting_contract_num", mandatory=True),
    Field("wac_amt", "decimal(13,5)"),
    Field("mfp_amt", "decimal(14,6)", mandatory=True),
    Field("sdra_amt", MONEY_TYPE),
    Field("pymt_pref_cd"),
    Field("prev_ndc_cd"),
    Field("prev_rfnd_amt", MONEY_TYPE),
    Field("prev_rfnd_pymt_dt", "date"),
    Field("prev_quantity_dispensed", "decimal(10,3)"),
    Field("prev_rfnd_calc_mthd_cd"),
)
REPLY_LAYOUT = (
    *map(Field, REPLY_ERROR_COLUMNS),
    Field("mra_pm_yn", "boolean"),
    Field("mra_rfnd_calc_mthd_cd"),
    Field("mra_rfnd_amt", MONEY_TYPE),
    Field("mra_rfnd_dt", "date"),
    Field("mra_rfnd_ts", "timestamp_ntz", is_instant=True),
    Field("mra_received_dt", "date"),
)
PAYMENT_LAYOUT = (
    Field("paid_amt", MONEY_TYPE),
    Field("credit_applied", MONEY_TYPE),
    Field("credit_bal", MONEY_TYPE),
    Field("monies_paid", MONEY_TYPE),
    Field("mfr_820_trace_num"),
    Field("mfr_820_pull_dt", "date"),
    Field("pymt_stus_dt", "date"),
    Field("sort_key", "tinyint"),
)
LAYOUT = (
    Field("internal_claim_num", mandatory=True),
    Field("xref_internal_claim_num"),
    Field("process_dt", "date", mandatory=True),
    Field("transaction_cd", mandatory=True),
    *CLAIM_LAYOUT,
    *REPLY_LAYOUT,
    Field("claim_final_dt", "date"),
    *PAYMENT_LAYOUT,
)

CLAIM_COLUMNS = ["internal_claim_num", "xref_internal_claim_num", *names(CLAIM_LAYOUT)]


def derived_claim_columns() -> dict[str, Column]:
    """Return expressions for the fields not copied directly from the claim or its details."""
    return {
        "fill_num": F.expr("coalesce(fill_num, 0)"),
        "srvc_prvdr_id_qualifier": F.lit(NPI_QUALIFIERS[0]),
        "srvc_prvdr_id": F.col("srvc_npi_num").cast("string"),
        "pymt_pref_cd": map_payment_method("pymt_pref"),
    }


def build_placeholder_lines(tables: Tables, lines: DataFrame, run: Run) -> DataFrame:
    """Build a "nothing to report" line for each listed manufacturer-drug pair not in ``lines``."""
    manufacturers = tables.codes(
        "mfr", "mfr_id", maps_to="mfr_ref_id", label="mfr_name"
    )
    return (
        tables.listed_pairs()
        .join(lines.select(*MFR_DRUG_KEY).distinct(), MFR_DRUG_KEY, "left_anti")
        .join(manufacturers, "mfr_id", "left")
        .withColumns(
            {
                "line_kind": F.lit("placeholder"),
                "transaction_cd": F.lit(Transaction.NOTHING_TO_REPORT),
                "internal_claim_num": F.lit(PLACEHOLDER_CLAIM_NUMBER),
                "xref_internal_claim_num": F.lit(PLACEHOLDER_CLAIM_NUMBER),
                "process_dt": run.today,
            }
        )
    )


def build_mfr_drug_path(
    file_type: str, sanitize: Callable[[Column], Column] = lambda name: name
) -> Column:
    """Build ``mfr-<manufacturer>/<file_type>/<drug>``, applying ``sanitize`` to data-derived parts."""
    mfr_directory = sanitize(F.concat(F.lit("mfr-"), "mfr_id"))
    return F.concat(
        mfr_directory, F.lit(f"/{file_type.lower()}/"), sanitize(F.col("drug_id"))
    )


def count_layout_violations(lines: DataFrame) -> DataFrame:
    return violations(lines, LAYOUT, MFR_DRUG_KEY)


def find_layout_violations(lines: DataFrame, *extra_keys: str) -> DataFrame:
    return find_violations(
        lines, LAYOUT, [*CLAIM_KEY, *extra_keys, "internal_claim_num", *MFR_DRUG_KEY]
    )


def is_sendable(job: OutboundJob, lines: DataFrame) -> Column:
    return is_valid_row(lines, LAYOUT) if job.exact else F.lit(True)


def stage_mfr_drug_files(
    job: OutboundJob, lines: DataFrame, file_type: str, exact_types: bool
) -> DataFrame:
    """Stage one file per manufacturer and drug, sorted by pharmacy, and count its ``claims_moved``.

    If ``exact_types`` is false, numeric columns keep their wider stored types, so values that
    would overflow the layout's types reach the manufacturer intact.
    """
    file_name = F.concat(
        F.coalesce("mfr_ref_id", "mfr_id"),
        F.lit("_"),
        "drug_id",
        F.lit(f"_{file_type}_{job.run.environment}_{job.run.stamp}.parquet"),
    )
    file_path = F.concat_ws(
        "/", build_mfr_drug_path(file_type, path_component), path_component(file_name)
    )
    lines_with_paths = conform(lines, LAYOUT, exact_types).withColumns(
        {"claim_file_name": file_name, "file_path": file_path}
    )
    sort_order = [
        F.asc_nulls_last("srvc_prvdr_id"),
        "internal_claim_num",
        "received_id",
    ]
    metadata_columns = [*MFR_DRUG_KEY, "claim_file_name"]
    transition_count = F.count("claim_msg_cd")
    return stage_files(
        job,
        lines_with_paths,
        names(LAYOUT),
        sort_order,
        metadata_columns,
        claims_moved=transition_count,
    )


def publish_mfr_drug_files(job: OutboundJob, files: DataFrame) -> Summary:
    return release_files(
        job, files, rows_written="file_rec_cnt", claims_moved="claims_moved"
    )
