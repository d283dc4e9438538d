"""Convert landed text records to typed claims."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.claims import claim_type, parse_flag, extract_pharmacy_ids
from rxsettle.functions.dates import parse_compact_date
from rxsettle.functions.numbers import parse_digits, parse_thousandths
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project
from rxsettle.operators.layout import Field, violations
from rxsettle.plans.intake.screening import (
    DEFAULT_SOURCE_CODE,
    salted_join_files,
    with_source_code,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize
from rxsettle.sinks.file_ledger import (
    COMPLETED,
    FileLedger,
    count_statuses,
    build_ledger_rows,
)
from rxsettle.sinks.table import Table
from rxsettle.sources.file_names import CLAIM_FILE
from rxsettle.sources.schemas import CLAIM_WARNING_COLUMNS, WARNING_CODE_FIELDS
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

LOADED_STATUS = "ING"
COVERAGE = "PartD"
LOAD_USER_ID = 1

# Maps claim columns to their source fields, which are trimmed on load.
TRIMMED_FIELDS = {
    "src_claim_stus_ref_cd": "rec_type",
    "srvc_dt": "dos",
    "rx_srvc_ref_num": "pres_srvc_ref_no",
    "fill_num": "fill_num",
    "ndc_cd": "prod_srvc_id",
    "quantity_dispensed": "qty_dspnsd",
    "days_supply": "days_suply",
    "indicator_340b_yn": "ind_340b",
    "orig_submitting_contract_num": "sub_cntrct",
    "claim_control_num": "clm_cntl_num",
    "card_holder_id": "cardhldr_id",
    "prescriber_id": "prscrbr_id",
    "pde_error_cnt": "err_rec_cnt",
    **dict(zip(CLAIM_WARNING_COLUMNS, WARNING_CODE_FIELDS)),
    "pde_rcvd_dt": "pde_rcvd_dt",
    "pde_rcvd_tm": "pde_rcvd_tm",
    "pkg_audt_key_id": "pkg_audt_key_id",
    "phrmcy_srvc_type_cd": "phrmcy_srvc_type_cd",
}
# Maximum lengths, in characters, of the claims table's string columns.
COLUMN_LENGTHS = {
    "src_claim_stus_ref_cd": 255,
    "rx_srvc_ref_num": 255,
    "ndc_cd": 255,
    "orig_submitting_contract_num": 255,
    "claim_control_num": 255,
    "card_holder_id": 255,
    "prescriber_id": 255,
    **dict.fromkeys(CLAIM_WARNING_COLUMNS, 255),
    "pde_rcvd_dt": 8,
    "pde_rcvd_tm": 6,
    "phrmcy_srvc_type_cd": 2,
}
_COLUMNS = f"""
    file_name row_no received_dt file_header_ts data_src_cd curr_claim_stus_cd
    medicare_src_of_coverage src_claim_stus_ref_cd srvc_dt rx_srvc_ref_num fill_num srvc_npi_num
    ncpdp_id src_claim_type_cd ndc_cd quantity_dispensed days_supply indicator_340b_yn
    orig_submitting_contract_num claim_control_num card_holder_id prescriber_id pde_error_cnt
    {" ".join(CLAIM_WARNING_COLUMNS)} pde_rcvd_dt pde_rcvd_tm pkg_audt_key_id phrmcy_srvc_type_cd
""".split()


def claim_files(tables: Tables) -> DataFrame:
    """Return each landed claim file with its status and the metadata parsed from its name."""
    files = build_ledger_rows(tables["claim_landing"], "row_no", CLAIM_FILE.accepted)
    return (
        with_source_code(tables, files)
        .fillna(DEFAULT_SOURCE_CODE, ["data_src_cd"])
        .withColumn("file_header_ts", CLAIM_FILE.sent_at)
    )


def read_typed_claims(tables: Tables, files: DataFrame, run: Run) -> DataFrame:
    """Read typed claims from the ``files`` that have valid names."""
    accepted_files = files.filter(F.col("status") == COMPLETED)
    records = salted_join_files(
        tables["claim_landing"], accepted_files, "record_count", "inner"
    )
    return convert_to_claims(records, run)


def load_audit_columns(run: Run) -> dict[str, Column]:
    """Return the audit columns for a newly loaded claim."""
    user_id = F.lit(LOAD_USER_ID).cast("bigint")
    now = run.now
    return {
        "insert_user_id": user_id,
        "insert_ts": now,
        "update_user_id": user_id,
        "update_ts": now,
    }


def convert_to_claims(records: DataFrame, run: Run, *extra_columns: str) -> DataFrame:
    """Parse ``records`` into typed claims, keeping ``extra_columns``. Invalid values become null."""
    npi, ncpdp_id = extract_pharmacy_ids(
        F.col("srvc_prov_id_qlfr"),
        F.trim("srvc_prov_id"),
        F.col("alt_srvc_prov_id_qlfr"),
        F.trim("alt_srvc_prov_id"),
    )
    trimmed_columns = {
        column: F.trim(field) for column, field in TRIMMED_FIELDS.items()
    }
    return project(
        records.withColumns(
            {**trimmed_columns, "srvc_npi_num": npi, "ncpdp_id": ncpdp_id}
        ),
        [*_COLUMNS, *extra_columns],
        received_dt=run.today,
        curr_claim_stus_cd=F.lit(LOADED_STATUS),
        medicare_src_of_coverage=F.lit(COVERAGE),
        srvc_dt=parse_compact_date("srvc_dt"),
        src_claim_type_cd=claim_type("adjstmt_dltn_cd"),
        quantity_dispensed=parse_thousandths("quantity_dispensed"),
        indicator_340b_yn=parse_flag("indicator_340b_yn"),
        **{
            name: parse_digits(name, "int")
            for name in ["fill_num", "days_supply", "pde_error_cnt"]
        },
        **{
            name: parse_digits(name, "bigint")
            for name in ["srvc_npi_num", "ncpdp_id", "pkg_audt_key_id"]
        },
    )


@dataclass
class RecordLoad(Job):
    """Append records from new files with valid names to the ``target`` table.

    The plan holds only the file list, so each name is parsed once and each record is written once.
    """

    name = "record_load"

    target: str = "loaded_claims"

    def select(self) -> DataFrame:
        return FileLedger(self).pending(claim_files(self.tables))

    @cached_property
    def claims(self) -> DataFrame:
        return read_typed_claims(self.tables, self.plan, self.run).withColumns(
            load_audit_columns(self.run)
        )

    @property
    def table(self) -> Table:
        return self.workspace.table(self.target, self.claims.schema)

    def deliver(self) -> Summary:
        summary = count_statuses(self.plan)
        if any(summary.values()):
            self.table.append(self.claims, self.label)
            FileLedger(self).record(self.plan)
        return summary


@repeatable
def claim_record_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    target: str = RecordLoad.target,
) -> DataFrame:
    """Load landed records as typed claims, timestamped from the file name, and return them."""
    job = RecordLoad(Workspace(spark, source, output), run, target=target)
    job.execute()
    return job.table.read_load(job.label).selectExpr(*_COLUMNS)


def claim_length_check(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count values that exceed the maximum length, per landed file and claim column.

    Parquet has no length limit, but one oversized value would fail an entire claims database load.
    """
    tables = Tables(spark, source)
    layout = [Field(name, max_length=length) for name, length in COLUMN_LENGTHS.items()]
    claims = read_typed_claims(tables, materialize(claim_files(tables)), run)
    return violations(claims, layout, ["file_name"])
