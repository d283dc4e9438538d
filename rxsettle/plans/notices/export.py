"""Export claims pending notice to outbound folders named after each manufacturer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Message
from rxsettle.functions.text import name_slug, path_component
from rxsettle.job import Summary, repeatable
from rxsettle.operators.columns import project
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sinks.outbound import OutboundJob, release_files, stage_files
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

OUTBOUND_FOLDER = "/mrn/outbound"
ORIGINAL_CLAIM = "01"
FILE_COLUMNS = """
    transaction_cd process_dt internal_claim_num xref_internal_claim_num medicare_src_of_coverage
    srvc_dt rx_srvc_ref_num fill_num ncpdp_id srvc_npi_num prescriber_id ndc_cd quantity_dispensed
    days_supply indicator_340b_yn orig_submitting_contract_num wac_amt mfp_amt sdra_amt pymt_pref
""".split()


@dataclass
class OutboundExport(OutboundJob):
    """Write one file per manufacturer name and drug without changing claim state."""

    name = "outbound_export"

    def select(self) -> DataFrame:
        tables = self.tables
        pending_location = (
            tables["ref_codes"]
            .filter(f"list_name = 'msg_loctn' AND code = '{Message.READY_FOR_NOTICE}'")
            .select("maps_to")
        )
        pending_claims = tables["claims"].filter(
            F.col("curr_loctn_cd") == pending_location.scalar()
        )
        export_df = (
            tables.with_details(pending_claims.drop("drug_id"), "inner")
            .filter("mfr_id IS NOT NULL")
            .join(tables.codes("ndc", "ndc_cd", maps_to="drug_id"), "ndc_cd", "left")
            .withColumn(
                "recipient", F.concat(name_slug("mfr_name"), F.lit("-"), "mfr_id")
            )
        )
        return project(
            export_df,
            ["received_id", "folder", "mfr_id", "drug_id", *FILE_COLUMNS, "recipient"],
            folder=F.concat("recipient", F.lit(OUTBOUND_FOLDER)),
            transaction_cd=F.when(F.col("src_claim_type_cd") == "O", ORIGINAL_CLAIM),
            process_dt=F.coalesce("mrn_process_dt", self.run.today),
            fill_num=F.expr("coalesce(fill_num, 0)"),
        )

    def deliver(self) -> Summary:
        suffix = F.lit(f"MRN_{self.run.environment}_{self.run.stamp}.parquet")
        name = path_component(F.concat_ws("_", "mfr_id", "drug_id", suffix))
        file_path = F.concat(
            path_component(F.col("recipient")), F.lit(f"{OUTBOUND_FOLDER}/"), name
        )
        order = [F.asc_nulls_last("srvc_npi_num"), "received_id"]
        files = stage_files(
            self, self.plan.withColumn("file_path", file_path), FILE_COLUMNS, order
        )
        return {"files_written": release_files(self, files)["manifest_rows"]}


@repeatable
def manufacturer_outbound_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export claims pending notice to one folder per manufacturer name and return the rows.

    The pending location code and each claim's drug ID are looked up in the reference codes.
    """
    job = OutboundExport(Workspace(spark, source, output), run)
    job.execute()
    return job.plan.drop("recipient")
