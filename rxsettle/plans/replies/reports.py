"""Reports on reply files, reply errors and outstanding replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsettle.codes import FileType, Location
from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import is_blank
from rxsettle.plans.replies.latest import with_reply_file
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.schemas import REPLY_ERROR_COLUMNS
from rxsettle.sources.tables import Source, Tables


def reply_file_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each reply file's logged record count with the rows stored from it."""
    tables = Tables(spark, source)
    logged_counts_df = (
        tables["file_log"]
        .filter(F.col("claim_file_type_cd") == FileType.REPLY)
        .selectExpr("claim_file_metadata_id", "file_rec_cnt", "true AS logged")
    )
    stored_counts_df = (
        tables["claim_replies"]
        .filter("claim_file_metadata_id IS NOT NULL")
        .groupBy("claim_file_metadata_id")
        .agg(
            F.expr("count_if(row_kind = 'REPLY') AS reply_rows"),
            F.expr("count_if(row_kind = 'ERROR') AS error_rows"),
        )
    )
    status_rules = {
        "unlogged": F.isnull("logged"),
        "no_count": F.isnull("file_rec_cnt"),
        "short": F.expr("reply_rows + error_rows < file_rec_cnt"),
        "surplus": F.expr("reply_rows + error_rows > file_rec_cnt"),
    }
    return (
        logged_counts_df.join(stored_counts_df, "claim_file_metadata_id", "full")
        .fillna(0, ["reply_rows", "error_rows"])
        .withColumn("status", first_matching_rule(status_rules, "balanced"))
        .drop("logged")
    )


def reply_error_ranking(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the most frequent reply error codes per manufacturer and month."""
    tables = Tables(spark, source)
    errors_df = tables["claim_replies"].filter(
        F.isnotnull("mra_received_dt") & F.isnotnull(F.coalesce(*REPLY_ERROR_COLUMNS))
    )
    error_codes = F.array_distinct(F.array(*REPLY_ERROR_COLUMNS))
    rank_window = Window.partitionBy("mfr_id", "reply_month").orderBy(
        F.desc("row_count"), "error_cd"
    )
    return (
        with_reply_file(tables, errors_df, "mfr_id")
        .filter("mfr_id IS NOT NULL")
        .withColumn("error_cd", F.explode(error_codes))
        .filter(~is_blank("error_cd"))
        .groupBy(
            "mfr_id",
            F.trunc("mra_received_dt", "month").alias("reply_month"),
            "error_cd",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("internal_claim_num").alias("claim_count"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
        .select(
            "mfr_id", "reply_month", "rank_no", "error_cd", "row_count", "claim_count"
        )
    )


def awaiting_reply_aging(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Summarize claims awaiting a reply by manufacturer and age band, with refund totals."""
    tables = Tables(spark, source)
    age = F.datediff(run.today, "mrn_process_dt")
    age_bands = {
        "0-14": age <= 14,
        "15-30": age <= 30,
        "31-60": age <= 60,
        "61+": age > 60,
    }
    return (
        tables.with_details(tables.claims_at(Location.AWAITING_REPLY), "inner")
        .filter("mfr_id IS NOT NULL")
        .groupBy("mfr_id", first_matching_rule(age_bands, "unknown").alias("age_band"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("payee_id").alias("payee_count"),
            F.expr("coalesce(sum(sdra_amt), 0) AS sdra_total"),
            F.min("mrn_process_dt").alias("oldest_process_dt"),
        )
    )
