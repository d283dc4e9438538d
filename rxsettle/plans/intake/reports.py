"""Data quality and volume reports on landed data before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.dates import utc_to_business_time
from rxsettle.functions.numbers import parse_digits
from rxsettle.functions.text import ALPHANUMERIC_PATTERN, has_special_chars, is_special
from rxsettle.job import repeatable
from rxsettle.operators.columns import with_pushdown_barrier
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.plans.intake.screening import DEFAULT_SOURCE_CODE, with_source_code
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize
from rxsettle.sources.file_names import CLAIM_FILE, FEEDBACK_FILE, FileNamePattern
from rxsettle.sources.schemas import LANDING_FIELDS, WARNING_CODE_FIELDS
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

PARQUET_FEED = "parquet"


@repeatable
def landing_file_gate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Validate claim and feedback file names and write a CSV of rejected files under ``error``."""
    workspace = Workspace(spark, source, output)
    claim_files = _parse_file_names(
        workspace["claim_landing"], PARQUET_FEED, CLAIM_FILE
    )
    claim_files = with_source_code(workspace, claim_files).fillna(
        DEFAULT_SOURCE_CODE, ["data_src_cd"]
    )
    feedback_files = _parse_file_names(
        workspace.feed("feedback"), "feedback", FEEDBACK_FILE
    )
    files = materialize(
        claim_files.unionByName(feedback_files, allowMissingColumns=True).selectExpr(
            "feed",
            "file_name",
            "accepted",
            "env",
            "file_ts",
            "IF(accepted, data_src_cd, NULL) AS data_src_cd",
            "row_count",
        )
    )
    rejected = files.filter("NOT accepted").select("feed", "file_name", "row_count")
    workspace.storage.publish_csv(
        rejected, workspace.path("error", f"rejected_files-{run.id}")
    )
    return files


def landing_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicates by control number across files and compare each to the first in its group."""
    records = Tables(spark, source)["claim_landing"].filter("clm_cntl_num IS NOT NULL")
    record_key = ["file_name", "row_no"]
    groups = materialize(
        records.groupBy("clm_cntl_num", "file_name")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("pde_rcvd_dt", *record_key)).alias("first"),
        )
        .groupBy("clm_cntl_num")
        .agg(
            F.sum("size").alias("group_size"),
            F.count("*").alias("file_count"),
            F.min("first").alias("first"),
        )
        .filter("group_size > 1")
    )
    payloads = records.select(
        *record_key, "clm_cntl_num", F.struct(*LANDING_FIELDS).alias("fields")
    )
    duplicates = materialize(
        salted_lookup_join(
            payloads, groups, ["clm_cntl_num"], record_key, "inner", sizes=groups
        )
        .withColumn(
            "is_first", F.expr("file_name = first.file_name AND row_no = first.row_no")
        )
        .drop("first")
    )
    first_records = duplicates.filter("is_first").selectExpr(
        "clm_cntl_num", "fields AS first_fields"
    )
    return salted_lookup_join(
        duplicates, first_records, ["clm_cntl_num"], record_key, sizes=groups
    ).selectExpr(
        *record_key,
        "clm_cntl_num",
        "group_size",
        "file_count",
        "is_first",
        "fields = first_fields AS same_as_first",
    )


def landing_character_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, blanks and special characters per landed file and field.

    Special characters are checked under both the default and the strict (alphanumeric) rule.
    Null counts and lengths are aggregated without exploding records. Only the few empty or
    non-alphanumeric values are kept as exploded rows for further checks.
    """
    records = Tables(spark, source)["claim_landing"]
    field_key = ["file_name", "field_no"]
    stats_sql = ", ".join(
        f"struct('{name}' AS name, count({name}) AS filled, max(length({name})) AS longest)"
        for name in LANDING_FIELDS
    )
    field_stats = (
        records.groupBy("file_name")
        .agg(F.count("*").alias("records"), F.expr(f"array({stats_sql}) AS sizes"))
        .selectExpr("file_name", "records", "posexplode(sizes) AS (field_no, size)")
    )
    anomaly_checks = {
        "blank_count": F.trim("value") == "",
        "special_count": is_special("value"),
        "strict_count": F.col("value") != "",
    }
    anomaly_counts = (
        with_pushdown_barrier(
            records, "suspect", has_special_chars(LANDING_FIELDS, ALPHANUMERIC_PATTERN)
        )
        .select(
            "file_name",
            "suspect",
            F.posexplode(F.array(*LANDING_FIELDS)).alias("field_no", "value"),
        )
        .filter(
            (F.col("value") == "")
            | (F.col("suspect") & is_special("value", ALPHANUMERIC_PATTERN))
        )
        .groupBy(*field_key)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in anomaly_checks.items()
            )
        )
    )
    return field_stats.join(anomaly_counts, field_key, "left").selectExpr(
        "file_name",
        "size.name AS field_name",
        "records",
        "records - size.filled AS null_count",
        *(f"coalesce({name}, 0) AS {name}" for name in anomaly_checks),
        "size.longest AS max_length",
    )


def landing_error_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each landed record's warning codes into rows and check the declared code count."""
    codes_sql = ", ".join(f"nullif(trim({name}), '')" for name in WARNING_CODE_FIELDS)
    code_count_sql = " + ".join(
        f"IF(trim({name}) <> '', 1, 0)" for name in WARNING_CODE_FIELDS
    )
    return (
        Tables(spark, source)["claim_landing"]
        .withColumn("codes_found", F.expr(code_count_sql))
        .filter("codes_found > 0")
        .withColumn(
            "codes_declared", parse_digits(F.trim("err_rec_cnt"), "int", max_digits=9)
        )
        .selectExpr("*", f"posexplode(array({codes_sql})) AS (position, error_cd)")
        .filter("error_cd IS NOT NULL")
        .selectExpr(
            "file_name",
            "row_no",
            "position + 1 AS slot",
            "clm_cntl_num",
            "error_cd",
            "codes_found",
            "codes_declared",
            "codes_found <=> codes_declared AS count_matches",
        )
    )


def landing_resent_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return landed records whose control number already exists in ``claims``.

    Per-file deduplication cannot detect these.
    """
    tables = Tables(spark, source)
    join_key = "claim_control_num"
    existing_claims = (
        tables["claims"]
        .groupBy(F.trim(join_key).alias(join_key))
        .agg(
            F.count("*").alias("stored_count"),
            F.min(F.struct("received_id", "internal_claim_num", "curr_loctn_cd")).alias(
                "first"
            ),
        )
        .filter(F.col(join_key) != "")
    )
    landed = tables["claim_landing"].withColumn(join_key, F.trim("clm_cntl_num"))
    resent = salted_lookup_join(
        landed, existing_claims, [join_key], ["file_name", "row_no"], "inner"
    )
    return resent.select("file_name", "row_no", join_key, "stored_count", "first.*")


def arrivals_by_eastern_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count landed rows and files per feed and day in the America/New_York time zone."""
    tables = Tables(spark, source)
    arrival_columns = ["feed", "file_name", "landed_ts"]
    records = (
        tables["claim_landing"]
        .withColumn("feed", F.lit(PARQUET_FEED))
        .select(*arrival_columns)
    )
    return (
        records.union(tables["landed_lines"].select(*arrival_columns))
        .groupBy(*arrival_columns)
        .count()
        .withColumn("local_ts", utc_to_business_time("landed_ts"))
        .groupBy("feed", F.to_date("local_ts").alias("eastern_dt"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("local_ts").alias("first_local_ts"),
            F.max("local_ts").alias("last_local_ts"),
        )
    )


def approx_heavy_pharmacies(
    spark: SparkSession, source: Source, percent: int = 1
) -> DataFrame:
    """Return the pharmacies that account for at least ``percent`` of landed records.

    The counts are exact: partial aggregation emits one row per pharmacy per task, so the shuffle
    is already small and an approximate sketch would save nothing.
    """
    counts = (
        Tables(spark, source)["claim_landing"]
        .groupBy(F.trim("srvc_prov_id").alias("srvc_prov_id"))
        .agg(F.count("*").alias("record_count"))
        .filter("srvc_prov_id <> ''")
    )
    counts_with_total = counts.withColumn(
        "total_records", counts.select(F.sum("record_count")).scalar()
    )
    return counts_with_total.filter(
        F.col("record_count") * 100 >= F.col("total_records") * percent
    )


def _parse_file_names(
    landed: DataFrame, feed: str, pattern: FileNamePattern
) -> DataFrame:
    files = landed.groupBy("file_name").agg(F.count("*").alias("row_count"))
    return files.withColumns(
        {
            "feed": F.lit(feed),
            "accepted": pattern.accepted,
            "env": pattern.environment,
            "file_ts": pattern.sent_at,
        }
    )
