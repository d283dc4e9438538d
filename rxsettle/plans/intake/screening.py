"""Validate landed claim records and assign sequential IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import has_special_chars, special_fields
from rxsettle.job import repeatable
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.repeats import mark_duplicates
from rxsettle.operators.running import (
    SUM,
    id_block,
    with_running_aggregates,
    with_global_running_aggregates,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import scratch_scope
from rxsettle.sources.file_names import source_name
from rxsettle.sources.schemas import LANDING_FIELDS
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

# Fallback data source code for a file with a valid name but an unknown source.
DEFAULT_SOURCE_CODE = "0"


def with_source_code(tables: Tables, landed: DataFrame) -> DataFrame:
    """Add ``data_src_cd``, looked up from the file name; null if the source is unknown."""
    sources = tables.codes("data_source", "source", maps_to="data_src_cd")
    return (
        landed.withColumn("source", source_name())
        .join(sources, "source", "left")
        .drop("source")
    )


def salted_join_files(
    records: DataFrame, files: DataFrame, size_column: str, how: str
) -> DataFrame:
    """Join landed records to one row per file, salting the largest files by ``size_column``."""
    group_sizes = files.selectExpr("file_name", f"{size_column} AS group_size")
    return salted_lookup_join(
        records, files, ["file_name"], ["row_no"], how, group_sizes
    )


def validate_records(landed: DataFrame) -> DataFrame:
    """Add the first matching rejection ``reason`` to each record; null if the record is valid.

    Expects the output of ``with_source_code``. For duplicates, ``kept_row_no`` identifies the first
    occurrence in the same file.
    """
    rejection_rules = {
        "unknown_source": F.isnull("data_src_cd"),
        "duplicate": F.expr("first.row_no <> row_no"),
        "special_char": has_special_chars(LANDING_FIELDS),
    }
    marked = mark_duplicates(
        landed, ["file_name", "clm_cntl_num"], ["pde_rcvd_dt", "row_no"]
    )
    return (
        marked.withColumn("reason", first_matching_rule(rejection_rules))
        .withColumn(
            "kept_row_no", F.expr("IF(reason = 'duplicate', first.row_no, NULL)")
        )
        .drop("first", "group_size")
    )


def with_received_ids(
    records: DataFrame, record_keys: DataFrame, last_id: int, close_gaps: bool = True
) -> DataFrame:
    """Assign a sequential ``received_id`` in file and row order, starting after ``last_id``.

    ``record_keys`` is a cheap source of ``file_name`` and ``row_no`` for the files that need IDs;
    records from other files get null. Only the per-file sizes are sorted globally. Individual
    records are ranked only if ``close_gaps`` is set and a file has gaps in its row numbers.
    """
    row_span = F.expr("high - low + 1")
    file_stats = (
        record_keys.groupBy("file_name")
        .agg(
            F.count("*").alias("size"),
            F.min("row_no").alias("low"),
            F.max("row_no").alias("high"),
        )
        .withColumn("size", F.col("size") if close_gaps else row_span)
    )
    file_stats = with_global_running_aggregates(
        file_stats, ["file_name"], {"through": (SUM, F.col("size"))}
    )
    if not close_gaps or file_stats.filter(row_span != F.col("size")).isEmpty():
        rank = F.expr("row_no - low + 1")
    else:
        running_count = {"rank": (SUM, F.lit(1))}
        records = with_running_aggregates(
            records, ["file_name"], id_block("row_no"), ["row_no"], running_count
        )
        rank = F.col("rank")
    return (
        salted_join_files(records, file_stats, "size", "left")
        .withColumn("received_id", F.expr("through - size") + rank + last_id)
        .drop("size", "low", "high", "through", "rank")
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the full rejected records; ``bad_fields`` lists the fields with special characters."""
    bad_fields = F.when(
        F.col("reason") == "special_char",
        F.array_join(special_fields(LANDING_FIELDS), ","),
    )
    return validated.filter("reason IS NOT NULL").withColumn("bad_fields", bad_fields)


@repeatable
def landing_quarantine(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Quarantine all rejected records, partitioned by reason, and return the rejection details."""
    workspace = Workspace(spark, source, output)
    landed = with_source_code(workspace, workspace["claim_landing"])
    with scratch_scope():
        rejected = get_rejected_records(validate_records(landed))
        table = workspace.table(
            "landing_quarantine", rejected.schema, partition_by=["reason"]
        )
        table.replace(rejected, run.id)
    return table.read().select(
        "file_name", "row_no", "clm_cntl_num", "reason", "kept_row_no", "bad_fields"
    )
