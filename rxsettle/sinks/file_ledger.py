"""Track the landed files a job has processed. The files themselves are never moved or deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.job import Job, Summary
from rxsettle.operators.columns import count_by_condition
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.session import materialize
from rxsettle.sources.schemas import LANDING_FIELDS

COMPLETED = "completed"
REJECTED = "rejected"
FAILED = "failed"
# Status for a completed file that is redelivered under the same name with different content.
CHANGED = "changed_file"

_SCHEMA = """
    file_name string, status string, record_count bigint, row_digest bigint,
    handled_ts timestamp_ntz
"""
# Payload columns of a landed record or line, keyed by its position column.
_CONTENT_COLUMNS = {"row_no": LANDING_FIELDS, "line_no": ["body"]}


class FileLedger:
    """The ``<job>_files`` table, which records the processing status of each file delivery.

    Completed files are never reloaded. All other files are retried on every run, and get a new
    entry only if their content or status has changed.
    """

    def __init__(self, job: Job) -> None:
        self.job = job
        self.table = job.workspace.table(f"{job.name}_files", _SCHEMA)

    def pending(self, files: DataFrame) -> DataFrame:
        """Return unrecorded deliveries, marking completed files with new content as ``CHANGED``.

        ``files`` must include the file name, status and ``checksum_aggregates`` columns. Legacy
        entries whose checksum covers only row numbers are matched on ``position_digest``.
        """
        if self.table.is_unwritten():
            return files
        ledger_df = self.table.read()
        completed_df = ledger_df.filter(F.col("status") == COMPLETED)
        completed_df = completed_df.selectExpr("file_name", "row_digest AS loaded")
        legacy_df = ledger_df.selectExpr(
            "file_name", "status", "row_digest AS position_digest"
        )
        return (
            files.join(completed_df, "file_name", "left")
            .filter(
                "row_digest IS DISTINCT FROM loaded AND position_digest IS DISTINCT FROM loaded"
            )
            .withColumn(
                "status", F.when(F.isnull("loaded"), F.col("status")).otherwise(CHANGED)
            )
            .join(ledger_df, ["file_name", "status", "row_digest"], "left_anti")
            .join(legacy_df, legacy_df.columns, "left_anti")
            .drop("loaded")
        )

    def pending_rows(
        self, df: DataFrame, position_col: str, accepted: Column, *file_cols: str
    ) -> DataFrame:
        """Return the rows that belong to pending files, with a per-file ``is_changed`` flag."""
        if self.table.is_unwritten():
            return df.withColumn("is_changed", F.lit(False))
        files = materialize(
            self.pending(build_ledger_rows(df, position_col, accepted, *file_cols))
        )
        # Files usually arrive in name order, so a range filter lets the scan skip older files.
        min_name, max_name = files.select(
            F.min("file_name"), F.max("file_name")
        ).first()
        df = df.filter(F.col("file_name").between(F.lit(min_name), F.lit(max_name)))
        sizes_df = files.selectExpr("file_name", "record_count AS group_size")
        pending_df = files.select(
            "file_name", (F.col("status") == CHANGED).alias("is_changed")
        )
        return salted_lookup_join(
            df, pending_df, ["file_name"], [position_col], "inner", sizes_df
        )

    def record(self, files: DataFrame) -> None:
        """Append ``files`` to the ledger. Call this only after their rows have been written."""
        if "is_changed" in files.columns:
            files = files.withColumn("status", override_status_if_changed("status"))
        self.table.append(
            files.withColumn("handled_ts", self.job.run.now), self.job.label
        )


def override_status_if_changed(status_col: str) -> Column:
    """Return ``CHANGED`` where ``is_changed`` is true, otherwise the value of ``status_col``."""
    return F.when(F.col("is_changed"), CHANGED).otherwise(F.col(status_col))


def count_statuses(files: DataFrame) -> Summary:
    statuses = COMPLETED, REJECTED, FAILED, CHANGED
    return count_by_condition(
        files, **{status: f"status = '{status}'" for status in statuses}
    )


def row_hash(position_col: str) -> Column:
    """Hash a row's position and content, serialized as JSON because ``xxhash64`` skips nulls."""
    return F.xxhash64(
        F.to_json(F.struct(position_col, *_CONTENT_COLUMNS[position_col]))
    )


def checksum_aggregates(df: DataFrame, position_col: str) -> list[Column]:
    """Return the checksum aggregate expressions used to distinguish file deliveries.

    ``df`` must contain either the payload columns or a precomputed ``row_hash`` column.
    """
    hash_expr = (
        F.col("row_hash") if "row_hash" in df.columns else row_hash(position_col)
    )
    return [
        F.bit_xor(hash_expr).alias("row_digest"),
        F.bit_xor(F.xxhash64(position_col)).alias("position_digest"),
    ]


def build_ledger_rows(
    df: DataFrame,
    position_col: str,
    accepted: Column,
    *file_cols: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Build one ledger row per file in ``df``: completed if ``accepted``, otherwise rejected.

    ``accepted`` may reference ``file_name`` and ``file_cols``, which must be constant per file.
    ``extra_aggs`` are additional aggregates to compute for each file.
    """
    files = df.groupBy("file_name", *file_cols).agg(
        F.count("*").alias("record_count"),
        *checksum_aggregates(df, position_col),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return files.withColumn("status", F.when(accepted, COMPLETED).otherwise(REJECTED))
