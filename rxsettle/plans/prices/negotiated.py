"""Loading and change detection for negotiated price files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.latest import latest_by
from rxsettle.operators.running import with_global_row_number
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sinks.file_ledger import (
    COMPLETED,
    FAILED,
    FileLedger,
    count_statuses,
    checksum_aggregates,
)
from rxsettle.sinks.table import Table
from rxsettle.sources.price_files import (
    PRICE_SCHEMA,
    find_invalid_price_lines,
    validate_price_files,
    parse_price_rows,
)
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace


@dataclass
class PriceLoad(Job):
    """Validate each new ``.psv`` file and overwrite the price table with the latest valid one.

    Each file is a full snapshot, so earlier valid files do not need to be written.
    """

    name = "price_load"

    target: str = "negotiated_prices"

    @property
    def table(self) -> Table:
        return self.workspace.table(self.target, PRICE_SCHEMA)

    def select(self) -> DataFrame:
        lines_df = self.tables.feed("price")
        validation_df = validate_price_files(
            lines_df, *checksum_aggregates(lines_df, "line_no")
        )
        status = F.when(F.col("sound"), COMPLETED).otherwise(FAILED)
        return FileLedger(self).pending(validation_df.withColumn("status", status))

    def deliver(self) -> Summary:
        summary = count_statuses(self.plan)
        ledger = FileLedger(self)
        if summary["completed"]:
            latest_file = _get_latest_completed_file(self.plan)
            loaded_file = _get_latest_completed_file(ledger.table.read())
            if loaded_file is None or latest_file > loaded_file:
                lines_df = self.tables.feed("price").filter(
                    F.col("file_name") == latest_file
                )
                self.table.replace(parse_price_rows(lines_df), self.label)
        if any(summary.values()):
            ledger.record(self.plan)
        return summary


@repeatable
def price_file_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    target: str = PriceLoad.target,
) -> DataFrame:
    """Load negotiated price files, skipping invalid ones, and return the price table."""
    job = PriceLoad(Workspace(spark, source, output), run, target=target)
    job.execute()
    return job.table.read()


def price_file_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invalid lines that block price files from loading, for the sender to correct."""
    return find_invalid_price_lines(Tables(spark, source).feed("price"))


def price_file_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prices added, removed or changed between consecutive valid price files."""
    lines_df = Tables(spark, source).feed("price")
    valid_files_df = validate_price_files(lines_df).filter("sound").select("file_name")
    numbered_files_df = with_global_row_number(valid_files_df, "file_no", ["file_name"])
    key_columns = ["file_no", "ndc_cd", "mfp_eff_dt"]
    prices_df = (
        parse_price_rows(lines_df)
        .filter("ndc_cd IS NOT NULL")
        .join(numbered_files_df, "file_name")
        .select(
            *key_columns,
            "line_no",
            F.struct("mfp_per_unit", "mfp_end_dt").alias("terms"),
        )
    )
    change_rules = {
        "added": F.isnull("old"),
        "removed": F.isnull("new"),
        "changed": F.col("old") != F.col("new"),
    }
    return (
        latest_by(prices_df, key_columns, ["line_no"])
        .selectExpr(
            "ndc_cd",
            "mfp_eff_dt",
            "stack(2, file_no, NULL, terms, file_no + 1, terms, NULL) AS (file_no, old, new)",
        )
        .groupBy(*key_columns)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumn("change_kind", first_matching_rule(change_rules))
        .filter("change_kind IS NOT NULL AND file_no > 1")
        .join(numbered_files_df, "file_no")
        .selectExpr(
            "file_name",
            "ndc_cd",
            "mfp_eff_dt",
            "change_kind",
            "old.mfp_per_unit AS old_per_unit",
            "new.mfp_per_unit AS new_per_unit",
            "old.mfp_end_dt AS old_end_dt",
            "new.mfp_end_dt AS new_end_dt",
        )
    )


def _get_latest_completed_file(files_df: DataFrame) -> str | None:
    return (
        files_df.filter(F.col("status") == COMPLETED)
        .select(F.max("file_name"))
        .first()[0]
    )
