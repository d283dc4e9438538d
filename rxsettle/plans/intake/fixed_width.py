"""Ingestion of fixed-width claim files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import (
    PLAIN_CHAR_PATTERN,
    has_special_chars,
    special_fields,
)
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.operators.repeats import mark_duplicates
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.file_ledger import (
    FileLedger,
    build_ledger_rows,
    row_hash,
    override_status_if_changed,
)
from rxsettle.sources.fixed_width import (
    CLAIM_LINE_LAYOUT,
    FixedWidthField,
    parse_fixed_width,
)
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

CONTROL_NUMBER = "claim_control_no"

_LINE_KEY = ["file_name", "line_no"]
_VALIDATION_COLUMNS = [
    "reason",
    "field_name",
    "body",
    "repeated",
    "is_changed",
    "row_hash",
]
_REJECT_COLUMNS = [*_LINE_KEY, "reason", "field_name", "body"]


def validate_lines(
    lines: DataFrame,
    layout: Sequence[FixedWidthField] = CLAIM_LINE_LAYOUT,
    allowed: str = PLAIN_CHAR_PATTERN,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate lines, setting ``reason``, ``field_name`` and ``body`` on rejected ones.

    ``repeated`` is true for all parsable lines that share their control number within a file.
    """
    parsed = parse_fixed_width(lines, layout).withColumn(
        "parsable", F.isnull("unparsable_field")
    )
    string_columns = [field.name for field in layout if field.kind == "string"]
    rejection_rules = {
        "unparsable": ~F.col("parsable"),
        "duplicate": F.expr("first.line_no < line_no"),
        "special_char": has_special_chars(string_columns, allowed),
    }
    reason = F.col("reason")
    invalid_field = (
        F.when(reason == "unparsable", F.col("unparsable_field"))
        .when(reason == "duplicate", CONTROL_NUMBER)
        .when(
            reason == "special_char", F.get(special_fields(string_columns, allowed), 0)
        )
    )
    marked = mark_duplicates(
        parsed, ["file_name", CONTROL_NUMBER, "parsable"], ["line_no"]
    )
    return project(
        marked.withColumn("reason", first_matching_rule(rejection_rules)),
        [
            *_REJECT_COLUMNS,
            "repeated",
            *(field.name for field in layout),
            *passthrough_columns,
        ],
        field_name=invalid_field,
        body=F.when(reason.isNotNull(), F.col("body")),
        repeated=F.expr("parsable AND group_size IS NOT NULL"),
    )


@dataclass
class FixedWidthLoad(Job):
    """Append valid lines from new files to ``fixed_width_claims`` and report rejected lines."""

    name = "fixed_width_load"

    layout: Sequence[FixedWidthField] = CLAIM_LINE_LAYOUT
    allowed: str = PLAIN_CHAR_PATTERN

    def select(self) -> DataFrame:
        lines = FileLedger(self).pending_rows(
            self.tables.feed("claim"), "line_no", F.lit(True)
        )
        lines = lines.withColumn("row_hash", row_hash("line_no"))
        validated = validate_lines(
            lines, self.layout, self.allowed, ["is_changed", "row_hash"]
        )
        return validated.withColumn("reason", override_status_if_changed("reason"))

    def rows(self, condition: str) -> DataFrame:
        return self.plan.filter(condition).drop(*_VALIDATION_COLUMNS)

    def deliver(self) -> Summary:
        summary = count_by_condition(
            self.plan, loaded="reason IS NULL", refused="reason IS NOT NULL"
        )
        if any(summary.values()):
            workspace = self.workspace
            label = self.label
            publish_csv = self.storage.publish_csv
            unparsable_rows = self.plan.filter("reason = 'unparsable'").select(
                *_REJECT_COLUMNS
            )
            special_char_rows = self.rows("reason = 'special_char'")
            run_concurrently(
                self.spark,
                lambda: workspace.append(
                    "fixed_width_claims", self.rows("reason IS NULL"), label
                ),
                lambda: self.quarantine("unparsable", unparsable_rows),
                lambda: publish_csv(
                    self.rows("repeated"), workspace.path("duplicates", label)
                ),
                lambda: publish_csv(
                    special_char_rows, workspace.path("special_chars", label)
                ),
            )
            FileLedger(self).record(
                build_ledger_rows(self.plan, "line_no", F.lit(True), "is_changed")
            )
        return summary


@repeatable
def fixed_width_claim_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    layout: Sequence[FixedWidthField] = CLAIM_LINE_LAYOUT,
    allowed: str = PLAIN_CHAR_PATTERN,
) -> DataFrame:
    """Load and return fixed-width claims, rejecting duplicates and rows with special characters."""
    job = FixedWidthLoad(
        Workspace(spark, source, output), run, layout=layout, allowed=allowed
    )
    job.execute()
    return job.rows("reason IS NULL")


def fixed_width_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return rejected fixed-width claim lines with the reason and the invalid field."""
    validated = validate_lines(Tables(spark, source).feed("claim"))
    return validated.filter("reason IS NOT NULL").select(*_REJECT_COLUMNS)
