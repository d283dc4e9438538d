"""Workspace table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace


def compact_table(
    spark: SparkSession, source: Source, table: str, output: str | None = None
) -> DataFrame:
    """Compact all stored changes to an input table and return its rows, which are unchanged.

    Writes compact small loads automatically; this also compacts the large ones.
    """
    stored_table = Workspace(spark, source, output).table(table)
    stored_table.compact()
    return stored_table.read()
