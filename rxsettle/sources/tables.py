"""Access to the input tables by name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Union
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.sources.schemas import CLAIM_KEY, SCHEMAS
from rxsettle.storage import Storage

MAX_BROADCAST_FILE_BYTES = 1 << 20

# A directory containing ``<table>.parquet``, DataFrames keyed by table name, or another ``Tables``.
Source = Union[str, Mapping[str, DataFrame], "Tables"]


class Tables:
    """Reads tables from a ``Source``, decoupling jobs from the storage location."""

    def __init__(
        self, spark: SparkSession, source: Source, **replaced: DataFrame
    ) -> None:
        self.spark = spark
        self._source = source
        self._replaced = replaced

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        if isinstance(self._source, (Mapping, Tables)):
            return self._source[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._source}/{name}.parquet"
        )

    def codes(self, list_name: str, code: str, **aliases: str) -> DataFrame:
        """Return one code list, selecting ``code`` and optionally ``maps_to`` and ``label``.

        Each column gets the given alias. The result has a broadcast hint if the source files are
        small; otherwise Spark chooses the join strategy.
        """
        exprs = (
            f"{column} AS {alias}"
            for column, alias in {"code": code, **aliases}.items()
        )
        lookup_df = self._code_lists.filter(F.col("list_name") == list_name).selectExpr(
            *exprs
        )
        return F.broadcast(lookup_df) if self._code_lists_are_small else lookup_df

    def listed_pairs(self) -> DataFrame:
        """Return the (manufacturer, drug) pairs in the drug catalogue."""
        drugs = self._code_lists.filter("list_name = 'drug'")
        return drugs.selectExpr("maps_to AS mfr_id", "code AS drug_id")

    def claims_at(self, *locations: str) -> DataFrame:
        return self["claims"].filter(F.col("curr_loctn_cd").isin(*locations))

    def with_details(self, claims: DataFrame, how: str = "left") -> DataFrame:
        return claims.join(self["claim_details"], CLAIM_KEY, how)

    def feed(self, name: str) -> DataFrame:
        """Return the landed lines for the given feed."""
        return self["landed_lines"].filter(F.col("feed") == name)

    @cached_property
    def _code_lists(self) -> DataFrame:
        return self["ref_codes"]

    @cached_property
    def _code_lists_are_small(self) -> bool:
        files = [unquote(uri) for uri in self._code_lists.inputFiles()]
        if not files:
            return False
        return (
            sum(map(Storage(self.spark, files[0]).size, files))
            <= MAX_BROADCAST_FILE_BYTES
        )
