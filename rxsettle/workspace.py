"""The workspace where jobs store their output files, tables and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxsettle.session import materialize, new_scratch_path
from rxsettle.sinks.table import Table
from rxsettle.sources.schemas import CLAIM_KEY, SCHEMAS, column_names
from rxsettle.sources.tables import Source, Tables
from rxsettle.storage import Storage

_MESSAGE_SCHEMA = """
    received_id bigint, received_dt date, internal_claim_num string, claim_msg_cd string,
    insert_user_id bigint, insert_ts timestamp_ntz
"""

# ``Table`` options for the input tables that jobs modify. Each copy is seeded from the input table
# named by ``start``, which defaults to its own name. Columns missing from the input are null-filled.
_TABLE_COPY_OPTIONS = {
    "claims": {
        "schema": SCHEMAS["claims"] + ", claim_msg_cd string",
        "key": ["received_id"],
        "version": ["curr_loctn_cd", "update_ts"],
    },
    "claim_details": {
        "key": CLAIM_KEY,
        "version": column_names(SCHEMAS["claim_details"]),
    },
    "claim_replies": {"key": ["mra_received_id"], "version": ["mrn_sent", "insert_ts"]},
    "claim_history": {
        "schema": SCHEMAS["claim_history"] + ", claim_msg_cd_json string"
    },
    "claim_messages": {
        "start": "claim_history",
        "schema": _MESSAGE_SCHEMA,
        "key": CLAIM_KEY,
        "logged_at": "insert_ts",
    },
    "payee_banks": {},
    "bank_feedback": {},
    "file_log": {"schema": SCHEMAS["file_log"] + ", file_path string"},
}


class Workspace(Tables):
    """The input tables with all job updates applied, plus the jobs' own outputs.

    ``source`` is read-only. All writes go under ``output``, which defaults to a new shared scratch
    directory. A workspace is itself a ``Source``, so any report can run on the current state.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output: str | None = None
    ) -> None:
        super().__init__(spark, source)
        self.output = (
            str(output).rstrip("/") if output else new_scratch_path(spark, "output")
        )
        self.storage = Storage(spark, self.output)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.table(name).read()
            if name in _TABLE_COPY_OPTIONS
            else super().__getitem__(name)
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.output, *parts])

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the writable copy of an input table, or an output table with the given ``schema``."""
        options = {"schema": schema, "key": key, "partition_by": partition_by}
        if name in _TABLE_COPY_OPTIONS:
            options = {"schema": SCHEMAS.get(name), **_TABLE_COPY_OPTIONS[name]}
            options["origin"] = partial(super().__getitem__, options.pop("start", name))
        elif schema is None:
            raise ValueError(
                f"{name} is none of {', '.join(_TABLE_COPY_OPTIONS)}, so it needs a schema"
            )
        if isinstance(options["schema"], str):
            options["schema"] = StructType.fromDDL(options["schema"])
        return Table(self.storage, self.path("tables", name), **options)

    def append(self, name: str, df: DataFrame, label: str) -> None:
        self.table(name, df.schema).append(df, label)

    def read_files(self, pattern: str, schema: str) -> DataFrame:
        """Read all published Parquet files that match a glob, as a downstream consumer would."""
        paths = self.storage.matching(self.path(pattern))
        return self.storage.read_parquet(StructType.fromDDL(schema), *paths)

    def frozen(self, *names: str) -> Tables:
        """Return a point-in-time view of tables ``names`` (default: all) that ignores later writes."""
        return Tables(
            self.spark,
            self,
            **{name: self[name] for name in names or _TABLE_COPY_OPTIONS},
        )

    def snapshot(self, *names: str) -> Tables:
        """Like ``frozen``, but materialize updated tables to scratch space for repeated reads.

        Otherwise the joins that apply the updates are repeated in the query plan on every use.
        """
        frozen_tables = self.frozen(*names)
        versioned_names = (
            name
            for name in names or _TABLE_COPY_OPTIONS
            if "version" in _TABLE_COPY_OPTIONS[name]
        )
        updated_names = (
            name for name in versioned_names if not self.table(name).is_unwritten()
        )
        return Tables(
            self.spark,
            frozen_tables,
            **{name: materialize(frozen_tables[name]) for name in updated_names},
        )
