"""A Parquet table updated through atomic, labelled loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxsettle.operators.changes import (
    filter_after_watermarks,
    get_watermarks,
    exclude_keys,
)
from rxsettle.operators.joins import lookup_join
from rxsettle.sinks.loads import APPEND, REPLACE, UPSERT, Load, LoadFolder
from rxsettle.storage import Storage

log = logging.getLogger(__name__)

# Hidden column holding the version of the origin row that a stored row was derived from, or the
# timestamp of the latest origin row it replaced. Null if there was no such row.
BASIS = "_basis"


@dataclass
class Table:
    """A merge-on-read table that applies loads on top of the current rows of ``origin``.

    The origin is read in place, so clones are zero-copy, updates write only the changed rows, and
    new origin rows are always visible. For unique keys, the ``version`` columns detect changes to
    an origin row, which then supersedes the stored row. For an origin that is a log, ``logged_at``
    names its timestamp column; an upsert replaces the rows logged so far for its keys, and later
    rows remain visible. If neither is set, an upsert overrides its keys permanently.

    Appends and upserts are idempotent per label, which makes jobs safe to restart. After
    ``max_loads`` loads, the next write first compacts the small ones, without affecting query
    results. Only one writer is supported at a time.
    """

    storage: Storage
    path: str
    schema: StructType
    key: Sequence[str] = ()
    origin: Callable[[], DataFrame] | None = None
    version: Sequence[str] = ()
    logged_at: str | None = None
    partition_by: Sequence[str] = ()
    max_loads: int = 50

    def __post_init__(self) -> None:
        self.schema = self.schema.toNullable()
        basis_type = (
            self.schema[self.logged_at].dataType if self.logged_at else LongType()
        )
        hidden_fields = (
            [StructField(BASIS, basis_type)] if self.version or self.logged_at else []
        )
        self._stored_schema = StructType([*self.schema, *hidden_fields])
        self._folder = LoadFolder(self.storage, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self.read_for_update().drop(BASIS)

    def read_for_update(self) -> DataFrame:
        """Read the table with the hidden ``BASIS`` column, which upserted rows must preserve."""
        loads = self._folder.live()
        stored_df = self._standing(loads)
        if not self.origin:
            return stored_df
        base_df = self.origin().to(self.schema)
        upserts = [load for load in loads if load.kind == UPSERT]
        if self.version:
            base_df = base_df.withColumn(BASIS, self._version())
        if self.version and loads:
            versions_df = base_df.select(*self.key, F.col(BASIS).alias("_current"))
            base_df = exclude_keys(base_df, stored_df, [*self.key, BASIS])
            stored_df = stored_df.join(versions_df, list(self.key), "left")
            stored_df = stored_df.filter(
                f"_current IS NULL OR _current = {BASIS}"
            ).drop("_current")
        elif upserts and self.logged_at:
            watermarks = self._standing(loads, upserted=True)
            base_df = filter_after_watermarks(
                base_df, watermarks, self.key, self.logged_at, BASIS
            )
        elif upserts:
            base_df = exclude_keys(base_df, self._scan(upserts), self.key)
        return (
            base_df.unionByName(stored_df, allowMissingColumns=True)
            if loads
            else base_df
        )

    def select_for_update(self, condition: Column | str) -> DataFrame:
        """Return the rows of ``read_for_update`` that match ``condition``.

        Checking whether stored rows are superseded requires a second scan of the origin. That scan
        is skipped if no stored rows match, e.g. when filtering on a status that no job writes.
        """
        loads = self._folder.live()
        if (
            self.origin
            and self.version
            and loads
            and self._scan(loads).filter(condition).isEmpty()
        ):
            df = (
                self.origin()
                .to(self.schema)
                .filter(condition)
                .withColumn(BASIS, self._version())
            )
            return exclude_keys(df, self._standing(loads), [*self.key, BASIS])
        return self.read_for_update().filter(condition)

    def read_load(self, label: str) -> DataFrame:
        """Return the rows written under ``label``."""
        load = self._folder.find(label)
        return self._scan([load] if load else []).drop(BASIS)

    def is_unwritten(self) -> bool:
        return not self._folder.live()

    def has(self, label: str) -> bool:
        return self._folder.find(label) is not None

    def append(self, df: DataFrame, label: str) -> None:
        self._add(APPEND, df, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Atomically overwrite the table with ``df``, even if ``label`` was already used."""
        if self.origin:
            raise ValueError(f"{self.path} follows its origin and cannot be replaced")
        self._add(REPLACE, df, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Atomically delete all rows whose key appears in ``df`` and insert ``df``."""
        if self.version and BASIS not in df.columns:
            raise ValueError(
                f"changes to {self.path} must be made from read_for_update()"
            )
        if self.logged_at and self.origin:
            base_df = self.origin().to(self.schema)
            watermarks = get_watermarks(base_df, df, self.key, self.logged_at, BASIS)
            df = lookup_join(df.drop(BASIS), watermarks, self.key)
        self._add(UPSERT, df, label)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Union ``df`` with existing rows for the same keys, apply ``combine``, and upsert."""
        df = df.to(self.schema)
        matched_df = self.read().join(
            df.select(*self.key).distinct(), list(self.key), "left_semi"
        )
        self.upsert(combine(matched_df.unionByName(df)), label)

    def compact(self, fully: bool = True) -> None:
        """Compact all loads, or run a size-tiered compaction if ``fully`` is false.

        Size-tiered compaction starts at the first load no larger than all later loads combined.
        This keeps write amplification logarithmic, even for long-running streams.
        """
        loads = self._folder.live()
        sizes = (
            []
            if fully
            else [self.storage.size(f"{self.path}/{load.path}") for load in loads]
        )
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
        )
        loads_to_compact = loads[start:]
        writers = {
            kind: self._writer(
                self._standing(loads_to_compact, kind == UPSERT).hint("rebalance")
            )
            for kind in (UPSERT, APPEND)
            if any(
                (load.kind == UPSERT) == (kind == UPSERT) for load in loads_to_compact
            )
        }
        self._folder.fold(loads[:start], writers)

    def _add(self, kind: str, df: DataFrame, label: str) -> None:
        if kind != REPLACE and self.has(label):
            log.info("%s already holds %s; nothing is written", self.path, label)
            return
        if self._folder.recent_count() >= self.max_loads:
            self.compact(fully=False)
        self._folder.add(kind, label, self._writer(df))

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        df = df.to(self._stored_schema)
        df = df.hint("rebalance", *self.partition_by) if self.partition_by else df
        return df.write.partitionBy(*self.partition_by).parquet

    def _standing(
        self, loads: Sequence[Load], upserted: bool | None = None
    ) -> DataFrame:
        """Return the rows in ``loads`` that have not been superseded by a later upsert.

        ``upserted`` selects rows from upsert loads (True), other loads (False) or both (None).
        """
        upserts = [load for load in loads if load.kind == UPSERT]
        latest_loads = list(
            dropwhile(lambda load: upserts and load != upserts[-1], loads)
        )
        older_loads, latest_loads = (
            [load for load in group if upserted in (None, load.kind == UPSERT)]
            for group in (loads[: len(loads) - len(latest_loads)], latest_loads)
        )
        if not older_loads:
            return self._scan(latest_loads)
        depth = 2 + len(self.partition_by)
        load_no = F.expr(
            f"int(left(substring_index(_metadata.file_path, '/', -{depth}), 8))"
        )
        last_upserts = (
            self._scan(upserts).groupBy(*self.key).agg(F.max(load_no).alias("_last"))
        )
        df = lookup_join(
            self._scan(older_loads).withColumn("_load", load_no), last_upserts, self.key
        )
        active_df = df.filter("_load >= coalesce(_last, 0)").drop("_load", "_last")
        return self._scan(latest_loads).unionByName(active_df)

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        paths = (f"{self.path}/{load.path}" for load in loads)
        return self.storage.read_parquet(self._stored_schema, *paths)

    def _version(self) -> Column:
        """Hash the version columns along with their null flags, since ``xxhash64`` skips nulls."""
        return F.xxhash64(*self.version, *map(F.isnull, self.version))
