"""Snapshot tables that are fully refreshed from upstream."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxsettle.run import Run
from rxsettle.workspace import Workspace

log = logging.getLogger(__name__)


class EmptySourceError(RuntimeError):
    """Raised when a snapshot refresh has an empty source."""


def refresh_snapshot(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    run: Run,
    strict: bool = False,
    sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return the stored rows.

    An empty DataFrame in ``sources`` (by default, ``df`` itself) is treated as an upstream failure
    and leaves the table unchanged. In that case, raise ``EmptySourceError`` if ``strict`` is set;
    otherwise log the error and return an empty DataFrame.
    """
    if any(source.isEmpty() for source in sources or [df]):
        error_message = f"{name}: refresh refused, because its source has no rows"
        if strict:
            raise EmptySourceError(error_message)
        log.error(error_message)
        return df.limit(0)
    table = workspace.table(name, df.schema)
    table.replace(df, run.id)
    stored_df = table.read()
    log.info("%s: %d rows written", name, stored_df.count())
    return stored_df
