"""Claim transitions between locations.

A transition is a row with the claim key, claim number, ``claim_msg_cd`` and ``new_loctn_cd``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.codes import JOB_USER_ID
from rxsettle.run import Run
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Tables
from rxsettle.workspace import Workspace

TRANSITION_COLUMNS = [*CLAIM_KEY, "internal_claim_num", "claim_msg_cd", "new_loctn_cd"]


def with_transition(
    tables: Tables, claims: DataFrame, message_code: Column
) -> DataFrame:
    """Add ``message_code`` and its target location, which is null if the code is unmapped."""
    location_lookup = tables.codes("msg_loctn", "claim_msg_cd", maps_to="new_loctn_cd")
    return claims.withColumn("claim_msg_cd", message_code).join(
        location_lookup, "claim_msg_cd", "left"
    )


def update_audit_columns(run: Run) -> dict[str, Column]:
    return {"update_ts": run.now, "update_user_id": F.lit(JOB_USER_ID)}


def apply_claim_transitions(
    workspace: Workspace,
    transitions: DataFrame,
    from_locations: Iterable[str],
    label: str,
    *copy_columns: str,
    **updates: Column,
) -> None:
    """Write each transitioned claim's new location, message and ``updates`` in a single upsert.

    ``copy_columns`` are copied from ``transitions``. Only claims still at one of
    ``from_locations`` are updated, which also keeps all other claims out of the join.
    """
    claims = workspace.table("claims")
    updated_claims = (
        claims.select_for_update(F.col("curr_loctn_cd").isin(*from_locations))
        .drop("claim_msg_cd", *copy_columns)
        .join(
            transitions.select(
                *CLAIM_KEY, "claim_msg_cd", "new_loctn_cd", *copy_columns
            ),
            CLAIM_KEY,
        )
        .withColumns(
            {"curr_loctn_cd": F.coalesce("new_loctn_cd", "curr_loctn_cd"), **updates}
        )
    )
    claims.upsert(updated_claims, label)


def build_history_rows(transitions: DataFrame, run: Run) -> DataFrame:
    """Build history rows for ``transitions``; the message table omits the location and JSON."""
    return transitions.select(
        *CLAIM_KEY,
        "internal_claim_num",
        "claim_msg_cd",
        F.col("new_loctn_cd").alias("claim_loctn_cd"),
        F.lit(JOB_USER_ID).cast("bigint").alias("insert_user_id"),
        run.now.alias("insert_ts"),
        F.to_json(F.array("claim_msg_cd")).alias("claim_msg_cd_json"),
    )
