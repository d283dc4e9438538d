"""Select each claim's latest reply using either the pairmax or the strict rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.latest import latest_by, latest_by_time_and_id
from rxsettle.operators.skew import estimate_group_sizes
from rxsettle.session import cached
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables

REPLY_ORDER = ["mra_received_dt", "mra_received_id"]
TO_CLAIM_KEY = {"claim_received_id": "received_id", "claim_received_dt": "received_dt"}

_TO_REPLY_KEY = {claim_col: reply_col for reply_col, claim_col in TO_CLAIM_KEY.items()}
_OUTPUT_COLUMNS = [
    "mra_stus_cd",
    "mra_pm_yn",
    "mra_rfnd_calc_mthd_cd",
    "mra_rfnd_amt",
    "mra_error_cd_1",
]


def key_replies_by_claim(
    replies_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the claim key, reply id, date and ``columns`` of replies with a non-null claim key."""
    output_columns = dict.fromkeys(
        [*CLAIM_KEY, "mra_received_id", "mra_received_dt", *columns]
    )
    return (
        replies_df.withColumnsRenamed(TO_CLAIM_KEY)
        .filter(
            "row_kind = 'REPLY' AND received_id IS NOT NULL AND received_dt IS NOT NULL"
        )
        .selectExpr(*output_columns)
    )


def get_pairmax_replies(
    tables: Tables, columns: Sequence[str] = (), locations: Sequence[str] = ()
) -> DataFrame:
    """Return each claim's reply with both the latest date and the highest id, if one exists.

    This is the reply the jobs process. If ``locations`` is given, only replies to claims at those
    locations are aggregated.
    """
    return latest_by_time_and_id(
        _read_replies(tables, columns, locations), CLAIM_KEY, *REPLY_ORDER
    )


def get_latest_replies(
    tables: Tables, columns: Sequence[str] = (), locations: Sequence[str] = ()
) -> DataFrame:
    """Return the latest reply per claim by date, breaking ties by id.

    ``lost_by_pairmax`` flags the claims that ``get_pairmax_replies`` drops.
    """
    latest_df = latest_by(
        _read_replies(tables, columns, locations),
        CLAIM_KEY,
        REPLY_ORDER,
        reply_count=F.count("*"),
        greatest_id=F.max("mra_received_id"),
    )
    dropped_by_pairmax = F.expr(
        "mra_received_dt IS NULL OR greatest_id > mra_received_id"
    )
    return latest_df.withColumn("lost_by_pairmax", dropped_by_pairmax).drop(
        "greatest_id"
    )


def with_reply_file(tables: Tables, replies_df: DataFrame, *columns: str) -> DataFrame:
    """Inner join replies to the file log to add ``columns``, salting the keys of large files."""
    files_df = tables["file_log"].select("claim_file_metadata_id", *columns)
    return _salted_join_replies(
        replies_df, files_df, ["claim_file_metadata_id"], "inner"
    )


def latest_reply_pairmax(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim's reply with both the latest date and the highest id, if one exists."""
    return get_pairmax_replies(
        Tables(spark, source), _OUTPUT_COLUMNS
    ).withColumnsRenamed(_TO_REPLY_KEY)


def latest_reply_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one latest reply per claim, flagging claims that the pairmax rule drops."""
    return get_latest_replies(
        Tables(spark, source), _OUTPUT_COLUMNS
    ).withColumnsRenamed(_TO_REPLY_KEY)


def _read_replies(
    tables: Tables, columns: Sequence[str], locations: Sequence[str]
) -> DataFrame:
    replies_df = key_replies_by_claim(tables["claim_replies"], columns)
    if not locations:
        return replies_df
    claim_keys_df = tables.claims_at(*locations).select(*CLAIM_KEY)
    return _salted_join_replies(replies_df, claim_keys_df, CLAIM_KEY, "left_semi")


def _salted_join_replies(
    replies_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``salted_lookup_join``, estimating hot keys and row count in one scan of the replies."""
    with cached(estimate_group_sizes(replies_df, join_keys)) as sizes_df:
        return salted_lookup_join(
            replies_df, lookup_df, join_keys, ["mra_received_id"], how, sizes_df
        )
