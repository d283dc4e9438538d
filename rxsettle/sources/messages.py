"""Decode JSON claim messages received from a queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import is_blank
from rxsettle.operators.columns import with_pushdown_barrier
from rxsettle.sources.schemas import CLAIM_FIELDS, text_columns

MESSAGE_KEYS = [
    "data_src_cd",
    *CLAIM_FIELDS,
    "received_id",
    "received_dt",
    "internal_claim_num",
    "curr_claim_stus_cd",
]
DELIVERY_KEY = ["message_id", "delivery_no"]
MESSAGE_SCHEMA = f"message_id string, delivery_no bigint, {text_columns(MESSAGE_KEYS)}"

_ENVELOPE_SCHEMA = (
    f"items array<struct<{text_columns([*MESSAGE_KEYS, '_seal'])}>>, _corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "maxStringLen": str(2**31 - 1),
}


def decode_deliveries(lines: DataFrame) -> DataFrame:
    """Parse each delivery and set its ``outcome`` to ``decoded``, ``empty`` or ``malformed``.

    Decoded deliveries contain the message fields; the rest keep their raw ``body``. Supports both
    batch and streaming DataFrames.

    ``from_json`` parses the first JSON value and ignores trailing content. To require exactly one
    object, the body is wrapped in an array between two sentinel objects containing its hash.
    """
    body_hash = F.xxhash64("body").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":[{"_seal":"'),
        "seal",
        F.lit('"},'),
        "body",
        F.lit(',{"_seal":"'),
        "seal",
        F.lit('"}]}'),
    )
    is_valid = F.expr("""
        envelope._corrupt IS NULL AND size(envelope.items) = 3
        AND get(envelope.items, 0)._seal = seal AND get(envelope.items, 2)._seal = seal
    """)
    outcome = first_matching_rule(
        {"decoded": F.isnotnull("message"), "empty": is_blank("body")}, "malformed"
    )
    envelope = F.from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    return (
        with_pushdown_barrier(lines.withColumn("seal", body_hash), "envelope", envelope)
        .withColumn("message", F.when(is_valid, F.get("envelope.items", 1)))
        .withColumn("outcome", outcome)
        .selectExpr(
            "file_name AS message_id",
            "line_no AS delivery_no",
            "outcome",
            *(f"message.{key}" for key in MESSAGE_KEYS),
            "IF(message IS NULL, body, NULL) AS body",
        )
    )


def dead_letters(deliveries: DataFrame) -> DataFrame:
    """Return the ``decode_deliveries`` rows that failed to decode, with their raw bodies."""
    return deliveries.filter("outcome <> 'decoded'").select(
        *DELIVERY_KEY, "outcome", "body"
    )
