"""Audits of stored claims: orphan rows, duplicate billing, reconciliation and adjustment chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import all_not_null, first_matching_rule
from rxsettle.operators.graph import find_chain_roots
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.repeats import mark_duplicates
from rxsettle.plans.replies.latest import TO_CLAIM_KEY, get_latest_replies
from rxsettle.session import materialize
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables

# Claims that match on these columns bill the same fill.
FILL_KEY = ["srvc_npi_num", "rx_srvc_ref_num", "fill_num", "srvc_dt", "ndc_cd"]
# Difference between the amount at each settlement stage and the amount at the previous stage.
AMOUNT_DIFFERENCES = {
    "offer_gap": "mra_rfnd_amt - sdra_amt",
    "request_gap": "disb_amt - mra_rfnd_amt",
    "payment_gap": "paid_amt - disb_amt",
    "cash_gap": "monies_paid + coalesce(credit_applied, 0) - paid_amt",
}


def orphan_row_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claim keys in details, replies and history that match no stored claim."""
    tables = Tables(spark, source)
    child_keys = (
        tables[name]
        .withColumnsRenamed(TO_CLAIM_KEY)
        .select(F.lit(name).alias("table_name"), *CLAIM_KEY)
        for name in ["claim_details", "claim_replies", "claim_history"]
    )
    reason_rules = {
        "null_key": ~all_not_null(CLAIM_KEY),
        "unknown_claim": F.isnull("stored_dt"),
        "wrong_date": F.col("stored_dt") != F.col("received_dt"),
    }
    stored_keys = tables["claims"].selectExpr("received_id", "received_dt AS stored_dt")
    return (
        reduce(DataFrame.union, child_keys)
        .groupBy("table_name", *CLAIM_KEY)
        .agg(F.count("*").alias("orphan_rows"))
        .join(stored_keys, "received_id", "left")
        .withColumn("reason", first_matching_rule(reason_rules))
        .filter("reason IS NOT NULL")
        .select("table_name", *CLAIM_KEY, "reason", "orphan_rows")
    )


def duplicate_fill_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return original claims that bill an already billed fill, with their paid amounts."""
    tables = Tables(spark, source)
    originals = tables["claims"].filter(
        (F.col("src_claim_type_cd") == "O") & all_not_null(FILL_KEY)
    )
    duplicates = mark_duplicates(
        originals, FILL_KEY, ["received_dt", "received_id"], only_repeated=True
    )
    return tables.with_details(
        duplicates.filter("received_id <> first.received_id")
    ).selectExpr(
        "received_id",
        "first.received_id AS first_received_id",
        "datediff(received_dt, first.received_dt) AS days_after",
        "group_size AS fill_claims",
        "paid_amt",
    )


def refund_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid claims whose refund, offer, request and payment amounts do not reconcile."""
    tables = Tables(spark, source)
    return (
        tables.with_details(tables["claims"], "inner")
        .filter("paid_amt IS NOT NULL")
        .join(get_latest_replies(tables, ["mra_rfnd_amt"]), CLAIM_KEY, "left")
        .selectExpr(
            "received_id",
            "mfr_id",
            "mra_rfnd_amt AS offered_amt",
            "paid_amt",
            *(
                f"CAST({expr} AS decimal(38,2)) AS {name}"
                for name, expr in AMOUNT_DIFFERENCES.items()
            ),
        )
        .filter(
            " OR ".join(f"{name} IS DISTINCT FROM 0" for name in AMOUNT_DIFFERENCES)
        )
    )


def adjustment_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each claim to the root of its adjustment chain, at any depth.

    ``status`` is ``complete``, ``dangling`` if the root refers to an unknown claim, or ``loop``.
    """
    claims = Tables(spark, source)["claims"]
    parent_lookup = claims.groupBy(F.col("internal_claim_num").alias("number")).agg(
        F.min("received_id").alias("parent")
    )
    adjustments = claims.filter("xref_internal_claim_num IS NOT NULL").selectExpr(
        "received_id AS node", "xref_internal_claim_num AS number"
    )
    edges = materialize(
        salted_lookup_join(adjustments, parent_lookup, ["number"], ["node"]).drop(
            "number"
        )
    )
    dangling = edges.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    status = first_matching_rule(
        {"loop": F.isnull("root"), "dangling": F.col("dangles")}, "complete"
    )
    node_roots = find_chain_roots(edges.filter("parent IS NOT NULL")).unionByName(
        dangling
    )
    dangling_roots = dangling.selectExpr("root", "true AS dangles")
    chains = salted_lookup_join(
        node_roots, dangling_roots, ["root"], ["node"]
    ).withColumn("status", status)
    return (
        claims.selectExpr("received_id AS node")
        .join(chains, "node", "left")
        .selectExpr(
            "node AS received_id",
            "IF(status IS NULL, node, root) AS root_received_id",
            "IF(status IS NULL, 0, CAST(depth AS int)) AS depth",
            "coalesce(status, 'complete') AS status",
        )
    )
