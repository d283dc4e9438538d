"""Detect pharmacy billing anomalies by comparing each pharmacy with its peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule
from rxsettle.operators.joins import lookup_join
from rxsettle.operators.latest import latest_by
from rxsettle.session import materialize
from rxsettle.sources.tables import Source, Tables

# Per-claim measures. Amounts are log-scaled so that a single outlier cannot dominate the score.
MEASURES = {
    "quantity": "sign(quantity_dispensed) * log1p(abs(quantity_dispensed))",
    "adjustment": "CAST(src_claim_type_cd IN ('A', 'D') AS double)",
    "refund": "sign(sdra_amt) * log1p(abs(sdra_amt))",
}
# Added to the peer variance to keep the score finite when that variance is zero.
VARIANCE_FLOOR = 0.01

_PEER_GROUP_KEY = ["peer_class", "drug_id"]


def pharmacy_billing_anomalies(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Score pharmacies by how far their quantities, adjustments and refunds deviate from peers.

    A pharmacy's claims for a drug are compared with all other claims for that drug from the same
    dispenser class, so neither its drug mix nor its own volume biases the baseline. Each ``*_z``
    is its total deviation in standard errors. ``score`` is the largest absolute z-score,
    ``main_signal`` names that measure, and ``flagged`` is true if ``score >= threshold``.
    """
    tables = Tables(spark, source)
    versions = tables["pharmacies"].selectExpr(
        "npi AS srvc_npi_num", "hstry_vrsn_dt", "dspnsr_cls_cd"
    )
    dispenser_classes = latest_by(
        versions, ["srvc_npi_num"], ["hstry_vrsn_dt", "dspnsr_cls_cd"]
    )
    moments = {
        f"{name}_{power}": F.expr(f"coalesce(sum(pow({value}, {power})), 0)")
        for name, value in MEASURES.items()
        for power in range(3)
    }
    pharmacy_stats = (
        tables.with_details(
            tables["claims"].filter("srvc_npi_num IS NOT NULL AND drug_id IS NOT NULL")
        )
        .groupBy("srvc_npi_num", "drug_id")
        .agg(
            F.count("*").alias("claims"),
            *(total.alias(name) for name, total in moments.items()),
        )
    )
    pharmacy_stats = materialize(
        lookup_join(pharmacy_stats, dispenser_classes, ["srvc_npi_num"]).withColumn(
            "peer_class", F.expr("coalesce(dspnsr_cls_cd, 'unknown')")
        )
    )
    group_stats = pharmacy_stats.groupBy(*_PEER_GROUP_KEY).agg(
        *(F.sum(name).alias(f"all_{name}") for name in moments)
    )
    abs_z_scores = {name: F.abs(f"{name}_z") for name in MEASURES}
    return (
        lookup_join(pharmacy_stats, group_stats, _PEER_GROUP_KEY, "inner")
        .groupBy("srvc_npi_num", "peer_class")
        .agg(F.sum("claims").alias("claim_count"), *map(_z_score, MEASURES))
        .withColumn("score", F.greatest(*abs_z_scores.values(), F.lit(0.0)))
        .withColumns(
            {
                "main_signal": first_matching_rule(
                    {
                        name: abs_z == F.col("score")
                        for name, abs_z in abs_z_scores.items()
                    }
                ),
                "flagged": F.col("score") >= threshold,
            }
        )
    )


def _z_score(measure: str) -> Column:
    """Return the z-score, or null if none of the pharmacy's drugs has at least two peer claims."""
    count = F.col(f"{measure}_0")
    total = F.col(f"{measure}_1")
    peer_count, peer_total, peer_sum_squares = (
        F.expr(f"all_{measure}_{power} - {measure}_{power}") for power in range(3)
    )
    is_comparable = (peer_count >= 2) & (count > 0)
    mean = peer_total / peer_count
    variance = (peer_sum_squares - peer_total * mean) / (
        peer_count - 1
    ) + VARIANCE_FLOOR
    deviation = F.sum(F.when(is_comparable, total - count * mean))
    deviation_variance = F.sum(
        F.when(is_comparable, variance * count * (1 + count / peer_count))
    )
    return F.round(deviation / F.sqrt(deviation_variance), 4).alias(f"{measure}_z")
