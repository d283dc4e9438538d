"""Exact and approximate aggregates over stored claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.numbers import parse_digits, signed
from rxsettle.functions.rules import first_matching_rule
from rxsettle.operators.running import with_global_row_number
from rxsettle.plans.exchange import MFR_DRUG_KEY
from rxsettle.sources.tables import Source, Tables

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def manufacturer_drug_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return manufacturer-drug pairs in reference data or claims, ranked by numeric ``mfr_id``."""
    tables = Tables(spark, source)
    claim_pairs = (
        tables.with_details(tables["claims"], "inner")
        .filter("mfr_id IS NOT NULL AND drug_id IS NOT NULL")
        .selectExpr(*MFR_DRUG_KEY, "false AS listed")
    )
    pairs = (
        claim_pairs.unionByName(tables.listed_pairs().withColumn("listed", F.lit(True)))
        .groupBy(*MFR_DRUG_KEY)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if(~F.col("listed")).alias("claim_count"),
        )
    )
    numeric_mfr_id = parse_digits("mfr_id", "bigint", max_digits=18)
    return (
        with_global_row_number(
            pairs, "sort_no", [numeric_mfr_id.asc_nulls_last(), *MFR_DRUG_KEY]
        )
        .join(
            tables.codes("mfr", "mfr_id", maps_to="mfr_ref_id", label="mfr_name"),
            "mfr_id",
            "left",
        )
        .select(
            *MFR_DRUG_KEY, "mfr_ref_id", "mfr_name", "listed", "claim_count", "sort_no"
        )
    )


def net_refund_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up standard refunds by manufacturer, drug and month, subtracting deletions."""
    tables = Tables(spark, source)
    is_deletion = F.col("src_claim_type_cd") == "D"
    metric_columns = ["claim_count", "deletions", "net_refund"]
    level_rules = {
        "total": F.isnull("mfr_id"),
        "manufacturer": F.isnull("drug_id"),
        "drug": F.isnull("received_month"),
    }
    monthly_totals = (
        tables.with_details(tables["claims"], "inner")
        .filter("mfr_id IS NOT NULL AND drug_id IS NOT NULL AND sdra_amt IS NOT NULL")
        .groupBy(*MFR_DRUG_KEY, F.trunc("received_dt", "month").alias("received_month"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_deletion).alias("deletions"),
            F.sum(signed(F.col("sdra_amt"), is_deletion)).alias("net_refund"),
        )
    )
    return (
        monthly_totals.rollup(*MFR_DRUG_KEY, "received_month")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .select(first_matching_rule(level_rules, "month").alias("level"), "*")
    )


def approx_card_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patient and pharmacy counts per drug, by month and overall.

    Claims are scanned once into monthly HyperLogLog sketches, which are merged for overall counts.
    """
    distinct_count_columns = {
        "card_holders": "card_holder_id",
        "pharmacy_count": "srvc_npi_num",
    }
    # Hash the values first because sketches ignore empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        ).alias(name)
        for name, column in distinct_count_columns.items()
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return (
        Tables(spark, source)["claims"]
        .filter("drug_id IS NOT NULL")
        .groupBy("drug_id", F.trunc("received_dt", "month").alias("month"))
        .agg(F.count("*").alias("claim_count"), *sketches)
        .withColumn("period", F.explode(periods))
        .groupBy("drug_id", "period")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_count_columns
            ),
        )
    )


def approx_settlement_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the paid amount and days to payment for each manufacturer."""
    tables = Tables(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    days_to_pay = F.datediff("pymt_stus_dt", "received_dt")
    return (
        tables.with_details(tables["claims"], "inner")
        .filter(
            "mfr_id IS NOT NULL AND paid_amt IS NOT NULL AND pymt_stus_dt IS NOT NULL"
        )
        .groupBy("mfr_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.percentile_approx("paid_amt", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
            F.percentile_approx(days_to_pay, probabilities, QUANTILE_ACCURACY).alias(
                "days"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("n", "percentile"))
        .selectExpr(
            "mfr_id",
            "percentile",
            "claim_count",
            "amounts[n] AS paid_amt",
            "days[n] AS days_to_pay",
        )
    )
