"""Validate approximate aggregates against exact results and models against held-out claims."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import pytest

from rxsettle.plans.claims.statistics import (
    approx_card_holders,
    approx_settlement_quantiles,
)
from rxsettle.plans.pharmacies.anomalies import pharmacy_billing_anomalies
from rxsettle.plans.replies.models import reply_delay_model, reply_refusal_model
from tests.builders import DAY, NOON, claim, details, reply, values, write_tables
from tests.comparison import run_sql

LATER = date(2026, 5, 1)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    rng = random.Random(1)
    claims = [
        claim(
            n,
            "005",
            received_dt=rng.choice([DAY, LATER]),
            card_holder_id=str(rng.randrange(9000)),
        )
        for n in range(20_000)
    ]
    claims += [
        claim(-1, "005", drug_id="D2", srvc_npi_num=None, card_holder_id=""),
        claim(-2, "005", drug_id=None),
    ]
    groups = defaultdict(list)
    for row in claims[:-1]:
        for period in (f"{row['received_dt']:%Y-%m}", "all"):
            groups[row["drug_id"], period].append(row)
    estimates = approx_card_holders(spark, tables(claims=claims)).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate.drug_id, estimate.period]
        assert estimate.claim_count == len(group)
        assert estimate.card_holders == pytest.approx(
            len({r["card_holder_id"] for r in group}), rel=0.03
        )
        assert estimate.pharmacy_count == len(
            {r["srvc_npi_num"] for r in group} - {None}
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    rng = random.Random(2)
    paid_details = [
        details(
            n,
            mfr_id="7" if n > 2 else "23",
            paid_amt=Decimal(rng.randrange(-100, 10**11)) / 100,
            pymt_stus_dt=DAY + timedelta(days=rng.randrange(-5, 400)),
        )
        for n in range(12_000)
    ]
    source = tables(
        claims=[claim(n, "083") for n in range(-1, 12_000)],
        claim_details=[*paid_details, details(-1)],
    )
    estimates = approx_settlement_quantiles(spark, source).collect()
    assert len(estimates) == 6
    for estimate in estimates:
        group = [row for row in paid_details if row["mfr_id"] == estimate.mfr_id]
        quantile = estimate.percentile / 100
        size = len(group)
        rank_range = slice(
            max(math.floor((quantile - 0.005) * size) - 1, 0),
            math.ceil((quantile + 0.005) * size),
        )
        assert estimate.claim_count == size
        assert estimate.paid_amt in sorted(row["paid_amt"] for row in group)[rank_range]
        assert (
            estimate.days_to_pay
            in sorted((row["pymt_stus_dt"] - DAY).days for row in group)[rank_range]
        )


def test_refusal_model_auc_and_calibration_on_held_out_claims(spark, data_dir, output):
    scored = reply_refusal_model(spark, str(data_dir / "sf0.01"), output).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    refused = [row.score for row in scored if row.refused]
    accepted = [row.score for row in scored if row.refused is False]
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in refused for neg in accepted)
        > 0.72
    )
    assert mean(refused + accepted) == pytest.approx(
        len(refused) / len(refused + accepted), abs=0.06
    )
    assert len(list(output.glob("models/reply_refusal/*/regression/metadata"))) == 1


def build_manufacturer_reply_tables(holdout_shift: int) -> dict[str, list[dict]]:
    """Build tables for a fast, low-refusal manufacturer and a slow, high-refusal one.

    A nonzero ``holdout_shift`` delays held-out replies by that many days and flips their labels.
    """
    rng, rows = random.Random(3), defaultdict(list)
    for n in range(300):
        day = rng.choice([DAY, LATER])
        is_slow = rng.random() < 0.5
        shift = holdout_shift if day == LATER else 0
        delay = (15 if is_slow else 3) + rng.choice([-1, 0, 0, 1]) + shift
        is_refused = (rng.random() < (0.7 if is_slow else 0.1)) != bool(shift)
        rows["claims"].append(claim(n, "020", received_dt=day, mrn_process_dt=day))
        rows["claim_details"].append(
            details(n, received_dt=day, mfr_id="23" if is_slow else "7")
        )
        rows["claim_replies"].append(
            reply(
                n,
                n,
                claim_received_dt=day,
                insert_ts=datetime(day.year, day.month, day.day)
                + timedelta(days=delay),
                mra_error_cd_1="E" if is_refused else None,
            )
        )
    null_fields = dict.fromkeys(["drug_id", "srvc_dt", "srvc_npi_num"])
    rows["claims"].append(
        claim(
            -1,
            "020",
            received_dt=LATER,
            mrn_process_dt=LATER,
            days_supply=0,
            **null_fields,
        )
    )
    return rows


def test_delay_model_beats_median_baseline_on_held_out_claims(spark, tables):
    predictions = reply_delay_model(
        spark, tables(**build_manufacturer_reply_tables(0))
    ).collect()
    assert all(row.predicted_days >= 0 for row in predictions)
    labeled_rows = [row for row in predictions if row.actual_days is not None]
    median_days = median(row.actual_days for row in labeled_rows)
    mae = mean(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
    assert mae < 0.2 * mean(abs(row.actual_days - median_days) for row in labeled_rows)


def test_delay_model_mae_on_sample_data_is_at_most_70_percent_of_median_baseline(
    spark, data_dir
):
    source_dir = str(data_dir / "sf0.01")
    _, [(median_days,)] = run_sql(
        source_dir,
        """SELECT median(days) FROM (
            SELECT min(r.insert_ts)::DATE - mrn_process_dt AS days
            FROM claims JOIN claim_replies r
                ON (received_id, received_dt) = (claim_received_id, claim_received_dt)
            WHERE row_kind = 'REPLY' AND mrn_process_dt < DATE '2026-05-01'
            GROUP BY received_id, mrn_process_dt)""",
    )
    labeled_rows = reply_delay_model(spark, source_dir).dropna().collect()
    mae = mean(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
    assert mae <= 0.7 * mean(abs(row.actual_days - median_days) for row in labeled_rows)


def test_delay_model_preserves_most_frequent_drug_effect_at_high_cardinality(
    spark, tables
):
    drugs = ["slow"] * 300 + [f"rare{n // 2}" for n in range(5_000)]
    reply_times = [NOON + timedelta(days=30 if drug == "slow" else 2) for drug in drugs]
    source = tables(
        claims=[claim(n, "020", drug_id=drug) for n, drug in enumerate(drugs)]
        + [claim(-1, "020", drug_id="slow", mrn_process_dt=LATER)],
        claim_replies=[
            reply(n, n, insert_ts=time) for n, time in enumerate(reply_times)
        ],
    )
    assert reply_delay_model(spark, source).first().predicted_days == pytest.approx(
        30, abs=1
    )


@pytest.mark.parametrize("model", [reply_refusal_model, reply_delay_model])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, model):
    def predict(shift: int) -> list[float]:
        source = write_tables(
            tmp_path / str(shift), **build_manufacturer_reply_tables(shift)
        )
        return [row[2] for row in sorted(model(spark, source).collect())]

    assert predict(0) == pytest.approx(predict(40))


@pytest.mark.parametrize("model", [reply_refusal_model, reply_delay_model])
def test_model_predicts_with_empty_training_set(spark, tables, model):
    [row] = model(
        spark, tables(claims=[claim(1, "020", received_dt=LATER, mrn_process_dt=LATER)])
    ).collect()
    assert row[1] is None and 0 <= row[2] <= 1


def test_flags_only_the_outlier_pharmacy(spark, tables):
    rng = random.Random(4)

    def build_claim(n: int, npi: int, drug: str, median_quantity: int) -> dict:
        quantity = Decimal(round(median_quantity * rng.lognormvariate(0, 0.3)))
        return claim(
            n, "005", srvc_npi_num=npi, drug_id=drug, quantity_dispensed=quantity
        )

    claims = [build_claim(n, n % 20, "D1", 30) for n in range(600)]
    claims += [build_claim(600 + n, 30 + n % 3, "D2", 900) for n in range(90)]
    claims += [build_claim(700 + n, 99, "D1", 75) for n in range(30)] + [
        build_claim(800, 98, "D3", 5)
    ]
    scores_df = pharmacy_billing_anomalies(spark, tables(claims=claims))
    assert values(scores_df.filter("flagged"), "srvc_npi_num", "main_signal") == [
        (99, "quantity")
    ]
    assert values(scores_df.filter("srvc_npi_num = 98"), "score", "main_signal") == [
        (0.0, None)
    ]
