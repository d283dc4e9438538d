"""Reference SQL (DuckDB) used to test the pharmacy jobs and reports."""

from rxsettle.plans.pharmacies.directory import TRACKED_FIELDS
from rxsettle.sources.sql import expand_template

PHARMACY_DIRECTORY_SNAPSHOT = """
SELECT *, (-1)::BIGINT AS insert_user_id, NULL::TIMESTAMP AS update_ts FROM pharmacies
"""

_FIELD_CHANGES_TEMPLATE = """
SELECT ncpdp_id, hstry_vrsn_dt, '@' AS field_name, lag(hstry_vrsn_dt) OVER w AS previous_vrsn_dt,
       lag(max(@)) OVER w AS old_value, max(@) AS new_value
FROM pharmacies WHERE ncpdp_id IS NOT NULL AND hstry_vrsn_dt IS NOT NULL
GROUP BY ncpdp_id, hstry_vrsn_dt WINDOW w AS (PARTITION BY ncpdp_id ORDER BY hstry_vrsn_dt)
QUALIFY previous_vrsn_dt IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
PHARMACY_DIRECTORY_CHANGES = expand_template(
    f"FROM ({_FIELD_CHANGES_TEMPLATE})", TRACKED_FIELDS, " UNION ALL "
)

CLAIM_PHARMACY_CHECK = """
WITH entries AS (
    SELECT npi, min(store_open_dt) AS store_open_dt, max(store_clsr_dt) AS store_clsr_dt
    FROM (FROM pharmacies
          QUALIFY rank() OVER (PARTITION BY npi ORDER BY hstry_vrsn_dt DESC NULLS LAST) = 1)
    GROUP BY npi
)
SELECT received_id, srvc_npi_num, srvc_dt,
       CASE WHEN srvc_npi_num IS NULL THEN 'no_npi' WHEN npi IS NULL THEN 'unknown'
            WHEN srvc_dt < store_open_dt THEN 'not_open'
            WHEN srvc_dt > store_clsr_dt THEN 'closed' END AS problem,
       store_open_dt, store_clsr_dt
FROM claims LEFT JOIN entries ON npi = srvc_npi_num WHERE problem IS NOT NULL
"""

PHARMACY_BILLING_ANOMALIES = """
WITH classes AS (
    SELECT npi, dspnsr_cls_cd FROM pharmacies QUALIFY row_number() OVER (
        PARTITION BY npi ORDER BY hstry_vrsn_dt DESC NULLS LAST, dspnsr_cls_cd DESC NULLS LAST) = 1
), measured AS (
    SELECT srvc_npi_num, coalesce(dspnsr_cls_cd, 'unknown') AS peer_class, drug_id,
           unnest(['quantity', 'adjustment', 'refund']) AS measure,
           unnest([sign(quantity_dispensed) * ln(1 + abs(quantity_dispensed)),
                   (src_claim_type_cd IN ('A', 'D'))::DOUBLE,
                   sign(sdra_amt) * ln(1 + abs(sdra_amt))]) AS x
    FROM claims LEFT JOIN claim_details USING (received_id, received_dt)
    LEFT JOIN classes ON npi = srvc_npi_num WHERE srvc_npi_num IS NOT NULL AND drug_id IS NOT NULL
), compared AS (
    SELECT srvc_npi_num, peer_class, measure, count(*) AS claims, count(x) AS n, avg(x) AS own_mean,
           sum(count(x)) OVER peers - count(x) AS m,
           (sum(sum(x)) OVER peers - sum(x)) / m AS peer_mean,
           ((sum(sum(x * x)) OVER peers - sum(x * x)) - m * peer_mean ** 2) / (m - 1) AS spread
    FROM measured GROUP BY srvc_npi_num, peer_class, drug_id, measure
    WINDOW peers AS (PARTITION BY peer_class, drug_id, measure)
), scored AS (
    SELECT srvc_npi_num, peer_class, measure, sum(claims)::BIGINT AS claim_count,
           sum(n * (own_mean - peer_mean)) FILTER (m >= 2 AND n > 0)
           / sqrt(sum((spread + 0.01) * n * (1 + n / m)) FILTER (m >= 2 AND n > 0)) AS z
    FROM compared GROUP BY ALL
)
SELECT srvc_npi_num, peer_class, claim_count,
       max(z) FILTER (measure = 'quantity') AS quantity_z,
       max(z) FILTER (measure = 'adjustment') AS adjustment_z,
       max(z) FILTER (measure = 'refund') AS refund_z, coalesce(max(abs(z)), 0) AS score,
       CASE score WHEN abs(quantity_z) THEN 'quantity' WHEN abs(adjustment_z) THEN 'adjustment'
            WHEN abs(refund_z) THEN 'refund' END AS main_signal,
       score >= 4 AS flagged
FROM (SELECT * REPLACE (round(z, 4) AS z) FROM scored)
GROUP BY srvc_npi_num, peer_class, claim_count
"""
