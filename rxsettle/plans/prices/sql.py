"""Reference SQL (DuckDB) used to test the price jobs and reports."""

from rxsettle.sources.sql import CURRENT_PRICES, VALID_PRICE_LINES

PRICE_FILE_LOAD = CURRENT_PRICES

PRICE_FILE_CHANGES = f"""
WITH lines AS ({VALID_PRICE_LINES}),
successions AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS predecessor
    FROM (SELECT DISTINCT file_name FROM lines) QUALIFY predecessor IS NOT NULL
), entries AS (
    FROM lines WHERE ndc_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, ndc_cd, mfp_eff_dt ORDER BY line_no DESC) = 1
), earlier AS (
    SELECT s.file_name, ndc_cd, mfp_eff_dt, mfp_per_unit AS old_per_unit, mfp_end_dt AS old_end_dt
    FROM successions s JOIN entries e ON e.file_name = s.predecessor
), later AS (
    SELECT file_name, ndc_cd, mfp_eff_dt, mfp_per_unit AS new_per_unit, mfp_end_dt AS new_end_dt
    FROM successions JOIN entries USING (file_name)
)
SELECT file_name, ndc_cd, mfp_eff_dt,
       CASE WHEN old_end_dt IS NULL THEN 'added' WHEN new_end_dt IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_per_unit, new_per_unit, old_end_dt, new_end_dt
FROM earlier FULL JOIN later USING (file_name, ndc_cd, mfp_eff_dt)
WHERE old_per_unit IS DISTINCT FROM new_per_unit OR old_end_dt IS DISTINCT FROM new_end_dt
"""

LIST_PRICE_REFRESH = f"""
SELECT ndc_cd, ndc_price_dt, ndc_unit_amt, (-1)::BIGINT AS insert_user_id,
       TIMESTAMP '2026-07-01 06:30:00' AS insert_ts
FROM ndc_prices WHERE ndc_rec_cd = 'Q01' AND ndc_cd IN (SELECT ndc_cd FROM ({CURRENT_PRICES}))
"""

CATALOG_PRICE_REFRESH = """
SELECT ndc_cd, ndc_price_dt, ndc_unit_amt, src_updt_ts, (-1)::BIGINT AS insert_user_id,
       NULL::BIGINT AS update_user_id, NULL::TIMESTAMP AS update_ts
FROM ndc_prices
WHERE ndc_rec_cd = 'Q01' AND ndc_cd IN (SELECT code FROM ref_codes WHERE list_name = 'ndc')
"""

CLAIM_LIST_PRICE_AUDIT = """
SELECT received_id, ndc_price_dt, ndc_unit_amt, wac_amt,
       CASE WHEN ndc_unit_amt IS NULL THEN 'no_price' WHEN wac_amt IS NULL THEN 'unpriced'
            WHEN wac_amt = ndc_unit_amt THEN 'equal' ELSE 'differs' END AS status
FROM claims c LEFT JOIN claim_details USING (received_id, received_dt)
LEFT JOIN (FROM ndc_prices WHERE ndc_rec_cd = 'Q01' AND ndc_unit_amt IS NOT NULL) p
    ON p.ndc_cd = c.ndc_cd AND ndc_price_dt <= srvc_dt
QUALIFY row_number() OVER (
    PARTITION BY received_id
    ORDER BY ndc_price_dt DESC, src_updt_ts DESC NULLS LAST, ndc_unit_amt DESC) = 1
"""

CLAIM_REFUND_REPRICING = f"""
SELECT received_id, mfp_per_unit, sdra_amt,
       round((wac_amt::DECIMAL(20,6) - mfp_per_unit) * quantity_dispensed, 2)::DECIMAL(38,2)
           AS new_sdra_amt,
       new_sdra_amt - sdra_amt AS sdra_change
FROM claims c LEFT JOIN claim_details USING (received_id, received_dt)
LEFT JOIN (FROM ({CURRENT_PRICES}) WHERE mfp_per_unit IS NOT NULL) p
    ON p.ndc_cd = c.ndc_cd AND srvc_dt BETWEEN mfp_eff_dt AND mfp_end_dt
QUALIFY row_number() OVER (PARTITION BY received_id ORDER BY mfp_eff_dt DESC, line_no DESC) = 1
"""
