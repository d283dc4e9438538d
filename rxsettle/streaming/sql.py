"""Reference SQL (DuckDB) for the tests: each stream's expected output after processing all input."""

from rxsettle.plans.sql import RUN_DAY, mapped
from rxsettle.sources.sql import DELIVERIES, FEEDBACK_RECORDS

DECODED_DELIVERIES = f"""
SELECT message_id, delivery_no, outcome, received_id, internal_claim_num, clm_cntl_num, cardhldr_id
FROM ({DELIVERIES})
"""

CLAIM_LOCATIONS = """
SELECT received_id, received_dt,
       last(claim_loctn_cd ORDER BY insert_ts, claim_loctn_cd) AS claim_loctn_cd,
       min(insert_ts) AS first_ts, max(insert_ts) AS last_ts, count(*) AS event_count
FROM claim_history WHERE claim_loctn_cd IS NOT NULL GROUP BY received_id, received_dt
"""

HOURLY_MOVES = f"""
SELECT date_trunc('hour', insert_ts) AS hour_start, claim_loctn_cd, count(*) AS event_count,
       count(*) FILTER (expected IS DISTINCT FROM claim_loctn_cd) AS off_map_count
FROM (SELECT *, {mapped("msg_loctn", "claim_msg_cd")} AS expected FROM claim_history)
WHERE claim_loctn_cd IS NOT NULL GROUP BY ALL
"""

FIRST_RESOLUTIONS = """
SELECT c.internal_claim_num || '-' || coalesce(mrn_txn_cd, '') AS dedupe_id, received_id,
       h.insert_ts AS event_ts
FROM claim_history h JOIN claims c USING (received_id, received_dt)
WHERE claim_msg_cd = '052' AND c.internal_claim_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dedupe_id ORDER BY event_ts, received_id) = 1
"""

PAYEE_HOLDS = f"""
SELECT payee_id, reason_txt, hold_dt, release_dt,
       CASE WHEN release_dt IS NULL THEN hold_dt IS NOT NULL ELSE release_dt > {RUN_DAY} END
           AS on_hold,
       count(*) OVER (PARTITION BY payee_id) AS report_count
FROM ({FEEDBACK_RECORDS}) WHERE known
QUALIFY row_number() OVER (
    PARTITION BY payee_id ORDER BY landed_ts DESC, file_name DESC, line_no DESC) = 1
"""

NOTICE_REPLIES = f"""
SELECT received_id, received_dt, notice_ts, count(insert_ts) AS reply_count,
       min(insert_ts) AS first_reply_ts,
       CASE WHEN reply_count > 0 THEN 'answered'
            WHEN notice_ts + INTERVAL 14 DAY < {RUN_DAY} THEN 'overdue' ELSE 'waiting' END AS status
FROM (SELECT DISTINCT received_id, received_dt, insert_ts AS notice_ts FROM claim_history
      WHERE claim_msg_cd = '051')
LEFT JOIN (FROM claim_replies WHERE row_kind = 'REPLY')
    ON claim_received_id = received_id AND claim_received_dt = received_dt
   AND insert_ts BETWEEN notice_ts AND notice_ts + INTERVAL 14 DAY
GROUP BY received_id, received_dt, notice_ts
"""
