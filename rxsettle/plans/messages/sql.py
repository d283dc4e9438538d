"""DuckDB reference queries used to test the message jobs."""

from rxsettle.sources.sql import DELIVERIES

CLAIM_MESSAGE_CONSUME = f"""
SELECT * EXCLUDE (outcome) FROM ({DELIVERIES}) WHERE outcome = 'decoded'
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY message_id)
"""
