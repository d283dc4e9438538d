"""Reference SQL (DuckDB) that parses the landed formats, used by the jobs' test queries."""

from rxsettle.sources.feedback_files import FEEDBACK_FIELDS
from rxsettle.sources.messages import MESSAGE_KEYS
from rxsettle.sources.price_files import AMOUNT_FIELDS, DATE_FIELDS, PRICE_FIELDS


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render ``template`` per name, replacing ``@`` with the name and ``#`` with its 1-based index."""
    return separator.join(
        template.replace("@", name).replace("#", str(index))
        for index, name in enumerate(names, 1)
    )


def compact_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND left({expr}, 4) <> '0000'
                    THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def us_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND right({expr}, 4) <> '0000'
                         THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


CLAIM_FILE_NAME = r"[A-Za-z0-9]+_[A-Za-z0-9]+_[0-9]{8}\.[0-9]{6}\.parquet"
FEEDBACK_FILE_NAME = r"hub_[A-Za-z0-9]+_PaymentFeedback_[0-9]{8}_[0-9]{6}\.csv"

_EMPTY_OR_AMOUNT = "(@ IS NULL OR @ SIMILAR TO '[0-9]{1,8}([.][0-9]{1,6})?')"
VALID_PRICE_LINES = f"""
WITH cut AS (
    SELECT file_name, line_no, string_split(body, '|') AS parts,
           {expand_template("nullif(parts[#], '') AS @", PRICE_FIELDS)}
    FROM landed_lines
    WHERE feed = 'price' AND ends_with(file_name, '.psv') AND line_no <> 1 AND trim(body, ' ') <> ''
), sound AS (
    SELECT file_name FROM cut GROUP BY file_name
    HAVING bool_and(len(parts) = 15
        AND {expand_template(f"(@ IS NULL OR {compact_date('@')} IS NOT NULL)", DATE_FIELDS, " AND ")}
        AND {expand_template(_EMPTY_OR_AMOUNT, AMOUNT_FIELDS, " AND ")})
)
SELECT * EXCLUDE (parts) REPLACE (
    repeat('0', 11 - length(ndc_cd)) || ndc_cd AS ndc_cd,
    {expand_template(f"coalesce({compact_date('@')}, DATE '2262-04-11') AS @", DATE_FIELDS)},
    {expand_template("try_cast(@ AS DECIMAL(14,6)) AS @", AMOUNT_FIELDS)})
FROM cut WHERE file_name IN (FROM sound)
"""

CURRENT_PRICES = (
    f"FROM ({VALID_PRICE_LINES}) QUALIFY file_name = max(file_name) OVER ()"
)

FEEDBACK_RECORDS = f"""
WITH cut AS (
    SELECT file_name, line_no, landed_ts, list_transform(
        regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda part: CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
    ) AS parts
    FROM landed_lines
    WHERE feed = 'feedback' AND file_name SIMILAR TO '{FEEDBACK_FILE_NAME}'
      AND line_no <> 1 AND trim(body, ' ') <> ''
), fields AS (
    SELECT * EXCLUDE (parts), {expand_template("nullif(parts[#], '') AS @", FEEDBACK_FIELDS)} FROM cut
)
SELECT * REPLACE ({us_date("hold_dt")} AS hold_dt, {us_date("release_dt")} AS release_dt),
       EXISTS (FROM payee_banks WHERE payeeid = payee_id) AS known
FROM fields
"""

DELIVERIES = f"""
WITH checked AS (
    SELECT file_name AS message_id, line_no AS delivery_no,
           CASE WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' THEN 'decoded' ELSE 'malformed' END AS outcome,
           CASE WHEN outcome = 'decoded' THEN body END AS message
    FROM landed_lines WHERE feed = 'queue'
)
SELECT * EXCLUDE (message), {expand_template("json_extract_string(message, '$.@') AS @", MESSAGE_KEYS)}
FROM checked
"""
