"""Row builders for test tables. All names, numbers and accounts are synthetic."""

from __future__ import annotations

import csv
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.fixed_width import CLAIM_LINE_LAYOUT
from rxsettle.sources.price_files import PRICE_FIELDS
from rxsettle.sources.schemas import SCHEMAS

DAY = date(2026, 3, 8)
NOON = datetime(2026, 3, 8, 12)
NEXT_RUN = Run(DEFAULT_RUN.time + timedelta(days=1))
CLAIM_FILE = "HUB_PROD_20260308.120000.parquet"
FEEDBACK_FILE = "hub_PROD_PaymentFeedback_20260308_120000.csv"

CODE_LISTS = {
    "mfr": {"7": "R7", "23": "R23"},
    "drug": {"D1": "7", "D2": "23", "D3": "23", "D4": "777"},
    "ndc": {"00000000001": "D1", "00000000002": "D2"},
    "msg_loctn": {"001": "011", "051": "020", "052": "070", "301": "095", "310": "096"},
    "txn_reply": {"001": "Y", "003": "N", "090": "Y"},
    "pymt_category": {"10": "First payment"},
    "data_source": {"HUB": "4", "VMS": "1"},
}


def build_code_rows(code_lists: dict[str, dict[str, str]] = CODE_LISTS) -> list[dict]:
    return [
        {"list_name": name, "code": code, "maps_to": maps_to, "label": f"Label {code}"}
        for name, entries in code_lists.items()
        for code, maps_to in entries.items()
    ]


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each named table.

    Other missing tables are created empty, except ``ref_codes``, which gets the default code lists.
    """
    for name, ddl in SCHEMAS.items():
        table_path = folder / f"{name}.parquet"
        if name in rows or not table_path.exists():
            table_rows = rows.get(
                name, build_code_rows() if name == "ref_codes" else []
            )
            assert all(set(row) <= set(arrow_schema(ddl).names) for row in table_rows)
            table_path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(table_rows, arrow_schema(ddl)), folder / "draft"
            )
            (folder / "draft").rename(table_path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_dataframe(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order: scalars for one column, tuples for several."""
    collected = [
        tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def collect_all_columns(rows: DataFrame) -> list[tuple]:
    return values(rows, *rows.columns)


def read_parquet_rows(folder: Path, pattern: str) -> list[dict]:
    """Read rows from the Parquet part files under ``pattern`` in file order, without Spark."""
    part_files = sorted(folder.glob(f"{pattern}/part-*.parquet"))
    return [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]


def read_csv_rows(folder: Path, pattern: str) -> list[dict]:
    part_files = sorted(folder.glob(f"{pattern}/part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def claim(received_id: int, location_code: str, /, **changes) -> dict:
    """Build a claim row with all required fields populated."""
    return {
        "received_id": received_id,
        "received_dt": DAY,
        "internal_claim_num": f"N{received_id}",
        "curr_loctn_cd": location_code,
        "mrn_process_dt": DAY,
        "mrn_txn_cd": "001",
        "medicare_src_of_coverage": "PartD",
        "srvc_dt": DAY,
        "rx_srvc_ref_num": f"RX{received_id}",
        "srvc_npi_num": 900,
        "fill_num": 1,
        "src_claim_type_cd": "O",
        "ndc_cd": "00000000001",
        "drug_id": "D1",
        "quantity_dispensed": Decimal(30),
        "days_supply": 30,
        "orig_submitting_contract_num": "Z1",
        "prescriber_id": "800",
        "data_src_cd": "4",
        "insert_user_id": 1,
        "insert_ts": NOON,
        **changes,
    }


def details(received_id: int, /, **changes) -> dict:
    return {
        "received_id": received_id,
        "received_dt": DAY,
        "mfr_id": "7",
        "mfr_name": "Seven Labs",
        "payee_id": "P1",
        "org_id": "900",
        "pymt_pref": "EFT",
        "wac_amt": Decimal(3),
        "mfp_amt": Decimal(1),
        "sdra_amt": Decimal(60),
        "disb_amt": Decimal(60),
        "pymt_category_cd": "10",
        "sort_key": 1,
        **changes,
    }


def reply(reply_id: int, received_id: int | None, /, **changes) -> dict:
    return {
        "mra_received_id": reply_id,
        "row_kind": "REPLY",
        "mra_received_dt": DAY,
        "claim_received_id": received_id,
        "claim_received_dt": DAY,
        "claim_file_metadata_id": 1,
        "internal_claim_num": f"N{received_id}",
        "mra_pm_yn": True,
        "mra_rfnd_calc_mthd_cd": "1",
        "mra_rfnd_amt": Decimal(60),
        "insert_user_id": 1,
        "insert_ts": NOON,
        **changes,
    }


def reply_error(reply_id: int, received_id: int | None, /, **changes) -> dict:
    error_defaults = {"row_kind": "ERROR", "mra_error_cd_1": "E1", "mrn_sent": False}
    return reply(reply_id, received_id, **{**error_defaults, **changes})


def move(
    received_id: int,
    message_code: str | None,
    location_code: str | None,
    insert_ts: datetime = NOON,
) -> dict:
    return {
        "received_id": received_id,
        "received_dt": DAY,
        "internal_claim_num": f"N{received_id}",
        "claim_msg_cd": message_code,
        "claim_loctn_cd": location_code,
        "insert_user_id": 1,
        "insert_ts": insert_ts,
    }


def logged_file(file_id: int, file_type: str, /, **changes) -> dict:
    return {
        "claim_file_metadata_id": file_id,
        "claim_file_type_cd": file_type,
        "mfr_id": "7",
        "drug_id": "D1",
        "insert_user_id": 1,
        "insert_ts": NOON,
        **changes,
    }


def bank_record(record_id: int, payee_id: str | None, /, **changes) -> dict:
    return {
        "bank_file_dtl_id": record_id,
        "recordoperation": "A",
        "organizationcode": "D",
        "payeeid": payee_id,
        "organizationidentifier": payee_id,
        "organizationname": "Corner Store",
        "organizationlegalname": "Corner Store LLC",
        "paymentmode": "EFT",
        "routingtransitnumber": "990000000",
        "accountnumber": f"A-{payee_id}",
        "effectivestartdate": DAY,
        "refresh_ts": NOON,
        **changes,
    }


def hold(
    payee_id: str | None,
    hold_date: date | None,
    release_date: date | None,
    insert_ts: datetime = NOON,
) -> dict:
    dates = {"hold_dt": hold_date, "release_dt": release_date}
    return {"payee_id": payee_id, **dates, "insert_user_id": 1, "insert_ts": insert_ts}


def record(row_no: int, file_name: str = CLAIM_FILE, /, **fields) -> dict:
    metadata = {"file_name": file_name, "row_no": row_no, "landed_ts": NOON}
    return {**metadata, "clm_cntl_num": f"C{row_no}", "dos": "20260308", **fields}


def build_landed_lines(
    feed: str, file_name: str, *bodies: str | None, landed: datetime = NOON
) -> list[dict]:
    return [
        {
            "feed": feed,
            "file_name": file_name,
            "line_no": line_no,
            "landed_ts": landed,
            "body": body,
        }
        for line_no, body in enumerate(bodies, 1)
    ]


def build_claim_line(**fields: str) -> str:
    fields = {"record_id": "DET", "date_of_service": "20260308", **fields}
    return "".join(
        fields.get(spec.name, "").ljust(spec.width)[: spec.width]
        for spec in CLAIM_LINE_LAYOUT
    )


def build_price_line(**fields: str) -> str:
    fields = {"ndc_cd": "1", "mfp_eff_dt": "20260101", "mfp_per_unit": "1.5", **fields}
    return "|".join(fields.get(name, "") for name in PRICE_FIELDS)
