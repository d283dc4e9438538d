"""Column expressions for claim numbers and coded claim fields."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsettle.functions.rules import translate_code
from rxsettle.functions.text import zero_pad

# Maps a payee's preference to the payment method reported to manufacturers.
PAYMENT_METHODS = {"Check": "CHK", "ELEC": "ACH", "ELCTRNC": "ACH", "EFT": "ACH"}
# Maps a sender's adjustment code to the claim type: original, adjustment or deletion.
CLAIM_TYPES = {"": "O", " ": "O", "A": "A", "D": "D"}
# Maps a sender's yes/no flag to a boolean.
FLAGS = {"Y": True, "N": False, "": False}
# Pharmacy id type qualifiers, in zero-padded and unpadded form.
NPI_QUALIFIERS = ("01", "1")
NCPDP_QUALIFIERS = ("07", "7")


def claim_number(
    source_code: Column, received_date: date, received_id: Column
) -> Column:
    """Source, ordinal date and sequence number, like ``40-2026182-00-012-345``."""
    digits = zero_pad(received_id.cast("string"), 8)
    groups = [
        F.left(digits, F.length(digits) - 6),
        digits.substr(-6, 3),
        digits.substr(-3, 3),
    ]
    return F.concat(
        source_code, F.lit(f"0-{received_date:%Y%j}-"), F.concat_ws("-", *groups)
    )


def map_payment_method(preference: Column | str) -> Column:
    return translate_code(preference, PAYMENT_METHODS)


def claim_type(adjustment_code: Column | str) -> Column:
    return translate_code(adjustment_code, CLAIM_TYPES)


def parse_flag(text: Column | str) -> Column:
    return translate_code(text, FLAGS)


def extract_pharmacy_ids(
    qualifier: Column, primary_id: Column, alt_qualifier: Column, alt_id: Column
) -> tuple[Column, Column]:
    """Extract the NPI and NCPDP id from a record's primary and alternate pharmacy ids.

    The alternate id is used only if it is of the other type and both qualifiers have the same
    zero-padding.
    """

    def get_id(target_codes: tuple[str, ...], other_codes: tuple[str, ...]) -> Column:
        expected_alt = translate_code(qualifier, dict(zip(other_codes, target_codes)))
        is_primary = qualifier.isin(*target_codes)
        is_alt = alt_qualifier == expected_alt
        return F.when(is_primary, primary_id).when(is_alt, alt_id)

    return get_id(NPI_QUALIFIERS, NCPDP_QUALIFIERS), get_id(
        NCPDP_QUALIFIERS, NPI_QUALIFIERS
    )
