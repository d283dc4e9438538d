"""Validate landed file names and extract metadata from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsettle.functions.dates import parse_compact_timestamp
from rxsettle.functions.text import is_full_match


@dataclass(frozen=True)
class FileNamePattern:
    """A ``file_name`` regex with four capture groups: source, environment, date and time."""

    pattern: str

    @property
    def accepted(self) -> Column:
        return is_full_match("file_name", self.pattern)

    @property
    def environment(self) -> Column:
        return self._group(2)

    @property
    def sent_at(self) -> Column:
        return parse_compact_timestamp(self._group(3), self._group(4))

    def _group(self, index: int) -> Column:
        return F.when(self.accepted, F.regexp_extract("file_name", self.pattern, index))


CLAIM_FILE = FileNamePattern(
    r"([a-zA-Z0-9]+)_([a-zA-Z0-9]+)_([0-9]{8})\.([0-9]{6})\.parquet"
)
FEEDBACK_FILE = FileNamePattern(
    r"(hub)_([a-zA-Z0-9]+)_PaymentFeedback_([0-9]{8})_([0-9]{6})\.csv"
)


def source_name() -> Column:
    """Extract the source system from the file name: the text before the first underscore."""
    return F.substring_index("file_name", "_", 1)
