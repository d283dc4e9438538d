"""Run timestamp and environment. Jobs never read the system clock, so runs are reproducible."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsettle.functions.dates import BUSINESS_ZONE, timestamp_ntz_literal


@dataclass(frozen=True)
class Run:
    """Execution context for a job run.

    ``time`` is New York local time, and ``environment`` is included in outbound file names.
    ``repeat`` is a suffix for labels and file names that distinguishes runs with the same time.
    """

    time: datetime
    environment: str = "prod"
    repeat: str = ""

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            raise ValueError(
                "Run takes a wall-clock time; use Run.at for a time with a zone"
            )
        if not re.fullmatch("[A-Za-z0-9]+", self.environment):
            raise ValueError(
                f"environment must be letters and digits: {self.environment!r}"
            )

    @classmethod
    def at(cls, instant: datetime, environment: str = "prod") -> Run:
        """Create a run starting at ``instant``, which can be in any time zone."""
        local_time = instant.astimezone(ZoneInfo(BUSINESS_ZONE))
        return cls(local_time.replace(tzinfo=None, microsecond=0), environment)

    @property
    def instant(self) -> datetime:
        return self.time.replace(tzinfo=ZoneInfo(BUSINESS_ZONE)).astimezone(
            timezone.utc
        )

    @property
    def stamp(self) -> str:
        return f"{self.time:%Y%m%d_%H%M%S}{self.repeat}"

    @property
    def id(self) -> str:
        return f"{self.stamp}_{self.environment}"

    @property
    def today(self) -> Column:
        return F.expr(f"DATE '{self.time.date().isoformat()}'")

    @property
    def now(self) -> Column:
        return timestamp_ntz_literal(self.time)


# Sets the business date for jobs and reports when the caller does not specify one.
DEFAULT_RUN = Run.at(datetime(2026, 7, 1, 10, 30, tzinfo=timezone.utc))
