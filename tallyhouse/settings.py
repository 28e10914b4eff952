"""Business parameters. Jobs take them as arguments; the values here are the defaults."""

from __future__ import annotations

import calendar
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone
from fractions import Fraction


@dataclass(frozen=True)
class Period:
    """An inclusive range of business dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"Period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering a full calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def label(self) -> str:
        """The display label used in messages, such as ``March 2025``."""
        if self == Period.month(self.first.year, self.first.month):
            return f"{self.first:%B %Y}"
        return f"{self.first} to {self.last}"


@dataclass(frozen=True)
class SpikeThresholds:
    """Null rate spike thresholds: above ``share``, or above a multiple of a positive median."""

    share: Fraction = Fraction(1, 5)
    median_multiple: Fraction = Fraction(3)


@dataclass(frozen=True)
class Run:
    """The ID and start time of a load, fixed up front so retried tasks write the same values."""

    run_id: str
    started_at: datetime

    @classmethod
    def start(cls) -> Run:
        """Create a run with a new ID and the current UTC time."""
        return cls(str(uuid.uuid4()), utc_now())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


REPORTING_PERIOD = Period.month(2025, 3)
SPIKE_THRESHOLDS = SpikeThresholds()
SALES_REGIONS = ("North", "South", "East", "West")
# Revenue changes of at least this percentage must be explained to finance.
REVIEW_PERCENT = 3
