"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Run date of the bundled daily exports; every job takes it as a parameter.
DEFAULT_AS_OF = dt.date(2025, 11, 28)

# The six zones the disposition report lays out as columns, with the column
# name each one gets.
REPORT_ZONES = (
    ("East", "east"),
    ("North 1", "north_1"),
    ("North 2", "north_2"),
    ("South", "south"),
    ("West 1", "west_1"),
    ("West 2", "west_2"),
)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run.

    as_of: the run date; "yesterday" (for-the-day counts) is the day before.
    """

    as_of: dt.date = DEFAULT_AS_OF

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def report_month(self) -> str:
        return self.as_of.strftime("%Y-%m")


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date or an ISO string; None means the default run date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
