"""Rounding and percentages as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round a double to `digits` decimals, ties to even, by scaling and `rint`.

    Spark's `round` rounds ties up, and `bround` rounds the decimal text of the
    double; scaling first matches how the printed reports have always rounded.
    """
    scale = 10.0 ** digits
    return F.rint(x * F.lit(scale)) / F.lit(scale) if digits else F.rint(x)


def ratio_percent(part: Column, whole: Column) -> Column:
    """part / whole x 100 in doubles, dividing first; null when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


# How a report prints a percentage.
PCT_MODES = ("ceil", "trunc", "round0", "round1", "round2")


def percent(part: Column, whole: Column, mode: str = "round1") -> Column:
    """A percentage in one of the report modes, always as a double.

    ceil: whole number rounded up; trunc: whole number toward zero;
    round0/round1/round2: half to even at 0, 1 or 2 decimals.
    """
    p = ratio_percent(part, whole)
    if mode == "ceil":
        return F.ceil(p).cast("double")
    if mode == "trunc":
        return p.cast("long").cast("double")
    if mode.startswith("round"):
        return round_half_even(p, int(mode[5:]))
    raise ValueError(f"unknown percentage mode {mode!r}")
