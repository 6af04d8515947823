"""Column -> Column rules: text, time, rounding and classification.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from arrearscope.functions.classify import (
    allocation_status,
    field_allocation,
    normalize_allocation_logic,
    payment_status,
    ptp_type,
    risk_band,
    risk_code,
)
from arrearscope.functions.numeric import percent, round_half_even
from arrearscope.functions.text import title_case
from arrearscope.functions.timeparse import (
    PTP_FORMATS,
    activity_timestamp,
    parse_mixed_timestamp,
    time_of_day_seconds,
)

__all__ = [
    "PTP_FORMATS", "activity_timestamp", "allocation_status", "field_allocation",
    "normalize_allocation_logic", "parse_mixed_timestamp", "payment_status", "percent",
    "ptp_type", "risk_band", "risk_code", "round_half_even", "time_of_day_seconds", "title_case",
]
