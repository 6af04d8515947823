"""Column contracts of the six daily exports.

Each input declares the columns the jobs need and their Spark types. A run
fails up front when an export lacks one of them or carries it with another
type, instead of failing (or silently mis-joining) halfway through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING, DATE = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()

# Required columns per export, name -> type. Columns not listed pass unchecked.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "loan_accounts": {
        "application_no": LONG, "snapshot_date": DATE, "nbfc": STRING, "dpd_bucket": INT,
        "opening_pos": DOUBLE, "paid_emi_in_current_month": INT, "city": STRING,
        "state": STRING, "zone": STRING,
    },
    "contact_log": {
        "row_no": LONG, "application_id": LONG, "name": STRING, "call_date": DATE,
        "call_time": STRING, "feedback_type": STRING, "disposition": STRING, "ptp_date": STRING,
    },
    "officer_allocation": {
        "row_no": LONG, "application_no": LONG, "officer_name": STRING, "officer_mobile": STRING,
        "officer_emp_id": LONG, "cluster": STRING, "allocation_logic": STRING,
        "allocation_status": STRING,
    },
    "staff_roster": {
        "row_no": LONG, "employee_id": LONG, "job_role": STRING, "reports_to": STRING,
    },
    "risk_predictions": {
        "row_no": LONG, "loanaccno": LONG, "prediction": STRING, "probability": DOUBLE,
    },
    "delinquency_base": {
        "application_no": LONG, "pending_emi_count": INT,
    },
}

INPUT_TABLES = tuple(REQUIRED_COLUMNS)


class SchemaMismatch(ValueError):
    """An export is missing a required column or carries it with another type."""


def validate(df: DataFrame, table: str) -> DataFrame:
    """Return `df` unchanged if it meets the contract of `table`, else raise."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in REQUIRED_COLUMNS[table].items():
        if name not in actual:
            problems.append(f"missing column {name!r}")
        elif actual[name] != dtype:
            problems.append(f"column {name!r} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df
