"""Small raw exports built in a test, written as Parquet in the export layout.

All names, numbers and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SCHEMAS = {
    "loan_accounts": "application_no bigint, snapshot_date date, nbfc string, dpd_bucket int, opening_pos double, "
                     "paid_emi_in_current_month int, city string, state string, zone string",
    "contact_log": "row_no bigint, application_id bigint, name string, call_date date, call_time string, "
                   "feedback_type string, disposition string, ptp_date string, talk_seconds int, remarks string",
    "officer_allocation": "row_no bigint, application_no bigint, officer_name string, officer_mobile string, "
                          "officer_emp_id bigint, cluster string, allocation_logic string, allocation_status string",
    "staff_roster": "row_no bigint, employee_id bigint, employee_name string, job_role string, reports_to string",
    "risk_predictions": "row_no bigint, loanaccno bigint, prediction string, probability double",
    "delinquency_base": "application_no bigint, name string, pending_emi_count int, overdue_amount double",
}


def write_exports(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    for table, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(table, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


D = dt.date
