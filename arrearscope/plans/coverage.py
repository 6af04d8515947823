"""One run's conformed inputs and derived tables, built lazily.

`CoverageInputs` reads the six exports of a folder and exposes the conformed
tables, the account table and the unpaid field pool as DataFrames. Nothing is
computed until an action runs; `persist_account_table` materialises the account
table once when several reports are computed from it in one job.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arrearscope.config import as_date
from arrearscope.operators import accounts as acc
from arrearscope.sources import ingest
from arrearscope.session import checkpoint_root
from arrearscope.sources.tables import Exports


class CoverageInputs:
    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_date(as_of)
        self.exports = Exports(spark, base_dir)
        self._account_table: DataFrame | None = None

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    # Conformed inputs -------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return ingest.conform_loan_snapshot(self.exports.loan_accounts, self.as_of)

    @cached_property
    def activity(self) -> DataFrame:
        return ingest.conform_contact_log(self.exports.contact_log)

    @cached_property
    def activity_with_day(self) -> DataFrame:
        """The conformed activity table plus the raw call date."""
        return ingest.conform_contact_log(self.exports.contact_log, keep=("call_date",))

    @cached_property
    def first_allocation(self) -> DataFrame:
        return ingest.first_allocation(self.exports.officer_allocation)

    @cached_property
    def staff(self) -> DataFrame:
        return ingest.first_staff_listing(self.exports.staff_roster)

    @cached_property
    def first_risk(self) -> DataFrame:
        return ingest.first_risk_prediction(self.exports.risk_predictions)

    @property
    def delinquency(self) -> DataFrame:
        return self.exports.delinquency_base

    # Derived tables ---------------------------------------------------------
    @cached_property
    def _built_account_table(self) -> DataFrame:
        return acc.account_table(self.snapshot, self.activity_with_day, self.first_allocation, self.staff,
                                 self.first_risk, self.delinquency, self.as_of)

    @property
    def account_table(self) -> DataFrame:
        """The account table: the materialised one if set, else the lazy plan."""
        if self._account_table is not None:
            return self._account_table
        return self._built_account_table

    def materialize_account_table(self) -> DataFrame:
        """Compute the account table once and cut its lineage with a reliable
        checkpoint in the session's shared checkpoint folder; everything
        derived from it afterwards reads the checkpoint."""
        checkpoint_root(self.spark)
        table = self.account_table.checkpoint(eager=True)
        self.persist_account_table(table)
        return table

    def persist_account_table(self, df: DataFrame) -> None:
        """Use an already materialised account table (cached, checkpointed or
        read back from storage) for everything derived from it."""
        self._account_table = df

    @property
    def pool(self) -> DataFrame:
        if self._account_table is None:
            return self._built_pool
        return acc.unpaid_field_pool(self.account_table)

    @cached_property
    def _built_pool(self) -> DataFrame:
        return acc.unpaid_field_pool(self._built_account_table)

    @property
    def low_call(self) -> DataFrame:
        return acc.low_intensity_extract(self.pool, "call_intensity")

    @property
    def low_visit(self) -> DataFrame:
        return acc.low_intensity_extract(self.pool, "visit_intensity")
