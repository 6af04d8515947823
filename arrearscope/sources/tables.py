"""Locating and reading the exports of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrearscope.sources.schemas import validate


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str, check: bool = True) -> DataFrame:
    """Read one export (a Parquet file or folder) and check its column contract."""
    df = spark.read.parquet(table_path(base_dir, table))
    return validate(df, table) if check else df


class Exports:
    """The six exports of one run, read lazily from one folder.

    Attribute access reads (and validates) the table; Spark reads only the
    columns and row groups each job needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def loan_accounts(self) -> DataFrame:
        return self.table("loan_accounts")

    @property
    def contact_log(self) -> DataFrame:
        return self.table("contact_log")

    @property
    def officer_allocation(self) -> DataFrame:
        return self.table("officer_allocation")

    @property
    def staff_roster(self) -> DataFrame:
        return self.table("staff_roster")

    @property
    def risk_predictions(self) -> DataFrame:
        return self.table("risk_predictions")

    @property
    def delinquency_base(self) -> DataFrame:
        return self.table("delinquency_base")
