"""Latest outcome by zone: counts and balanced shares.

Both cross-tabs are one conditional aggregation per disposition (a pivot with
the zone columns fixed up front), so their size is bounded by the number of
distinct dispositions, whatever the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.config import REPORT_ZONES
from arrearscope.functions.numeric import round_half_even


def _zone_counts(zone_col: str = "zone", zones=REPORT_ZONES):
    return [F.count_if(F.coalesce(F.col(zone_col) == F.lit(z), F.lit(False))).alias(c) for z, c in zones]


def disposition_zone_counts(pool: DataFrame, zones=REPORT_ZONES) -> DataFrame:
    """Accounts per latest outcome (rows) and report zone (columns); 0 in
    empty cells. Accounts of other zones still make their outcome a row."""
    return pool.groupBy("disposition").agg(*_zone_counts(zones=zones))


def disposition_shares(pool: DataFrame, bucket: int = 0, zones=REPORT_ZONES) -> DataFrame:
    """Each outcome's share of each report zone, for one opening bucket.

    A zone cell is the outcome's accounts in the zone over the zone's accounts,
    x 100. A zone without accounts has 0 in every cell, the 'Total' row
    included; in each other zone the shortfall from 100 is added to its largest
    cell (ties: first outcome alphabetically). `total` is the outcome's share
    of all the bucket's accounts, null zone included. A final 'Total' row holds
    the zone columns' sums and 100. Values are rounded to 2 decimals, ties to
    even, after balancing.
    """
    cols = [c for _, c in zones]
    rows = pool.where(F.col("opening_bucket") == bucket)
    counts = rows.groupBy("disposition").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("zone").isNotNull()).alias("_zoned"),
        *_zone_counts(zones=zones),
    )
    everything = Window.partitionBy()
    shares = counts.select(
        "disposition", "_zoned",
        (F.col("_all") / F.sum("_all").over(everything) * 100).alias("total"),
        *[F.coalesce(F.try_divide(F.col(c).cast("double"), F.sum(c).over(everything)) * 100, F.lit(0.0)).alias(c)
          for c in cols],
    ).where(F.col("_zoned") > 0)
    balanced = shares
    for c in cols:
        is_largest = F.row_number().over(Window.orderBy(F.col(c).desc(), F.col("disposition").asc())) == 1
        filled = F.sum(c).over(everything)
        shortfall = F.when(filled > 0, F.lit(100.0) - filled).otherwise(F.lit(0.0))
        balanced = balanced.withColumn(c, F.when(is_largest, F.col(c) + shortfall).otherwise(F.col(c)))
    # Each outcome also counts towards the 'Total' row, so the pool is read once.
    last = F.col("_last") == 1
    out = balanced.withColumn("_last", F.explode(F.array(F.lit(0), F.lit(1)))).groupBy(
        "_last", F.when(last, "Total").otherwise(F.col("disposition")).alias("disposition")).agg(
        *[F.sum(c).alias(c) for c in cols], F.max(F.when(last, 100.0).otherwise(F.col("total"))).alias("total"))
    ordered = F.row_number().over(Window.orderBy("_last", "disposition")).cast("int")
    return out.select(
        "disposition", *[round_half_even(F.col(c), 2).alias(c) for c in cols + ["total"]],
        ordered.alias("row_order"))
