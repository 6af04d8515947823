"""Presentation data: display labels, placeholders, colour scores, widths.

These return tables for any renderer (workbook, mail, dashboard) to use; none
of them draws anything. Scores are computed per report column with window
aggregates partitioned by column, over report rows, which are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Display label of each canonical column, as the published reports print them.
# Columns without an entry keep their name; `click_to_ftd_calls_pct` has never
# had a label.
DISPLAY_LABELS = {
    "zone": "Zone",
    "opening_bucket": "Opening Bucket",
    "accounts": "Allocated Accounts",
    "click_to_ftd_calls": "FTD Click to Call",
    "total_ftd_calls": "FTD Total Call",
    "total_ftd_calls_pct": "FTD Total Calls%",
    "ftd_visits": "FTD Visit",
    "ftd_visits_pct": "FTD Visit%",
    "call_coverage": "Unique Call Attempt",
    "visit_coverage": "Unique Visit Attempt",
    "total_coverage": "Unique Total Attempt",
    "call_intensity": "Call Intensity",
    "visit_intensity": "Visit Intensity",
    "total_intensity": "Total Intensity",
    "call_coverage_pct": "Call Coverage%",
    "visit_coverage_pct": "Visit Coverage %",
    "total_coverage_pct": "Total Coverage%",
    "call_coverage_1": "Call Coverage",
    "visit_coverage_1": "Visit Coverage",
    "officer_name": "Officer Name",
    "disposition": "Disposition",
    "status": "Status",
    "customer_name": "Customer Name",
    "officer_mobile": "Officer Mobile",
    "officer_emp_id": "Officer Emp Id",
    "cluster": "Cluster",
    "risk_segment_1": "Risk Segmentation 1",
    "risk_segment_2": "Risk Segmentation 2",
    "allocation_logic": "Allocation Logic",
    "allocation_status": "Allocation Status",
    "field_allocation": "Field Allocation",
    "manager_name": "Manager Name",
    "ptp_date": "Ptp Date",
    "ptp_type": "Ptp Type",
    "dialer_coverage": "Dialer Coverage",
    "dialer_contact": "Dialer Contact",
    "dialer_intensity": "Dialer Intensity",
    "east": "East %",
    "north_1": "North 1 %",
    "north_2": "North 2 %",
    "south": "South %",
    "west_1": "West 1 %",
    "west_2": "West 2 %",
    "total": "Total %",
}

# The worklists label every column.
EXTRACT_LABELS = DISPLAY_LABELS | {
    "application_no": "Allocated Accounts",
    "nbfc": "NBFC",
    "opening_pos": "OpeningPos",
    "city": "City",
    "state": "State",
}

# Colour stops of the two scales: low, middle, high.
MINMAX_COLOURS = ("#f8696b", "#ffeb82", "#63be7b")
MEDIAN_COLOURS = ("#f8696b", "#ffeb84", "#63be7b")

# Columns the mail's zone table colours, and those the report pack colours.
MAIL_SCORED = ("total_ftd_calls_pct", "ftd_visits_pct", "call_intensity", "visit_intensity",
               "call_coverage_pct", "total_coverage_pct")
ACCOUNT_SCORED = ("call_intensity", "visit_intensity")
PACK_SCORED = ("total_ftd_calls_pct", "ftd_visits_pct", "call_intensity", "visit_intensity",
               "call_coverage_pct", "east", "north_1", "north_2", "south", "west_1", "west_2", "total")


def display_labels(df: DataFrame, labels: dict[str, str] = DISPLAY_LABELS) -> DataFrame:
    """Rename the columns that have a display label."""
    return df.withColumnsRenamed({c: labels[c] for c in df.columns if c in labels})


def null_placeholder(df: DataFrame, placeholder: str = "-") -> DataFrame:
    """Every value as text, with `placeholder` for null."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(placeholder)).alias(c) for c in df.columns])


def plain_text(df: DataFrame, placeholder: str = "-") -> DataFrame:
    """Every value as text, numbers without exponents, with `placeholder` for null."""
    def shown(name: str, kind: str) -> Column:
        text = F.col(name).cast("string")
        if kind == "double":
            digits = F.regexp_replace(F.col(name).cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
            text = F.when(text.contains("E"), digits).otherwise(text)
        return F.coalesce(text, F.lit(placeholder)).alias(name)

    return df.select(*[shown(name, kind) for name, kind in df.dtypes])


def worklist_widths(extract: DataFrame, worklist: str, pad: int = 2) -> DataFrame:
    """Display width of each column of a worklist: its longest shown value or header, plus `pad`."""
    longest = plain_text(extract).agg(*[F.max(F.length(c)).alias(c) for c in extract.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.greatest(
        F.coalesce(F.col(c), F.lit(0)), F.lit(len(EXTRACT_LABELS.get(c, c)))) + pad).cast("int").alias("width"))
        for c in extract.columns])
    return longest.select(F.explode(cells).alias("c")).select(F.lit(worklist).alias("worklist"), "c.*")


def _rgb(hex_colour: str) -> tuple[int, int, int]:
    h = hex_colour.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def colour_for(score: Column, stops: tuple[str, str, str]) -> Column:
    """'#rrggbb' of a score in [0, 1] on a three-stop scale: channel-wise linear
    from the low stop at 0 to the middle at 0.5 to the high stop at 1, each
    channel rounded half to even."""
    lo, mid, hi = (_rgb(s) for s in stops)
    channels = []
    for i in range(3):
        lower = F.lit(float(lo[i])) + F.lit(float(mid[i] - lo[i])) * (score / 0.5)
        upper = F.lit(float(mid[i])) + F.lit(float(hi[i] - mid[i])) * ((score - 0.5) / 0.5)
        channels.append(F.rint(F.when(score <= 0.5, lower).otherwise(upper)).cast("int"))
    return F.format_string("#%02x%02x%02x", *channels)


def _scored_cells(report: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    present = [c for c in columns if c in report.columns]
    cells = report.select(
        "row_order",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                            for c in present])).alias("cell"),
    ).select("row_order", "cell.column_name", "cell.value")
    return cells.where(F.col("value").isNotNull())


def heat_scale_minmax(report: DataFrame, columns: tuple[str, ...] = MAIL_SCORED,
                      stops: tuple[str, str, str] = MINMAX_COLOURS) -> DataFrame:
    """Score each metric cell between its column's minimum and maximum,
    leaving out the last row (the grand total); 0.5 when the column is
    constant."""
    last = F.max("row_order").over(Window.partitionBy())
    body = report.withColumn("_last", last).where(F.col("row_order") < F.col("_last")).drop("_last")
    cells = _scored_cells(body, columns)
    per_col = Window.partitionBy("column_name")
    lo, hi = F.min("value").over(per_col), F.max("value").over(per_col)
    score = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("value") - lo) / (hi - lo))
    scored = cells.withColumn("score", score)
    return scored.select("row_order", "column_name", "value", "score",
                         colour_for(F.col("score"), stops).alias("colour"))


def _median_score(v: Column, lo: Column, med: Column, hi: Column) -> Column:
    """0 at the minimum, 0.5 at the median, 1 at the maximum, linear between;
    0.5 on a segment without width."""
    below = F.when(med == lo, F.lit(0.5)).otherwise(0.5 * (v - lo) / (med - lo))
    above = F.when(hi == med, F.lit(0.5)).otherwise(0.5 + 0.5 * (v - med) / (hi - med))
    return F.when(v <= med, below).otherwise(above)


def heat_scale_accounts(accounts: DataFrame, columns: tuple[str, ...] = ACCOUNT_SCORED,
                        stops: tuple[str, str, str] = MEDIAN_COLOURS) -> DataFrame:
    """The median-centred scale on the account table: one row per account and column.

    Minimum, maximum and exact median come from the number of accounts per
    value. Contact counts have few values: their sum is the number of log rows,
    so n rows leave room for less than sqrt(2n) values. The result, one row per
    column, is sent back to the accounts.
    """
    cells = accounts.select("application_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("cell")).select("application_no", "cell.*")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("accounts"))
    scales = per_value.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.percentile("value", 0.5, F.col("accounts")).alias("med"), F.max("value").alias("hi"))
    scored = cells.join(F.broadcast(scales), "column_name").withColumn(
        "score", _median_score(F.col("value"), F.col("lo"), F.col("med"), F.col("hi")))
    return scored.select("application_no", "column_name", "value", "score",
                         colour_for(F.col("score"), stops).alias("colour"))


def heat_scale_median(report: DataFrame, columns: tuple[str, ...] = PACK_SCORED,
                      stops: tuple[str, str, str] = MEDIAN_COLOURS) -> DataFrame:
    """Score each metric cell on a three-point scale, minimum -> median ->
    maximum of its column over all rows; a zero-width segment scores 0.5."""
    cells = _scored_cells(report, columns)
    per_col = Window.partitionBy("column_name")
    lo, hi, med = F.min("value").over(per_col), F.max("value").over(per_col), F.median("value").over(per_col)
    score = _median_score(F.col("value"), lo, med, hi)
    scored = cells.withColumn("score", score)
    return scored.select("row_order", "column_name", "value", "score",
                         colour_for(F.col("score"), stops).alias("colour"))


def column_widths(report: DataFrame, report_name: str, pad: int = 1) -> DataFrame:
    """Display width of each column of a rendered report: the longest of its
    label and its values (nulls shown as '-'), plus `pad`."""
    rendered = display_labels(null_placeholder(report))
    widths = rendered.agg(*[F.max(F.length(F.col(f"`{c}`"))).alias(f"w{i}")
                            for i, c in enumerate(rendered.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_label"),
                 (F.greatest(F.coalesce(F.col(f"w{i}"), F.lit(0)), F.lit(len(c))) + pad).alias("width"))
        for i, c in enumerate(rendered.columns)]))
    return widths.select(stack.alias("w")).select(
        F.lit(report_name).alias("report_name"), F.col("w.position").cast("int").alias("position"),
        "w.column_label", F.col("w.width").cast("int").alias("width"))
