"""The jobs stated in SQL, for DuckDB over the raw exports.

Each constant computes what the query of the same name returns, written
independently of the DataFrame code from the same rules, over views named
after the six exports. The tests run both and compare them; the SQL is a
check, not a second implementation. Run date: 2025-11-28.
"""

from __future__ import annotations

AS_OF = "DATE '2025-11-28'"
YESTERDAY = "DATE '2025-11-27'"

SNAPSHOT = f"""
SELECT DISTINCT application_no, snapshot_date, nbfc, dpd_bucket AS opening_bucket, opening_pos,
       paid_emi_in_current_month AS paid_emi_count, city, state, zone
FROM loan_accounts WHERE snapshot_date = {AS_OF}"""

ACTIVITY = r"""
SELECT row_no, application_id AS application_no, name,
       CAST(call_date AS TIMESTAMP) + to_seconds(
         CASE WHEN regexp_full_match(call_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(call_time, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(call_time, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(call_time, ':', 3) AS BIGINT)
              ELSE 0 END) AS activity_ts,
       feedback_type, disposition, ptp_date AS ptp_raw
FROM contact_log"""

FIRST_ALLOCATION = """
SELECT application_no, row_no, officer_name, officer_mobile, officer_emp_id, cluster,
       allocation_logic, allocation_status
FROM (SELECT *, row_number() OVER (PARTITION BY application_no ORDER BY row_no) AS rn
      FROM officer_allocation) WHERE rn = 1"""

FIRST_STAFF = """
SELECT employee_id, row_no, job_role AS designation, reports_to AS manager_name
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY row_no) AS rn
      FROM staff_roster) WHERE rn = 1"""

FIRST_RISK = """
SELECT loanaccno AS application_no, row_no, prediction, probability
FROM (SELECT *, row_number() OVER (PARTITION BY loanaccno ORDER BY row_no) AS rn
      FROM risk_predictions) WHERE rn = 1"""

ZERO_EMI = """
SELECT DISTINCT application_no, 'Paid' AS status FROM delinquency_base WHERE pending_emi_count = 0"""


def title_sql(expr: str) -> str:
    """Title case: letters after a non-letter (or at the start) upper-cased."""
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: upper(x[1]) || x[2:]), '')")


def ptp_parse_sql(expr: str) -> str:
    """Promise-date text to a timestamp, formats in order, whole text only."""
    return f"""coalesce(
  CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({expr}, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({expr}, '%m/%d/%Y') END,
  CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({expr}, '%d/%m/%Y') END,
  CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({expr}, '%d-%b-%Y') END)"""


LATEST_CONTACT_PER_ACCOUNT = f"""
SELECT application_no, row_no, activity_ts, {title_sql('name')} AS customer_name,
       feedback_type, disposition, ptp_raw
FROM (SELECT *, row_number() OVER (PARTITION BY application_no
                                   ORDER BY activity_ts DESC NULLS LAST, row_no) AS rn
      FROM ({ACTIVITY})) WHERE rn = 1"""

LATEST_AGENT = f"""
SELECT application_no, disposition
FROM (SELECT *, row_number() OVER (PARTITION BY application_no
                                   ORDER BY activity_ts DESC NULLS LAST, row_no) AS rn
      FROM ({ACTIVITY}) WHERE disposition IS NULL OR disposition NOT IN ('Missed', 'Connected'))
WHERE rn = 1"""

CONTACT_COUNTS = f"""
SELECT application_id AS application_no,
       count(*) FILTER (WHERE feedback_type = 'Call') AS ci,
       count(*) FILTER (WHERE feedback_type = 'Visit') AS vi,
       count(*) FILTER (WHERE disposition = 'Connected') AS dc,
       count(*) FILTER (WHERE disposition IN ('Connected', 'Missed')) AS di,
       count(*) FILTER (WHERE feedback_type = 'Call' AND call_date = {YESTERDAY}) AS tfc,
       count(*) FILTER (WHERE feedback_type = 'Call' AND call_date = {YESTERDAY}
                        AND disposition IN ('Connected', 'Missed')) AS cfc,
       count(*) FILTER (WHERE feedback_type = 'Visit' AND call_date = {YESTERDAY}) AS fv
FROM contact_log GROUP BY application_id"""

ACCOUNT_TABLE = f"""
WITH snap AS ({SNAPSHOT}),
latest AS ({LATEST_CONTACT_PER_ACCOUNT}),
agent AS ({LATEST_AGENT}),
cnt AS ({CONTACT_COUNTS}),
alloc AS ({FIRST_ALLOCATION}),
staff AS ({FIRST_STAFF}),
risk AS ({FIRST_RISK}),
zero AS ({ZERO_EMI}),
base AS (
  SELECT s.*, l.customer_name, l.ptp_raw, ag.disposition AS agent_disposition,
         coalesce(c.ci, 0) AS ci, coalesce(c.vi, 0) AS vi, coalesce(c.dc, 0) AS dc, coalesce(c.di, 0) AS di,
         coalesce(c.tfc, 0) AS tfc, coalesce(c.cfc, 0) AS cfc, coalesce(c.fv, 0) AS fv,
         a.officer_name, a.officer_mobile, a.officer_emp_id, a.cluster, a.allocation_status AS raw_status,
         CASE WHEN a.allocation_logic IN ('Field ', 'Bucket Allocation') THEN 'Officer allocation'
              WHEN a.allocation_logic IS NULL THEN '-' ELSE a.allocation_logic END AS logic,
         st.designation, st.manager_name, r.prediction, z.status AS override_status,
         CASE WHEN s.paid_emi_count = 0 THEN 'Unpaid' ELSE 'Paid' END AS snapshot_status,
         {ptp_parse_sql('l.ptp_raw')} AS ptp_date
  FROM snap s
  LEFT JOIN latest l ON l.application_no = s.application_no
  LEFT JOIN agent ag ON ag.application_no = s.application_no
  LEFT JOIN cnt c ON c.application_no = s.application_no
  LEFT JOIN alloc a ON a.application_no = s.application_no
  LEFT JOIN staff st ON st.employee_id = a.officer_emp_id
  LEFT JOIN risk r ON r.application_no = s.application_no
  LEFT JOIN zero z ON z.application_no = s.application_no),
s1 AS (SELECT *, CASE WHEN logic = 'Officer allocation' THEN 'Officer allocation' ELSE raw_status END AS status1
       FROM base),
s2 AS (SELECT *, CASE WHEN status1 IN ('Officer allocation', 'Managers Allocation')
                           AND contains(designation, 'Manager') THEN 'Managers Allocation'
                      ELSE status1 END AS alloc_status FROM s1)
SELECT application_no, nbfc, customer_name, opening_bucket, officer_name, officer_mobile, officer_emp_id,
       opening_pos, coalesce(override_status, snapshot_status) AS status, city, state, zone, cluster,
       CASE WHEN contains(prediction, 'L') THEN 'Low' WHEN contains(prediction, 'M') THEN 'Medium'
            WHEN contains(prediction, 'H') THEN 'High' ELSE 'No Segment Found' END AS risk_segment_1,
       nullif(regexp_extract(prediction, '[LHM][0-9]'), '') AS risk_segment_2,
       logic AS allocation_logic, alloc_status AS allocation_status,
       CASE WHEN alloc_status IN ('Officer allocation', 'Managers Allocation') THEN 'Yes' ELSE 'No' END
         AS field_allocation,
       CAST(ci > 0 AS INTEGER) AS call_coverage, CAST(vi > 0 AS INTEGER) AS visit_coverage,
       CAST(ci + vi > 0 AS INTEGER) AS total_coverage,
       coalesce(agent_disposition, 'No Feedback') AS disposition,
       CAST(ci AS BIGINT) AS call_intensity, CAST(vi AS BIGINT) AS visit_intensity,
       CAST(ci + vi AS BIGINT) AS total_intensity, manager_name, ptp_date,
       CASE WHEN snapshot_status = 'Paid' OR ptp_date IS NULL OR ptp_date = TIMESTAMP '1970-01-01 00:00:00'
              THEN 'NA'
            WHEN CAST(ptp_date AS DATE) > {AS_OF} THEN 'Future PTP'
            WHEN CAST(ptp_date AS DATE) = {AS_OF} THEN 'Today’s PTP'
            ELSE 'Broken PTP' END AS ptp_type,
       CAST(di > 0 AS INTEGER) AS dialer_coverage, CAST(dc AS BIGINT) AS dialer_contact,
       CAST(di AS BIGINT) AS dialer_intensity, CAST(cfc AS BIGINT) AS click_to_ftd_calls,
       CAST(tfc AS BIGINT) AS total_ftd_calls, CAST(fv AS BIGINT) AS ftd_visits
FROM s2"""

UNPAID_FIELD_POOL = f"""
SELECT * FROM ({ACCOUNT_TABLE}) WHERE status = 'Unpaid' AND field_allocation = 'Yes'"""

LOW_CALL_EXTRACT = f"SELECT * FROM ({UNPAID_FIELD_POOL}) WHERE call_intensity IN (0, 1)"
LOW_VISIT_EXTRACT = f"SELECT * FROM ({UNPAID_FIELD_POOL}) WHERE visit_intensity IN (0, 1)"


def _r(expr: str, digits: int) -> str:
    return f"round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits}" if digits else f"round_even({expr}, 0)"


def _pct(num: str, den: str, mode: str) -> str:
    ratio = f"(CAST({num} AS DOUBLE) / {den}) * 100"
    if mode == "ceil":
        return f"CAST(ceil({ratio}) AS DOUBLE)"
    if mode == "trunc":
        return f"CAST(trunc({ratio}) AS DOUBLE)"
    return f"CAST({_r(ratio, int(mode[5:]))} AS DOUBLE)"


SUMMED = ("click_to_ftd_calls", "total_ftd_calls", "ftd_visits", "call_coverage", "visit_coverage",
          "total_coverage")
MEANS = ("call_intensity", "visit_intensity", "total_intensity")
PCT_OF = {"call_coverage_pct": "call_coverage", "visit_coverage_pct": "visit_coverage",
          "total_coverage_pct": "total_coverage", "total_ftd_calls_pct": "total_ftd_calls",
          "ftd_visits_pct": "ftd_visits", "click_to_ftd_calls_pct": "click_to_ftd_calls"}


def _metrics(columns, mode: str) -> str:
    out = []
    for c in columns:
        if c == "accounts":
            out.append("accounts")
        elif c in PCT_OF:
            out.append(f"{_pct(PCT_OF[c], 'accounts', mode)} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


def _grouped(source: str, key_sql: str, where: str, columns) -> str:
    aggs = ["CAST(count(*) AS BIGINT) AS accounts"]
    aggs += [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMED]
    aggs += [f"{_r(f'avg({c})', 1)} AS {c}" for c in MEANS]
    return f"SELECT {key_sql}, {', '.join(aggs)} FROM ({source}) WHERE {where} GROUP BY ALL"


def flat_report_sql(source: str, key: str, columns, mode: str = "round1", grand_mode: str | None = None) -> str:
    """Detail row per non-null key, key ascending, then the grand total."""
    grand_aggs = ["CAST(sum(accounts) AS BIGINT) AS accounts"]
    grand_aggs += [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMED]
    grand_aggs += [f"round_even(sum(round_even({c} * 10, 0)) / count(*), 0) / 10 AS {c}" for c in MEANS]
    return f"""
WITH d AS ({_grouped(source, key, f'{key} IS NOT NULL', columns)}),
g AS (SELECT {', '.join(grand_aggs)}, count(*) AS n FROM d)
SELECT {key}, {_metrics(columns, mode)}, 'detail' AS row_kind,
       CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS row_order FROM d
UNION ALL
SELECT 'Grand Total', {_metrics(columns, grand_mode or mode)}, 'grand_total',
       CAST((SELECT count(*) FROM d) + 1 AS INTEGER) FROM g WHERE n > 0"""


def nested_report_sql(source: str, outer: str, inner: str, columns, mode: str = "round1",
                      grand_mode: str | None = None, group_order: str = "key",
                      outer_expr: str | None = None) -> str:
    """Details per (outer, inner), a subtotal per outer key, then the grand total."""
    okey = f"{outer_expr or outer} AS {outer}"
    grand_aggs = ["CAST(sum(accounts) AS BIGINT) AS accounts"]
    grand_aggs += [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMED]
    grand_aggs += [f"round_even(sum(round_even({c} * 10, 0)) / count(*), 0) / 10 AS {c}" for c in MEANS]
    if group_order == "fewest_details":
        gorder = "coalesce(nd, 0), o_sort"
    elif group_order == "most_details":
        gorder = "coalesce(nd, 0) DESC, o_sort"
    else:
        gorder = "o_sort"
    return f"""
WITH d AS ({_grouped(source, f'{okey}, {inner}', f'{outer_expr or outer} IS NOT NULL AND {inner} IS NOT NULL', columns)}),
s AS ({_grouped(source, okey, f'{outer_expr or outer} IS NOT NULL', columns)}),
nd AS (SELECT {outer} AS k, count(*) AS nd FROM d GROUP BY 1),
g AS (SELECT {', '.join(grand_aggs)}, count(*) AS n FROM d),
rows AS (
  SELECT CAST({outer} AS VARCHAR) AS {outer}, CAST({inner} AS VARCHAR) AS {inner}, {_metrics(columns, mode)},
         'detail' AS row_kind, 0 AS grand, {outer} AS o_sort, 0 AS kind, {inner} AS i_sort FROM d
  UNION ALL
  SELECT CAST({outer} AS VARCHAR) || ' Total', '', {_metrics(columns, mode)}, 'subtotal', 0, {outer}, 1, NULL FROM s
  UNION ALL
  SELECT 'Grand Total', '', {_metrics(columns, grand_mode or mode)}, 'grand_total', 1, NULL, 2, NULL
  FROM g WHERE n > 0)
SELECT r.* EXCLUDE (grand, o_sort, kind, i_sort),
       CAST(row_number() OVER (ORDER BY grand, {gorder}, kind, i_sort) AS INTEGER) AS row_order
FROM rows r LEFT JOIN nd ON nd.k = r.o_sort"""


M7 = ("accounts", "call_coverage", "visit_coverage", "total_coverage", "call_intensity", "visit_intensity",
      "total_intensity", "call_coverage_pct", "visit_coverage_pct", "total_coverage_pct")
FTD_TOTAL = ("accounts", "click_to_ftd_calls", "total_ftd_calls", "total_ftd_calls_pct", "ftd_visits",
             "ftd_visits_pct", "call_coverage", "visit_coverage", "total_coverage", "call_intensity",
             "visit_intensity", "total_intensity", "call_coverage_pct", "visit_coverage_pct",
             "total_coverage_pct")
FTD_CLICK = ("accounts", "click_to_ftd_calls", "total_ftd_calls", "click_to_ftd_calls_pct", "ftd_visits",
             "ftd_visits_pct", "call_coverage", "visit_coverage", "total_coverage", "call_intensity",
             "visit_intensity", "total_intensity", "call_coverage_pct", "visit_coverage_pct",
             "total_coverage_pct")

STRESS_0 = f"SELECT * FROM ({ACCOUNT_TABLE}) WHERE status = 'Unpaid' AND opening_bucket = 0"
STRESS_30 = f"SELECT * FROM ({ACCOUNT_TABLE}) WHERE status = 'Unpaid' AND opening_bucket = 30"

REPORT_ZONE = flat_report_sql(UNPAID_FIELD_POOL, "zone", FTD_TOTAL)
REPORT_STRESS_BUCKET_0 = flat_report_sql(STRESS_0, "zone", FTD_CLICK)
REPORT_STRESS_BUCKET_30 = flat_report_sql(STRESS_30, "zone", FTD_CLICK, grand_mode="round0")
REPORT_OFFICER = flat_report_sql(UNPAID_FIELD_POOL, "officer_name", FTD_CLICK, mode="round0")
REPORT_BUCKET_ZONE = nested_report_sql(UNPAID_FIELD_POOL, "opening_bucket", "zone", M7, mode="ceil",
                                       grand_mode="trunc")
REPORT_ZONE_BUCKET = nested_report_sql(UNPAID_FIELD_POOL, "zone", "opening_bucket", FTD_TOTAL,
                                       group_order="fewest_details")
REPORT_STATE_BUCKET = nested_report_sql(UNPAID_FIELD_POOL, "state", "opening_bucket", FTD_TOTAL,
                                        group_order="most_details")
REPORT_LOW_CALL = nested_report_sql(LOW_CALL_EXTRACT, "call_coverage_1", "zone", M7,
                                    outer_expr="CAST(call_coverage AS VARCHAR)")
REPORT_LOW_VISIT = nested_report_sql(LOW_VISIT_EXTRACT, "visit_coverage_1", "zone", M7,
                                     outer_expr="CAST(visit_coverage AS VARCHAR)")

_ZONES = (("East", "east"), ("North 1", "north_1"), ("North 2", "north_2"), ("South", "south"),
          ("West 1", "west_1"), ("West 2", "west_2"))

DISPOSITION_ZONE_COUNTS = f"""
SELECT disposition, {', '.join(f"CAST(count(*) FILTER (WHERE zone = '{z}') AS BIGINT) AS {c}" for z, c in _ZONES)}
FROM ({UNPAID_FIELD_POOL}) GROUP BY disposition"""

_ZC = [c for _, c in _ZONES]
REPORT_DISPOSITION = f"""
WITH b AS (SELECT * FROM ({UNPAID_FIELD_POOL}) WHERE opening_bucket = 0),
cnt AS (SELECT disposition, count(*) AS n_all, count(zone) AS n_zoned,
               {', '.join(f"count(*) FILTER (WHERE zone = '{z}') AS {c}" for z, c in _ZONES)}
        FROM b GROUP BY disposition),
tot AS (SELECT {', '.join(f'sum({c}) AS {c}' for c in _ZC)}, (SELECT count(DISTINCT application_no) FROM b) AS accts
        FROM cnt),
sh AS (SELECT cnt.disposition, cnt.n_all * 100.0 / tot.accts AS total,
              {', '.join(f'CASE WHEN tot.{c} = 0 THEN 0.0 ELSE cnt.{c} * 1.0 / tot.{c} * 100 END AS {c}' for c in _ZC)}
       FROM cnt, tot WHERE cnt.n_zoned > 0),
bal AS (SELECT disposition, total,
              {', '.join(f'''CASE WHEN row_number() OVER (ORDER BY {c} DESC, disposition) = 1
                    AND sum({c}) OVER () > 0
                    THEN {c} + (100 - sum({c}) OVER ()) ELSE {c} END AS {c}''' for c in _ZC)}
        FROM sh),
rows AS (SELECT disposition, {', '.join(_ZC)}, total, 0 AS last FROM bal
         UNION ALL
         SELECT 'Total', {', '.join(f'sum({c})' for c in _ZC)}, 100.0, 1 FROM bal HAVING count(*) > 0)
SELECT disposition, {', '.join(f'round_even({c} * 100, 0) / 100 AS {c}' for c in _ZC + ['total'])},
       CAST(row_number() OVER (ORDER BY last, disposition) AS INTEGER) AS row_order
FROM rows"""

CHANNEL_CONTACTED_ACCOUNTS = """
SELECT DISTINCT application_id AS application_no, feedback_type AS channel
FROM contact_log WHERE feedback_type IN ('Call', 'Visit')"""

_AT = f"({ACCOUNT_TABLE})"

LATEST_DISPOSITION = f"SELECT application_no, disposition FROM {_AT}"

ACCOUNT_ACTIVITY_METRICS = f"""
SELECT application_no, call_intensity, visit_intensity, total_intensity, call_coverage, visit_coverage,
       total_coverage, dialer_contact, dialer_intensity, dialer_coverage, total_ftd_calls,
       click_to_ftd_calls, ftd_visits FROM {_AT}"""

ACCOUNT_ALLOCATION_CLASS = f"""
WITH a AS ({FIRST_ALLOCATION}), st AS ({FIRST_STAFF})
SELECT t.application_no, t.officer_name, t.officer_mobile, t.officer_emp_id, t.cluster, st.designation,
       t.manager_name, t.allocation_logic, t.allocation_status, t.field_allocation
FROM {_AT} t LEFT JOIN a ON a.application_no = t.application_no
LEFT JOIN st ON st.employee_id = a.officer_emp_id"""

ACCOUNT_RISK_SEGMENT = f"""
WITH r AS ({FIRST_RISK})
SELECT s.application_no, r.prediction,
       CASE WHEN contains(r.prediction, 'L') THEN 'Low' WHEN contains(r.prediction, 'M') THEN 'Medium'
            WHEN contains(r.prediction, 'H') THEN 'High' ELSE 'No Segment Found' END AS risk_segment_1,
       nullif(regexp_extract(r.prediction, '[LHM][0-9]'), '') AS risk_segment_2
FROM ({SNAPSHOT}) s LEFT JOIN r ON r.application_no = s.application_no"""

ACCOUNT_PTP_STATUS = f"""
WITH l AS ({LATEST_CONTACT_PER_ACCOUNT}),
b AS (SELECT s.application_no, l.ptp_raw, {ptp_parse_sql('l.ptp_raw')} AS ptp_date,
             CASE WHEN s.paid_emi_count = 0 THEN 'Unpaid' ELSE 'Paid' END AS snapshot_status
      FROM ({SNAPSHOT}) s LEFT JOIN l ON l.application_no = s.application_no)
SELECT application_no, ptp_raw, ptp_date, snapshot_status,
       CASE WHEN snapshot_status = 'Paid' OR ptp_date IS NULL OR ptp_date = TIMESTAMP '1970-01-01 00:00:00'
              THEN 'NA'
            WHEN CAST(ptp_date AS DATE) > {AS_OF} THEN 'Future PTP'
            WHEN CAST(ptp_date AS DATE) = {AS_OF} THEN 'Today’s PTP'
            ELSE 'Broken PTP' END AS ptp_type
FROM b"""

ACCOUNT_FINAL_STATUS = f"""
SELECT s.application_no, CASE WHEN s.paid_emi_count = 0 THEN 'Unpaid' ELSE 'Paid' END AS snapshot_status,
       CASE WHEN z.application_no IS NOT NULL THEN 'Paid'
            WHEN s.paid_emi_count = 0 THEN 'Unpaid' ELSE 'Paid' END AS status
FROM ({SNAPSHOT}) s LEFT JOIN ({ZERO_EMI}) z ON z.application_no = s.application_no"""

PREVIOUS_DAY_CONTACTS = f"""
SELECT * FROM ({ACTIVITY}) WHERE CAST(activity_ts AS DATE) = {YESTERDAY} AND feedback_type IN ('Call', 'Visit')"""

DUPLICATE_ALLOCATION_AUDIT = """
SELECT application_no, count(*) AS rows, count(DISTINCT officer_emp_id) AS officers,
       (array_agg(officer_emp_id ORDER BY row_no))[1] AS first_officer_emp_id,
       (array_agg(officer_emp_id ORDER BY row_no DESC))[1] AS last_officer_emp_id
FROM officer_allocation GROUP BY application_no HAVING count(*) >= 2"""

ORPHAN_CONTACT_AUDIT = f"""
SELECT application_id, count(*) AS rows, min(call_date) AS first_call_date, max(call_date) AS last_call_date
FROM contact_log WHERE application_id NOT IN (SELECT application_no FROM ({SNAPSHOT}))
GROUP BY application_id"""

UNKNOWN_OFFICER_AUDIT = f"""
SELECT officer_emp_id, count(*) AS accounts FROM ({FIRST_ALLOCATION})
WHERE officer_emp_id IS NOT NULL AND officer_emp_id NOT IN (SELECT employee_id FROM staff_roster)
GROUP BY officer_emp_id"""

DUPLICATE_CONTACT_AUDIT = """
SELECT min(row_no) AS first_row_no, application_id, call_date, call_time, count(*) AS copies
FROM contact_log
GROUP BY application_id, name, call_date, call_time, feedback_type, disposition, ptp_date, talk_seconds, remarks
HAVING count(*) >= 2"""

EXCESS_DAILY_CALLS = """
SELECT application_id, call_date, count(*) AS calls FROM contact_log
WHERE feedback_type = 'Call' AND call_date IS NOT NULL GROUP BY ALL HAVING count(*) > 3"""

OFF_HOURS_CONTACTS = r"""
WITH t AS (
  SELECT call_date, feedback_type,
         CAST(split_part(call_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(call_time, ':', 2) AS BIGINT) * 60
         + CAST(split_part(call_time, ':', 3) AS BIGINT) AS secs
  FROM contact_log
  WHERE call_date IS NOT NULL AND regexp_full_match(call_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT call_date, feedback_type, count(*) FILTER (WHERE secs < 28800 OR secs >= 68400) AS off_hours,
       count(*) AS timed_rows
FROM t GROUP BY ALL"""

STATUS_OVERRIDE_AUDIT = f"""
SELECT s.zone, count(*) FILTER (WHERE f.snapshot_status = 'Unpaid') AS unpaid_in_snapshot,
       count(*) FILTER (WHERE f.snapshot_status = 'Unpaid' AND f.status = 'Paid') AS overridden_to_paid
FROM ({SNAPSHOT}) s JOIN ({ACCOUNT_FINAL_STATUS}) f ON f.application_no = s.application_no
GROUP BY s.zone"""

SNAPSHOT_CHANGE_AUDIT = """
WITH o AS (SELECT DISTINCT application_no, paid_emi_in_current_month AS p, dpd_bucket AS b
           FROM loan_accounts WHERE snapshot_date = DATE '2025-11-27'),
n AS (SELECT DISTINCT application_no, paid_emi_in_current_month AS p, dpd_bucket AS b
      FROM loan_accounts WHERE snapshot_date = DATE '2025-11-28')
SELECT coalesce(o.application_no, n.application_no) AS application_no,
       CASE WHEN o.application_no IS NULL THEN 'new' WHEN n.application_no IS NULL THEN 'dropped'
            ELSE 'changed' END AS change,
       o.p AS old_paid_emi_count, n.p AS new_paid_emi_count, o.b AS old_bucket, n.b AS new_bucket
FROM o FULL OUTER JOIN n ON o.application_no = n.application_no
WHERE o.application_no IS NULL OR n.application_no IS NULL
   OR o.p IS DISTINCT FROM n.p OR o.b IS DISTINCT FROM n.b"""

TOP_CONTACTED_ACCOUNTS = """
SELECT CAST(rank AS INTEGER) AS rank, application_id, contacts FROM (
  SELECT application_id, count(*) AS contacts,
         row_number() OVER (ORDER BY count(*) DESC, application_id) AS rank
  FROM contact_log GROUP BY application_id) WHERE rank <= 100"""


def _coverage_by(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS accounts, CAST(sum(total_coverage) AS BIGINT) AS total_coverage,
       {_pct('sum(total_coverage)', 'count(*)', 'round1')} AS total_coverage_pct,
       {_r('avg(call_intensity)', 1)} AS call_intensity, {_r('avg(visit_intensity)', 1)} AS visit_intensity,
       CAST(sum(dialer_contact) AS BIGINT) AS dialer_contact
FROM ({UNPAID_FIELD_POOL}) GROUP BY {key}"""


COVERAGE_BY_MANAGER = _coverage_by("manager_name")
COVERAGE_BY_CLUSTER = _coverage_by("cluster")
COVERAGE_BY_LENDER = _coverage_by("nbfc")
COVERAGE_BY_RISK_SEGMENT = _coverage_by("risk_segment_1")

PTP_STATUS_SUMMARY = f"SELECT zone, ptp_type, count(*) AS accounts FROM {_AT} GROUP BY ALL"

DAILY_CONTACT_TREND = f"""
SELECT c.call_date, s.zone, c.feedback_type, count(*) AS contacts, count(DISTINCT c.application_id) AS accounts,
       count(*) FILTER (WHERE c.disposition = 'Connected') AS connected
FROM contact_log c LEFT JOIN ({SNAPSHOT}) s ON s.application_no = c.application_id
GROUP BY ALL"""

OFFICER_DAILY_CONTACTS = f"""
SELECT a.officer_emp_id, c.call_date, count(*) FILTER (WHERE c.feedback_type = 'Call') AS calls,
       count(*) FILTER (WHERE c.feedback_type = 'Visit') AS visits,
       count(DISTINCT c.application_id) AS accounts
FROM contact_log c JOIN ({FIRST_ALLOCATION}) a ON a.application_no = c.application_id
WHERE a.officer_emp_id IS NOT NULL GROUP BY ALL"""

DIALER_CONNECT_RATE_BY_ZONE = f"""
SELECT zone, count(*) AS accounts, CAST(sum(dialer_intensity) AS BIGINT) AS dialer_intensity,
       CAST(sum(dialer_contact) AS BIGINT) AS dialer_contact,
       CASE WHEN sum(dialer_intensity) = 0 THEN NULL
            ELSE {_pct('sum(dialer_contact)', 'sum(dialer_intensity)', 'round1')} END AS connect_rate_pct,
       {_pct('sum(dialer_coverage)', 'count(*)', 'round1')} AS dialer_coverage_pct
FROM ({UNPAID_FIELD_POOL}) GROUP BY zone"""

DAYS_SINCE_LAST_CONTACT = f"""
SELECT p.application_no, p.officer_emp_id, p.zone, CAST(l.activity_ts AS DATE) AS last_contact_date,
       CAST(datediff('day', CAST(l.activity_ts AS DATE), {AS_OF}) AS INTEGER) AS days_since_contact
FROM ({UNPAID_FIELD_POOL}) p LEFT JOIN ({LATEST_CONTACT_PER_ACCOUNT}) l ON l.application_no = p.application_no"""

UNCONTACTED_ACCOUNTS_BY_OFFICER = f"""
SELECT officer_emp_id, min(officer_name) AS officer_name, count(*) AS pool_accounts,
       count(*) FILTER (WHERE total_intensity = 0) AS uncontacted,
       {_pct('count(*) FILTER (WHERE total_intensity = 0)', 'count(*)', 'round1')} AS uncontacted_pct
FROM ({UNPAID_FIELD_POOL}) GROUP BY officer_emp_id"""

RISK_SEGMENT_PAYMENT_RATE = f"""
SELECT r.risk_segment_1, count(*) AS accounts, count(*) FILTER (WHERE f.status = 'Paid') AS paid_accounts,
       {_pct("count(*) FILTER (WHERE f.status = 'Paid')", 'count(*)', 'round1')} AS paid_pct
FROM ({ACCOUNT_RISK_SEGMENT}) r JOIN ({ACCOUNT_FINAL_STATUS}) f ON f.application_no = r.application_no
GROUP BY r.risk_segment_1"""

PTP_FOLLOWUP_WORKLIST = f"""
SELECT application_no, officer_emp_id, officer_name, zone, ptp_date, ptp_type,
       CAST(datediff('day', CAST(ptp_date AS DATE), {AS_OF}) AS INTEGER) AS days_past_promise
FROM ({UNPAID_FIELD_POOL}) WHERE ptp_type IN ('Today’s PTP', 'Broken PTP')"""

OFFICER_PTP_DUE_LOAD = f"""
SELECT officer_emp_id, min(officer_name) AS officer_name, count(*) AS pool_accounts,
       count(*) FILTER (WHERE ptp_type = 'Today’s PTP') AS ptp_due_today,
       count(*) FILTER (WHERE ptp_type = 'Broken PTP') AS ptp_broken,
       {_pct("count(*) FILTER (WHERE ptp_type IN ('Today’s PTP', 'Broken PTP'))", 'count(*)', 'round1')}
         AS followup_pct
FROM ({UNPAID_FIELD_POOL}) GROUP BY officer_emp_id"""

PAYMENT_ATTRIBUTION = f"""
WITH s AS (SELECT DISTINCT application_no, snapshot_date, paid_emi_in_current_month AS n
           FROM loan_accounts WHERE paid_emi_in_current_month IS NOT NULL),
p AS (SELECT application_no, snapshot_date AS paid_date,
             n - lag(n) OVER (PARTITION BY application_no ORDER BY snapshot_date) AS instalments FROM s),
c AS (SELECT p.application_no, p.paid_date, a.row_no, a.activity_ts, a.feedback_type, a.disposition
      FROM p JOIN ({ACTIVITY}) a ON a.application_no = p.application_no AND a.activity_ts < p.paid_date
      WHERE p.instalments > 0 AND a.feedback_type IN ('Call', 'Visit')
      QUALIFY row_number() OVER (PARTITION BY p.application_no, p.paid_date
                                 ORDER BY a.activity_ts DESC, a.row_no) = 1)
SELECT p.application_no, p.paid_date, p.instalments, c.row_no AS contact_row_no, c.activity_ts AS contact_ts,
       c.feedback_type, c.disposition,
       CAST(datediff('day', CAST(c.activity_ts AS DATE), p.paid_date) AS INTEGER) AS days_before
FROM p LEFT JOIN c USING (application_no, paid_date) WHERE p.instalments > 0"""

ACCOUNT_SNAPSHOT_HISTORY = """
WITH days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no
              FROM (SELECT DISTINCT snapshot_date FROM loan_accounts)),
s AS (SELECT DISTINCT application_no, snapshot_date, day_no, nbfc, dpd_bucket AS opening_bucket, opening_pos,
             paid_emi_in_current_month AS paid_emi_count, city, state, zone
      FROM loan_accounts JOIN days USING (snapshot_date)),
runs AS (SELECT *, day_no - row_number() OVER (
           PARTITION BY application_no, nbfc, opening_bucket, opening_pos, paid_emi_count, city, state, zone
           ORDER BY day_no) AS run FROM s)
SELECT application_no, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM loan_accounts) AS is_current,
       nbfc, opening_bucket, opening_pos, paid_emi_count, city, state, zone
FROM runs
GROUP BY application_no, nbfc, opening_bucket, opening_pos, paid_emi_count, city, state, zone, run"""

COVERAGE_BACKFILL = f"""
WITH field AS (
  SELECT a.application_no FROM ({FIRST_ALLOCATION}) a
  WHERE a.allocation_logic IN ('Field ', 'Bucket Allocation', 'Officer allocation')
     OR a.allocation_status IN ('Officer allocation', 'Managers Allocation')),
pool AS (SELECT DISTINCT application_no, snapshot_date AS run_date, zone FROM loan_accounts
         WHERE paid_emi_in_current_month = 0 AND application_no IN (SELECT application_no FROM field)
           AND application_no NOT IN (SELECT application_no FROM ({ZERO_EMI}))),
runs AS (SELECT p.application_no, p.run_date, p.zone,
                count(*) FILTER (WHERE c.feedback_type = 'Call') AS calls,
                count(*) FILTER (WHERE c.feedback_type = 'Visit') AS visits,
                count(*) FILTER (WHERE c.feedback_type = 'Call' AND c.call_date = p.run_date - 1) AS ftd_calls,
                count(*) FILTER (WHERE c.feedback_type = 'Visit' AND c.call_date = p.run_date - 1) AS ftd_visits
         FROM pool p LEFT JOIN contact_log c ON c.application_id = p.application_no AND c.call_date <= p.run_date
         GROUP BY ALL)
SELECT run_date, zone, count(*) AS accounts, count(*) FILTER (WHERE calls > 0) AS call_coverage,
       count(*) FILTER (WHERE visits > 0) AS visit_coverage,
       count(*) FILTER (WHERE calls + visits > 0) AS total_coverage,
       {_pct('count(*) FILTER (WHERE calls + visits > 0)', 'count(*)', 'round1')} AS total_coverage_pct,
       CAST(sum(ftd_calls) AS BIGINT) AS total_ftd_calls, CAST(sum(ftd_visits) AS BIGINT) AS ftd_visits
FROM runs GROUP BY run_date, zone"""

PROMISE_KEPT_RATE_BY_OFFICER = f"""
WITH due AS (SELECT DISTINCT application_id AS application_no FROM contact_log
             WHERE CAST({ptp_parse_sql('ptp_date')} AS DATE) BETWEEN DATE '2025-11-01' AND {YESTERDAY})
SELECT a.officer_emp_id, count(*) AS promised_accounts, count(*) FILTER (WHERE f.status = 'Paid') AS kept_accounts,
       count(*) FILTER (WHERE f.status <> 'Paid') AS broken_accounts,
       {_pct("count(*) FILTER (WHERE f.status = 'Paid')", 'count(*)', 'round1')} AS kept_pct
FROM due JOIN ({ACCOUNT_FINAL_STATUS}) f USING (application_no)
LEFT JOIN ({FIRST_ALLOCATION}) a USING (application_no) GROUP BY a.officer_emp_id"""


def _blend_sql(channel: int) -> str:
    """One colour channel of a score, from #f8696b over #ffeb84 to #63be7b."""
    low, middle, high = [int(stop[channel:channel + 2], 16) for stop in ("f8696b", "ffeb84", "63be7b")]
    return (f"printf('%02x', CAST(round_even(CASE WHEN score <= 0.5 THEN {low} + ({middle - low}) * score * 2 "
            f"ELSE {middle} + ({high - middle}) * (score * 2 - 1) END, 0) AS INTEGER))")


ACCOUNT_HEAT_SCALE = f"""
WITH t AS ({ACCOUNT_TABLE}),
cells AS (SELECT application_no, 'call_intensity' AS column_name, CAST(call_intensity AS DOUBLE) AS value FROM t
          UNION ALL SELECT application_no, 'visit_intensity', CAST(visit_intensity AS DOUBLE) FROM t),
stats AS (SELECT column_name, min(value) AS lo, median(value) AS med, max(value) AS hi FROM cells GROUP BY 1),
scored AS (SELECT application_no, column_name, value,
                  CASE WHEN value <= med THEN CASE WHEN med = lo THEN 0.5 ELSE 0.5 * (value - lo) / (med - lo) END
                       ELSE 0.5 + 0.5 * (value - med) / (hi - med) END AS score
           FROM cells JOIN stats USING (column_name))
SELECT application_no, column_name, value, score,
       '#' || {_blend_sql(0)} || {_blend_sql(2)} || {_blend_sql(4)} AS colour
FROM scored"""

CONTACTS_AFTER_PAYMENT = f"""
WITH paid AS (SELECT DISTINCT l.application_no, l.last_payment_date
              FROM loan_accounts l JOIN ({ACCOUNT_FINAL_STATUS}) f USING (application_no)
              WHERE l.snapshot_date = {AS_OF} AND f.status = 'Paid'
                AND l.last_payment_date BETWEEN DATE '2025-11-01' AND {AS_OF})
SELECT p.application_no, p.last_payment_date, count(*) FILTER (WHERE c.feedback_type = 'Call') AS calls,
       count(*) FILTER (WHERE c.feedback_type = 'Visit') AS visits, max(c.call_date) AS last_contact_date
FROM paid p JOIN contact_log c ON c.application_id = p.application_no
WHERE c.feedback_type IN ('Call', 'Visit') AND c.call_date > p.last_payment_date AND c.call_date <= {AS_OF}
GROUP BY ALL"""

REALLOCATION_RESPONSE = f"""
WITH e AS (SELECT application_no, allocated_on, arg_min(struct_pack(o := officer_emp_id), row_no).o AS officer_emp_id
           FROM allocation_register WHERE allocated_on BETWEEN DATE '2025-11-01' AND {AS_OF} GROUP BY ALL),
h AS (SELECT *, lead(allocated_on) OVER (PARTITION BY application_no ORDER BY allocated_on) - 1 AS held_to FROM e)
SELECT h.application_no, h.allocated_on, CAST(h.held_to AS DATE) AS held_to, h.officer_emp_id,
       count(*) FILTER (WHERE c.feedback_type = 'Call') AS calls,
       count(*) FILTER (WHERE c.feedback_type = 'Visit') AS visits, min(c.call_date) AS first_contact_date,
       CAST(min(c.call_date - h.allocated_on) AS INTEGER) AS days_to_first_contact
FROM h LEFT JOIN contact_log c ON c.application_id = h.application_no AND c.feedback_type IN ('Call', 'Visit')
  AND c.call_date BETWEEN h.allocated_on AND coalesce(h.held_to, {AS_OF})
GROUP BY ALL"""

SQL_BY_QUERY = {
    "contacts_after_payment": CONTACTS_AFTER_PAYMENT,
    "reallocation_response": REALLOCATION_RESPONSE,
    "payment_attribution": PAYMENT_ATTRIBUTION,
    "account_snapshot_history": ACCOUNT_SNAPSHOT_HISTORY,
    "coverage_backfill": COVERAGE_BACKFILL,
    "promise_kept_rate_by_officer": PROMISE_KEPT_RATE_BY_OFFICER,
    "account_heat_scale": ACCOUNT_HEAT_SCALE,
    "ingest_loan_snapshot": SNAPSHOT,
    "ingest_contact_log": ACTIVITY,
    "ingest_officer_allocation": FIRST_ALLOCATION,
    "ingest_staff_roster": FIRST_STAFF,
    "ingest_risk_predictions": FIRST_RISK,
    "latest_contact_per_account": LATEST_CONTACT_PER_ACCOUNT,
    "zero_emi_accounts": ZERO_EMI,
    "account_coverage_table": ACCOUNT_TABLE,
    "unpaid_field_pool": UNPAID_FIELD_POOL,
    "low_call_extract": LOW_CALL_EXTRACT,
    "low_visit_extract": LOW_VISIT_EXTRACT,
    "disposition_zone_counts": DISPOSITION_ZONE_COUNTS,
    "channel_contacted_accounts": CHANNEL_CONTACTED_ACCOUNTS,
    "latest_disposition": LATEST_DISPOSITION,
    "account_activity_metrics": ACCOUNT_ACTIVITY_METRICS,
    "account_allocation_class": ACCOUNT_ALLOCATION_CLASS,
    "account_risk_segment": ACCOUNT_RISK_SEGMENT,
    "account_ptp_status": ACCOUNT_PTP_STATUS,
    "account_final_status": ACCOUNT_FINAL_STATUS,
    "previous_day_contacts": PREVIOUS_DAY_CONTACTS,
    "duplicate_allocation_audit": DUPLICATE_ALLOCATION_AUDIT,
    "orphan_contact_audit": ORPHAN_CONTACT_AUDIT,
    "unknown_officer_audit": UNKNOWN_OFFICER_AUDIT,
    "duplicate_contact_audit": DUPLICATE_CONTACT_AUDIT,
    "excess_daily_calls": EXCESS_DAILY_CALLS,
    "off_hours_contacts": OFF_HOURS_CONTACTS,
    "status_override_audit": STATUS_OVERRIDE_AUDIT,
    "snapshot_change_audit": SNAPSHOT_CHANGE_AUDIT,
    "top_contacted_accounts": TOP_CONTACTED_ACCOUNTS,
    "coverage_by_manager": COVERAGE_BY_MANAGER,
    "coverage_by_cluster": COVERAGE_BY_CLUSTER,
    "coverage_by_lender": COVERAGE_BY_LENDER,
    "coverage_by_risk_segment": COVERAGE_BY_RISK_SEGMENT,
    "ptp_status_summary": PTP_STATUS_SUMMARY,
    "daily_contact_trend": DAILY_CONTACT_TREND,
    "officer_daily_contacts": OFFICER_DAILY_CONTACTS,
    "dialer_connect_rate_by_zone": DIALER_CONNECT_RATE_BY_ZONE,
    "days_since_last_contact": DAYS_SINCE_LAST_CONTACT,
    "uncontacted_accounts_by_officer": UNCONTACTED_ACCOUNTS_BY_OFFICER,
    "risk_segment_payment_rate": RISK_SEGMENT_PAYMENT_RATE,
    "ptp_followup_worklist": PTP_FOLLOWUP_WORKLIST,
    "officer_ptp_due_load": OFFICER_PTP_DUE_LOAD,
}
