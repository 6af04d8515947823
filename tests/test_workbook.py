"""Workbook ingest: a workbook written here (made-up rows) read back through
Spark equals the rows it was built from."""

import datetime as dt
import zipfile

from pyspark.sql import types as T

from arrearscope.sources.workbook import conform_workbook, read_workbooks

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="RawData" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>ApplicationNo</t></si><si><t>Zone</t></si><si><t>North 1</t></si><si><t>LastPaymentDate</t></si>
<si><t>DpdBucket</t></si></sst>"""
EMPTY_SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData/></worksheet>"""
SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c>
  <c r="D1" t="s"><v>4</v></c></row>
<row r="2"><c r="A2"><v>101</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>45621</v></c><c r="D2"><v>30</v></c></row>
<row r="3"><c r="A3"><v>102</v></c><c r="C3" t="inlineStr"><is><t>2025-11-02</t></is></c></row>
<row r="4"><c r="A4"><v>103</v></c><c r="B4" t="inlineStr"><is><t>East</t></is></c><c r="D4"><v>0</v></c></row>
</sheetData></worksheet>"""


def _write_workbook(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", STRINGS)
        zf.writestr("xl/worksheets/sheet1.xml", EMPTY_SHEET)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET)


def test_workbooks_read_and_conform(spark, tmp_path):
    for day in ("26", "27"):
        _write_workbook(tmp_path / f"accounts-{day}-Nov-2025.xlsx")
    rows = read_workbooks(spark, str(tmp_path / "*.xlsx"), ["ApplicationNo", "Zone", "LastPaymentDate", "DpdBucket"],
                          sheet="RawData")
    conformed = conform_workbook(
        rows, {"ApplicationNo": "application_no", "Zone": "zone", "LastPaymentDate": "last_payment_date",
               "DpdBucket": "dpd_bucket"},
        {"application_no": T.LongType(), "zone": T.StringType(), "last_payment_date": T.DateType(),
         "dpd_bucket": T.IntegerType()})
    got = sorted((r.row_id, r.application_no, r.zone, r.last_payment_date, r.dpd_bucket)
                 for r in conformed.collect())
    one_file = [(1, 101, "North 1", dt.date(2024, 11, 25), 30), (2, 102, None, dt.date(2025, 11, 2), None),
                (3, 103, "East", None, 0)]
    assert got == sorted(one_file * 2)
    assert conformed.select("source_file").distinct().count() == 2
