"""Bulk ingest of a folder of daily workbooks (.xlsx) as one DataFrame.

Spark lists and reads the files (`binaryFile`), and each task decodes its
workbooks with `mapInPandas`: the sheet's XML is read with the standard
library, shared and inline strings resolved, sparse cells placed by their
column letters. A workbook is one zip archive and cannot be split, so the job
scales with the number of files. Every value arrives as text with its source
file and row number; `conform_workbook` then casts it to the export's types,
reading numeric dates as spreadsheet serial days. An unreadable file fails the
job instead of being skipped.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"sheet {sheet!r} not found")
    rel_id = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def read_sheet_rows(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        root = ET.fromstring(zf.read(_sheet_path(zf, sheet)))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = _CELL_REF.match(c.get("r") or "")
            col = _column_index(ref.group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[col] = strings[int(v.text)]
            elif kind == "inlineStr":
                cells[col] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "b" and v is not None:
                cells[col] = "TRUE" if v.text == "1" else "FALSE"
            else:
                cells[col] = v.text if v is not None else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path_glob: str, columns: list[str], sheet: str | None = None) -> DataFrame:
    """Rows of one sheet of every workbook matching `path_glob`.

    The first row of each sheet is its header; `columns` are the headers to
    keep (a missing header fails the job). Output: `source_file`, `row_id` (the
    row's position in its sheet) and one text column per wanted header.
    """
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = read_sheet_rows(content, sheet)
                header = [h.strip() if isinstance(h, str) else h for h in (rows[0] if rows else [])]
                missing = [c for c in columns if c not in header]
                if missing:
                    raise ValueError(f"{path}: missing columns {missing}")
                idx = [header.index(c) for c in columns]
                body = rows[1:]
                out = {"source_file": [path] * len(body), "row_id": list(range(1, len(body) + 1))}
                for c, i in zip(columns, idx):
                    out[c] = [r[i] if i < len(r) else None for r in body]
                yield pd.DataFrame(out, columns=schema.fieldNames())

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(decode, schema)


def conform_workbook(rows: DataFrame, names: dict[str, str], types: dict[str, T.DataType]) -> DataFrame:
    """Rename workbook headers to canonical names and cast the text.

    Dates and timestamps may arrive as spreadsheet serial numbers (days since
    1899-12-30) or as ISO text; numbers that do not parse become null.
    """
    cols = [F.col("source_file"), F.col("row_id")]
    for header, name in names.items():
        text = F.col(f"`{header}`")
        dtype = types[name]
        if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
            serial = text.try_cast("double")
            epoch = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
            from_serial = F.timestamp_add("SECOND", F.rint(serial * 86400).cast("long"), epoch)
            value = F.coalesce(from_serial, text.try_cast("timestamp_ntz"))
            cols.append((F.to_date(value) if isinstance(dtype, T.DateType) else value).alias(name))
        elif isinstance(dtype, T.StringType):
            cols.append(text.alias(name))
        else:
            source = text.try_cast("double") if isinstance(dtype, (T.IntegerType, T.LongType)) else text
            cols.append(source.try_cast(dtype).alias(name))
    return rows.select(*cols)
