"""Ingestion of a folder of spreadsheet workbooks (.xlsx) as one text table.

Bank ledgers arrive as one workbook per account and period.  The files are
read with Spark's ``binaryFile`` source, so each workbook is parsed inside an
executor task (``mapInPandas``); the driver only plans.  A workbook is a zip
of XML parts, read with the standard library: no spreadsheet package is
needed.  Every cell value is kept as text; typing happens later with the
parsing functions.
"""

from __future__ import annotations

import base64
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(c, shared: list[str]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        return "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    return v.text


def read_workbook(content: bytes) -> dict[str, dict[int, dict[int, str]]]:
    """Sheets of a workbook as {sheet: {row_number: {column_index: text}}}."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(x.text or "" for x in si.iter(f"{{{_NS['m']}}}t")))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        out = {}
        for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else posixpath.join("xl", target)
            rows = {}
            for row in ET.fromstring(z.read(path)).iter(f"{{{_NS['m']}}}row"):
                cells = {}
                for c in row.findall("m:c", _NS):
                    val = _cell_text(c, shared)
                    if val is not None:
                        cells[_col_index(c.get("r"))] = val
                rows[int(row.get("r"))] = cells
            out[s.get("name")] = rows
    return out


def _cell(rows, ref: str) -> str | None:
    m = re.match(r"([A-Z]+)([0-9]+)", ref)
    return rows.get(int(m.group(2)), {}).get(_col_index(m.group(1)))


def ingest_workbooks(spark: SparkSession, path_glob: str, sheets: list[str] | None = None,
                     header_row: int = 7, meta_cell: str = "B5", meta_name: str = "account") -> DataFrame:
    """One text row per data row of every matching workbook and sheet.

    Headers come from ``header_row`` (normalised to snake_case); the value of
    ``meta_cell`` is added as ``meta_name``, and ``file`` and ``sheet`` tag
    each row.  Lock files (``~$...``) and absent sheets are skipped.  The
    result is long (file, sheet, row, column, value) so that workbooks with
    different headers share one schema; use :func:`pivot_rows` for a wide
    table.
    """
    from creditflow.functions.text import normalize_header

    files = (spark.read.format("binaryFile").load(path_glob)
             .where(~F.element_at(F.split("path", "/"), -1).startswith("~$"))
             .select("path", "content"))

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    book = read_workbook(bytes(content))
                except (zipfile.BadZipFile, KeyError, ET.ParseError) as error:
                    out.append((name, None, None, None, "error", repr(error)))
                    continue
                for sheet, rows in book.items():
                    if sheets and sheet not in sheets:
                        continue
                    header = rows.get(header_row, {})
                    meta = _cell(rows, meta_cell)
                    for rnum in sorted(r for r in rows if r > header_row):
                        for ci, val in rows[rnum].items():
                            col = normalize_header(header.get(ci, f"col_{ci}")) or f"col_{ci}"
                            out.append((name, sheet, meta, rnum, col, val))
            yield pd.DataFrame(out, columns=["file", "sheet", meta_name, "row", "column", "value"]
                               ).astype({"row": "Int32"})

    schema = f"file string, sheet string, {meta_name} string, row int, column string, value string"
    return files.mapInPandas(parse, schema)


def pivot_rows(cells: DataFrame, columns: list[str], meta_name: str = "account") -> DataFrame:
    """Wide table from :func:`ingest_workbooks` output: one row per file,
    sheet and row, one text column per requested header."""
    wide = (cells.groupBy("file", "sheet", meta_name, "row")
            .pivot("column", columns).agg(F.first("value")))
    return wide


# Sheets of a bank ledger workbook, and its headers with the columns they become.
BANK_SHEETS = ("BANCO SOLES", "BANCO DOLARES")
BANK_COLUMNS = {"SD.": "ledger_no", "Comprobante": "voucher", "Emisión": "issued_text", "TD": "doc_type",
                "Numero": "number", "Glosa": "memo", "Moneda": "currency", "Ingreso": "inflow",
                "Egreso": "outflow", "Situación": "state"}


def _bank_lines(name: str, content: str, sheets: tuple[str, ...]) -> list[dict]:
    book = read_workbook(base64.b64decode(content, validate=True))
    lines = []
    for sheet in (s for s in sheets if s in book):
        rows = book[sheet]
        named = {i: BANK_COLUMNS[h.strip()] for i, h in rows.get(7, {}).items() if h.strip() in BANK_COLUMNS}
        account = _cell(rows, "B5") or None
        for number in sorted(n for n in rows if n > 7):
            values = {named[i]: text for i, text in rows[number].items() if i in named and text != ""}
            if values:
                lines.append({"file": name, "sheet": sheet, "account": account, **values})
    return lines


def bank_ledger_lines(workbooks: DataFrame, sheets: tuple[str, ...] = BANK_SHEETS) -> DataFrame:
    """Text lines of bank ledger workbooks kept as Base64 in ``content``, one workbook a row.

    Lock files and other file types are skipped.  A workbook that cannot be read gives one
    row with its name and the error, so that no file disappears unnoticed.
    """
    columns = ["file", "sheet", "account", *BANK_COLUMNS.values(), "error"]

    def parse(batches):
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                try:
                    lines = _bank_lines(name, content, sheets)
                except Exception as error:  # a damaged file can fail in any part of its archive or XML
                    lines = [{"file": name, "error": repr(error)}]
                yield pd.DataFrame(lines, columns=columns, dtype=object)

    files = workbooks.where(F.col("file").endswith(".xlsx") & ~F.col("file").startswith("~$"))
    return files.select("file", "content").mapInPandas(parse, ", ".join(f"{c} string" for c in columns))
