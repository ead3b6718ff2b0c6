"""Sinks, workbook ingestion and streaming ingestion of ledger loads."""

import datetime as dt
import io
import os
import tempfile
import time
import zipfile

from pyspark.sql import functions as F

from creditflow.sources import sinks
from creditflow.sources.workbooks import ingest_workbooks, pivot_rows
from creditflow.streaming.ledger_loads import start_ledger_ingestion


def _xlsx(cells: dict[str, str], sheet: str = "Banco") -> bytes:
    """A minimal workbook with inline-string cells (made up for the test)."""
    rows = {}
    for ref, val in cells.items():
        r = int("".join(ch for ch in ref if ch.isdigit()))
        rows.setdefault(r, []).append(
            f'<c r="{ref}" t="inlineStr"><is><t>{val}</t></is></c>')
    sheet_xml = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                 + "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in sorted(rows.items()))
                 + "</sheetData></worksheet>")
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
          f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return buf.getvalue()


def test_ingest_workbooks_reads_cells_header_and_meta(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    with open(os.path.join(d, "cuenta1.xlsx"), "wb") as fh:
        fh.write(_xlsx({"B5": "ACC-1", "A7": "Voucher", "B7": "Fecha Emisión", "C7": "Ingreso",
                        "A8": "V1", "B8": "05/03/2024", "C8": "1.499,34",
                        "A9": "V2", "B9": "20240305", "C9": "-"}))
    with open(os.path.join(d, "~$cuenta1.xlsx"), "wb") as fh:
        fh.write(b"lock file")
    cells = ingest_workbooks(spark, f"{d}/*.xlsx")
    wide = pivot_rows(cells, ["voucher", "fecha_emision", "ingreso"]).orderBy("row").collect()
    assert [(r.voucher, r.fecha_emision, r.ingreso, r.account) for r in wide] == [
        ("V1", "05/03/2024", "1.499,34", "ACC-1"), ("V2", "20240305", "-", "ACC-1")]


def test_replace_partitions_keeps_other_days_and_is_repeatable(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rp-"), "t")
    a = spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string")
    sinks.replace_partitions(a, out, "day")
    b = spark.createDataFrame([(3, "d2")], "v int, day string")
    sinks.replace_partitions(b, out, "day")
    sinks.replace_partitions(b, out, "day")
    got = sorted((r.v, r.day) for r in spark.read.parquet(out).collect())
    assert got == [(1, "d1"), (3, "d2")]


def test_streaming_ledger_ingestion_equals_deduplicated_loads(spark, root):
    ledger = spark.read.parquet(f"{root}/ledger.parquet").select(
        "loan_id", "instalment_no", "loaded_at", "capital_paid")
    src = tempfile.mkdtemp(prefix="src-")
    base = tempfile.mkdtemp(prefix="hist-")
    day = F.to_date(F.col("loaded_at") - F.expr("INTERVAL 5 HOURS"))
    days = sorted(r[0] for r in ledger.select(day).distinct().collect())
    # Each load day arrives as its own folder of files.
    for i, d in enumerate(days):
        ledger.where(day == F.lit(d)).write.parquet(os.path.join(src, f"load={i}"))
    q = start_ledger_ingestion(spark, f"{src}/*", os.path.join(base, "history"),
                               os.path.join(base, "ckpt"), ledger.schema, max_files_per_trigger=2)
    q.awaitTermination(300)
    hist = spark.read.parquet(os.path.join(base, "history")).drop("load_day")
    expected = ledger.dropDuplicates(["loan_id", "instalment_no", "loaded_at"])
    assert hist.count() == expected.count()
    assert hist.exceptAll(expected).count() == 0
