"""Read folders of spreadsheet ledgers (``.xlsx``) into sheet rows.

Spark has no spreadsheet source, so files are loaded with the
``binaryFile`` source and decoded by ``mapInPandas``: each task opens its
files as zip archives and reads the OOXML parts with the standard library.
Parallelism is across files; a workbook is the unit of work.

Only columns B to F are read (item, date, category, credit, debit), from
the stored cell values (formula results as last saved). Sheet order,
shared and inline strings, sparse cells, date styles and both date epochs
(1900 and 1904) are handled. A date cell holding text, or an amount cell
holding text, reads as null and is flagged in ``parse_error``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.tables import MONEY

WORKBOOK_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("raw_date", T.DateType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("credit", MONEY),
    T.StructField("debit", MONEY),
    T.StructField("parse_error", T.StringType()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{%s}id" % _NS["r"]
_ROW_TAG = "{%s}row" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_CENT = decimal.Decimal("0.01")
# Rows handed to Spark per pandas batch.
_CHUNK_ROWS = 50_000
# Columns read and the field each one feeds.
_COLUMNS = {"B": "item", "C": "raw_date", "D": "category_name", "E": "credit", "F": "debit"}


def _text(value: str | None) -> str | None:
    """Undo the ``_xHHHH_`` escaping spreadsheet files use for characters
    that XML cannot carry."""
    if value is None:
        return None
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), value)


def _all_text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in code for ch in "ymdhs")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            dates.add(i)
    return dates


def _serial_to_date(serial: float, epoch_1904: bool) -> dt.date:
    days = int(serial // 1)
    if epoch_1904:
        return dt.date(1904, 1, 1) + dt.timedelta(days=days)
    if days < 60:  # the 1900 system counts a 29 February 1900 that never was
        return dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return dt.date(1899, 12, 30) + dt.timedelta(days=days)


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    epoch_1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("rel:Relationship", _NS)}
    out = []
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(_REL_ID)]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out, epoch_1904


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_all_text(si) for si in root.iterfind("m:si", _NS)]


def _cell_value(cell, shared: list[str]):
    """(kind, value): kind is 'text', 'number', 'date' (ISO cell) or None."""
    kind = cell.get("t", "n")
    v = cell.find("m:v", _NS)
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return ("text", _text(_all_text(node))) if node is not None else (None, None)
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return "text", _text(shared[int(v.text)])
    if kind in ("str", "e"):
        return "text", _text(v.text)
    if kind == "b":
        return "text", "TRUE" if v.text == "1" else "FALSE"
    if kind == "d":
        return "date", v.text
    return "number", v.text


def parse_workbook(name: str, content: bytes) -> list[dict]:
    """Rows of one workbook with a value in columns B to F."""
    return list(iter_workbook_rows(name, content))


def iter_workbook_rows(name: str, content: bytes):
    """Rows of one workbook with a value in columns B to F, one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheets, epoch_1904 = _sheets(z)
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        for sheet_index, (sheet_name, part) in enumerate(sheets):
            row_no = 0
            # Stream the sheet row by row, clearing each row once read, so a
            # sheet of a million rows never sits in memory as one tree.
            with z.open(part) as fh:
                for _, row in ET.iterparse(fh, events=("end",)):
                    if row.tag != _ROW_TAG:
                        continue
                    row_no = int(row.get("r")) if row.get("r") else row_no + 1
                    cells = _row_cells(row, shared)
                    row.clear()
                    if cells:
                        yield _shape(name, sheet_index, sheet_name, row_no, cells,
                                     epoch_1904, date_styles)


def _row_cells(row, shared: list[str]) -> dict:
    """Cells of columns B to F of one row element: letter -> (kind, value, style)."""
    cells, col_no = {}, 0
    for cell in row.iterfind("m:c", _NS):
        ref = _CELL_REF.match(cell.get("r", ""))
        col_no = _column_number(ref.group(1)) if ref else col_no + 1
        letter = chr(64 + col_no) if col_no <= 26 else ""
        if letter in _COLUMNS:
            kind, value = _cell_value(cell, shared)
            if kind is not None:
                cells[letter] = (kind, value, int(cell.get("s", "0")))
    return cells


def _number_text(value: str) -> str:
    d = decimal.Decimal(value)
    return str(d.quantize(decimal.Decimal(1))) if d == d.to_integral_value() else str(d.normalize())


def _shape(name, sheet_index, sheet_name, row_no, cells, epoch_1904, date_styles) -> dict:
    out = {"workbook": name, "sheet_index": sheet_index, "sheet_name": sheet_name,
           "row_no": row_no, "item": None, "raw_date": None, "category_name": None,
           "credit": None, "debit": None, "parse_error": None}
    errors = []
    for letter in ("B", "D"):
        if letter in cells:
            kind, value, _ = cells[letter]
            out[_COLUMNS[letter]] = value if kind != "number" else _number_text(value)
    if "C" in cells:
        kind, value, _ = cells["C"]
        if kind == "number":
            out["raw_date"] = _serial_to_date(float(value), epoch_1904)
        elif kind == "date":
            out["raw_date"] = dt.date.fromisoformat(value[:10])
        else:
            errors.append("date")
    for letter in ("E", "F"):
        if letter in cells:
            kind, value, _ = cells[letter]
            if kind == "number":
                out[_COLUMNS[letter]] = decimal.Decimal(value).quantize(
                    _CENT, rounding=decimal.ROUND_HALF_EVEN)
            else:
                errors.append("amount")
    out["parse_error"] = errors[0] if errors else None
    return out


def _rows_or_error(name: str, content: bytes) -> Iterator[dict]:
    """The workbook's rows; where it cannot be read further, one last row says
    so in ``parse_error``, and other files are not affected."""
    try:
        yield from iter_workbook_rows(name, content)
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, IndexError) as error:
        yield {**dict.fromkeys(WORKBOOK_ROWS.fieldNames()), "workbook": name,
               "parse_error": f"unreadable workbook: {type(error).__name__}"}


def _decode(root: str):
    prefix = root.rstrip("/") + "/"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.name for f in WORKBOOK_ROWS.fields]
        rows = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                local = path.split(":", 1)[1] if path.startswith("file:") else path
                name = (local[local.index(prefix) + len(prefix):] if prefix in local
                        else posixpath.basename(local))
                for row in _rows_or_error(name, bytes(content)):
                    rows.append(row)
                    if len(rows) >= _CHUNK_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.xlsx`` file under ``folder`` (recursively) as sheet rows.

    ``workbook`` is the file's path relative to ``folder``; sheets keep
    their order in the file as ``sheet_index``. A damaged file gives a row with
    only ``workbook`` and ``parse_error``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    root = folder[len("file:"):] if folder.startswith("file:") else folder
    return files.mapInPandas(_decode(root), WORKBOOK_ROWS)


