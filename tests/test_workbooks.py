"""The workbook reader on hand-written .xlsx files (made up for tests)."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

from ledgerlake.sources.workbooks import parse_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_xlsx(sheets, shared=(), date1904=False):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                        for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="/xl/worksheets/s{i}.xml" Type="x"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        if shared:
            sis = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sis}</sst>')
        for i, (_, body) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_cells_types_and_errors():
    sheet0 = ('<row r="4"><c r="B4" t="s"><v>0</v></c><c r="C4" s="1"><v>45292</v></c>'
              '<c r="D4" t="inlineStr"><is><t xml:space="preserve"> Food\t</t></is></c>'
              '<c r="E4"><v>12.345</v></c></row>'
              '<row r="5"><c r="A5" t="s"><v>1</v></c></row>'
              '<row r="6"><c r="B6" t="inlineStr"><is><t>Bad_x0009_date</t></is></c>'
              '<c r="C6" t="inlineStr"><is><t>yesterday</t></is></c><c r="F6" t="str"><v>n/a</v></c></row>')
    sheet1 = '<row><c/><c t="s"><v>0</v></c><c><v>0</v></c></row>'
    rows = parse_workbook("u/x.xlsx", make_xlsx([("Jan", sheet0), ("Feb", sheet1)],
                                                shared=["  Lunch ", "ignored"], date1904=False))
    assert len(rows) == 3
    first = rows[0]
    assert (first["item"], first["raw_date"], first["category_name"], first["credit"]) == (
        "  Lunch ", dt.date(2024, 1, 1), " Food\t", Decimal("12.34"))
    assert rows[1]["item"] == "Bad\tdate" and rows[1]["parse_error"] == "date"
    assert rows[1]["raw_date"] is None and rows[1]["debit"] is None
    assert (rows[2]["sheet_index"], rows[2]["sheet_name"], rows[2]["row_no"]) == (1, "Feb", 1)
    assert rows[2]["raw_date"] == dt.date(1899, 12, 31)


def test_1904_dates_and_spark_reader(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(folder, "owner"))
    body = '<row r="4"><c r="B4" t="inlineStr"><is><t>Rent</t></is></c><c r="C4" s="1"><v>0</v></c><c r="F4"><v>100</v></c></row>'
    with open(os.path.join(folder, "owner", "book.xlsx"), "wb") as fh:
        fh.write(make_xlsx([("S", body)], date1904=True))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    rows = read_workbooks(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["workbook"], r["raw_date"], r["debit"], r["parse_error"]) == (
        "owner/book.xlsx", dt.date(1904, 1, 1), Decimal("100.00"), None)


def test_damaged_workbook_does_not_stop_the_others(spark):
    """The damaged files are made up for the test."""
    folder = tempfile.mkdtemp(prefix="books-")
    book = make_xlsx([("S", '<row r="4"><c r="F4"><v>100</v></c></row>')])
    for name, content in (("good.xlsx", book), ("cut.xlsx", book[:len(book) // 2]), ("text.xlsx", b"no workbook")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    errors = {r["workbook"]: r["parse_error"] for r in read_workbooks(spark, folder).collect()}
    assert errors["good.xlsx"] is None and len(errors) == 3
    assert all(errors[name].startswith("unreadable workbook") for name in ("cut.xlsx", "text.xlsx"))


def test_rich_text_formulas_and_errors():
    sst = ('<si><r><t>Din</t></r><r><rPr><b/></rPr><t xml:space="preserve">ner </t></r></si>'
           '<si><t>Food</t></si>')
    body = ('<row r="4"><c r="B4" t="s"><v>0</v></c><c r="C4" s="1"><f>DATE(2024,2,29)</f><v>45351</v></c>'
            '<c r="D4" t="s"><v>1</v></c><c r="E4"><f>10/3</f><v>3.3333333333333335</v></c>'
            '<c r="F4" t="e"><v>#DIV/0!</v></c></row>'
            '<row r="5"><c r="B5" t="b"><v>1</v></c><c r="D5"><v>42</v></c></row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      '<sheet name="Feb" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" '
                                    'formatCode="[$-409]d\\-mmm\\-yy;@"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                    '<xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    rows = parse_workbook("book.xlsx", buf.getvalue())
    first, second = rows
    assert (first["item"], first["raw_date"], first["category_name"]) == (
        "Dinner ", dt.date(2024, 2, 29), "Food")
    assert first["credit"] == Decimal("3.33") and first["debit"] is None
    assert first["parse_error"] == "amount"
    assert (second["item"], second["category_name"], second["parse_error"]) == ("TRUE", "42", None)
