import io
import zipfile

from codeshelf.sources.archives import expand_archive_rows, members, unreadable
from codeshelf.sources.pages import anchors_of, extract_links
from codeshelf.sources.workbooks import decode_workbooks, format_number

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCREL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_xlsx(rows_xml: str, shared: list[str] | None = None, notes_first_in_zip: bool = True) -> bytes:
    """A minimal workbook written with the standard library (no Excel writer is needed).
    The data sheet is listed first in the workbook but stored as sheet2.xml."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{REL}"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCREL}"><sheets><sheet name="Data" sheetId="1" r:id="rId2"/><sheet name="Notes" sheetId="2" r:id="rId1"/></sheets></workbook>')
        rels = (
            f'<Relationships xmlns="{REL}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rId3" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
            '<Relationship Id="rId4" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        )
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in (shared or []))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}<si><r><t>Rich </t></r><r><t>text</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_format_number():
    assert format_number("20240229") == "20240229"
    assert format_number("34.5") == "34.5"
    assert format_number("2.0") == "2"
    assert format_number("1e-05") == "0.00001"


def test_decode_first_sheet_in_workbook_order(spark):
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>DT</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"><v>29</v></c><c r="C3" s="1"><v>45351</v></c></row>'
        '<row r="4"><c r="A4"><v>20240229</v></c><c r="B4" t="b"><v>1</v></c></row>'
        '<row r="5"/>'
    )
    book = make_xlsx(rows, ["HCPC", "00100"])
    df = spark.createDataFrame([("/x/book.xlsx", book), ("/x/broken.xlsx", b"not a zip")], "path string, content binary")
    out = {(r["path"], r["row_no"]): (r["cells"], r["error"]) for r in decode_workbooks(df).collect()}
    assert out[("/x/book.xlsx", 2)][0] == ["HCPC", None, "DT"]
    assert out[("/x/book.xlsx", 3)][0] == ["00100", "29", "2024-02-29"]
    assert out[("/x/book.xlsx", 4)][0] == ["20240229", "TRUE"]
    assert ("/x/book.xlsx", 5) not in out
    assert out[("/x/broken.xlsx", None)][1] is not None


def test_decode_with_header_offset(spark):
    rows = (
        '<row r="2"><c r="A2" t="inlineStr"><is><t>banner</t></is></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>HCPC</t></is></c></row>'
        '<row r="5"><c r="A5" t="inlineStr"><is><t>A0001</t></is></c></row>'
    )
    df = spark.createDataFrame([("/b.xlsx", make_xlsx(rows), 2)], "path string, content binary, skip_rows int")
    got = sorted((r["row_no"], r["header"], r["cells"]) for r in decode_workbooks(df).collect())
    assert got == [(4, True, ["HCPC"]), (5, False, ["A0001"])]


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_expand_archives(spark):
    good = zip_bytes({"sub dir/": b"", "sub dir/a file.txt": b"x\ny\n", "b.xlsx": b"PK"})
    empty = zip_bytes({})
    df = spark.createDataFrame(
        [("/z/good.zip", good), ("/z/empty.zip", empty), ("/z/bad.zip", b"garbage")],
        "path string, content binary",
    )
    expanded = expand_archive_rows(df)
    got = sorted((r["archive_name"], r["member_path"], r["size"]) for r in members(expanded).collect())
    assert got == [("good.zip", "b.xlsx", 2), ("good.zip", "sub dir/a file.txt", 4)]
    assert [r["path"] for r in unreadable(expanded).collect()] == ["/z/bad.zip"]


def test_anchor_extraction_is_lenient():
    # Made-up markup with the usual defects of scraped pages.
    html = (
        '<p><a name="top">no href</a><a href="/codes/2025-icd-10-cm">2025 ICD-10-CM</a>'
        '<a href="/x?a=1&amp;b=2"><b>2026</b> ICD-10-PCS</a><a href="/open">never closed'
        '<a href="/next">next</a><div><a href="/z">z</div>'
    )
    assert anchors_of(html) == [
        ("/codes/2025-icd-10-cm", "2025 ICD-10-CM"),
        ("/x?a=1&b=2", "2026 ICD-10-PCS"),
        ("/open", "never closed"),
        ("/next", "next"),
        ("/z", "z"),
    ]


def test_extract_links_positions(spark):
    pages = spark.createDataFrame([(1, "u", '<a href="a">1</a><a>skip</a><a href="b"> 2 </a>')], "page_id long, url string, html string")
    got = [(r["link_pos"], r["href"], r["anchor_text"]) for r in extract_links(pages).orderBy("link_pos").collect()]
    assert got == [(1, "a", "1"), (2, "b", " 2 ")]
