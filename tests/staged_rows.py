"""Builders for small staged-file rows used by the tests."""


def lines_df(spark, files: dict[str, list[str]]):
    """Line rows for made-up staged files: {path: [line, ...]} numbered from 1."""
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def xlsx(rows: list[tuple[int, list]], date_cells: set[tuple[int, int]] = frozenset()) -> bytes:
    """A minimal made-up workbook (zipped XML written with the standard library).

    ``rows`` holds ``(row_no, cells)``; a cell is text, a number or None (omitted).
    Cells listed in ``date_cells`` as ``(row_no, column)`` get a date number format."""
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/package/2006/relationships"
    docrel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = []
    for row_no, cells in rows:
        out = []
        for i, v in enumerate(cells):
            ref = f"{chr(65 + i)}{row_no}"
            if v is None:
                continue
            if isinstance(v, str):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                style = ' s="1"' if (row_no, i) in date_cells else ""
                out.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
        body.append(f'<row r="{row_no}">{"".join(out)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{rel}"><Relationship Id="rId1" Type="{docrel}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{docrel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel}"><Relationship Id="rId1" Type="{docrel}/worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="{docrel}/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()
