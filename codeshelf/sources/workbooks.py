"""Decode ``.xlsx`` workbooks on the executors.

An ``.xlsx`` file is a zip of XML parts (ECMA-376). Each task opens the workbooks of its
partition with the standard library, finds the first sheet in workbook order through the
workbook relationships, and streams the sheet's rows out as ``cells array<string>`` in
bounded Arrow batches. Only the rows leave Python; the workbook bytes never reach the
Spark driver.

Cell text follows what a spreadsheet displays: shared, inline and rich strings as their
text, numbers as the shortest decimal (whole numbers without ``.0``), date-styled numbers
as ISO dates, booleans as TRUE/FALSE, formulas as their cached value.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30, plus the
# East Asian date formats).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))

DECODED_SCHEMA = "path string, row_no int, cells array<string>, header boolean, error string"
_BATCH_ROWS = 4096


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _text_of(elem) -> str:
    """Concatenated <t> text of a string item, skipping phonetic runs."""
    parts = []
    for child in elem:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", code)
    return re.search(r"[dmyhs]", code, re.IGNORECASE) is not None and not re.fullmatch(
        r"(?i)general", code.strip()
    )


def format_number(text: str) -> str:
    """Shortest decimal text of a stored number, without a trailing '.0'."""
    value = float(text)
    if value != value or value in (float("inf"), float("-inf")):
        return text
    if value.is_integer():
        return str(int(value))
    shown = repr(value)
    if "e" in shown or "E" in shown:
        shown = format(Decimal(shown), "f")
    return shown


def _serial_to_date(value: float, date1904: bool) -> str:
    base = _dt.date(1904, 1, 1) if date1904 else _dt.date(1899, 12, 30)
    days = int(value // 1)
    if not date1904 and days < 60:
        days += 1  # serials before 1 March 1900 skip the phantom 29 February 1900
    return (base + _dt.timedelta(days=days)).isoformat()


class _Workbook:
    def __init__(self, data: bytes):
        self.zf = zipfile.ZipFile(io.BytesIO(data))
        self.names = set(self.zf.namelist())
        self.workbook_part = self._office_document()
        self.date1904 = False
        self.sheet_part = self._first_sheet()
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()

    def _read(self, part: str) -> bytes:
        return self.zf.read(part)

    def _rels(self, part: str) -> dict[str, str]:
        folder, name = posixpath.split(part)
        rels_part = posixpath.join(folder, "_rels", name + ".rels")
        out = {}
        if rels_part not in self.names:
            return out
        root = ET.fromstring(self._read(rels_part))
        for rel in root.iter(f"{_PKG_REL}Relationship"):
            target = rel.get("Target", "")
            if target.startswith("/"):
                resolved = target.lstrip("/")
            else:
                resolved = posixpath.normpath(posixpath.join(folder, target))
            out[rel.get("Id")] = resolved
            out["type:" + rel.get("Type", "").rsplit("/", 1)[-1]] = resolved
        return out

    def _office_document(self) -> str:
        rels = self._rels("")
        return rels.get("type:officeDocument", "xl/workbook.xml")

    def _first_sheet(self) -> str:
        root = ET.fromstring(self._read(self.workbook_part))
        pr = root.find(f"{_MAIN}workbookPr")
        if pr is not None and pr.get("date1904", "0").lower() in ("1", "true"):
            self.date1904 = True
        sheets = root.find(f"{_MAIN}sheets")
        if sheets is None or len(sheets) == 0:
            raise ValueError("workbook has no sheets")
        rid = sheets[0].get(f"{_DOC_REL}id")
        rels = self._wb_rels = self._rels(self.workbook_part)
        if rid not in rels:
            raise ValueError("first sheet has no relationship target")
        return rels[rid]

    def _shared_strings(self) -> list[str]:
        part = self._wb_rels.get("type:sharedStrings")
        if part is None or part not in self.names:
            return []
        out = []
        with self.zf.open(part) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag == f"{_MAIN}si":
                    out.append(_text_of(elem))
                    elem.clear()
        return out

    def _date_styles(self) -> set[int]:
        part = self._wb_rels.get("type:styles")
        if part is None or part not in self.names:
            return set()
        root = ET.fromstring(self._read(part))
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for fmt in fmts:
                custom[int(fmt.get("numFmtId", "0"))] = fmt.get("formatCode", "")
        out = set()
        xfs = root.find(f"{_MAIN}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                    out.add(i)
        return out

    def _cell_text(self, c) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return None if node is None else _text_of(node)
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.shared[int(raw)]
        if kind == "b":
            return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        if kind in ("str", "e"):
            return raw
        if kind == "d":
            return raw[:10]
        style = int(c.get("s", "0"))
        if style in self.date_styles:
            try:
                return _serial_to_date(float(raw), self.date1904)
            except (ValueError, OverflowError):
                return raw
        try:
            return format_number(raw)
        except ValueError:
            return raw

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        next_row = 1
        with self.zf.open(self.sheet_part) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                row_no = int(elem.get("r", next_row))
                next_row = row_no + 1
                cells: dict[int, str | None] = {}
                next_col = 0
                for c in elem.findall(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _col_index(ref) if ref else next_col
                    next_col = col + 1
                    cells[col] = self._cell_text(c)
                elem.clear()
                if not cells:
                    continue
                width = max(cells) + 1
                yield row_no, [cells.get(i) for i in range(width)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = {"path": [], "row_no": [], "cells": [], "header": [], "error": []}

    def flush():
        batch = pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("row_no", pa.int32()),
                    ("cells", pa.list_(pa.string())),
                    ("header", pa.bool_()),
                    ("error", pa.string()),
                ]
            ),
        )
        for values in out.values():
            values.clear()
        return batch

    for batch in batches:
        cols = batch.to_pydict()
        for path, content, skip in zip(cols["path"], cols["content"], cols["skip_rows"]):
            try:
                book = _Workbook(content)
                header_seen = skip is None
                for row_no, cells in book.rows():
                    is_header = None
                    if skip is not None:
                        if row_no <= skip:
                            continue
                        if not header_seen:
                            if all(c is None for c in cells):
                                continue
                            header_seen = True
                            is_header = True
                        else:
                            is_header = False
                    out["path"].append(path)
                    out["row_no"].append(row_no)
                    out["cells"].append(cells)
                    out["header"].append(is_header)
                    out["error"].append(None)
                    if len(out["path"]) >= _BATCH_ROWS:
                        yield flush()
            except Exception as exc:  # a broken workbook becomes an error row naming it
                out["path"].append(path)
                out["row_no"].append(None)
                out["cells"].append(None)
                out["header"].append(None)
                out["error"].append(f"{type(exc).__name__}: {exc}")
        if out["path"]:
            yield flush()
    if out["path"]:
        yield flush()


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the first sheet of each workbook.

    ``files`` has ``path``, ``content`` (xlsx bytes) and optionally ``skip_rows``. Without
    ``skip_rows`` every row with at least one cell is returned (``header`` null). With it,
    rows numbered up to ``skip_rows`` are dropped, the next row with a non-null cell is
    flagged ``header = true`` and later rows ``header = false``. A workbook that cannot be
    read gives one row with ``error`` set.
    """
    if "skip_rows" not in files.columns:
        files = files.withColumn("skip_rows", F.lit(None).cast("int"))
    files = files.select("path", "content", F.col("skip_rows").cast("int").alias("skip_rows"))
    return files.mapInArrow(_decode_batches, DECODED_SCHEMA)
