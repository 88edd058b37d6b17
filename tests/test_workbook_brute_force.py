"""Check the workbook loaders against a plain-Python reading of the sf0.01 workbooks."""

import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter, defaultdict
from xml.etree import ElementTree as ET

import pyarrow.parquet as pq

from codeshelf import jobs

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
DROPPED = {"price3", "price4", "cim3", "labcert5", "labcert6", "labcert7", "labcert8",
           "xref3", "xref4", "xref5", "opps", "opps_pi", "opps_dt", "tos5"}
RENAMES = {"hcpcscpt_code": "hcpcs_cpt_code", "practitioner_services_mue_values": "mue_values",
           "outpatient_hospital_services_mue_values": "mue_values", "dme_supplier_services_mue_values": "mue_values"}


def sheet_rows(data):
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = wb.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
    dates = set()
    xfs = ET.fromstring(z.read("xl/styles.xml")).find("m:cellXfs", NS)
    for i, xf in enumerate(xfs.findall("m:xf", NS)):
        if 14 <= int(xf.get("numFmtId", "0")) <= 22:
            dates.add(i)
    sheet = ET.fromstring(z.read("xl/" + rels[rid]))
    out = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", NS):
            letters = re.match(r"[A-Z]+", c.get("r")).group(0)
            col = 0
            for ch in letters:
                col = col * 26 + ord(ch) - 64
            col -= 1
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            elif v is None:
                val = None
            elif kind == "s":
                val = shared[int(v.text)]
            elif int(c.get("s", "0")) in dates:
                val = (dt.date(1899, 12, 30) + dt.timedelta(days=int(float(v.text)))).isoformat()
            else:
                f = float(v.text)
                val = str(int(f)) if f.is_integer() else repr(f)
            cells[col] = val
        if any(x is not None for x in cells.values()):
            out.append((int(row.get("r")), [cells.get(i) for i in range(max(cells) + 1)]))
    return out


def norm(h):
    h = re.sub(r"[^\w\s]", "", h.strip().lower())
    return re.sub(r"\s+", "_", h)


def frames(sf, root, name_ok, skip_of):
    t = pq.read_table(os.path.join(sf, "workbook_files.parquet")).to_pydict()
    chosen = {}
    for path in t["path"]:
        name = path.rsplit("/", 1)[1]
        if path.startswith(root) and name_ok(name):
            chosen[name] = max(chosen.get(name, path), path)
    content = dict(zip(t["path"], t["content"]))
    for name, path in chosen.items():
        rows = [r for r in sheet_rows(content[path]) if r[0] > skip_of(name)]
        header = [RENAMES.get(norm(h), norm(h)) if h else None for h in rows[0][1]]
        for _, cells in rows[1:]:
            rec = {h: (cells[i] if i < len(cells) else None) for i, h in enumerate(header) if h}
            yield name, {k: (None if v is None or v in MISSING else v) for k, v in rec.items()}


def test_hcpcs_loader_matches_python(spark, sf001):
    offsets = {"HCPC2020_APRIL_ANWEB_w_disclaimer_v5.xlsx": 10, "HCPC2021_APR_CONTR_ANWEB.xlsx": 9,
               "HCPC2020_OCT_ANWEB.xlsx": 10}
    months = {"JAN": 1, "APR": 4, "JUL": 7, "OCT": 10}

    def ok(n):
        low = n.lower()
        return re.match(r"HCPC.*\.xls", n) and not any(x in low for x in ("_changes", "_corrections", "_trans"))

    def day(v):
        if v is None:
            return None
        for f in ("%Y%m%d", "%Y-%m-%d"):
            try:
                return dt.datetime.strptime(v, f).date()
            except ValueError:
                pass
        raise AssertionError(v)

    want = Counter()
    for name, rec in frames(sf001, "/landing/hcpcs/", ok, lambda n: offsets.get(n, 0)):
        date = dt.date(int(name[4:8]), months[name[9:12]], 1)
        want[(rec.get("hcpc"), rec.get("long_description"), day(rec.get("asc_dt")), day(rec.get("add_dt")),
              day(rec.get("act_eff_dt")), day(rec.get("term_dt")), rec.get("rbcs_cat"), rec.get("price1"), date, name)] += 1
    got = Counter(
        (r["hcpc"], r["long_description"], r["asc_dt"], r["add_dt"], r["act_eff_dt"], r["term_dt"], r["rbcs_cat"],
         r["price1"], r["src_file_date"], r["src_file_name"])
        for r in jobs.load_hcpcs(spark, sf001).collect()
    )
    assert got == want and len(want) > 0
    columns = set(jobs.load_hcpcs(spark, sf001).columns)
    assert not DROPPED & columns


def test_mue_loader_matches_python(spark, sf001):
    def limit(v):
        if v is None:
            return None
        t = v.strip(" ")
        return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None

    want = Counter()
    for name, rec in frames(sf001, "/landing/ncci/", lambda n: n.endswith(".xlsx"), lambda n: 1):
        stem = name.rsplit(".", 1)[0]
        token = stem.split("_")[4][:10]
        date = None
        for f in ("%m-%d-%Y", "%Y-%m-%d"):
            try:
                date = dt.datetime.strptime(token, f).date()
                break
            except ValueError:
                pass
        want[(rec.get("hcpcs_cpt_code"), limit(rec.get("mue_values")), rec.get("mue_adjudication_indicator"),
              rec.get("mue_rationale"), stem.split("_")[2], date, name)] += 1
    got = Counter(tuple(r[:5]) + (r["src_file_date"], r["src_file_name"]) for r in jobs.load_ncci_mue(spark, sf001).collect())
    assert got == want and len(want) > 0


def test_workbook_level_jobs(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "workbook_files.parquet")).to_pydict()
    content = dict(zip(t["path"], t["content"]))
    want_rows = {(p, n, tuple(c)) for p, data in content.items() for n, c in sheet_rows(data)}
    got_rows = {(r["path"], r["row_no"], tuple(r["cells"])) for r in jobs.decode_workbook_rows(spark, sf001).collect()}
    assert got_rows == want_rows

    offsets = {"HCPC2020_APRIL_ANWEB_w_disclaimer_v5.xlsx": 10, "HCPC2021_APR_CONTR_ANWEB.xlsx": 9,
               "HCPC2020_OCT_ANWEB.xlsx": 10}

    def taken(root, ok):
        chosen = {}
        for p in content:
            name = p.rsplit("/", 1)[1]
            if p.startswith(root) and ok(name):
                chosen[name] = max(chosen.get(name, p), p)
        return set(chosen.values())

    def hcpcs_ok(n):
        return re.match(r"HCPC.*\.xls", n) and not any(x in n.lower() for x in ("_changes", "_corrections", "_trans"))

    hc = taken("/landing/hcpcs/", hcpcs_ok)
    mu = taken("/landing/ncci/", lambda n: n.endswith(".xlsx"))
    headers, data = {}, {}
    for p in hc | mu:
        skip = offsets.get(p.rsplit("/", 1)[1], 0) if p in hc else 1
        rows = [r for r in sheet_rows(content[p]) if r[0] > skip]
        headers[p], data[p] = rows[0][1], rows[1:]

    want_heads = set()
    for p, h in headers.items():
        for i, raw in enumerate(h):
            if raw is not None:
                n = norm(raw)
                want_heads.add((p, i + 1, raw, RENAMES.get(n, n), p in hc and n in DROPPED))
    assert {tuple(r) for r in jobs.normalize_workbook_headers(spark, sf001).collect()} == want_heads

    want_dates = set()
    for p in hc:
        cols = {norm(x): i for i, x in enumerate(headers[p]) if x}
        for n, cells in data[p]:
            for c in ("asc_dt", "add_dt", "act_eff_dt", "term_dt"):
                if c not in cols:
                    continue
                raw = cells[cols[c]] if cols[c] < len(cells) else None
                value = None
                if raw is not None and raw not in MISSING:
                    for f in ("%Y%m%d", "%Y-%m-%d", "%m/%d/%Y"):
                        try:
                            value = dt.datetime.strptime(raw, f).date()
                            break
                        except ValueError:
                            pass
                want_dates.add((p, n, c, raw, value, raw is None or raw in MISSING or value is not None))
    assert {tuple(r) for r in jobs.parse_hcpcs_dates(spark, sf001).collect()} == want_dates

    want_limits = set()
    for p in mu:
        cols = {RENAMES.get(norm(x), norm(x)): i for i, x in enumerate(headers[p]) if x}
        for n, cells in data[p]:
            def cell(name):
                i = cols.get(name)
                return cells[i] if i is not None and i < len(cells) else None
            raw, code = cell("mue_values"), cell("hcpcs_cpt_code")
            t = None if raw is None or raw in MISSING else raw.strip(" ")
            value = float(t) if t is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None
            want_limits.add((p, n, None if code in MISSING else code, raw, value))
    assert {tuple(r) for r in jobs.coerce_mue_values(spark, sf001).collect()} == want_limits


def test_pair_edit_lines_and_anchors(spark, sf001):
    import csv

    t = pq.read_table(os.path.join(sf001, "release_lines.parquet")).to_pydict()
    files = defaultdict(list)
    for p, n, line in zip(t["path"], t["line_no"], t["line"]):
        if p.startswith("/landing/ptp/") and re.fullmatch(r"cci.*\.[Tt][Xx][Tt]", p.rsplit("/", 1)[1]):
            files[p].append((n, line))
    want = set()
    for p, lines in files.items():
        for n, line in sorted(lines)[6:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            f = (next(csv.reader([text], delimiter="\t", quotechar='"', doublequote=True)) + [None] * 7)[:7]
            want.add((p, n) + tuple(None if x is None or x in MISSING else x for x in f))
    assert {tuple(r) for r in jobs.parse_ptp_lines_job(spark, sf001).collect()} == want

    pages = pq.read_table(os.path.join(sf001, "web_pages.parquet")).to_pydict()
    want_links = set()
    for pid, url, html in zip(pages["page_id"], pages["url"], pages["html"]):
        pos = 0
        for m in re.finditer(r"<a\b([^>]*)>(.*?)</a>", html, re.S):
            href = re.search(r'href="([^"]*)"', m.group(1))
            if href is None:
                continue
            pos += 1
            want_links.add((pid, url, pos, href.group(1), re.sub(r"<[^>]+>", "", m.group(2))))
    assert {tuple(r) for r in jobs.extract_page_links(spark, sf001).collect()} == want_links


def test_workbook_layouts(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "workbook_files.parquet")).to_pydict()
    content = dict(zip(t["path"], t["content"]))
    offsets = {"HCPC2020_APRIL_ANWEB_w_disclaimer_v5.xlsx": 10, "HCPC2021_APR_CONTR_ANWEB.xlsx": 9,
               "HCPC2020_OCT_ANWEB.xlsx": 10}
    months = {"JAN": 1, "APR": 4, "JUL": 7, "OCT": 10}
    chosen = {}
    for p in content:
        name = p.rsplit("/", 1)[1]
        low = name.lower()
        if p.startswith("/landing/hcpcs/") and re.match(r"HCPC.*\.xls", name) and not any(
            x in low for x in ("_changes", "_corrections", "_trans")
        ):
            chosen[("hcpcs", name)] = max(chosen.get(("hcpcs", name), p), p)
        if p.startswith("/landing/ncci/") and name.endswith(".xlsx"):
            chosen[("ncci_mue", name)] = max(chosen.get(("ncci_mue", name), p), p)
    groups = defaultdict(list)
    for (dataset, name), p in chosen.items():
        skip = offsets.get(name, 0) if dataset == "hcpcs" else 1
        header = [r for r in sheet_rows(content[p]) if r[0] > skip][0][1]
        cols = [norm(h) for h in header if h is not None]
        if dataset == "ncci_mue":
            cols = [RENAMES.get(c, c) for c in cols]
            token = name.rsplit(".", 1)[0].split("_")[4][:10]
            date = None
            for f in ("%m-%d-%Y", "%Y-%m-%d"):
                try:
                    date = dt.datetime.strptime(token, f).date()
                    break
                except ValueError:
                    pass
        else:
            date = dt.date(int(name[4:8]), months[name[9:12]], 1)
        groups[(dataset, tuple(cols))].append(date)
    want = {(d, c, len(v), min(v), max(v)) for (d, c), v in groups.items()}
    got = {(r["dataset"], tuple(r["columns"]), r["file_count"], r["first_release"], r["last_release"])
           for r in jobs.workbook_layouts(spark, sf001).collect()}
    assert got == want
