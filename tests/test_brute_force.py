"""Check jobs against straightforward single-machine Python versions at sf0.01."""

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from codeshelf import jobs
from codeshelf.sources.pages import anchors_of

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
QUARTER_MONTH = {"q1": 1, "q2": 3, "q3": 6, "q4": 9}


def staged_files(sf):
    table = pq.read_table(os.path.join(sf, "release_lines.parquet")).to_pydict()
    files = defaultdict(list)
    for path, no, line in zip(table["path"], table["line_no"], table["line"]):
        files[path].append((no, line))
    return {p: [l for _, l in sorted(v)] for p, v in files.items()}


def python_ptp_rows(sf):
    """Pair-edit rows parsed with Python's csv module:
    (p1, p2, prior, eff, deletion, modifier, rationale, category, date, name)."""
    files = staged_files(sf)
    chosen = {}
    for path in files:
        if not path.startswith("/landing/ptp/"):
            continue
        name = path.rsplit("/", 1)[1]
        if re.fullmatch(r"cci.*\.[Tt][Xx][Tt]", name):
            chosen[name] = max(chosen.get(name, path), path)
    rows = []
    for name, path in chosen.items():
        folder = path[len("/landing/ptp/"):].split("/")[0]
        year, quarter = int(folder[:4]), folder[4:]
        category = "practitioner" if name.startswith("ccipra") else "hospital"
        date = dt.date(year, QUARTER_MONTH[quarter], 1)
        for line in files[path][6:]:
            if line.endswith("\r"):
                line = line[:-1]
            if line == "":
                continue
            fields = next(csv.reader([line], delimiter="\t", quotechar='"', doublequote=True))
            fields = (fields + [None] * 7)[:7]
            fields = [None if f is None or f in MISSING else f for f in fields]
            rows.append(tuple(fields) + (category, date, name))
    return rows


def test_ptp_loader_matches_python(spark, sf001):
    want = Counter(python_ptp_rows(sf001))
    df = jobs.load_ncci_ptp(spark, sf001)
    got = Counter(tuple(r[:8]) + (r["src_file_date"], r["src_file_name"]) for r in df.drop("load_date").collect())
    assert got == want


def test_pair_edit_reports_match_python(spark, sf001):
    rows = python_ptp_rows(sf001)
    pairs = [r for r in rows if r[0] is not None and r[1] is not None]

    # Top column-1 codes per release.
    counts = Counter((r[8], r[0]) for r in rows if r[0] is not None)
    want_top = set()
    for d in {r[8] for r in rows}:
        ranked = sorted(((-n, c) for (dd, c), n in counts.items() if dd == d))[:10]
        want_top |= {(d, i + 1, c, -n) for i, (n, c) in enumerate(ranked)}
    got_top = {tuple(r) for r in jobs.ptp_top_column1_codes(spark, sf001).collect()}
    assert got_top == want_top

    # Mutual pairs per file.
    seen = defaultdict(set)
    for r in pairs:
        seen[r[9]].add((r[0], r[1]))
    want_mutual = {(f, min(a, b), max(a, b)) for f, s in seen.items() for a, b in s if a != b and (b, a) in s}
    assert {tuple(r) for r in jobs.ptp_mutual_pairs(spark, sf001).collect()} == want_mutual

    # Conflicting repeats per file.
    groups = defaultdict(list)
    for r in pairs:
        groups[(r[9], r[0], r[1])].append(r)
    want_conf = set()
    for k, g in groups.items():
        mods, effs = len({r[5] for r in g}), len({r[3] for r in g})
        if mods > 1 or effs > 1:
            want_conf.add(k + (len(g), mods, effs))
    assert {tuple(r) for r in jobs.ptp_modifier_conflicts(spark, sf001).collect()} == want_conf

    # History per pair and category.
    hist = defaultdict(list)
    for r in pairs:
        hist[(r[7], r[0], r[1])].append(r)
    want_hist = {
        k + (min(r[8] for r in g), max(r[8] for r in g), len({r[8] for r in g}),
             len({r[5] for r in g if r[5] is not None}), len(g))
        for k, g in hist.items()
    }
    assert {tuple(r) for r in jobs.ptp_edit_history(spark, sf001).collect()} == want_hist

    # Added and dropped pairs between consecutive releases of a category.
    by_release = defaultdict(set)
    for r in pairs:
        by_release[(r[7], r[8])].add((r[0], r[1]))
    want_diff = set()
    for cat in {c for c, _ in by_release}:
        dates = sorted(d for c, d in by_release if c == cat)
        for prior, cur in zip(dates, dates[1:]):
            a, b = by_release[(cat, cur)], by_release[(cat, prior)]
            want_diff |= {(cat, cur, prior, p1, p2, "added") for p1, p2 in a - b}
            want_diff |= {(cat, cur, prior, p1, p2, "dropped") for p1, p2 in b - a}
    assert {tuple(r) for r in jobs.ptp_release_diff(spark, sf001).collect()} == want_diff

    # Edits in force on 2025-01-01.
    day = dt.date(2025, 1, 1)
    latest = {}
    for r in rows:
        if r[8] <= day:
            latest[r[7]] = max(latest.get(r[7], r[8]), r[8])

    def as_date(t):
        try:
            return dt.datetime.strptime(t, "%Y%m%d").date() if t and re.fullmatch(r"\d{8}", t) else None
        except ValueError:
            return None

    live = defaultdict(list)
    for r in rows:
        if latest.get(r[7]) != r[8]:
            continue
        eff = as_date(r[3])
        if eff is None or eff > day:
            continue
        if not (r[4] is None or r[4] == "*" or (as_date(r[4]) is not None and as_date(r[4]) > day)):
            continue
        live[(r[7], r[0], r[1])].append(r)
    want_live = {
        k + (max((r[5] for r in g if r[5] is not None), default=None), g[0][8]) for k, g in live.items()
    }
    assert {tuple(r) for r in jobs.ptp_active_on_date(spark, sf001).collect()} == want_live


def test_manifest_matches_python(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "web_pages.parquet")).to_pydict()
    base = "https://www.codes-portal.example"
    index = {"icd": "/coding/icd-10-code-sets", "hcpcs": "/coding/hcpcs/quarterly-updates",
             "mue": "/coding/ncci/unit-limit-archive", "ptp": "/coding/ncci/pair-edits"}
    prefix = {"hcpcs": "hcpcs_", "mue": "ncci_", "ptp": "ptp_"}
    suffixes = {"hcpcs": (".zip", ".zip-0"), "mue": (".zip",), "ptp": (".zip",)}

    def resolve(h):
        if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", h):
            return h
        return base + re.sub(r"/(\./|/)+", "/", h)

    by_url = defaultdict(list)
    for url, html in zip(pages["url"], pages["html"]):
        by_url[url].append(anchors_of(html))
    want = set()
    for anchors in by_url.get(base + index["icd"], []):
        for href, text in anchors:
            if re.match(r"\d+ ICD-10.+", text) and href.split("/")[-1].split("-")[0] > "2024":
                slug = href.split("/")[-1]
                for release_anchors in by_url.get(base + href, []):
                    for h, _ in release_anchors:
                        if not h.endswith(".zip"):
                            continue
                        url = resolve(h)
                        if "/files/zip/" in url:
                            name = f"{slug}_" + url.split("/files/zip/")[-1].replace("/", "-")
                        elif "/icd10/downloads" in url:
                            name = f"{slug}_" + url.split("/icd10/downloads")[-1].replace("/", "-")
                        else:
                            name = None
                        want.add(("icd", base + href, url, name))
    for fam in ("hcpcs", "mue", "ptp"):
        for anchors in by_url.get(base + index[fam], []):
            for h, _ in anchors:
                if h.endswith(suffixes[fam]):
                    url = resolve(h)
                    if fam == "ptp":
                        url = url.replace("/license/ama?file=", "")
                    want.add((fam, base + index[fam], url, prefix[fam] + url.split("/")[-1]))
    got = {tuple(r) for r in jobs.build_download_manifest(spark, sf001).collect()}
    assert got == want
    assert len(want) > 0
