"""Check archive and link jobs against plain Python at sf0.01."""

import csv
import io
import os
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq

from codeshelf import jobs
from codeshelf.sources.pages import anchors_of

BASE = "https://www.codes-portal.example"
ROUTES = [
    ("icd10cm", lambda n: re.match(r"\d+-icd-10-cm.+descriptions.+", n) or (re.match(r"\d+-icd-10-cm.+codes.zip", n) and "-poa-" not in n)),
    ("icd10pcs", lambda n: re.match(r"\d+-icd-10-pcs.+codes.+", n)),
    ("hcpcs", lambda n: re.match(r"hcpcs.+", n)),
    ("ncci_mue", lambda n: re.match(r"ncci.+", n)),
    ("icd10cm_poa_exempt", lambda n: re.match(r"\d+-icd-10-cm.+poa-exempt", n)),
    ("ncci_ptp", lambda n: re.match(r"ptp.+", n)),
]
TAKES = {
    "icd10cm": lambda n: n.startswith("icd10cm_codes") and "_addenda_" not in n,
    "icd10cm_poa_exempt": lambda n: n.startswith("POAexemptCodes") and ".txt" in n,
    "icd10pcs": lambda n: n.startswith("icd10pcs_codes"),
    "hcpcs": lambda n: bool(re.match(r"HCPC.*\.xls", n)) and not any(x in n.lower() for x in ("_changes", "_corrections", "_trans")),
    "ncci_mue": lambda n: n.endswith(".xlsx"),
    "ncci_ptp": lambda n: bool(re.fullmatch(r"cci.*\.[Tt][Xx][Tt]", n)),
}


# Index pages on which every archive link gets a name.
FAMILY_INDEXES = ("/coding/hcpcs/quarterly-updates", "/coding/ncci/unit-limit-archive", "/coding/ncci/pair-edits")


def archives(sf):
    t = pq.read_table(os.path.join(sf, "zip_archives.parquet")).to_pydict()
    out = {}
    for path, data in zip(t["path"], t["content"]):
        try:
            z = zipfile.ZipFile(io.BytesIO(data))
            out[path] = [(i.filename, z.read(i), i.file_size) for i in z.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            out[path] = None
    return out


def test_archive_jobs(spark, sf001):
    arch = archives(sf001)
    members = {(p.rsplit("/", 1)[1], m, c) for p, ms in arch.items() if ms for m, c, _ in ms}
    got = {tuple(r) for r in jobs.expand_archives(spark, sf001).collect()}
    assert {(a, m, bytes(c)) for a, m, c in got} == members

    inventory = set()
    for p, ms in arch.items():
        name = p.rsplit("/", 1)[1]
        if ms is None:
            inventory.add((name, None, None, None))
        for m, _, size in ms or []:
            base = m.rsplit("/", 1)[-1]
            inventory.add((name, m, size, any(rule(base) for rule in TAKES.values())))
    assert {tuple(r) for r in jobs.archive_member_inventory(spark, sf001).collect()} == inventory

    staged, unloaded = set(), set()
    for p, ms in arch.items():
        name = p.rsplit("/", 1)[1]
        stem = re.sub(r"(?<=.)\.[^.]*$", "", name)
        for dataset, rule in ROUTES:
            if not rule(name) or not ms:
                continue
            folder = stem.split("-")[2] if dataset == "ncci_ptp" else None
            for m, c, _ in ms:
                staged.add((dataset, folder, name, m, c))
                if not TAKES[dataset](m.rsplit("/", 1)[-1]):
                    unloaded.add((dataset, name, m))
    got = {tuple(r) for r in jobs.stage_archives(spark, sf001).collect()}
    assert {(d, f, a, m, bytes(c)) for d, f, a, m, c in got} == staged
    assert {tuple(r) for r in jobs.unloaded_archive_members(spark, sf001).collect()} == unloaded


def resolve(h):
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", h):
        return h
    return BASE + re.sub(r"/(\./|/)+", "/", h)


def test_link_jobs(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "web_pages.parquet")).to_pydict()
    links = [(u, h, t) for u, html in zip(pages["url"], pages["html"]) for h, t in anchors_of(html)]

    rel = sorted({h for u, h, t in links if u == BASE + "/coding/icd-10-code-sets"
                  and re.match(r"\d+ ICD-10.+", t) and h.split("/")[-1].split("-")[0] > "2024"}, reverse=True)
    assert {tuple(r) for r in jobs.filter_release_links(spark, sf001).collect()} == {(h, i + 1) for i, h in enumerate(rel)}

    named, status = set(), set()
    for u, h, _ in links:
        low = h.lower()
        if low.endswith(".zip") or low.endswith(".zip-0"):
            if not (h.endswith(".zip") or h.endswith(".zip-0")):
                s = "wrong_case"
            elif re.match(r"https?://", h):
                s = "absolute"
            elif "/license/ama?file=" in h:
                s = "wrapped"
            elif "/files/zip/" not in resolve(h) and "/icd10/downloads" not in resolve(h) and not u.endswith(FAMILY_INDEXES):
                s = "unnamed"
            else:
                s = "ok"
            status.add((u, h, s))
        if h.endswith(".zip") or h.endswith(".zip-0"):
            url = resolve(h).replace("/license/ama?file=", "")
            slug = u.split("/")[-1]
            if "/files/zip/" in url:
                nr = slug + "_" + url.split("/files/zip/")[-1].replace("/", "-")
            elif "/icd10/downloads" in url:
                nr = slug + "_" + url.split("/icd10/downloads")[-1].replace("/", "-")
            else:
                nr = None
            named.add((u, h, url, nr, url.split("/")[-1]))
    assert {tuple(r) for r in jobs.link_resolution_report(spark, sf001).collect()} == status
    assert {tuple(r) for r in jobs.name_archive_links(spark, sf001).collect()} == named

    manifest = [tuple(r) for r in jobs.build_download_manifest(spark, sf001).collect()]
    have = {p.rsplit("/", 1)[1] for p in pq.read_table(os.path.join(sf001, "zip_archives.parquet")).column("path").to_pylist()}
    best = {}
    for fam, _, url, name in manifest:
        if name is None or name in have:
            continue
        if name not in best or url < best[name][0]:
            best[name] = (url, fam)
    want = {(n, u, f) for n, (u, f) in best.items()}
    assert {tuple(r) for r in jobs.pending_downloads(spark, sf001).collect()} == want


def test_quarantine_matches_python(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "release_lines.parquet")).to_pydict()
    files = defaultdict(list)
    for p, n, line in zip(t["path"], t["line_no"], t["line"]):
        files[p].append((n, line))
    chosen = {}
    for p in files:
        name = p.rsplit("/", 1)[1]
        if p.startswith("/landing/ptp/") and re.fullmatch(r"cci.*\.[Tt][Xx][Tt]", name):
            chosen[name] = max(chosen.get(name, p), p)
    want = set()
    for p in chosen.values():
        for n, line in sorted(files[p])[6:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader([text], delimiter="\t", quotechar='"', doublequote=True))
            if len(fields) != 7:
                want.add((p, n, line, "field_count"))
            elif not re.fullmatch(r"[0-9]{8}", fields[3]):
                want.add((p, n, line, "effective_date"))
    assert {tuple(r) for r in jobs.quarantine_bad_ptp_rows(spark, sf001).collect()} == want
