"""Check table reports against plain Python over the loaded sf0.01 tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from codeshelf import jobs

CODE_COL = {"icd10cm": "code", "icd10cm_poa_exempt": "code", "icd10pcs": "code",
            "hcpcs": "hcpc", "ncci_mue": "hcpcs_cpt_code"}
LOADERS = {"icd10cm": jobs.load_icd10cm, "icd10cm_poa_exempt": jobs.load_poa_exempt,
           "icd10pcs": jobs.load_icd10pcs, "hcpcs": jobs.load_hcpcs,
           "ncci_mue": jobs.load_ncci_mue, "ncci_ptp": jobs.load_ncci_ptp}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {name: [r.asDict() for r in load(spark, sf001).collect()] for name, load in LOADERS.items()}


def test_counts_and_duplicates(spark, sf001, tables):
    want = set()
    for name, col in CODE_COL.items():
        by = defaultdict(list)
        for r in tables[name]:
            by[r["src_file_date"]].append(r)
        for d, g in by.items():
            codes = {r[col] for r in g if r[col]}
            want.add((name, d, len(g), len(codes), len({r["src_file_name"] for r in g})))
    assert {tuple(r) for r in jobs.codes_per_release(spark, sf001).collect()} == want
    approx = {tuple(r) for r in jobs.approx_distinct_codes(spark, sf001).collect()}
    assert approx == {w[:4] for w in want}

    dups = set()
    for name, rows in tables.items():
        by = defaultdict(Counter)
        for r in rows:
            key = tuple(sorted((k, v) for k, v in r.items() if k != "load_date"))
            by[r["src_file_name"]][key] += 1
        for f, c in by.items():
            n, distinct = sum(c.values()), len(c)
            if n > distinct:
                dups.add((name, f, n, distinct, n - distinct))
    assert {tuple(r) for r in jobs.duplicate_rows_by_file(spark, sf001).collect()} == dups


def test_gaps_shapes_and_description_changes(spark, sf001, tables):
    months = {"icd10cm": [9], "icd10pcs": [9], "icd10cm_poa_exempt": [9], "hcpcs": [1, 4, 7, 10], "ncci_ptp": [1, 3, 6, 9]}
    want_gaps = set()
    for name, ms in months.items():
        dates = {r["src_file_date"] for r in tables[name]}
        lo, hi = min(dates), max(dates)
        day = 30 if ms == [9] else 1
        for y in range(lo.year, hi.year + 1):
            for m in ms:
                d = dt.date(y, m, day)
                if lo <= d <= hi and d not in dates:
                    want_gaps.add((name, d))
    assert {tuple(r) for r in jobs.release_coverage_gaps(spark, sf001).collect()} == want_gaps

    shapes = {("icd10cm", "code"): r"[A-Z][0-9][0-9A-Z]{1,5}", ("icd10cm_poa_exempt", "code"): r"[A-Z][0-9][0-9A-Z]{1,5}",
              ("icd10pcs", "code"): r"[0-9A-HJ-NP-Z]{7}", ("hcpcs", "hcpc"): r"[0-9A-Z]{5}",
              ("ncci_mue", "hcpcs_cpt_code"): r"[0-9A-Z]{5}", ("ncci_ptp", "procedure_1"): r"[0-9A-Z]{5}",
              ("ncci_ptp", "procedure_2"): r"[0-9A-Z]{5}"}
    bad = Counter()
    for (name, col), shape in shapes.items():
        for r in tables[name]:
            v = r[col]
            if v is not None and not re.fullmatch(shape, v):
                bad[(name, r["src_file_name"], col, v)] += 1
    want_bad = {k + (n,) for k, n in bad.items()}
    assert {tuple(r) for r in jobs.code_format_violations(spark, sf001).collect()} == want_bad

    want_log = set()
    for name, col, desc in (("icd10cm", "code", "description"), ("icd10pcs", "code", "description"),
                            ("hcpcs", "hcpc", "long_description")):
        by = defaultdict(list)
        for r in tables[name]:
            if r[col]:
                by[r[col]].append(r)
        for code, g in by.items():
            texts = {" ".join(r[desc].split()) for r in g if r[desc] is not None}
            if len(texts) >= 2:
                want_log.add((name, code, len(texts), min(r["src_file_date"] for r in g), max(r["src_file_date"] for r in g)))
    assert {tuple(r) for r in jobs.description_change_log(spark, sf001).collect()} == want_log


def test_cross_table_lookups(spark, sf001, tables):
    hcpcs = tables["hcpcs"]
    h_dates = sorted({r["src_file_date"] for r in hcpcs})
    h_codes = defaultdict(set)
    ended = defaultdict(dict)
    for r in hcpcs:
        if r["hcpc"] is not None:
            h_codes[r["src_file_date"]].add(r["hcpc"])
            if r["term_dt"] is not None:
                cur = ended[r["src_file_date"]].get(r["hcpc"])
                ended[r["src_file_date"]][r["hcpc"]] = min(cur, r["term_dt"]) if cur else r["term_dt"]

    def in_force(d):
        return max((x for x in h_dates if x <= d), default=None)

    ptp = tables["ncci_ptp"]
    want = set()
    for r in ptp:
        for code in (r["procedure_1"], r["procedure_2"]):
            if code is None:
                continue
            hd = in_force(r["src_file_date"])
            if hd is None or code not in h_codes[hd]:
                want.add((r["src_file_date"], code, hd))
    assert {tuple(r) for r in jobs.ptp_codes_missing_from_hcpcs(spark, sf001).collect()} == want

    want_mue = set()
    for r in tables["ncci_mue"]:
        code = r["hcpcs_cpt_code"]
        if code is None:
            continue
        hd = in_force(r["src_file_date"])
        if hd is None or code not in h_codes[hd]:
            want_mue.add((r["service_type"], r["src_file_date"], code, hd))
    assert {tuple(r) for r in jobs.mue_codes_missing_from_hcpcs(spark, sf001).collect()} == want_mue

    want_term = {}
    for r in ptp:
        hd = in_force(r["src_file_date"])
        for pos, code in ((1, r["procedure_1"]), (2, r["procedure_2"])):
            t = ended.get(hd, {}).get(code) if hd else None
            if code is not None and t is not None and t <= r["src_file_date"]:
                want_term[(r["src_file_name"], r["procedure_1"], r["procedure_2"], pos)] = t
    got = {tuple(r[:4]): r[4] for r in jobs.ptp_edits_on_terminated_codes(spark, sf001).collect()}
    assert got == want_term

    mue = tables["ncci_mue"]
    limits = defaultdict(dict)
    for r in mue:
        if r["hcpcs_cpt_code"] is None:
            continue
        k = (r["service_type"], r["src_file_date"])
        cur = limits[k].get(r["hcpcs_cpt_code"])
        v = r["mue_values"]
        limits[k][r["hcpcs_cpt_code"]] = v if cur is None else (cur if v is None else max(cur, v))
    services = {r["service_type"] for r in mue}
    want_lim = set()
    for r in {(x["src_file_name"], x["src_file_date"], x["procedure_1"], x["procedure_2"]) for x in ptp}:
        name, d, p1, p2 = r
        for st in services:
            md = max((dd for (s, dd) in limits if s == st and dd <= d), default=None)
            table = limits.get((st, md), {})
            want_lim.add((name, p1, p2, st, table.get(p1), table.get(p2)))
    assert {tuple(r) for r in jobs.mue_limit_as_of(spark, sf001).collect()} == want_lim


def test_more_reports(spark, sf001, tables):
    hcpcs = [r for r in tables["hcpcs"] if r["hcpc"]]
    sets = defaultdict(set)
    for r in hcpcs:
        sets[(r["src_file_date"], r["hcpc"])].add(r["long_description"])
    dates = sorted({d for d, _ in sets})
    want_diff = set()
    for prior, cur in zip(dates, dates[1:]):
        old = {c: s for (d, c), s in sets.items() if d == prior}
        new = {c: s for (d, c), s in sets.items() if d == cur}

        def least(s):
            vals = [v for v in s if v is not None]
            return min(vals) if vals else None

        for c in set(old) | set(new):
            if c not in old:
                want_diff.add((cur, prior, c, "added", None, least(new[c])))
            elif c not in new:
                want_diff.add((cur, prior, c, "deleted", least(old[c]), None))
            elif old[c] != new[c]:
                want_diff.add((cur, prior, c, "changed", least(old[c]), least(new[c])))
    assert {tuple(r) for r in jobs.hcpcs_release_diff(spark, sf001).collect()} == want_diff

    ptp = tables["ncci_ptp"]
    counts = Counter(r["procedure_1"] for r in ptp if r["procedure_1"] is not None)
    n = sum(counts.values())
    got = {r["procedure_1"]: r["edits"] for r in jobs.approx_ptp_heavy_hitters(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * len(ptp) and abs(got[c] - counts[c]) <= 0.001 * n for c in got)

    by_service = defaultdict(list)
    for r in tables["ncci_mue"]:
        if r["mue_values"] is not None:
            by_service[r["service_type"]].append(r["mue_values"])
    for r in jobs.approx_mue_quantiles(spark, sf001).collect():
        vals = sorted(by_service[r["service_type"]])
        assert r["n"] == len(vals)
        for q, v in zip((0.25, 0.5, 0.75, 0.99), (r["p25"], r["p50"], r["p75"], r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= max(1, 0.01 * len(vals))

    ledger = {tuple(r) for r in jobs.loaded_files_ledger(spark, sf001).collect()}
    want_ledger = set()
    for name, rows in tables.items():
        c = Counter((r["src_file_name"], r["src_file_date"]) for r in rows)
        want_ledger |= {(name, f, d, k) for (f, d), k in c.items()}
    assert ledger == want_ledger

    snapshots = {tuple(r) for r in jobs.publish_release_snapshots(spark, sf001).collect()}
    want_snap = set()
    for name, rows in tables.items():
        c = Counter(r["src_file_date"] for r in rows)
        want_snap |= {(name, d, k) for d, k in c.items()}
    assert snapshots == want_snap


def test_components_match_union_find(spark, sf001, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in tables["ncci_ptp"]:
        if r["procedure_1"] is None or r["procedure_2"] is None:
            continue
        g = (r["src_file_date"], r["ptp_category"])
        a, b = find(g + (r["procedure_1"],)), find(g + (r["procedure_2"],))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = set()
    for root, vs in members.items():
        least = min(v[2] for v in vs)
        want |= {(v[0], v[1], v[2], least, len(vs)) for v in vs}
    assert {tuple(r) for r in jobs.ptp_pair_components(spark, sf001).collect()} == want
