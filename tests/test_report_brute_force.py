"""Check service-code and unit-limit reports against plain Python over the loaded tables."""

import datetime as dt
from collections import defaultdict

from codeshelf import jobs


def test_unit_limit_reports(spark, sf001):
    mue = [r.asDict() for r in jobs.load_ncci_mue(spark, sf001).collect()]
    groups = defaultdict(list)
    for r in mue:
        groups[(r["service_type"], r["src_file_date"])].append(r)
    want = set()
    for k, g in groups.items():
        vals = [r["mue_values"] for r in g if r["mue_values"] is not None]
        want.add(k + (len(g), len({r["hcpcs_cpt_code"] for r in g if r["hcpcs_cpt_code"] is not None}),
                      sum(1 for r in g if r["mue_values"] is None),
                      min(vals) if vals else None, max(vals) if vals else None,
                      round(sum(vals) / len(vals), 9) if vals else None))
    got = {tuple(r[:7]) + (None if r[7] is None else round(r[7], 9),) for r in jobs.mue_service_summary(spark, sf001).collect()}
    assert got == want

    per = defaultdict(dict)
    for r in mue:
        if r["hcpcs_cpt_code"] is None:
            continue
        cur = per[(r["service_type"], r["src_file_date"])]
        v = r["mue_values"]
        old = cur.get(r["hcpcs_cpt_code"], "missing")
        cur[r["hcpcs_cpt_code"]] = v if old == "missing" else (old if v is None else (v if old is None else max(old, v)))
    want_changes = set()
    for st in {s for s, _ in per}:
        dates = sorted(d for s, d in per if s == st)
        for prior, d in zip(dates, dates[1:]):
            a, b = per[(st, prior)], per[(st, d)]
            for code in set(a) | set(b):
                if code not in a:
                    want_changes.add((st, d, code, None, b[code], "added"))
                elif code not in b:
                    want_changes.add((st, d, code, a[code], None, "removed"))
                elif a[code] != b[code]:
                    want_changes.add((st, d, code, a[code], b[code], "changed"))
    assert {tuple(r) for r in jobs.mue_limit_changes(spark, sf001).collect()} == want_changes


def test_service_code_reports(spark, sf001):
    hcpcs = [r.asDict() for r in jobs.load_hcpcs(spark, sf001).collect()]
    releases = sorted({r["src_file_date"] for r in hcpcs})

    want_term = {}
    for r in hcpcs:
        if r["hcpc"] is not None and r["term_dt"] is not None:
            k = (r["src_file_date"], r["hcpc"])
            want_term[k] = min(want_term.get(k, r["term_dt"]), r["term_dt"])
    want_term = {k + (t, (t - k[0]).days) for k, t in want_term.items()}
    assert {tuple(r) for r in jobs.hcpcs_terminations(spark, sf001).collect()} == want_term

    day = dt.date(2025, 7, 1)
    release = max((d for d in releases if d <= day), default=None)
    best = {}
    for r in hcpcs:
        if r["src_file_date"] != release or r["hcpc"] is None:
            continue
        if not (r["act_eff_dt"] is None or r["act_eff_dt"] <= day):
            continue
        if not (r["term_dt"] is None or r["term_dt"] > day):
            continue
        best.setdefault(r["hcpc"], []).append(r)
    want_active = set()
    for code, cands in best.items():
        top = max(c["src_file_name"] for c in cands)
        pick = min((c for c in cands if c["src_file_name"] == top),
                   key=lambda c: (c["long_description"] is None, c["long_description"] or ""))
        want_active.add((code, pick["long_description"], pick["act_eff_dt"], pick["term_dt"], pick["src_file_date"]))
    assert {tuple(r) for r in jobs.hcpcs_active_on_date(spark, sf001).collect()} == want_active

    desc = defaultdict(dict)
    for r in hcpcs:
        if r["hcpc"] is None:
            continue
        cur = desc[r["hcpc"]]
        d, v = r["src_file_date"], r["long_description"]
        if d not in cur:
            cur[d] = v
        elif v is not None and (cur[d] is None or v < cur[d]):
            cur[d] = v
    want_hist = set()
    index = {d: i for i, d in enumerate(releases)}
    for code, by_date in desc.items():
        run = None
        for d in sorted(by_date):
            i = index[d]
            if run and run[2] == i - 1 and run[1] == by_date[d]:
                run[2] = i
            else:
                if run:
                    want_hist.add((code, run[1], run[0], releases[run[2] + 1] if run[2] + 1 < len(releases) else None))
                run = [d, by_date[d], i]
        want_hist.add((code, run[1], run[0], releases[run[2] + 1] if run[2] + 1 < len(releases) else None))
    assert {tuple(r) for r in jobs.hcpcs_code_history(spark, sf001).collect()} == want_hist


def test_description_token_index_matches_python(spark, sf001):
    import re
    import unicodedata

    sources = {
        "icd10cm": (jobs.load_icd10cm, "code", "description"),
        "icd10pcs": (jobs.load_icd10pcs, "code", "description"),
        "icd10cm_poa_exempt": (jobs.load_poa_exempt, "code", "description"),
        "hcpcs": (jobs.load_hcpcs, "hcpc", "long_description"),
    }
    seen = defaultdict(set)
    for table, (load, code_col, desc_col) in sources.items():
        for r in load(spark, sf001).select(code_col, desc_col, "src_file_date").collect():
            code, desc, date = r[0], r[1], r[2]
            if code is None or desc is None:
                continue
            text = unicodedata.normalize("NFKC", desc).lower()
            for tok in re.findall(r"[^\W_]+", text):
                seen[(tok, table, code)].add(date)
    want = {k + (len(v),) for k, v in seen.items()}
    got = {tuple(r) for r in jobs.description_token_index(spark, sf001).collect()}
    assert got == want
