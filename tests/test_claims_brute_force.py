"""Claim and successor reports against plain Python on random made-up rows."""

import datetime as dt
import random
import re
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from codeshelf.operators.independent_sets import heaviest_set
from codeshelf.operators.joins import look_up
from codeshelf.plans import claims, successors

YEARS = [dt.date(y, 9, 30) for y in range(2020, 2026)]


def words(text):
    return {w for w in re.split("[^a-z0-9]+", (text or "").lower()) if w}


def code_lists(rng):
    """Releases as {date: {code: description}}, with codes that come, go and come back."""
    lists, pool = {}, [f"C{n}" for n in range(40)]
    for year in YEARS:
        lists[year] = {c: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 4))) for c in rng.sample(pool, 22)}
    return lists


def expected_successors(lists):
    moves = {}
    for prior, now in zip(YEARS, YEARS[1:]):
        added = {c: words(d) for c, d in lists[now].items() if c not in lists[prior]}
        for code, text in lists[prior].items():
            if code not in lists[now]:
                old = words(text)
                near = [(-len(old & new) / len(old | new), c) for c, new in added.items() if old & new and 2 * len(old & new) >= len(old | new)]
                moves[now, code] = min(near)[1] if near else None
    out = {}
    for year, code in moves:
        at, steps = code, 0
        for later in (y for y in YEARS if y >= year):
            if (later, at) in moves:
                steps += moves[later, at] is not None
                at = moves[later, at] or at
        out[year, code] = (at if at in lists[YEARS[-1]] else None, steps)
    return out


def expected_status(lists, successor, day, code):
    release = next((y for y in YEARS if y >= day), YEARS[-1])
    if not code or code not in lists[release]:
        return None, "unlisted"
    deleted = next((y for y in YEARS if y > release and (y, code) in successor), None)
    if not deleted:
        return code, "current"
    current = successor[deleted, code][0]
    return current, "replaced" if current else "retired"


def test_successors_and_recoded_claims(spark):
    rng = random.Random(8)
    lists = code_lists(rng)
    rows = [(y, c, d, "x") for y, codes in lists.items() for c, d in codes.items()] + [(YEARS[0], "", "a b", "x"), (YEARS[1], None, "a", "x")]
    codes = spark.createDataFrame(rows + rows[:9], "src_file_date date, code string, description string, v string")
    found = successors.current_codes(codes)
    successor = expected_successors(lists)
    assert {(r.src_file_date, r.code): (r.current_code, r.replacements) for r in found.collect()} == successor
    assert max(steps for _, steps in successor.values()) > 1
    lines = [(n, dt.date(2019, 6, 1) + dt.timedelta(rng.randint(0, 2700)), rng.choice([*lists[YEARS[2]], "C0 ", "", None])) for n in range(900)]
    lines += [(n, YEARS[1], "C1") for n in range(900, 960)]
    billed = spark.createDataFrame(lines, "line_id long, service_date date, diagnosis string")
    got = {r.line_id: (r.diagnosis, r.current_code, r.status) for r in successors.recode_diagnoses(billed, codes, found).collect()}
    assert got == {n: (code, *expected_status(lists, successor, day, code)) for n, day, code in lines}


def test_claims_on_inactive_codes(spark):
    rng = random.Random(3)
    releases = [dt.date(2023, 1, 1), dt.date(2023, 7, 1), dt.date(2024, 1, 1)]

    def near(day):
        return rng.choice([None, day + dt.timedelta(rng.randint(-200, 200))])

    hcpcs = [(d, f"H{rng.randint(0, 30)}", near(d), near(d)) for d in releases for _ in range(45)]
    lines = [(n, dt.date(2022, 11, 1) + dt.timedelta(rng.randint(0, 600)), rng.choice([None, "h1", *(f"H{i}" for i in range(32))])) for n in range(800)]
    want = {}
    for n, day, code in lines:
        release = max((d for d in releases if d <= day), default=None)
        if code and release:
            rows = [r for r in hcpcs if r[0] == release and r[1] == code]
            if not any((not a or a <= day) and (not b or b > day) for *_, a, b in rows):
                reason = "unlisted" if not rows else "terminated" if any(b and b <= day for *_, b in rows) else "not_yet_effective"
                want[n] = (code, release, reason)
    got = claims.inactive_codes(
        spark.createDataFrame(lines, "line_id long, service_date date, code string"),
        spark.createDataFrame(hcpcs, "src_file_date date, hcpc string, act_eff_dt date, term_dt date"),
    )
    assert {r.line_id: (r.code, r.hcpcs_date, r.reason) for r in got.collect()} == want
    assert len({reason for *_, reason in want.values()}) == 3


def plainly_heaviest(weights, excluded):
    sets = (s for k in range(len(weights) + 1) for s in combinations(range(len(weights)), k) if not any(j in excluded[i] for i, j in combinations(s, 2)))
    return list(min(sets, key=lambda s: (-sum(weights[i] for i in s), s)))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=9).flatmap(lambda w: st.tuples(st.just(w), st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), max_size=16))))
def test_heaviest_set_equals_trying_all(case):
    weights, pairs = case
    excluded = [set() for _ in weights]
    for a, b in pairs:
        if a != b and max(a, b) < len(weights):
            excluded[a].add(b)
            excluded[b].add(a)
    assert heaviest_set(weights, excluded) == plainly_heaviest(weights, excluded)


def test_a_long_ring_of_rivals_is_solved():
    ring = [{(i - 1) % 300, (i + 1) % 300} for i in range(300)]
    assert heaviest_set([1] * 300, ring) == list(range(0, 300, 2))


def made_up_claims(rng):
    days = [dt.date(2023, 12, 1), dt.date(2024, 2, 1), dt.date(2024, 5, 1)]
    codes = [*"ABCDEFGH", "", None, "a"]
    lines = [(rng.randint(1, 60), rng.choice(days), rng.choice(codes), rng.choice([None, 0, 1, 1, 2, 3])) for _ in range(700)]
    edits = [
        (d, rng.choice("ABCDEFGH"), rng.choice("ABCDEFGH"), "20230101", rng.choice(["*", None, "20240415", "2024"]), "1", rng.choice(["practitioner", "practitioner", "hospital"]))
        for d in (dt.date(2024, 1, 1), dt.date(2024, 3, 1)) for _ in range(9)
    ]
    return lines, edits


EDITS = "src_file_date date, procedure_1 string, procedure_2 string, effective_date string, deletion_date string, modifier_allowed string, ptp_category string"


def test_best_billable_codes(spark):
    lines, edits = made_up_claims(random.Random(6))
    releases = sorted({e[0] for e in edits if e[6] == "practitioner"})
    billed = {}
    for claim, day, code, units in lines:
        if code and units:
            codes = billed.setdefault((claim, day), {})
            codes[code] = codes.get(code, 0) + units
    want = set()
    for (claim, day), units in billed.items():
        release = max((d for d in releases if d <= day), default=None)
        gone = day.strftime("%Y%m%d")
        live = {frozenset(e[1:3]) for e in edits if e[0] == release and e[6] == "practitioner" and (e[4] in ("*", None) or (len(e[4]) == 8 and e[4] > gone))}
        codes = sorted(units)
        excluded = [{j for j, b in enumerate(codes) if a != b and frozenset((a, b)) in live} for a in codes]
        want |= {(claim, day, codes[i], units[codes[i]]) for i in plainly_heaviest([units[c] for c in codes], excluded)}
    got = claims.billable_codes(spark.createDataFrame(lines, "claim_id long, service_date date, code string, units long"), spark.createDataFrame(edits, EDITS))
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) < sum(map(len, billed.values()))


def test_codes_billed_together(spark):
    lines, edits = made_up_claims(random.Random(9))
    edits = edits[:4]
    baskets = {}
    for claim, day, code, _ in lines:
        if code:
            baskets.setdefault((claim, day), set()).add(code)
    table = spark.createDataFrame(lines, "claim_id long, service_date date, code string, units long")
    ptp = spark.createDataFrame(edits, EDITS)
    listed = {frozenset(e[1:3]) for e in edits}
    for percent in (1, 5):
        least = max(5, -(-len(baskets) * percent // 100))
        want = {}
        for k in range(2, 10):
            for s in combinations(sorted("ABCDEFGHa"), k):
                n = sum(set(s) <= b for b in baskets.values())
                if n >= least and not any(frozenset(p) in listed for p in combinations(s, 2)):
                    want[s] = n
        got = claims.codes_billed_together(table, ptp, percent)
        assert {tuple(r.codes): r.claims for r in got.collect()} == want
        assert want
    assert claims.codes_billed_together(table.limit(0), ptp).count() == 0


def test_hot_keys_are_looked_up_in_several_tasks(spark):
    rows = spark.createDataFrame([(n % 3 if n > 50 else 9, n) for n in range(200)] + [(None, 500)], "k long, n long")
    table = spark.createDataFrame([(0, "a"), (1, "b"), (9, "hot")], "k long, name string")
    want = sorted((r.n, r.name) for r in rows.join(table, "k", "inner").collect())
    assert sorted((r.n, r.name) for r in look_up(rows, table, ["k"], ["n"], "inner", rows_per_task=10).collect()) == want
    assert look_up(rows, table, ["k"], ["n"], rows_per_task=10).count() == 201


def test_replayed_edits(spark):
    rng = random.Random(12)
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    releases = [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 6, 1)]
    lines = [(rng.randrange(60), day(rng.choice([0, 30, 200, 364, 365, 366, 424, 425, 500])), rng.choice([*"ABCDEF", None]), rng.choice([1, 2, None])) for _ in range(700)]
    ends = ["*", None, "20240115", "20240301", "20240229", "2024", "20240601"]
    edits = [
        (d, rng.choice([*"ABCDEF", None]), rng.choice("ABCDEF"), rng.choice(["20230101", "20240301", "20240302", "x"]), rng.choice(ends), rng.choice("01"), c)
        for d in releases for c in ["practitioner"] * 40 + ["hospital"] * 4
    ]
    edits += edits[:5] + [(dt.date(2024, 2, 1), "A", "B", "20230101", "*", "1", "hospital")]

    def live(release, on):
        text = on.strftime("%Y%m%d")
        return {
            e[1:3] for e in edits
            if e[0] == release and e[6] == "practitioner" and e[1] and e[1] != e[2] and e[3] != "x" and e[3] <= text
            and (e[4] in ("*", None) or (len(e[4]) == 8 and e[4] > text))
        }

    billed = {}
    for claim, on, code, units in lines:
        codes = billed.setdefault((claim, on), {})
        codes[code] = codes.get(code, 0) + (units or 0)
    want = {}
    for prior, release in zip(releases, releases[1:]):
        now, before = live(release, release), live(prior, release - dt.timedelta(1))
        for pair in now ^ before:
            hit = [c[pair[1]] for (_, on), c in billed.items() if 1 <= (release - on).days <= 365 and pair[0] in c and pair[1] in c]
            if hit:
                want[release, *pair, "added" if pair in now else "ended"] = (len(hit), sum(hit))
    got = claims.replayed_edits(spark.createDataFrame(lines, "claim_id long, service_date date, code string, units long"), spark.createDataFrame(edits, EDITS))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == want
    assert {k[3] for k in want} == {"added", "ended"} and len(want) > 10
