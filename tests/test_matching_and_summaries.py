"""Code and column matching, description search, reports from summaries and late-release alerts,
against plain Python on made-up rows."""

import bisect
import datetime as dt
import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from codeshelf import jobs
from codeshelf.functions import rules
from codeshelf.plans import matching, summaries
from codeshelf.streaming.jobs import stream_late_releases
from staged_rows import lines_df


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_nearest_codes(spark):
    rng = random.Random(1)
    codes = ["".join(rng.choices("AB1é", k=rng.randint(1, 5))) for _ in range(160)]
    hcpcs = [(dt.date(2024, rng.choice([1, 7]), 1), rng.choice([*codes[:70], None])) for _ in range(140)]
    billed = [(rng.choice([*codes, None, "", "ab", "A" * 5000]),) for _ in range(500)]
    edits = [(rng.choice([*codes, None]), rng.choice([*codes, ""])) for _ in range(300)] + [("AB", "AB")] * 3
    known, latest = {c for _, c in hcpcs}, max(d for d, _ in hcpcs)
    claims, pairs = Counter(c for c, in billed), Counter(c for e in edits for c in set(e))
    valid = {c for d, c in hcpcs if d == latest and c}
    want = {(u, v, claims[u], pairs[u]) for u in {*claims, *pairs} - known - {None, ""} for v in valid if one_edit(u, v)}
    got = matching.nearest_codes(
        spark.createDataFrame(billed, "code string"), spark.createDataFrame(edits, "procedure_1 string, procedure_2 string"),
        spark.createDataFrame(hcpcs, "src_file_date date, hcpc string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert len(want) > 20


def test_matching_columns(spark):
    rng = random.Random(2)
    cells = [(g, f"{c}{g}", str(rng.choice(range(n, n + 5)))) for g in ("x", "y", "z") for n, c in enumerate("pqrst", 1) for _ in range(rng.randint(5, 60))]
    shares = {}
    for group, column, value in cells:
        shares.setdefault((group, column), Counter())[value] += 1
    alike = {}
    for a, ca in shares.items():
        for b, cb in shares.items():
            if a[0] < b[0]:
                alike[a, b] = sum(min(Fraction(ca[v], ca.total()), Fraction(cb[v], cb.total())) for v in ca)
    want = {}
    for (a, b), likeness in alike.items():
        best_b = min((-s, y[1]) for (x, y), s in alike.items() if x == a and y[0] == b[0])[1]
        best_a = min((-s, x[1]) for (x, y), s in alike.items() if y == b and x[0] == a[0])[1]
        if (best_a, best_b) == (a[1], b[1]) and likeness >= 0.5:
            want[a[0], b[0], a[1], b[1]] = round(float(likeness), 9)
    got = matching.matching_columns(spark.createDataFrame(cells, "group string, column string, value string"))
    assert {(r.group_a, r.group_b, r.column_a, r.column_b): round(r.likeness, 9) for r in got.collect()} == want
    assert want


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]

    def text():
        return " ".join(vocabulary[min(int(rng.expovariate(0.12)), 59)].upper() for _ in range(rng.randint(1, 12)))

    documents = [(f"D{n:03}", text()) for n in range(400)] + [("E1", ""), ("E2", None), ("E3", "-!-")]
    searches = sorted({text() for _ in range(60)} | {"nothing here", "W0, w0"})
    bags = {i: Counter(re.findall(r"[a-z0-9]+", (t or "").lower())) for i, t in documents}
    bags = {i: b for i, b in bags.items() if b}
    mean, holding = sum(b.total() for b in bags.values()) / len(bags), Counter(w for b in bags.values() for w in b)
    want = []
    for search in searches:
        scores = []
        for i, bag in bags.items():
            words = set(re.findall(r"[a-z0-9]+", search.lower())) & set(bag)
            score = sum(math.log(1 + (len(bags) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * bag[w] / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean)) for w in words)
            if words:
                scores.append((-round(score, 9), i))
        want += [(search, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)]
    table = spark.createDataFrame([(s,) for s in [*searches, None, searches[0]]], "search string")
    got = matching.search_descriptions(table, spark.createDataFrame(documents, "id string, text string"), k=4)
    assert sorted((r.search, r["rank"], r.id, round(r.score, 9)) for r in got.collect()) == want


def test_counts_come_from_one_summary_per_file(spark, scratch):
    def codes(*numbers):
        return [f"C{n:<7}text" for n in numbers]

    files = {
        "/landing/icd10cm/icd10cm_codes_2023.txt": codes(1, 2, 2, 3), "/landing/icd10cm/b/icd10cm_codes_x_2023.txt": codes(3, 4),
        "/landing/icd10cm/icd10cm_codes_2024.txt": codes(*range(30_000)), "/landing/icd10cm/icd10cm_codes_2025.txt": codes(1, 99_999) + [""],
    }
    store, sketch = f"{scratch}/summaries", summaries.code_sketch(rules.ICD10CM)
    first = {p: files[p] for p in list(files)[:2]}
    assert summaries.summarise_new_files(rules.ICD10CM, lines_df(spark, first), store, sketch) == 2
    changed = files | {p: codes(7) for p in first}  # files with a summary are not read again
    assert [summaries.summarise_new_files(rules.ICD10CM, lines_df(spark, changed), store, sketch) for _ in range(2)] == [2, 0]
    got = {r.src_file_date.year: tuple(r)[2:] for r in jobs.incremental_release_counts({rules.ICD10CM: lines_df(spark, changed)}, store).collect()}
    assert got[2023] == (6, 4, 4)
    assert got[2025][:2] == (3, 2)
    assert got[2024][0] == 30_000 and all(abs(n / 30_000 - 1) < 0.05 for n in (*got[2024][1:], got[2025][2]))


def test_limit_drift_is_the_greatest_distance_of_shares(spark):
    rng = random.Random(4)
    values = {dt.date(2024, m, 1): [float(int(rng.gauss(40 + m * 3, 9 + m))) for _ in range(n)] for m, n in ((1, 5000), (4, 7), (7, 20_000), (10, 3000))}
    rows = [("P", d, f"{d}-{n % 3}", v) for d, limits in values.items() for n, v in enumerate(limits)]
    table = spark.createDataFrame(rows, "tag string, src_file_date date, src_file_name string, v double")
    kept = table.groupBy("tag", "src_file_date", "src_file_name").agg(F.count("*").alias("row_count"), F.kll_sketch_agg_double("v", summaries.KLL_SIZE).alias("sketch"))
    got = {r.src_file_date: r for r in summaries.limit_drift(kept).collect()}
    days = sorted(values)
    assert sorted(got) == days[1:]
    for prior, day in zip(days, days[1:]):
        a, b = sorted(values[prior]), sorted(values[day])
        apart = max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in a + b)
        assert abs(got[day].drift - apart) < 0.02
        assert (got[day].prior_date, got[day].limits, got[day].prior_limits) == (prior, len(b), len(a))


def test_each_late_release_is_reported_once(spark, tmp_path):
    at = dt.datetime
    archives = [
        (at(2023, 2, 1), "ptp_x-2023q2-f1.zip"), (at(2023, 2, 27), "other.zip"), (at(2023, 3, 1), "ncci_mue-2023q2-a.zip"),
        (at(2023, 6, 30, 23), "hcpcs_july-2023-update.zip"), (at(2023, 7, 1), "ncci_mue-2023q3.zip"), (at(2023, 10, 1), "hcpcs_oct-x.zip"),
        (at(2023, 12, 30), "ptp_x-2024q1.zip"), (at(2024, 1, 2), "ptp_x-2023q3.zip"),
    ]
    dues = {"hcpcs": [(4, 1), (7, 1), (10, 1)], "ncci_mue": [(4, 1), (7, 1), (10, 1)], "ncci_ptp": [(3, 1), (6, 1), (9, 1)]}
    want = {(d, dt.date(2023, *day)) for d, days in dues.items() for day in days} | {(d, dt.date(2024, 1, 1)) for d in dues}
    want -= {("ncci_ptp", dt.date(2023, 3, 1)), ("ncci_mue", dt.date(2023, 4, 1)), ("hcpcs", dt.date(2023, 7, 1)), ("ncci_ptp", dt.date(2024, 1, 1))}
    for cuts in ([8], [1, 2, 5, 8], [3, 8]):
        inbox, store, done = tmp_path / f"in{len(cuts)}", str(tmp_path / f"out{len(cuts)}"), 0
        for cut in cuts:  # each arrival is followed by a restart
            rows = [(f"/landing/zipfiles/{name}", when) for when, name in archives[done:cut]]
            part = spark.createDataFrame(rows, "path string, modified_at timestamp").toPandas()
            inbox.mkdir(exist_ok=True)
            part.astype({"modified_at": "datetime64[us]"}).to_parquet(inbox / f"zip_archives-{done}.parquet")
            stream_late_releases(spark, str(inbox), store, str(tmp_path / f"state{len(cuts)}"))
            done = cut
        got = [(r.dataset, r.due_date) for r in spark.read.parquet(store).collect()]
        assert sorted(got) == sorted(want)
