import os

from codeshelf import jobs
from codeshelf.functions import rules


def files_under(root):
    out = set()
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            out.add((p, os.path.getmtime(p)))
    return out


def test_refresh_twice_writes_nothing_the_second_time(spark, scratch, data_root):
    sf = os.path.join(data_root, "sf0.001")
    base = os.path.join(scratch, "refresh_tables")
    tables = {d: os.path.join(base, d) for d in rules.DATASETS}
    first = sorted(tuple(r) for r in jobs.refresh_code_tables(spark, sf, tables).collect())
    before = files_under(base)
    second = sorted(tuple(r) for r in jobs.refresh_code_tables(spark, sf, tables).collect())
    assert first == second
    assert files_under(base) == before
    assert {r[0] for r in first} == set(rules.DATASETS)
