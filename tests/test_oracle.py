"""Compare jobs with the DuckDB reference SQL over the sf0.01 tables."""

import datetime as dt
import os

import duckdb
import pytest

from codeshelf import jobs
from codeshelf.reference_sql import ORACLE_SQL

JOBS = {
    "load_icd10cm": jobs.load_icd10cm,
    "load_icd10pcs": jobs.load_icd10pcs,
    "load_poa_exempt": jobs.load_poa_exempt,
    "route_archives": jobs.route_archives,
    "latest_page_fetches": jobs.latest_page_fetches,
    "icd10cm_code_parents": jobs.icd10cm_code_parents,
    "icd10cm_category_counts": jobs.icd10cm_category_counts,
    "icd10cm_release_diff": jobs.icd10cm_release_diff,
    "icd10pcs_release_diff": jobs.icd10pcs_release_diff,
    "icd10pcs_section_counts": jobs.icd10pcs_section_counts,
    "poa_exempt_release_diff": jobs.poa_exempt_release_diff,
    "poa_codes_missing_from_icd10cm": jobs.poa_codes_missing_from_icd10cm,
    "upsert_current_icd10cm": jobs.upsert_current_icd10cm,
    "parse_code_lists": jobs.parse_code_lists_job,
    "parse_poa_lists": jobs.parse_poa_lists_job,
    "file_release_dates": jobs.file_release_dates,
    "same_name_conflicts": jobs.same_name_conflicts,
    "icd10cm_orphan_codes": jobs.icd10cm_orphan_codes,
    "validate_staged_files": jobs.validate_staged_files,
    "near_duplicate_descriptions": jobs.near_duplicate_descriptions,
    "deleted_to_added_crosswalk": jobs.deleted_to_added_crosswalk,
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("release_lines", "workbook_files", "web_pages", "zip_archives"):
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    got = rows_of(df.collect())
    rel = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall())
    assert cols == df.columns
    assert got == want
