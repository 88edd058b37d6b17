from codeshelf.plans.checks import validate_staged_files
from staged_rows import lines_df

PRE = ["p"] * 6


def test_validate_staged_files_reports_each_check(spark):
    lines = lines_df(spark, {
        "/landing/icd10cm/a/icd10cm_codes_2025.txt": ["\ufeffA00     x", "\ufeffB00     mid-file mark is not reported"],
        "/landing/icd10cm/b/icd10cm_codes_2025.txt": ["A00     x"],
        "/landing/icd10cm/icd10cm_codes_final.txt": ["A00     x"],
        "/landing/icd10cm_poa/POAexemptCodesFY2x.txt": ["h", "1\tA00\tx", "2\tA01"],
        "/landing/ptp/2025q5/ccipra-a.txt": PRE + ["a\tb\tc\td\te\tf\tg"],
        "/landing/ptp/2025q1/ccipra-b.txt": PRE + ["a\tb\t\t20200101\t*\t1\t\"tab\tinside\"", "a\tb", "", "a\tb\tc\td\te\tf\tg\th"],
        "/landing/ptp/2025q1/README.txt": ["not a pair-edit file"],
    })
    got = sorted(
        ((r["path"].rsplit("/", 1)[-1], r["line_no"] or 0, r["check"]) for r in validate_staged_files(lines).collect())
    )
    assert got == sorted([
        ("icd10cm_codes_2025.txt", 1, "bom"),
        ("icd10cm_codes_2025.txt", 0, "duplicate_name"),
        ("icd10cm_codes_2025.txt", 0, "duplicate_name"),
        ("icd10cm_codes_final.txt", 0, "bad_year"),
        ("POAexemptCodesFY2x.txt", 0, "bad_year"),
        ("POAexemptCodesFY2x.txt", 3, "short_poa_line"),
        ("ccipra-a.txt", 0, "bad_quarter"),
        ("ccipra-b.txt", 8, "ptp_field_count"),
        ("ccipra-b.txt", 10, "ptp_field_count"),
    ])
