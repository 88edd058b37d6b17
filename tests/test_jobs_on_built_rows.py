import datetime as dt

from codeshelf import jobs
from codeshelf.functions import rules
from codeshelf.plans.descriptions import near_duplicates
from codeshelf.plans.loaders import load_dataset
from codeshelf.plans.quarantine import pending_source_files
from staged_rows import lines_df, xlsx

DAY = dt.date(2026, 1, 2)


def test_near_duplicate_descriptions(spark):
    ten = "a b c d e f g h i j"
    rows = [
        (DAY, "A1", ten), (DAY, "A2", ten.upper()), (DAY, "A3", f"{ten}, k"), (DAY, "A4", f"{ten} k l"),
        (DAY, "A1", "something else"), (DAY, "A1", ten), (DAY, "", ten), (DAY, None, ten), (DAY, "A5", None), (DAY, "A6", ""),
        (dt.date(2025, 1, 1), "B1", ten),
    ]
    codes = spark.createDataFrame(rows, "src_file_date date, code string, description string")
    got = {(r.code_a, r.code_b, round(r.sim, 4)) for r in near_duplicates(codes).collect()}
    assert got == {("A1", "A2", 1.0), ("A1", "A3", 0.9091), ("A2", "A3", 0.9091), ("A3", "A4", 0.9167)}


def test_schema_widens_file_by_file(spark, tmp_path):
    # Made-up service-code workbooks; the later one has a new column.
    old = xlsx([(1, ["HCPC", "PRICE1"]), (2, ["A0001", "5"]), (3, ["A0002", None])])
    new = xlsx([(1, ["RBCS CAT", "HCPC"]), (2, ["P1A", "A0001"])])
    files = {"2020/HCPC2020_OCT_ANWEB_x.xlsx": old, "2025/HCPC2025_JAN_ANWEB.xlsx": new}
    books = spark.createDataFrame([(f"/landing/hcpcs/{p}", b) for p, b in files.items()], "path string, content binary")
    books.write.parquet(f"{tmp_path}/workbook_files.parquet")
    got = {(r.src_file_name[4:8], r.column_name): r.non_null for r in jobs.evolve_table_schema(spark, str(tmp_path)).collect()}
    assert {k: v for k, v in got.items() if k[1] in ("hcpc", "price1", "rbcs_cat")} == {
        ("2020", "hcpc"): 2, ("2020", "price1"): 1, ("2020", "rbcs_cat"): 0,
        ("2025", "hcpc"): 1, ("2025", "price1"): 0, ("2025", "rbcs_cat"): 1,
    }


def test_pending_source_files(spark, tmp_path):
    tables = {d: f"{tmp_path}/{d}" for d in rules.DATASETS}
    first = {"/landing/icd10cm/a/icd10cm_codes_2024.txt": ["A00"]}
    load_dataset(spark, rules.ICD10CM, lines_df(spark, first), tables[rules.ICD10CM], DAY)
    lines = lines_df(spark, first | {
        "/landing/icd10cm/b/icd10cm_codes_2024.txt": ["A00"],
        "/landing/icd10cm/a/icd10cm_codes_2025.txt": ["A00"],
        "/landing/icd10cm/b/icd10cm_codes_2025.txt": ["A00"],
        "/landing/icd10cm/b/icd10cm_codes_addenda_2025.txt": ["A00"],
        "/landing/ptp/2025q1/ccipra-a.TXT": ["x"],
    })
    books = spark.createDataFrame([("/landing/ncci/x.xlsx", b""), ("/landing/hcpcs/HCPC2025_JAN_Changes.xlsx", b"")], "path string, content binary")
    got = {(r.dataset, r.path) for r in pending_source_files(spark, lines, books, tables).collect()}
    assert got == {
        (rules.ICD10CM, "/landing/icd10cm/b/icd10cm_codes_2025.txt"),
        (rules.PTP, "/landing/ptp/2025q1/ccipra-a.TXT"),
        (rules.MUE, "/landing/ncci/x.xlsx"),
    }
    assert (rules.ICD10CM, "/landing/icd10cm/b/icd10cm_codes_2024.txt") in {
        (r.dataset, r.path) for r in pending_source_files(spark, lines, books, tables, force=True).collect()
    }
