import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.operators.tables import write_by_source_file
from codeshelf.plans.loaders import load_dataset, read_code_table
from staged_rows import lines_df

DAY = dt.date(2026, 1, 2)


def table(scratch, name):
    return f"{scratch}/tables/{name}-{uuid.uuid4().hex[:8]}"


def rows_by_file(spark, dataset, path):
    df = read_code_table(spark, dataset, path)
    return {r["src_file_name"]: r["n"] for r in df.groupBy("src_file_name").agg(F.count("*").alias("n")).collect()}


def test_code_list_parsing(spark, scratch):
    lines = lines_df(spark, {
        "/landing/icd10cm/2025/icd10cm_codes_2025.txt": ["\ufeffA000    Sample one", "0016070 Sample two\t", "ABCDEFGHIJ", "B01", "", "\ufeffA000  mid bom"],
        "/landing/icd10cm/2025/icd10cm_codes_addenda_2025.txt": ["Z99     skipped"],
    })
    t = table(scratch, "cm")
    assert load_dataset(spark, rules.ICD10CM, lines, t, DAY).names() == ["icd10cm_codes_2025.txt"]
    got = [(r["code"], r["description"]) for r in read_code_table(spark, rules.ICD10CM, t).collect()]
    assert sorted(got) == sorted([
        ("A000", "Sample one"), ("0016070", "Sample two"), ("ABCDEFGH", "IJ"), ("B01", ""), ("", ""),
        ("\ufeffA000  m", "id bom"),
    ])
    row = read_code_table(spark, rules.ICD10CM, t).first()
    assert row["src_file_date"] == dt.date(2025, 9, 30) and row["load_date"] == DAY


def test_load_sequence(spark, scratch):
    a = "/landing/icd10cm/a/icd10cm_codes_2024.txt"
    b = "/landing/icd10cm/b/icd10cm_codes b_2025.txt"
    t = table(scratch, "seq")
    step1 = lines_df(spark, {a: ["A01     one", "A02     two", "A03     three"]})
    assert load_dataset(spark, rules.ICD10CM, step1, t, DAY).names() == ["icd10cm_codes_2024.txt"]
    assert load_dataset(spark, rules.ICD10CM, step1, t, DAY).names() == []
    step3 = lines_df(spark, {a: ["A01     one", "A02     two", "A03     three"], b: ["B01     x", "B02     y"]})
    assert load_dataset(spark, rules.ICD10CM, step3, t, DAY).names() == ["icd10cm_codes b_2025.txt"]
    assert load_dataset(spark, rules.ICD10CM, step3, t, DAY).names() == []
    step4 = lines_df(spark, {a: ["A01     one"], b: ["B01     x", "B02     y"]})
    load_dataset(spark, rules.ICD10CM, step4, t, DAY)
    assert rows_by_file(spark, rules.ICD10CM, t) == {"icd10cm_codes_2024.txt": 3, "icd10cm_codes b_2025.txt": 2}
    load_dataset(spark, rules.ICD10CM, step4, t, DAY, force=True)
    assert rows_by_file(spark, rules.ICD10CM, t) == {"icd10cm_codes_2024.txt": 1, "icd10cm_codes b_2025.txt": 2}
    step7 = lines_df(spark, {b: ["B01     x", "B02     y"]})
    load_dataset(spark, rules.ICD10CM, step7, t, DAY, force=True)
    assert rows_by_file(spark, rules.ICD10CM, t) == {"icd10cm_codes_2024.txt": 1, "icd10cm_codes b_2025.txt": 2}
    # Only names that the caller lists lose the rows of a file that is gone.
    load_dataset(spark, rules.ICD10CM, step7, t, DAY, force=True, names=["icd10cm_codes_2024.txt"])
    assert rows_by_file(spark, rules.ICD10CM, t) == {"icd10cm_codes b_2025.txt": 2}


def test_greatest_path_wins(spark, scratch):
    lines = lines_df(spark, {
        "/landing/icd10pcs/a/icd10pcs_codes_2025.txt": ["0000000 old"],
        "/landing/icd10pcs/b/icd10pcs_codes_2025.txt": ["1111111 new", "2222222 new"],
    })
    t = table(scratch, "pcs")
    load_dataset(spark, rules.ICD10PCS, lines, t, DAY)
    assert sorted(r["code"] for r in read_code_table(spark, rules.ICD10PCS, t).collect()) == ["1111111", "2222222"]


def test_poa_fields_and_short_line(spark, scratch):
    good = lines_df(spark, {"/landing/icd10cm_poa/POAexemptCodesFY25.txt": [
        "Order\tCode\tDescription", "1\tB900\tSample one\r", '2\tB901\t"Sample, quoted"\textra',
    ]})
    t = table(scratch, "poa")
    load_dataset(spark, rules.POA, good, t, DAY)
    got = sorted((r["code"], r["description"]) for r in read_code_table(spark, rules.POA, t).collect())
    assert got == [("B900", "Sample one"), ("B901", '"Sample, quoted"')]
    bad = lines_df(spark, {"/landing/icd10cm_poa/POAexemptCodesFY26.txt": ["h", "3\tB902"]})
    with pytest.raises(Exception, match="POAexemptCodesFY26"):
        load_dataset(spark, rules.POA, bad, table(scratch, "poa_bad"), DAY)


def test_ptp_parsing_and_category(spark, scratch):
    preamble = ["p1", "p2", "", "p4", "p5", "header"]
    lines = lines_df(spark, {
        "/landing/ptp/2025q1/ccipra-v1-f1.txt": preamble + ["00100\t0213T\t\t20200101\t*\t1\tSample reason", ""],
        "/landing/ptp/2025q2/ccipra-v2-f1.TXT": preamble + ['00100\t36000\t*\t19960101\t20191231\t0\t"Say ""no"""'],
        "/landing/ptp/2025q3/sub/ccioph-v3-f1.txt": preamble + ["00102\t36000\t\t20200101\tNA"],
        "/landing/ptp/2025q4/cciPRA-v4-f1.txt": preamble + ["00103\t36000\t\t20200101\t*\t9\tx\r"],
    })
    t = table(scratch, "ptp")
    load_dataset(spark, rules.PTP, lines, t, DAY)
    got = {r["src_file_name"]: r for r in read_code_table(spark, rules.PTP, t).collect()}
    assert len(got) == 4
    r = got["ccipra-v1-f1.txt"]
    assert (r["procedure_1"], r["in_existence_prior_to_1996"], r["deletion_date"], r["ptp_category"]) == ("00100", None, "*", "practitioner")
    assert r["src_file_date"] == dt.date(2025, 1, 1)
    assert got["ccipra-v2-f1.TXT"]["ptp_edit_rationale"] == 'Say "no"'
    assert got["ccipra-v2-f1.TXT"]["src_file_date"] == dt.date(2025, 3, 1)
    r = got["ccioph-v3-f1.txt"]
    assert (r["deletion_date"], r["modifier_allowed"], r["ptp_category"]) == (None, None, "hospital")
    assert got["cciPRA-v4-f1.txt"]["ptp_category"] == "hospital"
    assert got["cciPRA-v4-f1.txt"]["ptp_edit_rationale"] == "x"


def test_partial_file_is_reloaded_whole(spark, scratch):
    preamble = ["p"] * 6
    lines = lines_df(spark, {
        "/landing/ptp/2025q1/ccipra-a.txt": preamble + [f"A{i:04d}\tB0001\t\t20200101\t*\t1\tr" for i in range(10)],
        "/landing/ptp/2025q2/ccipra-b.txt": preamble + [f"C{i:04d}\tB0001\t\t20200101\t*\t1\tr" for i in range(8)],
    })
    t = table(scratch, "resume")
    load_dataset(spark, rules.PTP, lines, t, DAY, names=["ccipra-a.txt"])
    # A run that stopped while writing file b left three of its rows behind.
    part = read_code_table(spark, rules.PTP, t).limit(3).withColumn("src_file_name", F.lit("ccipra-b.txt"))
    write_by_source_file(spark.createDataFrame(part.collect(), part.schema).select(
        *[c for c in part.columns if c != "src_file_name"], "src_file_name"), t)
    load_dataset(spark, rules.PTP, lines, t, DAY)
    assert rows_by_file(spark, rules.PTP, t) == {"ccipra-a.txt": 10, "ccipra-b.txt": 8}
