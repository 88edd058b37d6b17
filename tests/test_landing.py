import datetime as dt

import pytest
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.plans.claims import screen_claims
from codeshelf.plans.landing import load_folder, republished_files
from codeshelf.plans.loaders import load_dataset, read_code_table
from codeshelf.sources.files import read_text_files

DAY = dt.date(2026, 1, 2)


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    text = [f"line {n} " + "x" * (n % 90) for n in range(1, 3001)]
    (tmp_path / "a [1] b.txt").write_text("\n".join(text) + "\n")
    (tmp_path / "50% é.txt").write_bytes("﻿one\r\n\nthree".encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_text_files(spark, str(tmp_path), "/landing/x").orderBy("path", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.path, r.line_no, r.line) for r in rows] == [
        *[("/landing/x/50% é.txt", n, line) for n, line in enumerate(["one\r", "", "three"], 1)],
        *[("/landing/x/a [1] b.txt", n, line) for n, line in enumerate(text, 1)],
    ]


def test_folder_loads_only_new_files_and_opens_no_other(spark, tmp_path):
    folder = tmp_path / "files" / "landing" / "icd10cm"
    (folder / "a").mkdir(parents=True)
    (folder / "b").mkdir()
    tables = {d: str(tmp_path / "tables" / d) for d in rules.DATASETS}
    # Opening any file with this made-up content fails the run.
    not_text = b"A\xc3\x28\xff\n"
    (folder / "a" / "icd10cm_codes_2024.txt").write_text("A000    First\n")
    (folder / "a" / "notes.txt").write_bytes(not_text)
    first = load_folder(spark, str(tmp_path / "files"), tables, DAY)
    assert {d: r.count for d, r in first.items() if r.count} == {rules.ICD10CM: 1}

    (folder / "a" / "icd10cm_codes_2024.txt").write_bytes(not_text)
    (folder / "b" / "icd10cm_codes_2024.txt").write_bytes(not_text)
    (folder / "b" / "icd10cm_codes_2025.txt").write_text("B000    Second\n")
    second = load_folder(spark, str(tmp_path / "files"), tables, DAY)
    assert second[rules.ICD10CM].names() == ["icd10cm_codes_2025.txt"]
    assert sum(r.count for r in load_folder(spark, str(tmp_path / "files"), tables, DAY).values()) == 0
    rows = read_code_table(spark, rules.ICD10CM, tables[rules.ICD10CM]).collect()
    assert sorted((r.code, r.description, r.src_file_date.year) for r in rows) == [("A000", "First", 2024), ("B000", "Second", 2025)]


def _lines(spark, files):
    rows = [(f"/landing/icd10cm/{name}", n, line) for name, text in files.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_republished_files(spark, tmp_path):
    table = str(tmp_path / "icd10cm")
    same, changed, gone = (f"icd10cm_codes_{y}.txt" for y in (2021, 2022, 2023))
    loaded = {same: ["A       x", "B       y"], changed: ["A       x", "A       x", "B       y", "C"], gone: ["A       x"]}
    load_dataset(spark, rules.ICD10CM, _lines(spark, loaded), table, DAY)
    staged = {same: ["B       y", "A         x "], changed: ["A       x", "B       z", "C"], "icd10cm_codes_2024.txt": ["N"]}
    found = republished_files(spark, rules.ICD10CM, _lines(spark, staged), table).collect()
    assert [tuple(r) for r in found] == [(changed, 4, 3, 2, 1)]
    assert read_code_table(spark, rules.ICD10CM, table).count() == 7


@pytest.fixture(scope="module")
def edits_and_limits(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    edits = [
        ("A", "B", "20200101", "*", "0", "practitioner", old),
        ("A", "B", "20200101", None, "1", "practitioner", old),
        ("B", "C", "20200101", "20240215", "1", "practitioner", old),
        ("A", "C", "20200101", "*", "0", "hospital", old),
        ("A", "A", "20200101", "*", "0", "practitioner", old),
        ("B", "C", "soon", "*", "1", "practitioner", new),
        (None, "C", "20200101", "*", "1", "practitioner", new),
    ]
    limits = [("A", 2.0, "PractitionerServices", old), ("A", 3.0, "PractitionerServices", old), ("B", None, "PractitionerServices", old), ("A", 1.0, "DMESupplierServices", new)]
    columns = "procedure_1 string, procedure_2 string, effective_date string, deletion_date string, modifier_allowed string, ptp_category string, src_file_date date"
    return (
        spark.createDataFrame(edits, columns),
        spark.createDataFrame(limits, "hcpcs_cpt_code string, mue_values double, service_type string, src_file_date date"),
    )


def test_screen_claims(spark, edits_and_limits):
    # Made-up claims: before any release, under the old one on two days, and under the new one.
    days = {1: dt.date(2023, 12, 31), 2: dt.date(2024, 2, 1), 3: dt.date(2024, 2, 15), 4: dt.date(2024, 3, 1)}
    billed = [(claim, day, code, units) for claim, day in days.items() for code, units in [("A", 2.0), ("A", 1.5), ("B", 99.0), ("C", 1.0), (None, 5.0)]]
    lines = spark.createDataFrame(billed, "claim_id long, service_date date, code string, units double")
    found = screen_claims(lines, *edits_and_limits).drop("service_date")
    rows = {tuple(r) for r in found.collect()}
    assert rows == {
        (2, "pair_edit", "B", "A", "1", None),
        (2, "pair_edit", "C", "B", "1", None),
        (3, "pair_edit", "B", "A", "1", None),
        *[(claim, "unit_limit", "A", None, None, 0.5) for claim in (2, 3, 4)],
    }
    assert screen_claims(lines.filter(F.lit(False)), *edits_and_limits).count() == 0
