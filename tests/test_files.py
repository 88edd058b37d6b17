import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.operators import parse
from codeshelf.plans.loaders import load_dataset, read_code_table
from codeshelf.plans.staging import stage_archives
from codeshelf.sources import files
from codeshelf.sources.files import read_binary_files, read_text_files


def test_staging_folders_load_like_tables(spark, scratch):
    root = os.path.join(scratch, "landing_fs")
    cm = os.path.join(root, "icd10cm", "2025 set")
    os.makedirs(cm)
    with open(os.path.join(cm, "icd10cm_codes_2025.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeffA000    Sample one\r\nB01\r\n\r\n")
    zips = os.path.join(root, "zipfiles")
    os.makedirs(zips)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a/ccipra-v1-f1.txt", "x\n")
    with open(os.path.join(zips, "ptp_medicare-ncci-2025q2-edits.zip"), "wb") as fh:
        fh.write(buf.getvalue())

    lines = read_text_files(spark, os.path.join(root, "icd10cm"), "/landing/icd10cm/")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("/landing/icd10cm/2025 set/icd10cm_codes_2025.txt", 1, "A000    Sample one\r"),
        ("/landing/icd10cm/2025 set/icd10cm_codes_2025.txt", 2, "B01\r"),
        ("/landing/icd10cm/2025 set/icd10cm_codes_2025.txt", 3, "\r"),
    ]
    table = os.path.join(scratch, "fs_tables", "icd10cm")
    load_dataset(spark, rules.ICD10CM, lines, table, dt.date(2026, 1, 2))
    rows = sorted((r["code"], r["description"]) for r in read_code_table(spark, rules.ICD10CM, table).collect())
    assert rows == [("", ""), ("A000", "Sample one"), ("B01", "")]

    archives = read_binary_files(spark, zips, "/landing/zipfiles/", recursive=False)
    staged = stage_archives(archives).members.collect()
    assert [(r["dataset"], r["release_folder"], r["member_path"]) for r in staged] == [
        ("ncci_ptp", "2025q2", "a/ccipra-v1-f1.txt")
    ]


def test_read_pages_from_folder(spark, scratch):
    from codeshelf.sources.files import read_pages

    folder = os.path.join(scratch, "pages_fs", "site")
    os.makedirs(os.path.join(folder, "coding"))
    # A made-up fetched page.
    with open(os.path.join(folder, "coding", "pair-edits.html"), "w", encoding="utf-8") as fh:
        fh.write('<a href="/files/zip/a.zip">a</a>')
    rows = read_pages(spark, folder, "https://www.codes-portal.example").collect()
    assert [(r["url"], r["html"]) for r in rows] == [
        ("https://www.codes-portal.example/coding/pair-edits", '<a href="/files/zip/a.zip">a</a>')
    ]


def test_text_members_must_be_utf8(spark):
    import pytest

    from codeshelf.sources.staged import members_as_lines

    good = spark.createDataFrame([("/l/a.txt", "x\ny\n".encode())], "path string, content binary")
    assert [(r["line_no"], r["line"]) for r in members_as_lines(good).collect()] == [(1, "x"), (2, "y")]
    # Made-up bytes that are not UTF-8.
    bad = spark.createDataFrame([("/l/bad file.txt", b"A\xc3\x28\xff\n")], "path string, content binary")
    with pytest.raises(Exception, match="bad file.txt"):
        members_as_lines(bad).collect()


def test_folders_named_like_the_root_stay_in_the_path(spark, tmp_path):
    inner = tmp_path / "ptp" / "2025q1" / "ptp"
    inner.mkdir(parents=True)
    (inner / "ccipra-a.txt").write_text("x\n")
    lines = read_text_files(spark, str(tmp_path / "ptp"), "/landing/ptp/")
    assert [r.path for r in lines.collect()] == ["/landing/ptp/2025q1/ptp/ccipra-a.txt"]


def test_lines_are_kept_in_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_FILE", 10)
    (tmp_path / "a.txt").write_text("".join(f"line {n}\n" for n in range(1, 96)))
    lines = files.read_lines(files.list_folder(spark, str(tmp_path)))
    assert len([f for f in lines.select("line").inputFiles() if "/listings/" in f]) >= 10
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(n, f"line {n}") for n in range(1, 96)]


def test_pair_edit_lines_with_and_without_quotes_follow_the_csv_reader(spark):
    # Made-up and partly malformed lines.
    odd = ["a\tb\tc\td\te\tf\tg", "a\tb", "a\tb\tc\td\te\tf\tg\th", "\t\t\t\t\t\t", '"a\tb"\tc\td\te\tf\tg\th', ' a \t"b""x"\tc\td\te\tf\tg ']
    odd += ["a\tb\tc\td\te\tf\tNaN\r", "a\r\tb\tc\td\te\tf\tg\r\r", "   ", "\t", "\0a\tb\tc\td\te\tf\tg", "é\\\t#b\tc\td\te\tf\t"]
    lines = spark.createDataFrame([("/f", n, line) for n, line in enumerate(["-"] * 6 + odd)], "path string, line_no long, line string")
    got = {r.line_no - 6: r for r in parse.parse_ptp_records(lines).collect()}
    records = lines.filter("line_no > 5").select((F.col("line_no") - 6).alias("n"), parse.ptp_record(F.col("line")).alias("record")).collect()
    assert len(got) == len(records) == len(odd)
    for n, record in records:
        assert got[n].seven_fields == (record.malformed is None)
        assert [got[n][name] for name in parse.PTP_FIELDS] == [None if record[name] == "NaN" else record[name] for name in parse.PTP_FIELDS]
