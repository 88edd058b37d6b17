"""What happens outside one clean load: second batches, colliding paths, odd lines and pages."""

import datetime as dt
import io
import uuid
import zipfile

from pyspark.sql import functions as F

from codeshelf import jobs
from codeshelf.functions import rules
from codeshelf.operators.graph import connected_components
from codeshelf.plans import limits, pair_edits, releases, reports, staging
from codeshelf.plans.descriptions import code_dictionary
from codeshelf.plans.loaders import load_dataset, load_text_dataset, read_code_table
from codeshelf.sources.pages import anchors_of
from codeshelf.streaming import jobs as streams
from staged_rows import lines_df

DAY = dt.date(2025, 1, 2)


def archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return bytearray(out.getvalue())


def inputs(spark, scratch, files, archives):
    """A data folder with made-up staged files and archives."""
    folder = f"{scratch}/{uuid.uuid4().hex}"
    lines_df(spark, files).write.parquet(f"{folder}/release_lines.parquet")
    rows = [(f"/landing/zipfiles/{n}", a) for n, a in archives.items()]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{folder}/zip_archives.parquet")
    spark.createDataFrame([], "path string, content binary").write.parquet(f"{folder}/workbook_files.parquet")
    return folder


def test_member_on_a_staged_path_loads_once(spark, scratch):
    text = "A00     one\nA01     two\n"
    name = "icd10cm_codes_2025.txt"
    codes = archive({name: text})
    folder = inputs(spark, scratch, {f"/landing/icd10cm/{name}": text.splitlines()}, {
        "2025-icd-10-cm-a_codes.zip": codes, "2025-icd-10-cm-b_codes.zip": codes,
        "2026-icd-10-cm-c_codes.zip": archive({"icd10cm_codes_2026.txt": text}),
        "2026-icd-10-cm-d_codes.zip": archive({"icd10cm_codes_2026.txt": text}),
    })
    tables = {d: f"{folder}/tables/{d}" for d in rules.DATASETS}
    first = {(r.src_file_name, r.row_count) for r in jobs.refresh_code_tables(spark, folder, tables, DAY).collect()}
    assert first == {(name, 2), ("icd10cm_codes_2026.txt", 2)}
    again = {(r.src_file_name, r.row_count) for r in jobs.refresh_code_tables(spark, folder, tables, dt.date(2025, 3, 3)).collect()}
    assert again == first
    assert {r.load_date for r in read_code_table(spark, rules.ICD10CM, tables[rules.ICD10CM]).collect()} == {DAY}


def test_only_new_and_replaced_archives_are_opened(spark, scratch):
    def listing(*rows):
        table = spark.createDataFrame(list(rows), "path string, length long, modified_at long, content binary")
        found = staging.keep_listing(table, store)
        return {(r.path[-5], r.member_path, r.error is None) for r in found.collect()}

    store, path = f"{scratch}/{uuid.uuid4().hex}", "/landing/zipfiles/2025-icd-10-pcs-codes-{}.zip"
    a, b, empty = path.format("a"), path.format("b"), path.format("e")
    first = archive({"one.txt": "x"})
    assert listing((a, 9, 1, first), (empty, 5, 1, archive({}))) == {("a", "one.txt", True), ("e", None, True)}
    # The content is now garbage, which would show if it were opened.
    garbage = bytearray(b"no archive")
    assert listing((a, 9, 1, garbage), (empty, 5, 1, garbage), (b, 7, 1, archive({"two.txt": "y"}))) == {("a", "one.txt", True), ("e", None, True), ("b", "two.txt", True)}
    assert listing((a, 9, 2, archive({"new.txt": "x"})), (b, 8, 1, garbage)) == {("a", "new.txt", True), ("b", None, False)}


def test_archives_that_route_nowhere(spark, scratch):
    folder = inputs(spark, scratch, {"/landing/icd10cm/readme.txt": ["x"]}, {"other.zip": archive({"a.txt": "x"})})
    assert jobs.stage_archives(spark, folder).count() == 0
    assert jobs.unloaded_archive_members(spark, folder).count() == 0
    assert jobs.refresh_code_tables(spark, folder).count() == 0


def test_file_without_rows_is_loaded_only_once(spark, scratch):
    lines = lines_df(spark, {"/landing/ptp/2025q1/ccipra-a.txt": ["p"] * 6})
    table = f"{scratch}/{uuid.uuid4().hex}"
    assert load_dataset(spark, rules.PTP, lines, table, DAY).count == 1
    assert load_dataset(spark, rules.PTP, lines, table, DAY).count == 0


def test_reloaded_files_cut_to_their_preamble_lose_their_rows(spark, scratch):
    poa, edits = "/landing/icd10cm_poa/POAexemptCodesFY24.txt", "/landing/ptp/2025q1/{}ccipra-a.txt"
    full = {poa: ["header", "1\tA00\tone", "2\tA01\ttwo"], edits.format(""): ["p"] * 6 + ["A\tB\t\t20200101\t*\t1\tr"]}
    cut = {poa: ["header"], edits.format(""): ["p"] * 6}
    for dataset, other in ((rules.POA, "POAexemptCodesFY23.txt"), (rules.PTP, "2024q1/ccipra-b.txt")):
        root = rules.STAGING_ROOTS[dataset]
        more = {root + other: next(v for k, v in full.items() if k.startswith(root))}
        for names in (None, [p.rsplit("/", 1)[1] for p in full]):
            table = f"{scratch}/{uuid.uuid4().hex}"
            load_dataset(spark, dataset, lines_df(spark, full | more), table, DAY)
            load_dataset(spark, dataset, lines_df(spark, cut | more), table, DAY, force=True, names=names)
            assert {r.src_file_name for r in read_code_table(spark, dataset, table).collect()} == {other.rsplit("/", 1)[-1]}
    # The same name arrives under a greater path, without rows.
    table = f"{scratch}/{uuid.uuid4().hex}"
    load_text_dataset(spark, rules.PTP, lines_df(spark, full), table, DAY)
    later = full | {edits.format("z/"): ["p"] * 6}
    assert load_text_dataset(spark, rules.PTP, lines_df(spark, later), table, DAY, replace_lesser_paths=True).count == 1
    assert read_code_table(spark, rules.PTP, table).count() == 0


def test_reports_see_files_that_arrived_since(spark, scratch):
    folder = inputs(spark, scratch, {"/landing/icd10cm/icd10cm_codes_2024.txt": ["A00     x"]}, {})
    assert jobs.icd10cm_category_counts(spark, folder).count() == 1
    lines_df(spark, {"/landing/icd10cm/icd10cm_codes_2025.txt": ["A00     x"]}).write.mode("append").parquet(f"{folder}/release_lines.parquet")
    assert jobs.icd10cm_category_counts(spark, folder).count() == 2


def test_quotes_do_not_change_the_field_count(spark, scratch):
    good = ['A\tB"\t\t20200101\t*\t1\tr', 'A\tB\t\t20200101\t*\t1\t"' + "long " * 10_000 + '"']
    bad = ["A\tB\t\t20200101\t*\t1", "A\tB\t\t20200101\t*\t1\tr\textra"]
    folder = inputs(spark, scratch, {"/landing/ptp/2025q1/ccipra-a.txt": ["p"] * 6 + good + bad}, {})
    assert sorted(r.line for r in jobs.quarantine_bad_ptp_rows(spark, folder).collect()) == sorted(bad)
    found = jobs.validate_staged_files(spark, folder).filter("check = 'ptp_field_count'")
    assert found.count() == 2


def test_odd_marked_sections_keep_later_anchors():
    for odd in ("<![foo[bar]]>", "<![if IE]>", "<![CDATA[x]]>", "<![", "<!x", "<![endif]-->"):
        assert ("/b", "B") in anchors_of(f'<a href="/a">A</a>{odd}> <a href="/b">B</a>'), odd


def test_manifest_stream_equals_batch_with_unnamed_links_and_an_empty_first_batch(spark, scratch):
    index = "https://www.codes-portal.example/coding/icd-10-code-sets"
    pages = [
        (1, "https://www.codes-portal.example/news", "nothing here"),
        (2, f"{index}/2026-icd-10-cm", '<a href="/odd/x.zip">x</a><a href="/files/zip/y.zip">y</a>'),
        (3, index, '<a href="/coding/icd-10-code-sets/2026-icd-10-cm">2026 ICD-10-CM</a>'),
        (4, index, '<a href="/coding/icd-10-code-sets/2026-icd-10-cm">2026 ICD-10-CM</a>'),
    ]
    folder = f"{scratch}/{uuid.uuid4().hex}"
    for page in pages:
        spark.createDataFrame([page], "page_id long, url string, html string").coalesce(1).write.mode("append").parquet(f"{folder}/web_pages.parquet")
    got = streams.stream_page_links(spark, f"{folder}/web_pages.parquet", f"{folder}/store", streams.stream_checkpoint(spark, "t"), file_glob="*.parquet")
    names = sorted((r.archive_name or "") for r in spark.read.parquet(got).collect())
    assert names == ["", "2026-icd-10-cm_y.zip"]


def test_half_null_edits_still_name_codes(spark):
    rows = [(1, "A", "B"), (1, "B", "C"), (1, "D", None), (1, None, "E"), (1, "F", "F"), (2, "A", None), (1, None, None)]
    edges = spark.createDataFrame(rows, "g int, src string, dst string")
    got = {(r.g, r.vertex, r.component) for r in connected_components(edges, ["g"]).collect()}
    assert got == {(1, "A", "A"), (1, "B", "A"), (1, "C", "A"), (1, "D", "D"), (1, "E", "E"), (1, "F", "F"), (2, "A", "A")}


def test_release_with_only_empty_codes_counts(spark):
    days = [dt.date(y, 9, 30) for y in (2023, 2024, 2025)]
    rows = [(days[0], "A00", "x"), (days[1], "", "x"), (days[2], "A00", "x")]
    df = spark.createDataFrame(rows, "src_file_date date, code string, description string")
    got = {(r.src_file_date, r.change) for r in releases.code_release_diff(df, "code", "description").collect()}
    assert got == {(days[1], "deleted"), (days[2], "added")}


def test_distinct_codes_are_exact_below_the_sketch_size_and_close_above(spark):
    codes = lambda n, day: spark.range(3 * n).select(F.lit(day).alias("src_file_date"), (F.col("id") % n).cast("string").alias("code"))
    df = codes(999, DAY).union(codes(1001, dt.date(2025, 2, 1))).union(codes(60_000, dt.date(2025, 3, 1)))
    got = [r.distinct_codes for r in reports.approx_distinct_codes({rules.ICD10CM: df}).orderBy("src_file_date").collect()]
    assert got[:2] == [999, 1001]
    assert abs(got[2] - 60_000) < 3_000


def test_deletions_by_release(spark):
    q1, q2, q3 = (dt.date(2024, m, 1) for m in (1, 3, 6))
    rows = [
        ("p", q1, "A", "B", "20240131"), ("p", q1, "A", "B", "20240131"), ("p", q2, "A", "B", "20240131"), ("p", q2, "A", "C", "20240201"),
        ("p", q3, "A", "D", "20240230"), ("p", q3, "A", "B", "20240401"), ("h", q3, "A", "B", "20240131"), ("p", q3, None, "B", "20240131"),
    ]
    ptp = spark.createDataFrame(rows, "ptp_category string, src_file_date date, procedure_1 string, procedure_2 string, deletion_date string")
    got = {tuple(r) for r in pair_edits.deletions_by_release(ptp).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert got == {("p", q1, first, 1, 1), ("p", q2, first, 2, 1), ("p", q3, second, 1, 1), ("h", q3, first, 1, 1)}


def test_limits_and_dictionary_use_current_releases(spark):
    a, b, c = (dt.date(2024, m, 1) for m in (1, 4, 7))
    hcpcs = spark.createDataFrame([(b, "X1", "old"), (c, "X1", "new"), (c, "X1", ""), (b, "X2", None)], "src_file_date date, hcpc string, long_description string")
    mue = spark.createDataFrame(
        [("PractitionerServices", a, "X1", 1.0), ("PractitionerServices", c, "X1", 2.0), ("PractitionerServices", c, "X1", None), ("DMESupplierServices", b, "X9", 3.0)],
        "service_type string, src_file_date date, hcpcs_cpt_code string, mue_values double",
    )
    got = {tuple(r)[1:] for r in limits.limits_with_descriptions(mue, hcpcs).collect()}
    assert got == {(a, "X1", 1.0, None, None), (c, "X1", 2.0, c, ""), (b, "X9", 3.0, b, None)}
    codes = spark.createDataFrame([(a, "A00", "x"), (b, "A01", "y")], "src_file_date date, code string, description string")
    poa = spark.createDataFrame([(b, " A01 ")], "src_file_date date, code string")
    rows = {r.code_system + r.code: tuple(r)[2:] for r in code_dictionary(codes, codes.limit(0), poa, hcpcs, mue).collect()}
    assert rows == {
        "icd10cmA00": ("x", a, a, False, False, None, None, None), "icd10cmA01": ("y", b, b, True, True, None, None, None),
        "hcpcsX1": ("new", b, c, True, None, 2.0, None, None), "hcpcsX2": (None, b, b, False, None, None, None, None),
    }
