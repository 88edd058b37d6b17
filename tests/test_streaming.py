import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.plans import reports
from codeshelf.plans.loaders import load_dataset, read_code_table
from codeshelf.streaming.jobs import stream_staged_files

DAY = dt.date(2026, 1, 2)


def ledger(spark, tables):
    df = reports.loaded_files_ledger({d: read_code_table(spark, d, p) for d, p in tables.items()})
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_restart_equals_batch(spark, scratch, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "release_lines.parquet"))
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").collect()]
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    # Split the staged files over three arriving Parquet files.
    for i in range(3):
        part = lines.filter(F.col("path").isin(paths[i::3]))
        part.coalesce(1).write.parquet(os.path.join(scratch, f"part{i}"))
    def arrive(i):
        src = os.path.join(scratch, f"part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(src, name), os.path.join(inbox, f"release_lines-{i}.parquet"))
    tables = {d: os.path.join(scratch, "stream_tables", d) for d in rules.TEXT_DATASETS}
    checkpoint = os.path.join(scratch, "stream_checkpoint")
    arrive(0)
    stream_staged_files(spark, inbox, tables, checkpoint, load_date=DAY)
    arrive(1)
    arrive(2)
    stream_staged_files(spark, inbox, tables, checkpoint, load_date=DAY)  # restart
    stream_staged_files(spark, inbox, tables, checkpoint, load_date=DAY)  # nothing new
    batch = {d: os.path.join(scratch, "batch_tables", d) for d in rules.TEXT_DATASETS}
    for d in rules.TEXT_DATASETS:
        load_dataset(spark, d, lines, batch[d], DAY)
    assert ledger(spark, tables) == ledger(spark, batch)


def test_manifest_and_archive_streams_equal_batch(spark, sf001):
    from codeshelf import jobs

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(jobs.stream_page_links(spark, sf001)) == rows(jobs.build_download_manifest(spark, sf001))
    streamed = jobs.stream_archive_arrivals(spark, sf001).select("dataset", "archive_name", "member_path")
    batch = jobs.stage_archives(spark, sf001).select("dataset", "archive_name", "member_path")
    assert rows(streamed) == rows(batch)


def test_stream_replaces_a_name_that_arrives_under_a_greater_path(spark, scratch):
    from codeshelf.streaming.jobs import stream_staged_files as stream

    inbox = os.path.join(scratch, "inbox_greater")
    os.makedirs(inbox)
    tables = {d: os.path.join(scratch, "greater_tables", d) for d in rules.TEXT_DATASETS}
    checkpoint = os.path.join(scratch, "greater_checkpoint")
    batches = [
        [("/landing/icd10cm/b/icd10cm_codes_2025.txt", 1, "A01     first")],
        [("/landing/icd10cm/a/icd10cm_codes_2025.txt", 1, "A02     lesser path, ignored")],
        [("/landing/icd10cm/c/icd10cm_codes_2025.txt", 1, "A03     greater"),
         ("/landing/icd10cm/c/icd10cm_codes_2025.txt", 2, "A04     greater")],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "path string, line_no long, line string")
        df.coalesce(1).write.parquet(os.path.join(scratch, f"greater_part{i}"))
        src = os.path.join(scratch, f"greater_part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(src, name), os.path.join(inbox, f"release_lines-{i}.parquet"))
        stream(spark, inbox, tables, checkpoint, load_date=DAY)
    got = sorted(r["code"] for r in read_code_table(spark, rules.ICD10CM, tables[rules.ICD10CM]).collect())
    assert got == ["A03", "A04"]


def test_a_batch_of_pages_reads_only_the_groups_that_it_touches(spark, scratch):
    from codeshelf.plans.manifest import Site, build_manifest
    from codeshelf.streaming import jobs as streams

    site, inbox, store = Site(), os.path.join(scratch, "inbox_pages"), os.path.join(scratch, "page_store")
    os.makedirs(inbox)
    release = "/coding/2025-made-up-release"
    archive = lambda name: f'<a href="/files/zip/{name}.zip">made up</a>'
    index = f'<a href="{release}">2025 ICD-10-CM</a>'
    # The release page comes before the index that links it, and the last page comes twice.
    pages = [(site.index_url("ptp"), archive("a")), (site.base + release, archive("b")), (site.index_url("icd"), index), (site.index_url("mue"), archive("c"))]

    def add(n, url, html):
        folder = os.path.join(scratch, f"page_part{n}")
        spark.createDataFrame([(n, url, html)], "page_id long, url string, html string").coalesce(1).write.parquet(folder)
        name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, name), os.path.join(inbox, f"web_pages-{n}.parquet"))
        return streams.stream_page_links(spark, inbox, store, os.path.join(scratch, "page_checkpoint"))

    add(0, *pages[0])
    # No later batch touches the pair-edit page, so none notices that its links can't be read any more.
    links = [os.path.join(d, f) for d, _, files in os.walk(os.path.join(store, "links")) for f in files if f.endswith(".parquet")]
    assert len(links) == 1
    with open(links[0], "wb") as broken:
        broken.write(b"made-up damage")
    for n in (1, 2, 3):
        path = add(n, *pages[n])
    add(4, *pages[3])
    columns = ["family", "page_url", "url", "archive_name"]
    got = sorted(tuple(r) for r in spark.read.parquet(path).select(columns).collect())
    whole = spark.createDataFrame([(n, *p) for n, p in enumerate(pages)], "page_id long, url string, html string")
    assert got == sorted(tuple(r) for r in build_manifest(whole, site).select(columns).collect())
    assert len(got) == 3
