"""Structured Streaming versions of loading, link discovery and archive staging.

Each stream reads its input table's Parquet files as they land (a file source with a
checkpointed offset log), and handles every micro-batch in ``foreachBatch``. The batch
handlers are idempotent: loaders skip files their ledger already holds, and staging
writes each batch into its own ``batch_id`` partition with dynamic overwrite, so a batch
replayed after a failure replaces its own output instead of duplicating it. Together with
the checkpoint this gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from codeshelf.functions import rules
from codeshelf.functions.text import base_name
from codeshelf.plans.loaders import load_text_dataset
from codeshelf.plans.manifest import MANIFEST_SCHEMA, Site, later_manifest, manifest_links, release_pages
from codeshelf.operators.tables import table_exists
from codeshelf.plans.staging import stage_archives
from codeshelf.session import checkpoint_dir, cut_lineage
from codeshelf.sources.pages import LINKS_SCHEMA, extract_links


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh stream checkpoint folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def _file_stream(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int | None) -> DataFrame:
    """The Parquet files in ``folder`` that match ``file_glob``, and all those in folders that match it.
    Without ``files_per_batch``, all that has arrived makes one batch."""
    arriving = f"{folder.rstrip('/')}/{file_glob}"
    stream = spark.readStream.schema(spark.read.parquet(arriving).schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(arriving)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int, *groups: str) -> None:
    dealt = df.repartition(*groups) if groups else df  # one file per group
    (
        dealt.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*groups, "batch_id").parquet(path)
    )


def stream_staged_files(
    spark: SparkSession,
    folder: str,
    tables: dict[str, str],
    checkpoint: str,
    file_glob: str = "release_lines*.parquet",
    files_per_batch: int | None = 1,
    load_date: _dt.date | None = None,
) -> None:
    """Load staged text files (line rows) into the four text tables as they arrive.

    A base name seen before is skipped unless it arrives under a greater path, which then
    replaces the earlier rows."""
    load_date = load_date or _dt.date.today()

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("path", "line_no", "line").persist()
        try:
            for dataset in rules.TEXT_DATASETS:
                load_text_dataset(
                    spark, dataset, lines, tables[dataset], load_date, replace_lesser_paths=True
                )
        finally:
            lines.unpersist()

    _run(_file_stream(spark, folder, file_glob, files_per_batch), handle, checkpoint)


# Pages are kept in this many groups, so that a batch reads only those of the pages that it touches.
PAGE_GROUPS = 64


def _in_page_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn("page_group", F.pmod(F.xxhash64("page_url"), F.lit(PAGE_GROUPS)).cast("int"))


def stream_page_links(
    spark: SparkSession,
    folder: str,
    store: str,
    checkpoint: str,
    file_glob: str = "web_pages*.parquet",
    files_per_batch: int | None = 1,
    site: Site = Site(),
) -> str:
    """Keep a download manifest current as fetched pages arrive, in any order.

    Each batch's links are added to ``<store>/links``. New links are matched with all releases and
    new releases with earlier links; resulting rows that were not emitted before are written to
    ``<store>/manifest``. Of earlier links and rows, only those of the index page, of the batch's pages and of
    the release pages that it links are read, with those that share their groups.
    Returns the manifest path."""
    links_path, manifest_path = f"{store}/links", f"{store}/manifest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_in_page_groups(manifest_links(extract_links(batch), site)), links_path, batch_id, "page_group")
        links = spark.read.schema(f"{LINKS_SCHEMA}, page_group int, batch_id int").parquet(links_path)
        new = links.filter(F.col("batch_id") == batch_id)
        index = spark.createDataFrame([(site.index_url("icd"),)], "page_url string")
        touched = new.select("page_url").union(release_pages(new, site).select("release_url")).union(index)
        groups = [r.page_group for r in _in_page_groups(touched).select("page_group").distinct().collect()]
        earlier = F.col("page_group").isin(groups) & (F.col("batch_id") < batch_id)
        current = later_manifest(new, links.filter(earlier), site)
        if table_exists(spark, manifest_path):
            emitted = spark.read.schema(f"{MANIFEST_SCHEMA}, page_group int, batch_id int").parquet(manifest_path).filter(earlier)
            new_rows = current.subtract(emitted.select(current.columns))  # nulls equal each other
        else:
            new_rows = current
        new_rows = new_rows.select(*[F.col(c) for c in current.columns])
        _write_batch(_in_page_groups(cut_lineage(new_rows)), manifest_path, batch_id, "page_group")

    _run(_file_stream(spark, folder, file_glob, files_per_batch), handle, checkpoint)
    return manifest_path


def stream_archive_arrivals(
    spark: SparkSession,
    folder: str,
    store: str,
    checkpoint: str,
    file_glob: str = "zip_archives*.parquet",
    files_per_batch: int | None = 1,
) -> tuple[str, str]:
    """Route and expand archives as they land; returns the members and unreadable-report
    paths (``<store>/members``, ``<store>/unreadable``)."""
    members_path, bad_path = f"{store}/members", f"{store}/unreadable"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_archives(batch.select("path", "content"))
        _write_batch(staged.members, members_path, batch_id)
        _write_batch(staged.unreadable, bad_path, batch_id)

    _run(_file_stream(spark, folder, file_glob, files_per_batch), handle, checkpoint)
    return members_path, bad_path


# Months in which the quarterly releases of a dataset fall due, on the first day.
DUE_MONTHS = {rules.HCPCS: (1, 4, 7, 10), rules.MUE: (1, 4, 7, 10), rules.PTP: (1, 3, 6, 9)}


def announced_release(dataset: str, name: Column) -> Column:
    """The due date of the quarterly release that an archive's name announces, or null."""
    prefix, pattern, tokens = {
        rules.HCPCS: ("hcpcs", "(jan|apr|jul|oct)[a-z]*-([0-9]{4})", ("jan", "apr", "jul", "oct")),
        rules.MUE: ("ncci", "([0-9]{4})q([1-4])", "1234"),
        rules.PTP: ("ptp", "([0-9]{4})q([1-4])", "1234"),
    }[dataset]
    token, year = (1, 2) if dataset == rules.HCPCS else (2, 1)
    month = F.lit(None).cast("int")
    for value, number in zip(tokens, DUE_MONTHS[dataset], strict=True):
        month = F.when(F.regexp_extract(name, pattern, token) == value, F.lit(number)).otherwise(month)
    return F.when(name.startswith(prefix), F.make_date(F.regexp_extract(name, pattern, year).try_cast("int"), month, F.lit(1)))


def due_dates(dataset: str, after: pd.Timestamp, until: pd.Timestamp) -> list[pd.Timestamp]:
    """Midnights on which a release falls due, later than ``after`` and not later than ``until``."""
    days = (pd.Timestamp(year, month, 1) for year in range(after.year, until.year + 1) for month in DUE_MONTHS[dataset])
    return [day for day in days if after < day <= until]


def late_releases(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Releases of one dataset that fell due since the last batch without an archive.

    The state holds the time of the latest archive of any dataset, which is the clock, and the
    releases announced ahead of time."""
    clock, announced = state.get if state.exists else (None, "")
    ahead, first, last = set(announced.split()), None, None
    for rows in batches:
        ahead |= {str(day) for day in rows["announced"].dropna()}
        first = min(filter(None, (first, rows["modified_at"].min())))
        last = max(filter(None, (last, rows["modified_at"].max())))
    clock, last = clock if clock is not None else first, max(filter(None, (clock, last)))
    due = [day.date() for day in due_dates(key[0], pd.Timestamp(clock), pd.Timestamp(last))]
    state.update((last, " ".join(sorted(day for day in ahead if day > str(last.date())))))
    missing = [day for day in due if str(day) not in ahead]
    yield pd.DataFrame({"dataset": [key[0]] * len(missing), "due_date": missing})


def stream_late_releases(
    spark: SparkSession,
    folder: str,
    store: str,
    checkpoint: str,
    file_glob: str = "zip_archives*.parquet",
    files_per_batch: int | None = 1,
) -> str:
    """Write one alert ``(dataset, due_date)`` to ``store`` for each quarterly release without an archive
    in the download folder when it fell due; returns ``store``.

    Archives are expected in the order of their ``modified_at``. Any archive moves the clock, so no
    alert waits for the late one. The state survives restarts, and a batch that is run again replaces
    its own alerts."""
    archives = _file_stream(spark, folder, file_glob, files_per_batch).select(base_name("path").alias("name"), F.col("modified_at").cast("timestamp").alias("modified_at"))
    # An archive counts if it came before the day on which its release was due.
    news = [F.struct(F.lit(d).alias("dataset"), announced_release(d, F.col("name")).alias("announced")) for d in DUE_MONTHS]
    clocked = archives.select("modified_at", F.inline(F.array(*news))).withColumn("announced", F.when(F.col("modified_at") < F.col("announced"), F.col("announced")))
    alerts = clocked.groupBy("dataset").applyInPandasWithState(
        late_releases, "dataset string, due_date date", "clock timestamp, announced string", "append", GroupStateTimeout.NoTimeout
    )
    _run(alerts, lambda batch, batch_id: _write_batch(batch, store, batch_id), checkpoint)
    return store
