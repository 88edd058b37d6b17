"""Route downloaded archives to datasets and expand them into member files.

Routing reads only archive names, so it runs before any bytes are opened, and every archive
is opened once no matter how many datasets it feeds. Members reach the loaders as rows:
text members become line rows and workbook members stay binary, each under the path the
archive would have been unzipped to (``<dataset root>[<release folder>/]<member path>``).
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeshelf.functions import rules
from codeshelf.functions.text import base_name, stem
from codeshelf.operators.tables import table_exists
from codeshelf.session import cut_lineage, freeze
from codeshelf.sources.archives import expand_archive_rows, members, unreadable
from codeshelf.sources.staged import members_as_lines

log = logging.getLogger(__name__)

STAGED_COLUMNS = ["dataset", "release_folder", "archive_name", "member_path", "content"]
STAGED_SCHEMA = "dataset string, release_folder string, archive_name string, member_path string, content binary"


def release_folder() -> Column:
    """Third '-'-token of the archive name's stem, for rows of pair-edit archives only."""
    return F.when(F.col("dataset") == rules.PTP, F.get(F.split(stem("archive_name"), "-"), 2))


def route_archives(archives: DataFrame) -> DataFrame:
    """``(archive_name, dataset, release_folder)``: one row per archive and matched dataset."""
    named = archives.select(base_name("path").alias("archive_name"))
    routed = named.select("archive_name", F.explode(rules.route_matches("archive_name")).alias("dataset"))
    return routed.select("archive_name", "dataset", release_folder().alias("release_folder"))


LISTING = "path string, version string, archive_name string, member_path string, size long, error string"


class Staged(NamedTuple):
    """Expanded members of routed archives and the archives that could not be read."""

    members: DataFrame
    unreadable: DataFrame


def expand_routed(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Members of the archives that feed some dataset; others are never opened."""
    routed = archives.filter(F.size(rules.route_matches(base_name("path"))) > 0)
    return expand_archive_rows(routed, with_content)


def _routed_members(expanded: DataFrame) -> DataFrame:
    """One row per file member and dataset; the archive's name decides, so no join is needed."""
    rows = members(expanded).withColumn("dataset", F.explode(rules.route_matches("archive_name")))
    return rows.withColumn("release_folder", release_folder())


def stage_archives(archives: DataFrame) -> Staged:
    """Expand the routed archives: ``members`` has one row per dataset and file member
    (``dataset, release_folder, archive_name, member_path, content``); ``unreadable`` lists
    archives that are not readable zips."""
    expanded = cut_lineage(expand_routed(archives))
    return Staged(_routed_members(expanded).select(*STAGED_COLUMNS), unreadable(expanded))


def list_members(archives: DataFrame) -> DataFrame:
    """As ``stage_archives``' members, without unpacking any."""
    return _routed_members(expand_routed(archives, with_content=False)).select(*STAGED_COLUMNS)


def keep_listing(archives: DataFrame, store: str) -> DataFrame:
    """What ``expand_routed`` gives without content, opening only archives that ``store`` doesn't list.

    ``store`` keeps the members of every archive under its path and version: its length and
    modification time if ``archives`` has these columns, else the length of its content. An archive that
    was replaced is thus opened again."""
    spark = archives.sparkSession
    stamps = [F.col(c).cast("string") for c in ("length", "modified_at") if c in archives.columns] or [F.length("content").cast("string")]
    routed = archives.filter(F.size(rules.route_matches(base_name("path"))) > 0).select("path", F.concat_ws(" ", *stamps).alias("version"))

    def listed() -> DataFrame:
        return spark.read.schema(LISTING).parquet(store) if table_exists(spark, store) else spark.createDataFrame([], LISTING)

    new = freeze(routed.join(listed(), ["path", "version"], "left_anti"))
    if not new.isEmpty():
        opened = expand_archive_rows(archives.join(new, "path", "left_semi"), with_content=False).drop("content")
        # An archive without members leaves a row too.
        rows = new.join(opened, "path", "left")
        rows.select(*T.StructType.fromDDL(LISTING).names).write.mode("append").parquet(store)
    return listed().join(routed, ["path", "version"], "left_semi").drop("version")


def report_unreadable(bad: DataFrame, report: str | None = None) -> None:
    """Report unreadable archives: write them to the ``report`` table when given, and log how
    many there are, with the first few paths."""
    if report is not None:
        bad.write.parquet(report)
        bad = bad.sparkSession.read.schema(bad.schema).parquet(report)
    paths = bad.select("path").distinct()
    count = paths.count()
    if count:
        log.warning("%d unreadable archives, such as %s", count, ", ".join(r["path"] for r in paths.orderBy("path").limit(5).collect()))


def staged_path(roots: dict[str, str] | None = None):
    """Path a member takes in its dataset's staging folder."""
    roots = roots or rules.STAGING_ROOTS
    root = None
    for dataset in rules.DATASETS:
        hit = F.col("dataset") == dataset
        root = F.when(hit, F.lit(roots[dataset])) if root is None else root.when(hit, F.lit(roots[dataset]))
    folder = F.when(F.col("release_folder").isNotNull(), F.concat(F.col("release_folder"), F.lit("/"))).otherwise(F.lit(""))
    return F.concat(root, folder, F.col("member_path"))


def place_members(expanded: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Where unzipping would put each member that its dataset's loader takes: ``(path, archive,
    member_path, dataset)``. Of members that land on one path the last archive's stays."""
    placed = _routed_members(expanded).withColumnRenamed("path", "archive").withColumn("path", staged_path(roots))
    wanted = F.lit(False)
    for dataset in rules.DATASETS:
        wanted = wanted | ((F.col("dataset") == dataset) & rules.takes(dataset, base_name("path")))
    last = F.max(F.struct("archive", "member_path", "dataset")).alias("last")
    return placed.filter(wanted).groupBy("path").agg(last).select("path", "last.*")


def member_sources(archives: DataFrame, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``placed`` members as loader inputs ``(line rows, workbook rows)``. Only their archives
    are opened, and each is unpacked once."""
    opened = archives.join(placed.select(F.col("archive").alias("path")), "path", "left_semi")
    unpacked = members(expand_archive_rows(opened)).select(F.col("path").alias("archive"), "member_path", "content")
    found = cut_lineage(placed.join(unpacked, ["archive", "member_path"]).select("path", "dataset", "content"))
    text = found.filter(F.col("dataset").isin(rules.TEXT_DATASETS)).select("path", "content")
    books = found.filter(F.col("dataset").isin(rules.WORKBOOK_DATASETS)).select("path", "content")
    return cut_lineage(members_as_lines(text)), books


def unloaded_members(staged: DataFrame) -> DataFrame:
    """Members routed to a dataset whose loader's name rule rejects their base name."""
    name = base_name("member_path")
    rejected = None
    for dataset in rules.DATASETS:
        hit = (F.col("dataset") == dataset) & ~rules.takes(dataset, name)
        rejected = hit if rejected is None else rejected | hit
    return staged.filter(rejected).select("dataset", "archive_name", "member_path").distinct()
