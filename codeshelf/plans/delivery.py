"""Follow each archive from its link on the site to the rows that the loaders would get from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.functions.dates import cell_date
from codeshelf.functions.text import base_name, null_missing
from codeshelf.operators.workbook_frames import HCPCS_DATE_COLUMNS, MUE_RENAMES, layouts, non_empty
from codeshelf.plans.loaders import TEXT_SPECS, release_metadata, rows_above_header
from codeshelf.plans.staging import expand_routed, release_folder, staged_path
from codeshelf.session import cut_lineage, freeze
from codeshelf.sources.staged import members_as_lines
from codeshelf.sources.workbooks import decode_workbooks


def _text_rows(dataset: str, lines: DataFrame) -> DataFrame:
    """``(path, row_count)`` of one dataset's text files; none for a file with a line that fails its loader."""
    parsed = TEXT_SPECS[dataset].parse(lines)
    readable = F.bool_and("valid") if "valid" in parsed.columns else F.lit(True)
    return parsed.groupBy("path").agg(readable.alias("readable"), F.count("*").alias("row_count")).filter("readable").drop("readable")


def _bad_date(column: str) -> Column:
    cell = null_missing(F.get("cells", F.array_position("names", F.lit(column)).cast("int") - 1))
    return cell.isNotNull() & cell_date(cell).isNull()


def _workbook_rows(dataset: str, books: DataFrame) -> DataFrame:
    """``(path, row_count)`` of one dataset's workbooks; none for a workbook that fails its loader: it can't
    be decoded, repeats a column, or has a date cell without a date."""
    decoded = cut_lineage(decode_workbooks(books.withColumn("skip_rows", rows_above_header(dataset))))
    heads = layouts(decoded, MUE_RENAMES if dataset == rules.MUE else None)
    named = F.filter("names", lambda n: n != "")
    heads = heads.select("path", "names", (F.size(F.array_distinct(named)) < F.size(named)).alias("repeats"))
    is_row = ~F.col("header") & non_empty()
    fails = F.col("error").isNotNull() | F.coalesce("repeats", F.lit(False))
    if dataset == rules.HCPCS:
        fails = fails | F.coalesce(is_row & reduce(Column.__or__, map(_bad_date, HCPCS_DATE_COLUMNS)), F.lit(False))
    counted = decoded.join(heads, "path", "left").groupBy("path").agg(F.bool_or(fails).alias("fails"), F.count_if(is_row).alias("row_count"))
    return counted.filter("NOT fails").drop("fails")


def loadable_rows(found: DataFrame) -> DataFrame:
    """``(path, row_count)``: the rows that each file ``(path, dataset, src_file_name, content)`` gives its
    dataset's loader. A file on which the loader would fail is left out, and stops no other."""
    dated = [release_metadata(d, found.filter(F.col("dataset") == d)).filter("src_file_date IS NOT NULL").select("path") for d in rules.DATASETS]
    usable = found.filter("content IS NOT NULL").join(freeze(reduce(DataFrame.union, dated)), "path", "left_semi")
    text = usable.filter(F.col("dataset").isin(rules.TEXT_DATASETS) & F.is_valid_utf8(F.col("content").cast("string")))
    lines = cut_lineage(members_as_lines(text))
    counts = [_text_rows(d, lines.filter(F.col("path").startswith(rules.STAGING_ROOTS[d]))) for d in rules.TEXT_DATASETS]
    counts += [_workbook_rows(d, usable.filter(F.col("dataset") == d)) for d in rules.WORKBOOK_DATASETS]
    return reduce(DataFrame.unionByName, counts)


def trace_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """How far each archive got that the ``manifest`` lists or that is among the downloaded ``archives``:
    ``(archive_name, listed, stage, file_count, row_count)``.

    ``stage`` is ``missing`` (not downloaded), ``unrouted`` (its name leads to no dataset), ``unreadable``
    (no zip), ``unloadable`` (no member that a loader takes) or ``loadable``. ``file_count`` counts a member
    once per dataset that takes it. Of archives with one name the greatest path counts. Each
    archive is opened once, and only members that some loader takes are unpacked to storage."""
    listed = manifest.filter("archive_name IS NOT NULL").select("archive_name", F.lit(True).alias("listed")).distinct()
    latest = freeze(archives.groupBy(base_name("path").alias("archive_name")).agg(F.max("path").alias("path")))

    routes, member = rules.route_matches("archive_name"), base_name("member_path")
    takers = F.array_compact(F.array(*[F.when(F.array_contains(routes, d) & rules.takes(d, member), d) for d in rules.DATASETS]))
    expanded = expand_routed(archives.join(latest, "path", "left_semi")).withColumn("datasets", takers)
    content = F.when(F.size("datasets") > 0, F.col("content")).alias("content")
    opened = cut_lineage(expanded.select("archive_name", "member_path", "error", "datasets", content, F.monotonically_increasing_id().alias("id")))
    unreadable = F.bool_or(F.col("member_path").isNull() & F.col("error").isNotNull())
    files = opened.groupBy("archive_name").agg(unreadable.alias("unreadable"), F.sum(F.size("datasets")).alias("file_count"))

    # The number keeps members apart that unzipping would put on one path.
    placed = opened.select("archive_name", "content", F.explode("datasets").alias("dataset"), member.alias("src_file_name"), F.concat_ws("/", "id", "member_path").alias("member_path"))
    placed = placed.withColumn("release_folder", release_folder()).withColumn("path", staged_path())
    rows = placed.select("path", "archive_name").join(loadable_rows(placed), "path").groupBy("archive_name").agg(F.sum("row_count").alias("row_count"))

    stage = (
        F.when(F.col("path").isNull(), "missing")
        .when(F.size(routes) == 0, "unrouted")
        .when(F.col("unreadable"), "unreadable")
        .when(F.coalesce("file_count", F.lit(0)) == 0, "unloadable")
        .otherwise("loadable")
    )
    traced = listed.join(latest, "archive_name", "full_outer").join(files, "archive_name", "left").join(rows, "archive_name", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("file_count", "row_count")]
    return traced.select("archive_name", F.coalesce("listed", F.lit(False)).alias("listed"), stage.alias("stage"), *counts)
