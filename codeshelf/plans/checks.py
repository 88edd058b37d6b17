"""Checks and inventories over staged inputs, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.functions.dates import quarter_folder_start
from codeshelf.functions.text import BOM, base_name, drop_trailing_cr, header_name, null_missing, stem
from codeshelf.operators.parse import PTP_PREAMBLE_LINES, ptp_record
from codeshelf.operators.workbook_frames import HCPCS_DATE_COLUMNS, HCPCS_DROPPED, MUE_RENAMES, non_empty
from codeshelf.functions.dates import cell_date
from codeshelf.session import freeze
from codeshelf.sources.staged import list_files, preamble_end


def _text_files(lines: DataFrame, roots=None) -> DataFrame:
    """Staged text paths some text loader's name rule takes, with their dataset."""
    files = list_files(lines)
    ds = rules.dataset_of_path(F.col("path"), roots)
    return files.withColumn("dataset", ds).filter(F.col("dataset").isin(rules.TEXT_DATASETS))


def validate_staged_files(lines: DataFrame, roots=None) -> DataFrame:
    """Findings ``(path, line_no, check)`` for files a text loader would take.

    File-level checks (name year, quarter folder, repeated base name) run on the small
    file listing; line-level checks (byte-order mark, short POA line, pair-edit field count)
    are evaluated together in one pass over the lines, after the per-file first line and
    preamble end are found with map-side aggregation and group limits."""
    roots = roots or rules.STAGING_ROOTS
    files = freeze(_text_files(lines, roots))
    taken = lines.join(files.select("path", "dataset"), "path")
    firsts = preamble_end(taken.select("path", "line_no"), 1).select("path", "first_no")
    ptp_ends = preamble_end(
        taken.filter(F.col("dataset") == rules.PTP).select("path", "line_no"), PTP_PREAMBLE_LINES
    ).select("path", "skip_through")
    marked = taken.join(freeze(firsts), "path").join(freeze(ptp_ends), "path", "left")
    text = drop_trailing_cr("line")
    found = F.array_compact(F.array(
        F.when((F.col("line_no") == F.col("first_no")) & F.col("line").startswith(BOM), F.lit("bom")),
        F.when(
            (F.col("dataset") == rules.POA) & (F.col("line_no") > F.col("first_no"))
            & (F.size(F.split(text, "\t", -1)) < 3),
            F.lit("short_poa_line"),
        ),
        F.when(
            (F.col("dataset") == rules.PTP) & (F.col("line_no") > F.col("skip_through"))
            & (text != "") & ptp_record(F.col("line")).getField("malformed").isNotNull(),
            F.lit("ptp_field_count"),
        ),
    ))
    line_checks = marked.select("path", "line_no", F.explode(found).alias("check"))

    name_stem = stem("src_file_name")
    no_line = F.lit(None).cast("long").alias("line_no")
    bad_year = files.filter(
        ((F.col("dataset").isin(rules.ICD10CM, rules.ICD10PCS)) & ~F.right(name_stem, F.lit(4)).rlike("^[0-9]{4}$"))
        | ((F.col("dataset") == rules.POA) & ~F.right(name_stem, F.lit(2)).rlike("^[0-9]{2}$"))
    ).select("path", no_line, F.lit("bad_year").alias("check"))
    ptp_root = roots[rules.PTP]
    folder = F.substring_index(F.substring(F.col("path"), len(ptp_root) + 1, 2147483647), "/", 1)
    bad_quarter = files.filter(
        (F.col("dataset") == rules.PTP) & quarter_folder_start(folder).isNull()
    ).select("path", no_line, F.lit("bad_quarter").alias("check"))
    dup_names = files.groupBy("src_file_name").agg(F.countDistinct("path").alias("n")).filter("n > 1")
    dups = files.join(dup_names, "src_file_name", "left_semi").select(
        "path", no_line, F.lit("duplicate_name").alias("check")
    )
    out = line_checks
    for part in (bad_year, bad_quarter, dups):
        out = out.unionByName(part)
    return out.distinct()


def same_name_conflicts(lines: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Base names staged at more than one path, which path the loaders take (the greatest)
    and whether each path's content equals the chosen one's.

    Content is compared through order-insensitive fingerprints of ``(line_no, line)`` for
    text and of the bytes for workbooks, summed per path with partial aggregation, so no
    file is gathered into one task. Only files whose name repeats are read beyond their path."""
    paths = lines.select("path").union(workbooks.select("path")).distinct().withColumn("file_name", base_name("path"))
    groups = paths.groupBy("file_name").agg(F.count("*").alias("paths"), F.max("path").alias("chosen_path"))
    repeated = freeze(paths.join(groups.filter("paths > 1"), "file_name").select("path", "file_name", "chosen_path"))
    lines, workbooks = (t.join(repeated.select("path"), "path", "left_semi") for t in (lines, workbooks))
    line_prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"),
    )
    book_prints = workbooks.select(
        "path", F.lit(1).cast("long").alias("n"),
        F.xxhash64("content").cast("decimal(38,0)").alias("h1"),
        F.lit(None).cast("decimal(38,0)").alias("h2"),
        F.sha2("content", 256).alias("sha"),
    )
    prints = line_prints.withColumn("sha", F.lit(None).cast("string")).unionByName(book_prints)
    conflicted = prints.join(repeated, "path")
    chosen = conflicted.filter(F.col("path") == F.col("chosen_path")).select(
        "file_name", F.col("n").alias("cn"), F.col("h1").alias("ch1"),
        F.col("h2").alias("ch2"), F.col("sha").alias("csha"),
    )
    same = (
        (F.col("n") == F.col("cn")) & (F.col("h1") == F.col("ch1"))
        & F.coalesce(F.col("h2") == F.col("ch2"), F.lit(True))
        & F.coalesce(F.col("sha") == F.col("csha"), F.lit(True))
        & (F.col("h2").isNull() == F.col("ch2").isNull())
    )
    return conflicted.join(chosen, "file_name").select(
        "file_name", "path", (F.col("path") == F.col("chosen_path")).alias("chosen"),
        same.alias("same_content"),
    ).distinct()


def header_inventory(decoded: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per workbook header cell: ``(path, position, raw, normalized, dropped)``.
    ``datasets`` maps ``path`` to ``dataset``."""
    headers = decoded.filter(F.col("header")).select("path", F.posexplode("cells").alias("pos", "raw"))
    headers = headers.filter(F.col("raw").isNotNull()).join(datasets, "path")
    norm = header_name("raw")
    renamed = norm
    for old, new in MUE_RENAMES.items():
        renamed = F.when(norm == old, F.lit(new)).otherwise(renamed)
    return headers.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw",
        renamed.alias("normalized"),
        ((F.col("dataset") == rules.HCPCS) & norm.isin(HCPCS_DROPPED)).alias("dropped"),
    )


def header_positions(decoded: DataFrame, renames: dict | None = None) -> DataFrame:
    """``(path, pos, name)`` for the normalized header cells of each decoded workbook."""
    cells = decoded.filter(F.col("header")).select("path", F.posexplode("cells").alias("pos", "raw"))
    norm = header_name("raw")
    for old, new in (renames or {}).items():
        norm = F.when(header_name("raw") == old, F.lit(new)).otherwise(norm)
    return cells.filter(F.col("raw").isNotNull()).select("path", "pos", norm.alias("name"))


def cells_under(decoded: DataFrame, names: list[str], renames: dict | None = None) -> DataFrame:
    """``(path, row_no, column_name, raw)`` for the data cells under the named headers."""
    heads = header_positions(decoded, renames).filter(F.col("name").isin(names))
    data = decoded.filter(~F.col("header") & non_empty())
    return data.join(heads, "path").select(
        "path", "row_no", F.col("name").alias("column_name"),
        F.get(F.col("cells"), F.col("pos")).alias("raw"),
    )


def hcpcs_date_cells(decoded: DataFrame) -> DataFrame:
    """Parse the four service-code date columns: ``(path, row_no, column_name, raw, value, ok)``."""
    cells = cells_under(decoded, HCPCS_DATE_COLUMNS)
    cleaned = null_missing(F.col("raw"))
    value = cell_date(cleaned)
    return cells.select(
        "path", "row_no", "column_name", "raw", value.alias("value"),
        (cleaned.isNull() | value.isNotNull()).alias("ok"),
    )


def workbook_layouts(decoded: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct normalized header layouts per dataset with file counts and release span.
    ``files`` has ``path, dataset, src_file_date``."""
    heads = decoded.filter(F.col("header")).join(files, "path")
    rename_map = F.create_map(*[F.lit(x) for kv in MUE_RENAMES.items() for x in kv])

    def rename(c):
        return F.coalesce(F.try_element_at(rename_map, c), c)

    names = F.transform(F.filter("cells", lambda c: c.isNotNull()), lambda c: header_name(c))
    names = F.when(F.col("dataset") == rules.MUE, F.transform(names, rename)).otherwise(names)
    return heads.select("dataset", names.alias("columns"), "src_file_date").groupBy("dataset", "columns").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("src_file_date").alias("first_release"),
        F.max("src_file_date").alias("last_release"),
    )
