"""Pair-edit loading with a quarantine for malformed lines, and the pending-files report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeshelf.functions import rules
from codeshelf.operators.parse import PTP_FIELDS, parse_ptp_records
from codeshelf.operators.tables import read_table, replace_source_files
from codeshelf.plans import loaders
from codeshelf.session import freeze
from codeshelf.sources.staged import list_files, under_root

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("src_file_name", T.StringType()),
    ]
)


def load_ptp_with_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine: str,
    load_date: _dt.date | None = None,
) -> loaders.LoadResult:
    """Load pair-edit files like the pair-edit loader, but send non-empty data lines with
    other than seven fields, or whose effective date is not eight digits, to the
    ``quarantine`` table (``path, line_no, line, reason``) instead of the code table."""
    load_date = load_date or _dt.date.today()
    dataset = rules.PTP
    root = rules.STAGING_ROOTS[dataset]
    scoped = under_root(lines, root)
    files = loaders.release_files(dataset, list_files(scoped), root)
    pending = freeze(loaders.pending_files(spark, files, table))
    rows = pending.count()
    if rows == 0:
        return loaders.LoadResult(pending, 0)
    loaders._raise_on_bad_dates(pending, dataset)
    parsed = parse_ptp_records(scoped.join(pending.select("path"), "path", "left_semi"))
    reason = (
        F.when(~F.col("seven_fields"), F.lit("field_count"))
        .when(~F.coalesce(F.col("effective_date").rlike("^[0-9]{8}$"), F.lit(False)), F.lit("effective_date"))
    )
    checked = parsed.withColumn("reason", reason).join(loaders._meta(pending), "path")
    good = checked.filter(F.col("reason").isNull()).select(
        *PTP_FIELDS, F.col("tag").alias("ptp_category"), "src_file_date",
        F.lit(load_date).cast("date").alias("load_date"), "src_file_name",
    )
    bad = checked.filter(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason", "src_file_name")
    replace_source_files(good, pending, table, loaders.SCHEMAS[dataset])
    replace_source_files(bad, pending, quarantine, QUARANTINE_SCHEMA)
    loaders._record(table, pending, load_date)
    return loaders.LoadResult(pending, rows)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines: ``(path, line_no, line, reason)``."""
    return read_table(spark, quarantine, QUARANTINE_SCHEMA).select("path", "line_no", "line", "reason")


def pending_source_files(
    spark: SparkSession,
    lines: DataFrame,
    workbooks: DataFrame,
    tables: dict[str, str],
    force: bool = False,
) -> DataFrame:
    """Files each loader would parse now: ``(dataset, path, src_file_name)`` for qualifying
    files (greatest path per base name) whose name is not yet in the dataset's table. Names
    compare exactly. With ``force`` nothing counts as loaded."""
    frames = []
    for dataset in rules.DATASETS:
        if dataset in rules.WORKBOOK_DATASETS:
            listing = loaders.workbook_listing(workbooks.filter(F.col("path").startswith(rules.STAGING_ROOTS[dataset])))
        else:
            listing = list_files(under_root(lines, rules.STAGING_ROOTS[dataset]))
        files = loaders.release_files(dataset, listing).select("path", "src_file_name")
        if not force:
            files = files.join(loaders.completed_files(spark, tables[dataset]), "src_file_name", "left_anti")
        frames.append(files.select(F.lit(dataset).alias("dataset"), "path", "src_file_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
