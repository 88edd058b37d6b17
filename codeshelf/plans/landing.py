"""Load the code tables straight from the files of a landing folder, and find files that the
publisher has changed since they were loaded.

A folder is listed first. Name rules and the tables' ledgers then say which files are new, and only
those are opened.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.functions.text import base_name
from codeshelf.plans.loaders import (
    FILE_COLUMN,
    LoadResult,
    completed_files,
    load_frame,
    load_pending,
    pending_files,
    read_code_table,
    release_files,
    workbook_listing,
)
from codeshelf.session import freeze, run_concurrently
from codeshelf.sources.files import list_folder, read_contents, read_lines
from codeshelf.sources.staged import list_files


def load_folder(
    spark: SparkSession, folder: str, tables: dict[str, str], load_date: _dt.date | None = None
) -> dict[str, LoadResult]:
    """Load the files below ``folder`` that are new to ``tables`` (a table folder by dataset).

    The staging roots of ``functions.rules`` lie below ``folder``. Files that no name rule takes
    and files whose base name is loaded are never opened."""
    load_date = load_date or _dt.date.today()
    files = freeze(list_folder(spark, folder))
    listing = files.select("path", base_name("path").alias(FILE_COLUMN))

    def load(dataset: str) -> LoadResult:
        pending = freeze(pending_files(spark, release_files(dataset, listing), tables[dataset]))
        chosen = freeze(files.join(pending.select("path"), "path", "left_semi"))
        read = read_contents if dataset in rules.WORKBOOK_DATASETS else read_lines
        return load_pending(dataset, read(chosen), pending, tables[dataset], load_date)

    return run_concurrently({d: (lambda d=d: load(d)) for d in tables})


def republished_files(spark: SparkSession, dataset: str, source: DataFrame, table: str) -> DataFrame:
    """Loaded files of one dataset whose staged content now gives other rows: ``(src_file_name,
    loaded_rows, staged_rows, withdrawn, added)``.

    Rows are compared in all columns but ``load_date``, repeated rows as often as they occur. Each
    side is counted before the shuffle. ``table`` is only read."""
    listing = workbook_listing(source) if dataset in rules.WORKBOOK_DATASETS else list_files(source)
    files = freeze(release_files(dataset, listing).join(completed_files(spark, table), FILE_COLUMN, "left_semi"))
    staged = load_frame(dataset, source, files, None).drop("load_date").withColumn("side", F.lit("staged"))
    loaded = read_code_table(spark, dataset, table).drop("load_date").withColumn("side", F.lit("loaded"))
    loaded = loaded.join(files.select(FILE_COLUMN), FILE_COLUMN, "left_semi")
    both = loaded.unionByName(staged, allowMissingColumns=True)
    rows = both.groupBy([c for c in both.columns if c != "side"]).agg(
        F.count_if(F.col("side") == "loaded").alias("old"), F.count_if(F.col("side") == "staged").alias("new")
    )
    per_file = rows.groupBy(FILE_COLUMN).agg(
        F.sum("old").alias("loaded_rows"),
        F.sum("new").alias("staged_rows"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("withdrawn"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
    )
    return per_file.filter("withdrawn + added > 0")
