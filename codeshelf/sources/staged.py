"""Staged text files held as line rows ``(path, line_no, line)``.

A file's text is its rows ordered by ``line_no``. Listing a folder becomes a distinct
projection of ``path`` (partially aggregated before the shuffle), and per-file positions
such as "the first line" or "the first six lines" come from a ranked window whose filter
Spark turns into a map-side ``WindowGroupLimit``, so a very large file never has to sit in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeshelf.functions.text import base_name

LINE_COLUMNS = ["path", "line_no", "line"]


def under_root(lines: DataFrame, root: str) -> DataFrame:
    """Lines of files below ``root``; the prefix test is pushed to the Parquet scan."""
    return lines.filter(F.col("path").startswith(root))


def list_files(lines: DataFrame) -> DataFrame:
    """One row per staged path with its base name."""
    return (
        lines.select("path").distinct()
        .withColumn("src_file_name", base_name("path"))
    )


def latest_per_name(files: DataFrame, name_col: str = "src_file_name") -> DataFrame:
    """Keep, for each base name, only the greatest path (string order)."""
    chosen = files.groupBy(name_col).agg(F.max("path").alias("path"))
    return files.join(chosen, [name_col, "path"], "left_semi")


def first_lines(lines: DataFrame, k: int) -> DataFrame:
    """The ``k`` lowest ``line_no`` values of every file: ``(path, line_no, rank)``."""
    w = Window.partitionBy("path").orderBy("line_no")
    return (
        lines.select("path", "line_no")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def preamble_end(lines: DataFrame, k: int) -> DataFrame:
    """Per file, the ``line_no`` of its k-th line (``first_no`` for k = 1):
    ``(path, first_no, skip_through)``."""
    if k == 1:
        return lines.groupBy("path").agg(
            F.min("line_no").alias("first_no"), F.min("line_no").alias("skip_through")
        )
    return first_lines(lines, k).groupBy("path").agg(
        F.min("line_no").alias("first_no"), F.max("line_no").alias("skip_through")
    )


def utf8_text(value: str, name: str) -> Column:
    """``value`` as text; bytes that are not UTF-8 fail the run with the file's ``name``."""
    raw = F.col(value).cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(
        F.raise_error(F.concat(F.lit("not UTF-8 text: "), F.col(name))).cast("string")
    )


def members_as_lines(members: DataFrame, path_col: str = "path") -> DataFrame:
    """Split archive members (``path``, ``content`` bytes) into staged line rows.

    Lines break at '\\n' only; a final empty piece after a trailing newline is dropped,
    as a line reader would. Text must be UTF-8; a file that is not fails the run naming it.
    """
    text = utf8_text("content", path_col)
    split = members.select(
        F.col(path_col).alias("path"),
        F.split(text, "\n").alias("parts"),
        text.endswith("\n").alias("trailing"),
    )
    pieces = split.select(
        "path", F.posexplode("parts").alias("pos", "line"), F.size("parts").alias("n"), "trailing"
    )
    return pieces.filter(
        ~((F.col("pos") == F.col("n") - 1) & (F.col("trailing") | (F.col("line") == "")))
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
