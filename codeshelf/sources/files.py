"""Read staging folders on shared storage into the row shapes the loaders take.

* text files     -> ``(path, line_no, line)`` line rows,
* workbooks      -> ``(path, content)``,
* zip archives   -> ``(path, content)``,
* fetched pages  -> ``(page_id, url, html, fetched_at)``.

Listing uses Spark's ``binaryFile`` source, so glob filters and recursive lookup run in the
file index, and file bytes are read by the executors. ``list_folder`` opens no file, so a loader
can choose by name first and read only what it needs. Paths are reported relative to the
scanned folder and prefixed with ``prefix`` (such as ``/landing/icd10cm/``), which is
where the loaders' name and folder rules look. Spark's ``binaryFile`` source skips empty
files and files whose names start with ``_`` or ``.``; an empty file has no rows to load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeshelf.session import freeze
from codeshelf.sources.staged import utf8_text

# Lines take little room once compressed, but long to parse. In small files they are dealt evenly to all tasks.
LINES_PER_FILE = 200_000


def list_binary(
    spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """``(abs_path, content, modified_at, length)`` of the files below ``folder``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select(
        F.col("path").alias("abs_path"), "content",
        F.col("modificationTime").alias("modified_at"), "length",
    )


def _below(spark: SparkSession, folder: str):
    """The part of ``abs_path`` below ``folder``, whatever the folders inside it are called."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return F.substring("abs_path", len(root.rstrip("/")) + 2, 2147483647)


def _rebased(spark: SparkSession, folder: str, prefix: str):
    return F.concat(F.lit(prefix.rstrip("/") + "/"), _below(spark, folder)).alias("path")


def list_folder(
    spark: SparkSession, folder: str, prefix: str = "", glob: str | None = None
) -> DataFrame:
    """``(path, location, uri)`` of the files below ``folder``, without opening any: the path that
    name rules see, where the file is, and that location as Spark's file metadata spells it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select(F.col("path").alias("abs_path"), F.col("_metadata.file_path").alias("uri"))
    return files.select(_rebased(spark, folder, prefix), F.col("abs_path").alias("location"), "uri")


def _locations(files: DataFrame) -> list[str]:
    # Spark takes paths as glob patterns. Its own file index holds as many paths as this list.
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", r.location) for r in files.select("location").toLocalIterator()]


def read_lines(files: DataFrame) -> DataFrame:
    """Line rows of the text files that ``files`` of ``list_folder`` names.

    Only '\\n' ends a line, and a byte-order mark at the start of a file is dropped. Large files
    are split over many tasks. The lines are kept on shared storage, where each gets its number
    from its place in its split and the number of lines in the splits before."""
    spark, locations = files.sparkSession, _locations(files)
    if not locations:
        return spark.createDataFrame([], "path string, line_no long, line string")
    split = [F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("split")]
    text = spark.read.text(locations, lineSep="\n")
    lines = freeze(text.select(*split, F.monotonically_increasing_id().alias("place"), utf8_text("value", "_metadata.file_path").alias("line")), LINES_PER_FILE)
    splits = lines.groupBy("uri", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("uri").orderBy("split")) - F.col("n")
    splits = splits.withColumn("shift", before - F.col("first") + 1).join(files.select("path", "uri"), "uri")
    numbered = lines.join(freeze(splits.select("path", "uri", "split", "shift")), ["uri", "split"])
    return numbered.select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_contents(files: DataFrame) -> DataFrame:
    """``(path, content)`` of the files that ``files`` of ``list_folder`` names."""
    spark, locations = files.sparkSession, _locations(files)
    if not locations:
        return spark.createDataFrame([], "path string, content binary")
    found = spark.read.format("binaryFile").load(locations).select(F.col("path").alias("location"), "content")
    return found.join(files.select("path", "location"), "location").select("path", "content")


def read_text_files(
    spark: SparkSession, folder: str, prefix: str, glob: str | None = None
) -> DataFrame:
    """Line rows of all text files below ``folder``."""
    return read_lines(freeze(list_folder(spark, folder, prefix, glob)))


def read_binary_files(
    spark: SparkSession, folder: str, prefix: str, glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """``(path, content, length, modified_at)`` of workbooks or archives below ``folder``."""
    return list_binary(spark, folder, glob, recursive).select(
        _rebased(spark, folder, prefix), "content", "length", "modified_at"
    )


def read_pages(spark: SparkSession, folder: str, url_base: str, glob: str = "*.html") -> DataFrame:
    """Fetched pages saved as files: the URL is ``url_base`` plus the path below
    ``folder`` (without the ``.html`` suffix); the fetch time is the file time."""
    files = list_binary(spark, folder, glob)
    rel = F.regexp_replace(_below(spark, folder), "\\.html$", "")
    return files.select(
        F.xxhash64("abs_path").alias("page_id"),
        F.concat(F.lit(url_base.rstrip("/") + "/"), rel).alias("url"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
        F.col("modified_at").alias("fetched_at"),
    )
