"""Code tables on shared storage: Parquet folders partitioned by ``src_file_name``.

Writing replaces only the partitions of the incoming source files (dynamic partition
overwrite), so repeating a write adds nothing and other files' rows stay untouched. New
columns simply appear in the new files; reads merge the Parquet schemas, so older rows
read null in them.

One writer per table at a time: the Parquet commit stages each partition's files but does
not isolate concurrent writers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeshelf.session import freeze

FILE_COLUMN = "src_file_name"
PROVENANCE = ["src_file_date", "src_file_name", "load_date"]

# Characters Spark escapes as %XX when it turns a partition value into a folder name.
_ESCAPED = set(chr(c) for c in range(0x01, 0x20)) | set('"#%\'*/:=?\\\x7f{[]^')


def _partition_folder(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _with_string_partition(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != FILE_COLUMN]
    return T.StructType(fields + [T.StructField(FILE_COLUMN, T.StringType())])


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    evolving: bool = False,
) -> DataFrame:
    """Read a code table; a missing table reads as empty with ``schema``.

    Fixed tables are read with their known schema. Evolving tables merge the schemas of all
    their files (the union of columns); ``src_file_name`` always reads as text.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise ValueError(f"table {path} does not exist and no schema was given")
        return spark.createDataFrame([], schema)
    if evolving or schema is None:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        read_schema = _with_string_partition(merged)
    else:
        read_schema = _with_string_partition(schema)
    df = spark.read.schema(read_schema).parquet(path)
    if schema is not None:
        ordered = [f.name for f in schema.fields if f.name in df.columns]
        rest = [c for c in df.columns if c not in ordered]
        df = df.select(*ordered, *rest)
    return df


def write_by_source_file(df: DataFrame, path: str) -> None:
    """Replace the rows of every source file present in ``df``; create the table if needed."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FILE_COLUMN)
        .parquet(path)
    )


def source_file_parts(spark: SparkSession, path: str) -> DataFrame:
    """``(src_file_name, part)``: the data files that hold each source file's rows. Only the footers
    are read."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], f"{FILE_COLUMN} string, part string")
    rows = spark.read.schema(f"{FILE_COLUMN} string").parquet(path)
    return rows.select(FILE_COLUMN, F.col("_metadata.file_path").alias("part")).distinct()


def empty_source_files(spark: SparkSession, path: str, names: list[str], schema: T.StructType) -> None:
    """Leave no rows under each of ``names``: overwrite their partitions with an empty
    file. Used when a reloaded file has become empty, which a dynamic overwrite cannot
    express because it only touches partitions that receive rows."""
    data_schema = T.StructType([f for f in schema.fields if f.name != FILE_COLUMN])
    empty = spark.createDataFrame([], data_schema)
    for name in names:
        empty.write.mode("overwrite").parquet(f"{path}/{FILE_COLUMN}={_partition_folder(name)}")


def replace_source_files(rows: DataFrame, files: DataFrame, path: str, schema: T.StructType) -> None:
    """Let ``rows`` replace all that the table holds of the source files listed in ``files``.

    A dynamic overwrite leaves the partition of a file without rows as it was. Such a partition
    still has the data files it had before, and is then emptied."""
    spark = files.sparkSession
    before = None
    if table_exists(spark, path):
        before = freeze(source_file_parts(spark, path).join(files.select(FILE_COLUMN), FILE_COLUMN, "left_semi"))
    write_by_source_file(rows, path)
    if before is not None and not before.isEmpty():
        stale = source_file_parts(spark, path).join(before, [FILE_COLUMN, "part"], "left_semi")
        names = sorted(r[FILE_COLUMN] for r in stale.select(FILE_COLUMN).distinct().collect())
        empty_source_files(spark, path, names, schema)
