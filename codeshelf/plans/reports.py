"""Reports over the loaded code tables: ledgers, counts, gaps, shapes and snapshots.

Every function takes the loaded tables as DataFrames keyed by dataset name (the table
name), so they run the same over a fresh load or a long-lived table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.functions.text import collapse_ws
from codeshelf.operators.grouping import dealt

# The code column of each code table.
CODE_COLUMN = {
    rules.ICD10CM: "code",
    rules.POA: "code",
    rules.ICD10PCS: "code",
    rules.HCPCS: "hcpc",
    rules.MUE: "hcpcs_cpt_code",
}

# Shapes a valid code takes in each code system (whole-value regular expressions).
CODE_SHAPES = {
    (rules.ICD10CM, "code"): "[A-Z][0-9][0-9A-Z]{1,5}",
    (rules.POA, "code"): "[A-Z][0-9][0-9A-Z]{1,5}",
    (rules.ICD10PCS, "code"): "[0-9A-HJ-NP-Z]{7}",
    (rules.HCPCS, "hcpc"): "[0-9A-Z]{5}",
    (rules.MUE, "hcpcs_cpt_code"): "[0-9A-Z]{5}",
    (rules.PTP, "procedure_1"): "[0-9A-Z]{5}",
    (rules.PTP, "procedure_2"): "[0-9A-Z]{5}",
}

# Nominal entries (log2) of the distinct-count sketches: exact below 2^14 codes, about 1% above.
SKETCH_SIZE = 14


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def loaded_files_ledger(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, src_file_name, src_file_date, row_count)`` for every loaded file."""
    return _union(
        [
            df.groupBy("src_file_name").agg(
                F.min("src_file_date").alias("src_file_date"), F.count(F.lit(1)).alias("row_count")
            ).select(F.lit(name).alias("table_name"), "src_file_name", "src_file_date", "row_count")
            for name, df in tables.items()
        ]
    )


def _non_empty(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def codes_per_release(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct non-empty codes and files per table and release."""
    frames = []
    for name, code in CODE_COLUMN.items():
        if name not in tables:
            continue
        df = tables[name]
        frames.append(
            df.groupBy("src_file_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.when(_non_empty(code), F.col(code))).alias("distinct_codes"),
                F.count_distinct("src_file_name").alias("file_count"),
            ).select(F.lit(name).alias("table_name"), "src_file_date", "row_count", "distinct_codes", "file_count")
        )
    return _union(frames)


def approx_distinct_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (exact) and distinct codes (theta sketch) per table and release, in one pass with
    partial aggregation. Small releases fill no sketch, so their counts are exact."""
    frames = []
    for name, code in CODE_COLUMN.items():
        if name not in tables:
            continue
        sketch = F.theta_sketch_agg(F.when(_non_empty(code), F.col(code)), SKETCH_SIZE)
        frames.append(
            tables[name].groupBy("src_file_date").agg(
                F.count(F.lit(1)).alias("row_count"), F.theta_sketch_estimate(sketch).cast("long").alias("distinct_codes")
            ).select(F.lit(name).alias("table_name"), "src_file_date", "row_count", "distinct_codes")
        )
    return _union(frames)


def duplicate_rows_by_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and file: rows, distinct rows (payload columns, nulls equal) and the
    difference, for files that repeat rows."""
    frames = []
    for name, df in tables.items():
        payload = [c for c in df.columns if c not in ("load_date",)]
        groups = dealt(df.select(*payload), payload).groupBy(*payload).agg(F.count(F.lit(1)).alias("n"))
        per_file = groups.groupBy("src_file_name").agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            per_file.select(
                F.lit(name).alias("table_name"), "src_file_name", "row_count", "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicates"),
            ).filter(F.col("duplicates") > 0)
        )
    return _union(frames)


# Release cadence per dataset: months a release can fall in.
YEARLY = {rules.ICD10CM: 9, rules.ICD10PCS: 9, rules.POA: 9}
QUARTERLY_MONTHS = {rules.HCPCS: [1, 4, 7, 10], rules.PTP: [1, 3, 6, 9]}


def release_coverage_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Expected release dates between each dataset's first and last loaded release that
    have no loaded file (unit limits have no fixed cadence and are left out)."""
    frames = []
    for name, df in tables.items():
        if name not in YEARLY and name not in QUARTERLY_MONTHS:
            continue
        dates = df.select("src_file_date").distinct()
        span = dates.agg(F.min("src_file_date").alias("lo"), F.max("src_file_date").alias("hi"))
        years = span.select(
            "lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("y")
        )
        if name in YEARLY:
            expected = years.select("lo", "hi", F.make_date("y", F.month("lo"), F.dayofmonth("lo")).alias("d"))
        else:
            months = F.array(*[F.lit(m) for m in QUARTERLY_MONTHS[name]])
            expected = years.select("lo", "hi", "y", F.explode(months).alias("m")).select(
                "lo", "hi", F.make_date("y", "m", F.lit(1)).alias("d")
            )
        expected = expected.filter((F.col("d") >= F.col("lo")) & (F.col("d") <= F.col("hi")))
        missing = expected.select(F.col("d").alias("src_file_date")).join(dates, "src_file_date", "left_anti")
        frames.append(missing.select(F.lit(name).alias("dataset"), F.col("src_file_date").alias("missing_date")))
    return _union(frames)


def code_format_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct code values that break their code system's shape, with row counts."""
    frames = []
    for (name, column), shape in CODE_SHAPES.items():
        if name not in tables:
            continue
        df = tables[name]
        value = F.col(column)
        bad = df.filter(value.isNotNull() & ~value.rlike(f"^(?:{shape})\\z"))
        frames.append(
            bad.groupBy("src_file_name", F.col(column).alias("value")).agg(
                F.count(F.lit(1)).alias("row_count")
            ).select(
                F.lit(name).alias("table_name"), "src_file_name",
                F.lit(column).alias("column_name"), "value", "row_count",
            )
        )
    return _union(frames)


# Description column of the tables whose code descriptions are tracked.
DESCRIPTION_COLUMN = {
    rules.ICD10CM: "description",
    rules.ICD10PCS: "description",
    rules.HCPCS: "long_description",
}


def description_change_log(tables: dict[str, DataFrame]) -> DataFrame:
    """Codes whose whitespace-normalized description took two or more values."""
    frames = []
    for name, desc in DESCRIPTION_COLUMN.items():
        if name not in tables:
            continue
        code = CODE_COLUMN[name]
        df = tables[name].filter(_non_empty(code))
        frames.append(
            df.groupBy(F.col(code).alias("code")).agg(
                F.count_distinct(collapse_ws(desc)).alias("descriptions"),
                F.min("src_file_date").alias("first_date"),
                F.max("src_file_date").alias("last_date"),
            ).filter(F.col("descriptions") >= 2).select(
                F.lit(name).alias("table_name"), "code", "descriptions", "first_date", "last_date"
            )
        )
    return _union(frames)


def snapshot_counts(written: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and release in published snapshots."""
    return _union(
        [
            df.groupBy("src_file_date").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "src_file_date", "row_count")
            for name, df in written.items()
        ]
    )


def publish_release_snapshots(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write each table's releases to ``<out>/<table>/src_file_date=<date>/``; rewriting a
    release replaces only its folder (dynamic partition overwrite)."""
    paths = {}
    for name, df in tables.items():
        path = f"{out}/{name}"
        (
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("src_file_date").parquet(path)
        )
        paths[name] = path
    return paths
