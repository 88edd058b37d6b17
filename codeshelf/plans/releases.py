"""Release-over-release analytics on the loaded code tables.

Releases are the distinct ``src_file_date`` values of a table (optionally per group such as
a pair-edit category). There are few of them -- at most one per calendar day, and in
practice a few per year -- so the ordering of releases is computed on that small distinct
set and broadcast; the row-level work is equi-joins and aggregations
keyed by release and code, which spread over the cluster and combine map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeshelf.session import cut_lineage


def release_steps(df: DataFrame, group_cols: list[str] | None = None, date_col: str = "src_file_date") -> DataFrame:
    """Each release with its predecessor: ``(*group_cols, release, prior, idx)``; the first
    release of a group has a null prior. ``idx`` numbers releases from 1 in date order."""
    group_cols = group_cols or []
    dates = df.select(*group_cols, F.col(date_col).alias("release")).distinct()
    w = Window.partitionBy(*group_cols).orderBy("release") if group_cols else Window.orderBy("release")
    return dates.select(
        *group_cols, "release",
        F.lag("release").over(w).alias("prior"),
        F.row_number().over(w).alias("idx"),
    )


def _fingerprint(values: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Per key: number of distinct values, a sum of their hashes and the least value.
    Two keys hold the same set of values exactly when count and hash sum agree."""
    distinct = values.select(*keys, value_col).distinct()
    return distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(value_col).cast("decimal(38,0)")).alias("h"),
        F.min(value_col).alias("least"),
    )


def code_release_diff(
    df: DataFrame, code_col: str, desc_col: str, group_cols: list[str] | None = None
) -> DataFrame:
    """Codes added, deleted or re-described between consecutive releases.

    Output ``(*group_cols, src_file_date, prior_date, code, change, old_description,
    new_description)``; 'changed' means the set of descriptions of the code differs, and the
    descriptions shown are the least of each release."""
    group_cols = group_cols or []
    rows = df.filter(F.col(code_col).isNotNull() & (F.col(code_col) != "")).select(
        *group_cols, "src_file_date", F.col(code_col).alias("code"), F.col(desc_col).alias("description")
    )
    prints = _fingerprint(rows, group_cols + ["src_file_date", "code"], "description")
    steps = F.broadcast(release_steps(df, group_cols).filter(F.col("prior").isNotNull()))
    cur = prints.withColumnRenamed("src_file_date", "release").join(steps, group_cols + ["release"])
    prev = prints.withColumnRenamed("src_file_date", "prior").join(
        steps.select(*group_cols, "release", "prior"), group_cols + ["prior"]
    )
    c = cur.select(*group_cols, "release", "prior", "code", F.col("n").alias("cn"), F.col("h").alias("ch"), F.col("least").alias("new_description"))
    p = prev.select(*group_cols, "release", F.col("prior").alias("p_prior"), "code", F.col("n").alias("pn"), F.col("h").alias("ph"), F.col("least").alias("old_description"))
    joined = c.join(p, group_cols + ["release", "code"], "full_outer")
    change = (
        F.when(F.col("pn").isNull(), F.lit("added"))
        .when(F.col("cn").isNull(), F.lit("deleted"))
        .when((F.col("cn") != F.col("pn")) | (F.col("ch") != F.col("ph")), F.lit("changed"))
    )
    return joined.select(
        *group_cols,
        F.col("release").alias("src_file_date"),
        F.coalesce("prior", "p_prior").alias("prior_date"),
        "code",
        change.alias("change"),
        "old_description",
        "new_description",
    ).filter(F.col("change").isNotNull())


def membership_diff(
    df: DataFrame, key_cols: list[str], group_cols: list[str] | None = None,
    added: str = "added", removed: str = "removed", released: DataFrame | None = None,
) -> DataFrame:
    """Keys present in exactly one of two consecutive releases:
    ``(*group_cols, src_file_date, prior_date, *key_cols, change)``. Releases are those of
    ``released`` (by default of ``df``), so that a release without keys still counts."""
    group_cols = group_cols or []
    keys = df.select(*group_cols, "src_file_date", *key_cols).distinct()
    steps = F.broadcast(release_steps(keys if released is None else released, group_cols).filter(F.col("prior").isNotNull()))
    cur = keys.withColumnRenamed("src_file_date", "release").join(steps, group_cols + ["release"]).withColumn("in_cur", F.lit(True))
    prev = keys.withColumnRenamed("src_file_date", "prior").join(
        steps.select(*group_cols, "release", "prior"), group_cols + ["prior"]
    ).withColumnRenamed("prior", "p_prior").withColumn("in_prev", F.lit(True))
    joined = cur.select(*group_cols, "release", "prior", *key_cols, "in_cur").join(
        prev.select(*group_cols, "release", "p_prior", *key_cols, "in_prev"),
        group_cols + ["release"] + key_cols, "full_outer",
    )
    return joined.filter(F.col("in_cur").isNull() | F.col("in_prev").isNull()).select(
        *group_cols,
        F.col("release").alias("src_file_date"),
        F.coalesce("prior", "p_prior").alias("prior_date"),
        *key_cols,
        F.when(F.col("in_prev").isNull(), F.lit(added)).otherwise(F.lit(removed)).alias("change"),
    )


def version_history(df: DataFrame, code_col: str, desc_col: str) -> DataFrame:
    """Validity intervals of each code's description across the table's releases.

    A version is a maximal run of consecutive releases (of the whole table) in which the
    code is present with the same description (its least one in that release). It is valid
    from its first release up to the next release after the run, or open (null)."""
    present = df.filter(F.col(code_col).isNotNull()).groupBy(
        F.col(code_col).alias("code"), "src_file_date"
    ).agg(F.min(desc_col).alias("description"))
    steps = F.broadcast(release_steps(df.select("src_file_date")).select("release", "idx"))
    ranked = present.join(steps, present["src_file_date"] == steps["release"]).drop("release")
    w = Window.partitionBy("code").orderBy("idx")
    starts = ranked.withColumn(
        "new_run",
        F.when(
            (F.lag("idx").over(w).isNull())
            | (F.lag("idx").over(w) != F.col("idx") - 1)
            | ~F.lag("description").over(w).eqNullSafe(F.col("description")),
            1,
        ).otherwise(0),
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("code", "run").agg(
        F.min("src_file_date").alias("valid_from"),
        F.max("idx").alias("last_idx"),
        F.min_by("description", "idx").alias("description"),
    )
    nxt = steps.select((F.col("idx") - 1).alias("last_idx"), F.col("release").alias("valid_to"))
    return runs.join(nxt, "last_idx", "left").select(
        F.col("code").alias(code_col), F.col("description").alias(desc_col), "valid_from", "valid_to"
    )


def latest_release_on(df: DataFrame, as_of: _dt.date, group_cols: list[str] | None = None) -> DataFrame:
    """Per group, the greatest release date on or before ``as_of``: ``(*group_cols, release)``."""
    group_cols = group_cols or []
    eligible = df.filter(F.col("src_file_date") <= F.lit(as_of))
    return eligible.groupBy(*group_cols).agg(F.max("src_file_date").alias("release"))


def as_of_mapping(left_dates: DataFrame, right_dates: DataFrame, group_cols: list[str] | None = None, after: bool = False) -> DataFrame:
    """For every left date, the greatest right date on or before it, or with ``after`` the least on or
    after it (null if none):
    ``(*group_cols, left_date, right_date)``. Both inputs are small distinct date lists
    with columns ``(*group_cols, d)``; the as-of match is one ordered pass over their union."""
    group_cols = group_cols or []
    both = left_dates.select(*group_cols, "d", F.lit(1).alias("side")).unionByName(
        right_dates.select(*group_cols, "d", F.lit(0).alias("side"))
    )
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(1))).orderBy(F.desc("d") if after else F.asc("d"), "side").rowsBetween(
        Window.unboundedPreceding, 0
    )
    marked = both.withColumn("right_date", F.last(F.when(F.col("side") == 0, F.col("d")), ignorenulls=True).over(w))
    return marked.filter(F.col("side") == 1).select(*group_cols, F.col("d").alias("left_date"), "right_date").distinct()


def merge_release(current: DataFrame, release: DataFrame, release_date) -> DataFrame:
    """Merge one release into a current-state table keyed by code.

    ``current``: ``(code, description, first_seen, last_seen, retired)``; ``release``:
    ``(code, description)`` with one row per code. Codes in the release are inserted or
    updated (first_seen kept), codes missing from it are marked retired."""
    r = release.select("code", F.col("description").alias("r_desc")).withColumn("in_release", F.lit(True))
    joined = current.join(r, "code", "full_outer")
    present = F.col("in_release").isNotNull()
    return joined.select(
        "code",
        F.when(present, F.col("r_desc")).otherwise(F.col("description")).alias("description"),
        F.coalesce(F.col("first_seen"), F.lit(release_date).cast("date")).alias("first_seen"),
        F.when(present, F.lit(release_date).cast("date")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(present, F.lit(False)).otherwise(F.lit(True)).alias("retired"),
    )


def upsert_current(
    spark, table: DataFrame, store: str, code_col: str = "code", desc_col: str = "description"
) -> DataFrame:
    """Apply the table's releases in date order as merges into a current-state table that is
    written to ``store`` (one new folder per applied release; ``store`` must be a new
    location, nothing in it is replaced). Returns the final state."""
    rows = table.filter(F.col(code_col).isNotNull() & (F.col(code_col) != ""))
    per_release = rows.groupBy("src_file_date", F.col(code_col).alias("code")).agg(
        F.min(desc_col).alias("description")
    )
    per_release = cut_lineage(per_release)
    dates = [r["src_file_date"] for r in per_release.select("src_file_date").distinct().orderBy("src_file_date").collect()]
    schema = "code string, description string, first_seen date, last_seen date, retired boolean"
    current = spark.createDataFrame([], schema)
    for i, d in enumerate(dates):
        release = per_release.filter(F.col("src_file_date") == F.lit(d)).select("code", "description")
        merged = merge_release(current, release, d)
        path = f"{store}/applied={i:05d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current


def column_changes(
    df: DataFrame, code_col: str, ignore: list[str] | None = None
) -> DataFrame:
    """Field-level changes of codes present in two consecutive releases.

    Every payload column is stacked into ``(code, release, column_name, value)`` rows
    (values as text, the least value when a code repeats within a release), so the
    comparison is one equi-join keyed by code and column, whatever columns the table has.
    Output ``(src_file_date, prior_date, code, column_name, old_value, new_value)`` for
    each column whose value differs (null is a value)."""
    skip = set(ignore or []) | {code_col, "src_file_date", "src_file_name", "load_date"}
    cols = [c for c in df.columns if c not in skip]
    stacked = df.filter(F.col(code_col).isNotNull()).select(
        F.col(code_col).alias("code"), "src_file_date",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("cell"),
    ).select("code", "src_file_date", "cell.column_name", "cell.value")
    per = stacked.groupBy("code", "src_file_date", "column_name").agg(F.min("value").alias("value"))
    steps = F.broadcast(release_steps(df.select("src_file_date")).filter(F.col("prior").isNotNull()))
    cur = per.withColumnRenamed("src_file_date", "release").join(steps.select("release", "prior"), "release")
    prev = per.select(
        "code", "column_name", F.col("src_file_date").alias("prior"), F.col("value").alias("old_value")
    )
    both = cur.join(prev, ["code", "column_name", "prior"])
    return both.filter(~F.col("old_value").eqNullSafe(F.col("value"))).select(
        F.col("release").alias("src_file_date"), F.col("prior").alias("prior_date"),
        "code", "column_name", "old_value", F.col("value").alias("new_value"),
    )
