"""Analytics over the procedure-pair edit table.

Pair edits are heavily skewed: one column-1 code can own a large share of a release. Every
aggregation here groups by keys that include both codes, or combines partial counts
map-side, so a hot code never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeshelf.operators.graph import connected_components
from codeshelf.operators.grouping import dealt
from codeshelf.plans.releases import latest_release_on, membership_diff, release_steps
from codeshelf.session import cut_lineage


def _pairs(ptp: DataFrame) -> DataFrame:
    return ptp.filter(F.col("procedure_1").isNotNull() & F.col("procedure_2").isNotNull())


def yyyymmdd(c) -> F.Column:
    """Date from 'yyyyMMdd' text; null when it does not parse."""
    return F.try_to_date(c, "yyyyMMdd")


def in_force(day: F.Column) -> F.Column:
    """True for edits that are effective on ``day`` and not deleted by then."""
    deletion = F.col("deletion_date")
    kept = deletion.isNull() | (deletion == "*") | (yyyymmdd(deletion) > day)
    return F.coalesce((yyyymmdd(F.col("effective_date")) <= day) & kept, F.lit(False))


def active_on(ptp: DataFrame, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Pair edits in force on ``as_of`` from each category's latest release by then."""
    releases = F.broadcast(latest_release_on(ptp, as_of, ["ptp_category"]))
    rows = ptp.join(releases, (ptp["ptp_category"] == releases["ptp_category"]) & (ptp["src_file_date"] == releases["release"]), "left_semi")
    return rows.filter(in_force(F.lit(as_of).cast("date"))).groupBy("ptp_category", "procedure_1", "procedure_2").agg(
        F.max("modifier_allowed").alias("modifier_allowed"), F.max("src_file_date").alias("src_file_date")
    )


def changes_in_force(ptp: DataFrame, category: str = "practitioner") -> DataFrame:
    """Pairs whose edit is in force on a release's day but wasn't the day before (``added``), or the
    other way round (``ended``): ``(src_file_date, procedure_1, procedure_2, change)``.

    The day before, the previous release counts, so the first release changes nothing. Each row is
    read once, for the release that it came with and for the next one."""
    listed = _pairs(ptp).filter(F.col("ptp_category") == category)
    steps = release_steps(ptp.filter(F.col("ptp_category") == category)).filter("prior IS NOT NULL")
    views = F.array(
        F.struct(F.col("release").alias("src_file_date"), "release", F.col("release").alias("day"), F.lit(True).alias("new")),
        F.struct(F.col("prior").alias("src_file_date"), "release", F.date_sub("release", 1).alias("day"), F.lit(False).alias("new")),
    )
    seen = listed.join(F.broadcast(steps.select(F.inline(views))), "src_file_date").filter(in_force(F.col("day")))  # two rows per release
    pairs = seen.groupBy("release", "procedure_1", "procedure_2").agg(F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("before"))
    change = F.when(F.col("now"), "added").otherwise("ended").alias("change")
    return pairs.filter("now != before").select(F.col("release").alias("src_file_date"), "procedure_1", "procedure_2", change)


def _distinct(c: str) -> F.Column:
    """Number of distinct values in a group that has few; unlike ``count_distinct``, it needs no copy of
    each row per column."""
    return F.size(F.collect_set(c)).cast("long")


def edit_history(ptp: DataFrame) -> DataFrame:
    """First and last release, release count, distinct modifiers and rows per pair."""
    keys = ["ptp_category", "procedure_1", "procedure_2"]
    return dealt(_pairs(ptp).select(*keys, "src_file_date", "modifier_allowed"), keys).groupBy(*keys).agg(
        F.min("src_file_date").alias("first_date"),
        F.max("src_file_date").alias("last_date"),
        _distinct("src_file_date").alias("releases"),
        _distinct("modifier_allowed").alias("modifier_values"),
        F.count(F.lit(1)).alias("row_count"),
    )


def mutual_pairs(ptp: DataFrame) -> DataFrame:
    """Unordered pairs listed in both directions within one file. Each ordered pair is
    reduced to its unordered key plus a direction flag; a key seen with both flags is
    mutual, so no self-join is needed."""
    p = _pairs(ptp).filter(F.col("procedure_1") != F.col("procedure_2"))
    keyed = p.select(
        "src_file_name",
        F.least("procedure_1", "procedure_2").alias("code_a"),
        F.greatest("procedure_1", "procedure_2").alias("code_b"),
        (F.col("procedure_1") < F.col("procedure_2")).alias("forward"),
    ).distinct()
    return keyed.groupBy("src_file_name", "code_a", "code_b").agg(
        F.count(F.lit(1)).alias("directions")
    ).filter(F.col("directions") == 2).drop("directions")


def _distinct_with_null(c: str) -> F.Column:
    return _distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def modifier_conflicts(ptp: DataFrame) -> DataFrame:
    """Pairs listed more than once in a file with differing modifier or effective date."""
    keys = ["src_file_name", "procedure_1", "procedure_2"]
    return dealt(_pairs(ptp).select(*keys, "modifier_allowed", "effective_date"), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_with_null("modifier_allowed").alias("modifier_values"),
        _distinct_with_null("effective_date").alias("effective_dates"),
    ).filter((F.col("modifier_values") > 1) | (F.col("effective_dates") > 1))


def release_diff(ptp: DataFrame) -> DataFrame:
    """Pairs added or dropped between consecutive releases of each category."""
    diff = membership_diff(
        _pairs(ptp), ["procedure_1", "procedure_2"], ["ptp_category"], added="added", removed="dropped", released=ptp
    )
    return diff.select("ptp_category", "src_file_date", "prior_date", "procedure_1", "procedure_2", "change")


def top_column1_codes(ptp: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` column-1 codes with the most rows per release (ties by code)."""
    counts = ptp.filter(F.col("procedure_1").isNotNull()).groupBy("src_file_date", "procedure_1").agg(
        F.count(F.lit(1)).alias("edits")
    )
    w = Window.partitionBy("src_file_date").orderBy(F.col("edits").desc(), F.col("procedure_1"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "src_file_date", "rank", "procedure_1", "edits"
    )


def heavy_hitters(ptp: DataFrame, share: float = 0.01) -> DataFrame:
    """Column-1 codes holding at least ``share`` of the pair-edit rows, in one pass over the
    table.

    Counts combine map-side, so the shuffle carries one partial count per code and task.
    The per-code counts are materialized once; the base of the share is their sum over rows
    that have a column-1 code, read back as one number. Counts are exact."""
    counts = cut_lineage(
        ptp.filter(F.col("procedure_1").isNotNull()).groupBy("procedure_1").agg(F.count(F.lit(1)).alias("edits"))
    )
    total = counts.agg(F.sum("edits")).first()[0] or 0
    return counts.filter(F.col("edits") >= F.lit(share * total)).select("procedure_1", "edits")


def pair_components(ptp: DataFrame) -> DataFrame:
    """Connected components of codes linked by edits, per release and category:
    ``(src_file_date, ptp_category, code, component, size)``."""
    groups = ["src_file_date", "ptp_category"]
    labels = connected_components(ptp, groups, "procedure_1", "procedure_2")
    sizes = labels.groupBy(*groups, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, groups + ["component"]).select(
        *groups, F.col("vertex").alias("code"), "component", "size"
    )


def deletions_by_release(ptp: DataFrame) -> DataFrame:
    """Edits by the quarter of their deletion date: ``(ptp_category, src_file_date, quarter_start,
    deleted, newly_deleted)``. An edit is newly deleted unless the category's previous release
    already had it deleted in the same quarter."""
    date = F.when(F.col("deletion_date").rlike("^[0-9]{8}$"), yyyymmdd("deletion_date"))
    keys = ["ptp_category", "procedure_1", "procedure_2", "quarter_start"]
    deleted = _pairs(ptp).withColumn("quarter_start", F.trunc(date, "quarter")).filter("quarter_start IS NOT NULL")
    deleted = deleted.select(*keys, "src_file_date").distinct()
    steps = release_steps(ptp, ["ptp_category"]).select("ptp_category", F.col("release").alias("src_file_date"), "prior")
    before = F.lag("src_file_date").over(Window.partitionBy(*keys).orderBy("src_file_date"))
    marked = deleted.withColumn("before", before).join(F.broadcast(steps), ["ptp_category", "src_file_date"])
    is_new = ~F.coalesce(F.col("before") == F.col("prior"), F.lit(False))
    return marked.groupBy("ptp_category", "src_file_date", "quarter_start").agg(
        F.count(F.lit(1)).alias("deleted"), F.count_if(is_new).alias("newly_deleted")
    )
