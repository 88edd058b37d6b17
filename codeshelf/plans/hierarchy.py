"""Code hierarchies and cross-table membership checks.

Diagnosis codes nest by prefix: a code's ancestors are the shorter codes of the same
release that it starts with. Codes have at most eight characters, so each code expands to
at most seven prefixes and every hierarchy question becomes an equi-join of those prefixes
with the release's codes -- no recursion and no pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.functions.text import strip_ws
from codeshelf.operators.joins import look_up
from codeshelf.plans.releases import as_of_mapping


def distinct_codes(df: DataFrame, code_col: str = "code") -> DataFrame:
    """Distinct non-empty codes per release: ``(src_file_date, code)``."""
    return df.filter(F.col(code_col).isNotNull() & (F.col(code_col) != "")).select(
        "src_file_date", F.col(code_col).alias("code")
    ).distinct()


def _prefixes(codes: DataFrame, min_len: int) -> DataFrame:
    """``(src_file_date, code, prefix, plen)`` for proper prefixes of length >= min_len."""
    n = F.length("code")
    lens = F.when(n - 1 >= min_len, F.sequence(F.lit(min_len), n - 1)).otherwise(F.array().cast("array<int>"))
    return codes.select("src_file_date", "code", F.explode(lens).alias("plen")).select(
        "src_file_date", "code", F.expr("substring(code, 1, plen)").alias("prefix"), "plen"
    )


def code_parents(df: DataFrame) -> DataFrame:
    """Nearest ancestor (longest proper prefix of at least three characters that is a code
    of the same release), depth and root of every code."""
    codes = distinct_codes(df)
    pre = _prefixes(codes, 3)
    hits = pre.join(
        codes.select("src_file_date", F.col("code").alias("prefix")), ["src_file_date", "prefix"], "left_semi"
    )
    anc = hits.groupBy("src_file_date", "code").agg(
        F.max_by("prefix", "plen").alias("parent"),
        F.min_by("prefix", "plen").alias("root"),
        F.count(F.lit(1)).cast("int").alias("depth"),
    )
    return codes.join(anc, ["src_file_date", "code"], "left").select(
        "src_file_date", "code", "parent",
        F.coalesce("root", "code").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def category_counts(df: DataFrame) -> DataFrame:
    """Codes per release and three-character category, and how many of them are billable
    (no longer code of the release starts with them)."""
    codes = distinct_codes(df)
    pre = _prefixes(codes, 1).select("src_file_date", F.col("prefix").alias("code")).distinct()
    parents = codes.join(pre, ["src_file_date", "code"], "left_semi").withColumn("is_parent", F.lit(True))
    marked = codes.join(parents, ["src_file_date", "code"], "left")
    return marked.groupBy("src_file_date", F.upper(F.substring("code", 1, 3)).alias("category")).agg(
        F.count(F.lit(1)).alias("codes"),
        F.sum(F.when(F.col("is_parent").isNull(), 1).otherwise(0)).cast("long").alias("billable"),
    )


def section_counts(df: DataFrame) -> DataFrame:
    """Procedure codes per release, section (first character) and body system (second)."""
    codes = distinct_codes(df)
    second = F.when(F.length("code") >= 2, F.substring("code", 2, 1))
    return codes.groupBy("src_file_date", F.substring("code", 1, 1).alias("section"), second.alias("body_system")).agg(
        F.count(F.lit(1)).alias("codes")
    )


def poa_missing_from_icd10cm(poa: DataFrame, cm: DataFrame) -> DataFrame:
    """POA-exempt codes (trimmed) that are not diagnosis codes of the same release."""
    codes = poa.filter(F.col("code").isNotNull()).select("src_file_date", strip_ws("code").alias("code")).distinct()
    cm_codes = cm.select("src_file_date", "code").distinct()
    cm_dates = cm.select("src_file_date").distinct().withColumn("cm_release_present", F.lit(True))
    missing = codes.join(cm_codes, ["src_file_date", "code"], "left_anti")
    return missing.join(F.broadcast(cm_dates), "src_file_date", "left").select(
        "src_file_date", "code", F.coalesce("cm_release_present", F.lit(False)).alias("cm_release_present")
    )


def _hcpcs_release_for(dates: DataFrame, hcpcs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Map each ``(*group_cols, d)`` to the greatest service-code release on or before d."""
    rel = hcpcs.select(F.col("src_file_date").alias("d")).distinct()
    left = dates.select(*group_cols, "d").distinct()
    if not group_cols:
        return as_of_mapping(left, rel)
    # The service-code releases apply to every group; match on the distinct dates first.
    plain = as_of_mapping(left.select("d").distinct(), rel)
    return left.join(F.broadcast(plain.withColumnRenamed("left_date", "d")), "d").withColumnRenamed("d", "left_date")


def codes_missing_from_hcpcs(codes: DataFrame, hcpcs: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Codes absent from the service-code release in force at their release date.

    ``codes``: ``(*group_cols, src_file_date, code)``. Output adds ``hcpcs_date`` (null when
    no service-code release precedes the date, in which case every code is listed)."""
    group_cols = group_cols or []
    codes = codes.filter(F.col("code").isNotNull()).distinct()
    mapping = _hcpcs_release_for(codes.withColumnRenamed("src_file_date", "d"), hcpcs, group_cols)
    keyed = codes.join(
        F.broadcast(mapping.withColumnRenamed("left_date", "src_file_date").withColumnRenamed("right_date", "hcpcs_date")),
        group_cols + ["src_file_date"],
    )
    known = hcpcs.filter(F.col("hcpc").isNotNull()).select(
        F.col("src_file_date").alias("hcpcs_date"), F.col("hcpc").alias("code")
    ).distinct()
    return keyed.join(known, ["hcpcs_date", "code"], "left_anti").select(*group_cols, "src_file_date", "code", "hcpcs_date")


def ptp_codes(ptp: DataFrame) -> DataFrame:
    """Distinct codes of either column per pair-edit release: ``(src_file_date, code)``."""
    one = ptp.select("src_file_date", F.col("procedure_1").alias("code"))
    two = ptp.select("src_file_date", F.col("procedure_2").alias("code"))
    return one.unionByName(two).filter(F.col("code").isNotNull()).distinct()


def edits_on_terminated_codes(ptp: DataFrame, hcpcs: DataFrame) -> DataFrame:
    """Pair edits whose codes were terminated, in the service-code release in force, on or
    before the edit file's date."""
    edits = ptp.select("src_file_name", "src_file_date", "procedure_1", "procedure_2").distinct()
    sides = edits.select(
        "src_file_name", "src_file_date", "procedure_1", "procedure_2",
        F.explode(F.array(
            F.struct(F.lit(1).alias("position"), F.col("procedure_1").alias("code")),
            F.struct(F.lit(2).alias("position"), F.col("procedure_2").alias("code")),
        )).alias("side"),
    ).select("src_file_name", "src_file_date", "procedure_1", "procedure_2", "side.position", "side.code")
    sides = sides.filter(F.col("code").isNotNull())
    mapping = _hcpcs_release_for(edits.select(F.col("src_file_date").alias("d")), hcpcs, [])
    keyed = sides.join(
        F.broadcast(mapping.withColumnRenamed("left_date", "src_file_date").withColumnRenamed("right_date", "hcpcs_date")),
        "src_file_date",
    )
    ended = hcpcs.filter(F.col("hcpc").isNotNull() & F.col("term_dt").isNotNull()).groupBy(
        F.col("src_file_date").alias("hcpcs_date"), F.col("hcpc").alias("code")
    ).agg(F.min("term_dt").alias("term_dt"))
    # One column-1 code can hold a large share of the edits.
    hit = look_up(keyed, ended, ["hcpcs_date", "code"], ["procedure_1", "procedure_2"], "inner").filter(F.col("term_dt") <= F.col("src_file_date"))
    return hit.groupBy("src_file_name", "procedure_1", "procedure_2", F.col("position").cast("int").alias("position")).agg(
        F.min("term_dt").alias("term_dt")
    )


def orphan_codes(df: DataFrame) -> DataFrame:
    """Codes longer than three characters whose three-character category is not itself a
    code of the same release: ``(src_file_date, code, category)``."""
    codes = distinct_codes(df)
    longer = codes.filter(F.length("code") > 3).withColumn("category", F.substring("code", 1, 3))
    present = codes.select("src_file_date", F.col("code").alias("category"))
    return longer.join(present, ["src_file_date", "category"], "left_anti").select(
        "src_file_date", "code", "category"
    )
