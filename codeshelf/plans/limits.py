"""Analytics over the unit-limit (MUE) table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.joins import look_up
from codeshelf.plans.releases import as_of_mapping, release_steps


def service_summary(mue: DataFrame) -> DataFrame:
    """Per service type and release: rows, distinct codes, missing limits and limit stats."""
    return mue.groupBy("service_type", "src_file_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hcpcs_cpt_code").alias("codes"),
        F.sum(F.when(F.col("mue_values").isNull(), 1).otherwise(0)).cast("long").alias("null_limits"),
        F.min("mue_values").alias("min_limit"),
        F.max("mue_values").alias("max_limit"),
        F.avg("mue_values").alias("mean_limit"),
    )


def limit_quantiles(mue: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Quartiles and 99th percentile of the limits per service type. ``percentile_approx``
    returns actual values whose rank error is at most ``1/accuracy`` of the count, from
    mergeable per-task sketches."""
    probs = [0.25, 0.5, 0.75, 0.99]
    limits = mue.filter(F.col("mue_values").isNotNull())
    q = F.percentile_approx("mue_values", probs, accuracy)
    return limits.groupBy("service_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "service_type", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def _limits_per_release(mue: DataFrame) -> DataFrame:
    return mue.filter(F.col("hcpcs_cpt_code").isNotNull()).groupBy(
        "service_type", "src_file_date", "hcpcs_cpt_code"
    ).agg(F.max("mue_values").alias("limit"))


def limit_changes(mue: DataFrame) -> DataFrame:
    """Codes whose limit differs between consecutive releases of a service type (null is a
    value; codes appearing or disappearing are 'added' or 'removed')."""
    per = _limits_per_release(mue)
    steps = F.broadcast(release_steps(mue, ["service_type"]).filter(F.col("prior").isNotNull()))
    cur = per.withColumnRenamed("src_file_date", "release").join(steps, ["service_type", "release"]).select(
        "service_type", "release", "prior", "hcpcs_cpt_code", F.col("limit").alias("new_limit"),
        F.lit(True).alias("in_cur"),
    )
    prev = per.withColumnRenamed("src_file_date", "prior").join(
        steps.select("service_type", "release", "prior"), ["service_type", "prior"]
    ).select(
        "service_type", "release", F.col("prior").alias("p_prior"), "hcpcs_cpt_code",
        F.col("limit").alias("old_limit"), F.lit(True).alias("in_prev"),
    )
    joined = cur.join(prev, ["service_type", "release", "hcpcs_cpt_code"], "full_outer")
    change = (
        F.when(F.col("in_prev").isNull(), F.lit("added"))
        .when(F.col("in_cur").isNull(), F.lit("removed"))
        .when(~F.col("old_limit").eqNullSafe(F.col("new_limit")), F.lit("changed"))
    )
    return joined.select(
        "service_type", F.col("release").alias("src_file_date"), "hcpcs_cpt_code",
        "old_limit", "new_limit", change.alias("change"),
    ).filter(F.col("change").isNotNull())


def limits_as_of(ptp: DataFrame, mue: DataFrame) -> DataFrame:
    """For each distinct pair edit and each service type, the limits of both codes in the
    latest unit-limit release of that service type on or before the edit file's date.

    Release dates are matched as-of on the small distinct date lists; the edits then take
    their matched release with an equi-join, and each code's limit with another."""
    edits = ptp.select("src_file_name", "src_file_date", "procedure_1", "procedure_2").distinct()
    per = _limits_per_release(mue)
    svc_dates = mue.select("service_type", F.col("src_file_date").alias("d")).distinct()
    edit_dates = edits.select(F.col("src_file_date").alias("d")).distinct()
    # Service types are a handful of categories; each gets its own copy of the edit dates.
    services = [r["service_type"] for r in mue.select("service_type").distinct().collect()]
    if not services:
        schema = "src_file_name string, procedure_1 string, procedure_2 string, service_type string, limit_1 double, limit_2 double"
        return ptp.sparkSession.createDataFrame([], schema)
    wanted = reduce(
        lambda a, b: a.unionByName(b),
        [edit_dates.withColumn("service_type", F.lit(s)) for s in services],
    )
    mapping = as_of_mapping(wanted, svc_dates, ["service_type"]).select(
        "service_type", F.col("left_date").alias("src_file_date"), F.col("right_date").alias("mue_date")
    )
    keyed = edits.join(F.broadcast(mapping), "src_file_date")
    l1 = per.select("service_type", F.col("src_file_date").alias("mue_date"), F.col("hcpcs_cpt_code").alias("procedure_1"), F.col("limit").alias("limit_1"))
    l2 = per.select("service_type", F.col("src_file_date").alias("mue_date"), F.col("hcpcs_cpt_code").alias("procedure_2"), F.col("limit").alias("limit_2"))
    # One column-1 code can hold a large share of the edits.
    out = look_up(keyed, l1, ["service_type", "mue_date", "procedure_1"], ["procedure_2"])
    out = look_up(out, l2, ["service_type", "mue_date", "procedure_2"], ["procedure_1"])
    return out.select("src_file_name", "procedure_1", "procedure_2", "service_type", "limit_1", "limit_2")


def limits_with_descriptions(mue: DataFrame, hcpcs: DataFrame) -> DataFrame:
    """Each release's unit limits with the least long description that the latest service-code
    release not after it gives the code; codes without one keep a null description."""
    limits = _limits_per_release(mue).withColumnRenamed("limit", "mue_values")
    releases = as_of_mapping(
        mue.select(F.col("src_file_date").alias("d")).distinct(), hcpcs.select(F.col("src_file_date").alias("d")).distinct(), []
    ).select(F.col("left_date").alias("src_file_date"), F.col("right_date").alias("hcpcs_date"))
    described = hcpcs.groupBy(F.col("src_file_date").alias("hcpcs_date"), F.col("hcpc").alias("hcpcs_cpt_code")).agg(
        F.min("long_description").alias("long_description")
    )
    dated = limits.join(F.broadcast(releases), "src_file_date", "left")
    return dated.join(described, ["hcpcs_date", "hcpcs_cpt_code"], "left").select(
        "service_type", "src_file_date", "hcpcs_cpt_code", "mue_values", "hcpcs_date", "long_description"
    )
