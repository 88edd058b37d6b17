"""Reports kept up to date from one small summary per source file.

When files arrive, only they are parsed. Each leaves a row with its exact row count and a mergeable
sketch, and reports merge these rows. Sketches don't grow with the files: one of codes takes up to
128 KB and one of unit limits a few tens of KB.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.functions import rules
from codeshelf.operators.tables import FILE_COLUMN, table_exists
from codeshelf.plans.loaders import load_frame, release_files, workbook_listing
from codeshelf.plans.releases import release_steps
from codeshelf.session import freeze
from codeshelf.sources.staged import list_files

SUMMARY = f"dataset string, {FILE_COLUMN} string, src_file_date date, tag string, row_count bigint, sketch binary, run bigint"

CODE_COLUMNS = {rules.ICD10CM: "code", rules.POA: "code", rules.ICD10PCS: "code", rules.HCPCS: "hcpc", rules.MUE: "hcpcs_cpt_code"}
# A Theta sketch is exact up to 2 ** 14 codes and off by about 0.8 per cent (one sigma) beyond.
THETA_SIZE = 14
# A KLL sketch of this size is off by less than 0.3 per cent of the ranks.
KLL_SIZE = 1600
# Parts into which a release's limits are cut to compare it with another.
STEPS = 400


def code_sketch(dataset: str) -> Column:
    """The distinct codes of a file."""
    return F.theta_sketch_agg(F.when(F.col(CODE_COLUMNS[dataset]) != "", F.col(CODE_COLUMNS[dataset])), THETA_SIZE)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """One summary per dataset and source file. A file that an interrupted run left twice counts once."""
    if not table_exists(spark, store):
        return spark.createDataFrame([], SUMMARY)
    rows = spark.read.schema(SUMMARY).parquet(store)
    last = rows.groupBy("dataset", FILE_COLUMN).agg(F.max_by(F.struct("src_file_date", "tag", "row_count", "sketch"), "run").alias("last"))
    return last.select("dataset", FILE_COLUMN, "last.*")


def summarise_new_files(dataset: str, source: DataFrame, store: str, sketch: Column, rows: Column | None = None) -> int:
    """Add a summary to ``store`` for each file of the dataset whose name has none, and return how many
    were added. ``source`` is what the dataset's loader takes; no other file is parsed. Only rows that
    meet the condition ``rows`` are summarised."""
    spark = source.sparkSession
    scoped = source.filter(F.col("path").startswith(rules.STAGING_ROOTS[dataset]))
    listing = workbook_listing(scoped) if dataset in rules.WORKBOOK_DATASETS else list_files(scoped)
    known = read_summaries(spark, store).filter(F.col("dataset") == dataset).select(FILE_COLUMN)
    files = freeze(release_files(dataset, listing).join(known, FILE_COLUMN, "left_anti"))
    added = files.count()
    if added:
        parsed = load_frame(dataset, scoped, files, None)
        parts = (parsed if rows is None else parsed.filter(rows)).groupBy(FILE_COLUMN).agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        summaries = files.join(parts, FILE_COLUMN, "left").select(
            F.lit(dataset).alias("dataset"), FILE_COLUMN, "src_file_date", "tag", F.coalesce("row_count", F.lit(0)).alias("row_count"), "sketch", F.lit(time.time_ns()).alias("run")
        )
        summaries.write.mode("append").parquet(store)
    return added


def release_counts(summaries: DataFrame) -> DataFrame:
    """Rows and distinct codes of each release, and the distinct codes up to it: ``(table_name,
    src_file_date, row_count, distinct_codes, codes_to_date)``. Row counts are exact, and so are code
    counts up to 2 ** 14."""
    releases = summaries.filter("row_count > 0").groupBy("dataset", "src_file_date").agg(F.sum("row_count").alias("row_count"), F.theta_union_agg("sketch", THETA_SIZE).alias("sketch"))
    # A table has a few releases a year, so their merged sketches fit one row.
    history = releases.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("src_file_date", "row_count", "sketch"))).alias("r"))
    union = f"aggregate(slice(r, 2, i), r[0].sketch, (a, b) -> theta_union(a, b.sketch, {THETA_SIZE}))"
    merged = f"transform(r, (x, i) -> struct(x.src_file_date, x.row_count, theta_sketch_estimate(x.sketch) AS distinct_codes, theta_sketch_estimate({union}) AS codes_to_date))"
    return history.select(F.col("dataset").alias("table_name"), F.expr(f"inline({merged})"))


def limit_drift(summaries: DataFrame) -> DataFrame:
    """How far each service type's unit limits moved between consecutive releases: ``(service_type,
    src_file_date, prior_date, limits, prior_limits, drift)``.

    ``drift`` is the greatest difference between the shares of limits up to any number (the
    Kolmogorov-Smirnov distance), off by less than 0.02."""
    releases = freeze(
        summaries.filter("row_count > 0").groupBy(F.col("tag").alias("service_type"), "src_file_date").agg(
            F.sum("row_count").alias("limits"), F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
        )
    )
    steps = release_steps(releases, ["service_type"]).filter("prior IS NOT NULL").select("service_type", F.col("release").alias("src_file_date"), F.col("prior").alias("prior_date"))
    prior = releases.select("service_type", F.col("src_file_date").alias("prior_date"), F.col("limits").alias("prior_limits"), F.col("sketch").alias("prior_sketch"))
    shares = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])

    def share_up_to(x: Column, limits: str) -> Column:
        return F.size(F.filter(limits, lambda limit: limit <= x)) / STEPS

    points = F.array_distinct(F.concat("quantiles", "prior_quantiles"))
    apart = F.transform(points, lambda x: F.abs(share_up_to(x, "quantiles") - share_up_to(x, "prior_quantiles")))
    both = releases.join(steps, ["service_type", "src_file_date"]).join(prior, ["service_type", "prior_date"])
    for c in ("", "prior_"):
        both = both.withColumn(f"{c}quantiles", F.kll_sketch_get_quantile_double(f"{c}sketch", shares))
    return both.select("service_type", "src_file_date", "prior_date", "limits", "prior_limits", F.array_max(apart).alias("drift"))
