"""Billed claims against the pair edits, unit limits and service codes in force on their service date."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.independent_sets import heaviest_set
from codeshelf.operators.joins import look_up
from codeshelf.plans.pair_edits import changes_in_force, in_force
from codeshelf.plans.releases import as_of_mapping
from codeshelf.session import freeze

CLAIM = ["claim_id", "service_date"]


def _with_release(claims: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``src_file_date``, the table's latest release up to the service date."""
    days = claims.select(F.col("service_date").alias("d")).distinct()
    mapping = as_of_mapping(days, table.select(F.col("src_file_date").alias("d")).distinct())
    # One row per calendar day.
    days = F.broadcast(mapping.select(F.col("left_date").alias("service_date"), F.col("right_date").alias("src_file_date")))
    return claims.join(days, "service_date")


def _edited_pairs(billed: DataFrame, edits: DataFrame) -> DataFrame:
    """Pairs of two codes of one claim ``(*CLAIM, procedure_1, procedure_2, units)`` with the second
    code's units. Only codes that some edit has in that column meet the other codes of their claim."""
    first, second = (
        billed.withColumnRenamed("code", c).join(edits.select(c).distinct(), c, "left_semi") for c in ("procedure_1", "procedure_2")
    )
    return first.drop("units").join(second, CLAIM).filter("procedure_1 != procedure_2")


def broken_edits(billed: DataFrame, ptp: DataFrame, category: str = "practitioner") -> DataFrame:
    """Pairs of codes of one claim that an edit in force on its service date rules out.

    A pair looks up its edits by both codes, so a code with very many edits adds no work."""
    listed = ptp.filter(F.col("ptp_category") == category)
    edits = listed.filter("procedure_1 IS NOT NULL AND procedure_2 IS NOT NULL")
    pairs = _edited_pairs(billed, edits)
    terms = edits.select("src_file_date", "procedure_1", "procedure_2", "effective_date", "deletion_date", "modifier_allowed").distinct()
    hits = _with_release(pairs, listed).join(terms, ["src_file_date", "procedure_1", "procedure_2"])
    hits = hits.filter(in_force(F.col("service_date")))
    return hits.groupBy(*CLAIM, F.col("procedure_2").alias("code"), F.col("procedure_1").alias("column1_code")).agg(
        F.max("modifier_allowed").alias("modifier_allowed")
    )


def replayed_edits(lines: DataFrame, ptp: DataFrame, days: int = 365) -> DataFrame:
    """What each release of pair edits would have changed for the claims of the ``days`` before it:
    ``(src_file_date, procedure_1, procedure_2, change, claims, units)``.

    ``lines`` holds billed lines ``(claim_id, service_date, code, units)``; lines of one code add up, and
    null units count as 0. A pair that no such claim bills together gives no row. ``units`` are those
    of ``procedure_2``. Claims are counted per day and pair first, so a claim is read once for
    all releases that it counts for."""
    changed = freeze(changes_in_force(ptp))
    billed = lines.groupBy(*CLAIM, "code").agg(F.sum(F.coalesce("units", F.lit(0))).alias("units"))
    pair = ["procedure_1", "procedure_2"]
    daily = _edited_pairs(billed, changed).groupBy("service_date", *pair).agg(F.count("*").alias("claims"), F.sum("units").alias("units"))
    hits = daily.join(changed, pair).filter(F.datediff("src_file_date", "service_date").between(1, days))
    return hits.groupBy("src_file_date", *pair, "change").agg(F.sum("claims").alias("claims"), F.sum("units").alias("units"))


def exceeded_limits(billed: DataFrame, mue: DataFrame, service: str = "PractitionerServices") -> DataFrame:
    """Codes billed with more units on one claim than their limit allows, and by how many."""
    limits = mue.filter(F.col("service_type") == service)
    greatest = limits.groupBy("src_file_date", F.col("hcpcs_cpt_code").alias("code")).agg(F.max("mue_values").alias("limit"))
    checked = _with_release(billed, limits).join(greatest, ["src_file_date", "code"])
    return checked.filter("units > limit").select(*CLAIM, "code", (F.col("units") - F.col("limit")).alias("excess"))


def screen_claims(lines: DataFrame, ptp: DataFrame, mue: DataFrame) -> DataFrame:
    """One row per claim and broken rule: ``(claim_id, service_date, rule, code, column1_code,
    modifier_allowed, excess)``, where ``rule`` is ``pair_edit`` or ``unit_limit``.

    ``lines`` holds billed lines ``(claim_id, service_date, code, units)``; lines of one code add up."""
    billed = lines.groupBy(*CLAIM, "code").agg(F.sum(F.col("units").cast("double")).alias("units"))
    edits = broken_edits(billed, ptp).withColumn("rule", F.lit("pair_edit"))
    limits = exceeded_limits(billed, mue).withColumn("rule", F.lit("unit_limit"))
    return edits.unionByName(limits, allowMissingColumns=True).select(*CLAIM, "rule", "code", "column1_code", "modifier_allowed", "excess")


def inactive_codes(lines: DataFrame, hcpcs: DataFrame) -> DataFrame:
    """Billed lines ``(line_id, service_date, code)`` whose code wasn't valid on the day of service:
    ``(line_id, code, service_date, hcpcs_date, reason)``.

    The latest service-code release by that day decides. The code's rows in it become one list of
    validity intervals, so a line meets its release and code once, however long the intervals are or
    many the rows. ``reason`` is ``unlisted``, ``terminated`` or ``not_yet_effective``. Lines without a
    code or before the first release are not judged."""
    interval = F.struct(F.col("act_eff_dt").alias("starts"), F.col("term_dt").alias("ends"))
    validity = hcpcs.groupBy("src_file_date", F.col("hcpc").alias("code")).agg(F.collect_set(interval).alias("validity"))
    dated = _with_release(lines.filter("code IS NOT NULL").select("line_id", "service_date", "code"), hcpcs).filter("src_file_date IS NOT NULL")
    known = look_up(dated, validity, ["src_file_date", "code"], ["line_id"])
    day = F.col("service_date")
    ended = F.exists("validity", lambda v: F.coalesce(v["ends"] <= day, F.lit(False)))
    valid = F.exists("validity", lambda v: (v["starts"].isNull() | (v["starts"] <= day)) & (v["ends"].isNull() | (v["ends"] > day)))
    reason = F.when(F.col("validity").isNull(), "unlisted").when(ended, "terminated").otherwise("not_yet_effective")
    return known.filter(~F.coalesce(valid, F.lit(False))).select("line_id", "code", "service_date", F.col("src_file_date").alias("hcpcs_date"), reason.alias("reason"))


def billable_codes(lines: DataFrame, ptp: DataFrame) -> DataFrame:
    """Of each claim's codes, those with the most units of which no pair edit in force rules out two:
    ``(claim_id, service_date, code, units)``.

    ``lines`` holds ``(claim_id, service_date, code, units)``; lines of one code add up, and lines without a
    code or with less than one unit don't count. Only codes that some edit sets against another of
    their claim are weighed against each other; a claim's codes are weighed in one task."""
    counted = lines.filter("code != '' AND units >= 1")
    billed = freeze(counted.groupBy(*CLAIM, "code").agg(F.sum("units").cast("long").alias("units")))
    edits = broken_edits(billed, ptp)
    ways = [F.struct(F.col(a).alias("code"), F.col(b).alias("rival")) for a, b in (("code", "column1_code"), ("column1_code", "code"))]
    rivals = edits.select(*CLAIM, F.inline(F.array(*ways))).groupBy(*CLAIM, "code").agg(F.collect_set("rival").alias("rivals"))
    marked = freeze(billed.join(rivals, [*CLAIM, "code"], "left"))
    disputed = marked.filter("rivals IS NOT NULL").groupBy(*CLAIM).agg(F.array_sort(F.collect_list(F.struct("code", "units", "rivals"))).alias("codes"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for codes in batch.column("codes").to_pylist():
                place = {c["code"]: i for i, c in enumerate(codes)}
                chosen = heaviest_set([c["units"] for c in codes], [{place[r] for r in c["rivals"]} for c in codes])
                kept.append([{"code": codes[i]["code"], "units": codes[i]["units"]} for i in chosen])
            layout = pa.list_(pa.struct([("code", pa.string()), ("units", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in CLAIM] + [pa.array(kept, layout)], [*CLAIM, "kept"])

    key = disputed.schema["claim_id"].dataType.simpleString()
    best = disputed.mapInArrow(weighed, f"claim_id {key}, service_date date, kept array<struct<code: string, units: bigint>>")
    return marked.filter("rivals IS NULL").drop("rivals").union(best.select(*CLAIM, F.inline("kept")))


def codes_billed_together(lines: DataFrame, ptp: DataFrame, percent: int = 1, least_claims: int = 5) -> DataFrame:
    """Sets of two or more codes that are all on at least ``percent`` per cent of the claims, and on
    ``least_claims`` at least, without any two that a pair edit names together: ``(codes, claims)``.

    ``lines`` holds ``(claim_id, service_date, code)``. Sets are found by parallel FP-growth with exact
    counts; those with a listed pair are then left out by a join."""
    claims = freeze(lines.filter("code != ''").groupBy(*CLAIM).agg(F.collect_set("code").alias("items")))
    total = claims.count()
    if not total:
        return claims.select(F.col("items").alias("codes"), F.lit(0).cast("long").alias("claims"))
    least = max(-(-total * percent // 100), least_claims)
    # Half a claim less, as the share is multiplied by the total again and rounded up.
    found = FPGrowth(minSupport=min((least - 0.5) / total, 1.0)).fit(claims).freqItemsets
    sets = freeze(found.filter((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("codes"), F.col("freq").alias("claims")))
    pairs = sets.select("codes", F.explode("codes").alias("a")).select("codes", "a", F.explode("codes").alias("b")).filter("a < b")
    listed = ptp.select(F.least("procedure_1", "procedure_2").alias("a"), F.greatest("procedure_1", "procedure_2").alias("b")).distinct()
    return sets.join(pairs.join(listed, ["a", "b"], "left_semi").select("codes").distinct(), "codes", "left_anti")
