"""Which code stands today for a deleted diagnosis code, and claims brought up to the latest list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.graph import follow_links
from codeshelf.operators.joins import look_up
from codeshelf.plans.descriptions import crosswalk
from codeshelf.plans.releases import as_of_mapping, code_release_diff
from codeshelf.session import freeze


def current_codes(codes: DataFrame) -> DataFrame:
    """For each code deleted in a release, the code it leads to: ``(src_file_date, code, current_code,
    replacements)``.

    At its deletion a code passes to the added code with the most similar description, if there is
    one, and stays itself otherwise. When a later release deletes the code reached, it passes on
    again, ``replacements`` times in all. ``current_code`` is null if the latest release doesn't list
    the code at the end. Every deletion links to the next one on its path, so that paths of any
    length are followed in a few joins."""
    diff = freeze(code_release_diff(codes, "code", "description"))
    deleted = diff.filter("change = 'deleted'").select("src_file_date", "code")
    added = crosswalk(diff).select("src_file_date", F.col("deleted_code").alias("code"), "added_code")
    passed = freeze(
        deleted.join(added, ["src_file_date", "code"], "left").select(
            F.struct("src_file_date", "code").alias("v"), F.coalesce("added_code", "code").alias("reached"),
            F.col("added_code").isNotNull().cast("long").alias("moved"),
        )
    )
    again = deleted.select(F.col("code").alias("reached"), F.col("src_file_date").alias("deleted_on"))
    onward = passed.join(again, "reached").filter("deleted_on > v.src_file_date").groupBy("v", "reached", "moved").agg(F.min("deleted_on").alias("deleted_on"))
    ends = follow_links(onward.select("v", F.struct(F.col("deleted_on").alias("src_file_date"), F.col("reached").alias("code")).alias("next"), F.col("moved").alias("steps")))

    last = passed.select(F.col("v").alias("last"), "reached", "moved")
    routes = passed.select("v").join(ends, "v", "left").select("v", F.coalesce("last", "v").alias("last"), F.coalesce("steps", F.lit(0)).alias("steps"))
    latest = codes.agg(F.max("src_file_date").alias("src_file_date"))  # one row
    listed = codes.join(F.broadcast(latest), "src_file_date").select(F.col("code").alias("reached"), F.col("code").alias("current_code")).distinct()
    return routes.join(last, "last").join(listed, "reached", "left").select(
        "v.src_file_date", "v.code", "current_code", (F.col("steps") + F.col("moved")).cast("int").alias("replacements")
    )


def recode_diagnoses(claims: DataFrame, codes: DataFrame, current: DataFrame) -> DataFrame:
    """The diagnosis of each claim line in the latest code list: ``(line_id, diagnosis, current_code,
    status)``.

    A diagnosis is judged by the release of its service date's fiscal year (the latest one if there
    is none yet). It is ``unlisted`` there, still ``current``, or deleted since and then ``replaced``
    by a code of the latest release or ``retired`` without one. ``current`` is the result of
    ``current_codes``."""
    releases = codes.select(F.col("src_file_date").alias("d")).distinct()
    days = as_of_mapping(claims.select(F.col("service_date").alias("d")).distinct(), releases, after=True)
    latest = F.broadcast(releases.agg(F.max("d").alias("latest")))  # one row
    days = days.join(latest).select(F.col("left_date").alias("service_date"), F.coalesce("right_date", "latest").alias("src_file_date"))

    listed = codes.filter("code != ''").select("src_file_date", "code").distinct()
    deletions = current.select("code", F.struct(F.col("src_file_date").alias("deleted_on"), "current_code").alias("deletion"))
    later = listed.join(deletions, "code").filter("deletion.deleted_on > src_file_date").groupBy("src_file_date", "code").agg(F.min("deletion").alias("deletion"))
    fates = listed.join(later, ["src_file_date", "code"], "left").select("src_file_date", F.col("code").alias("diagnosis"), F.lit(True).alias("listed"), "deletion")

    dated = claims.select("line_id", "service_date", "diagnosis").join(days, "service_date", "left")
    judged = look_up(dated, fates, ["src_file_date", "diagnosis"], ["line_id"])
    status = (
        F.when(F.col("listed").isNull(), "unlisted").when(F.col("deletion").isNull(), "current")
        .when(F.col("deletion.current_code").isNull(), "retired").otherwise("replaced")
    )
    code = F.when(status == "current", F.col("diagnosis")).when(status == "replaced", F.col("deletion.current_code"))
    return judged.select("line_id", "diagnosis", code.alias("current_code"), status.alias("status"))
