"""Suggestions across tables: valid codes for mistyped ones, columns that hold the same data under
different names, and the long descriptions that answer a short one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.ranking import first_rows
from codeshelf.session import freeze


def _neighbourhood(code: str) -> Column:
    """Keys that codes one edit apart share: the code without each character, with its place (for
    replaced characters) and without (for a missing one), and the code itself."""
    places = F.sequence(F.lit(1), F.length(code))

    def without(i: Column) -> Column:
        return F.concat(F.substring(code, 1, i - 1), F.substr(F.col(code), i + 1))

    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("rest")))
    missing = F.transform(places, lambda i: F.struct(F.lit(0).alias("place"), without(i).alias("rest")))
    return F.array_distinct(F.concat(replaced, missing, F.array(F.struct(F.lit(0).alias("place"), F.col(code).alias("rest")))))


def nearest_codes(lines: DataFrame, ptp: DataFrame, hcpcs: DataFrame) -> DataFrame:
    """Valid service codes that differ by one inserted, deleted or replaced character from an unknown
    code on claims or pair edits: ``(code, valid_code, claim_count, edit_count)``.

    Unknown codes are in no release; valid ones are in the latest. Instead of comparing all pairs, both
    sides are joined on what is left of a code without one character. The counts are the claim lines
    and the pair-edit rows with the unknown code."""
    billed = lines.filter("code != ''").groupBy("code").agg(F.count("*").alias("claim_count"))
    edited = ptp.select(F.explode(F.array_distinct(F.array("procedure_1", "procedure_2"))).alias("code")).filter("code != ''").groupBy("code").agg(F.count("*").alias("edit_count"))
    known = hcpcs.select(F.col("hcpc").alias("code")).dropna().distinct()
    unknown = billed.join(edited, "code", "full").join(known, "code", "left_anti")
    latest = hcpcs.agg(F.max("src_file_date").alias("src_file_date"))  # one row
    valid = freeze(hcpcs.join(F.broadcast(latest), "src_file_date").select(F.col("hcpc").alias("valid_code")).dropna().distinct())
    # No longer code can be near, and a very long one would have a very large neighbourhood.
    longest = valid.agg(F.max(F.length("valid_code"))).first()[0] or 0
    short = unknown.filter(F.length("code") <= longest + 1)
    near = short.select("*", F.explode(_neighbourhood("code")).alias("key")).join(valid.select("valid_code", F.explode(_neighbourhood("valid_code")).alias("key")), "key")
    found = near.filter(F.levenshtein("code", "valid_code") == 1).drop("key").distinct()
    return found.select("code", "valid_code", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("claim_count", "edit_count")])


def matching_columns(cells: DataFrame, least: float = 0.5) -> DataFrame:
    """Columns of two groups of tables that hold the same data: ``(group_a, group_b, column_a, column_b,
    likeness)``, for ``cells`` ``(group, column, value)`` with one row per non-null cell.

    ``likeness`` adds up, over all values, the lesser of the shares that a value has in the two
    columns. Two columns match if each is the other's most alike and likeness is at least ``least``.
    Cells are counted before anything is joined."""
    counts = freeze(cells.groupBy("group", "column", "value").agg(F.count("*").cast("decimal(18,0)").alias("n")))
    totals = counts.groupBy("group", "column").agg(F.sum("n").cast("decimal(18,0)").alias("total"))
    shares = counts.join(totals, ["group", "column"])
    a, b = (shares.select("value", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "column", "n", "total")]) for side in "ab")
    # Whole numbers until the end, so that equal likenesses are equal.
    common = F.least(F.expr("n_a * total_b"), F.expr("n_b * total_a"))
    keys = ["group_a", "group_b", "column_a", "column_b"]
    alike = a.join(b, "value").filter("group_a < group_b").groupBy(*keys, "total_a", "total_b").agg(F.sum(common).alias("common"))
    alike = freeze(alike.select(*keys, (F.col("common").cast("double") / F.expr("total_a * total_b").cast("double")).alias("likeness")))
    best_b = alike.groupBy("group_a", "group_b", "column_a").agg(F.min(F.struct(-F.col("likeness"), "column_b"))["column_b"].alias("column_b"))
    best_a = alike.groupBy("group_a", "group_b", "column_b").agg(F.min(F.struct(-F.col("likeness"), "column_a"))["column_a"].alias("column_a"))
    return alike.filter(F.col("likeness") >= least).join(best_b, keys, "left_semi").join(best_a, keys, "left_semi")


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def search_descriptions(searches: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents ``(id, text)`` that answer each distinct ``search`` best by BM25: ``(search,
    rank, id, score)``. Scores equal to 9 decimals rank by ``id``.

    Common words are in most documents but add little. The ``k``-th best score that any one word of a
    search reaches is a lower bound for its result. Words that together stay below it can't bring in a
    document on their own: they only add to the scores of documents that a rarer word has found.
    The result is the same as if every document had been scored."""
    docs = documents.select("id", _words("text").alias("words")).filter(F.size("words") > 0)
    found = freeze(docs.select("id", F.size("words").alias("l"), F.explode("words").alias("word")).groupBy("word", "id", "l").agg(F.count("*").alias("f")))
    size = docs.agg(F.count("*").alias("docs"), F.avg(F.size("words")).alias("mean"))  # one row
    spread = found.groupBy("word").agg(F.count("*").alias("n")).join(F.broadcast(size))
    rarity = spread.select("word", "mean", F.expr("ln(1 + (docs - n + 0.5) / (n + 0.5))").alias("rarity"))
    postings = freeze(found.join(rarity, "word").select("word", "id", F.expr("rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))").alias("score")))

    best = first_rows(postings, ["word"], [F.desc("score"), F.asc("id")], k)
    bounds = best.groupBy("word").agg(F.max("score").alias("most"), F.max(F.when(F.col("rank") == k, F.col("score"))).alias("kth"))
    terms = searches.select("search").dropna().distinct().select("search", F.explode(F.array_distinct(_words("search"))).alias("word"))
    weighed = terms.join(bounds, "word").groupBy("search").agg(
        F.coalesce(F.max("kth"), F.lit(0.0)).alias("bound"), F.array_sort(F.collect_list(F.struct("most", "word"))).alias("words")
    )
    # From the least word on, the sum of what the words could add at most.
    reach = F.expr("transform(words, (w, i) -> struct(w.word AS word, aggregate(slice(words, 1, i + 1), 0D, (s, x) -> s + x.most) >= bound - 1e-8 AS finds))")
    planned = freeze(weighed.select("search", F.inline(reach)))
    candidates = planned.filter("finds").join(postings, "word").select("search", "id").distinct()
    scored = candidates.join(planned, "search").join(postings, ["word", "id"]).groupBy("search", "id").agg(F.sum("score").alias("score"))
    return first_rows(scored, ["search"], [F.round("score", 9).desc(), F.asc("id")], k).select("search", "rank", "id", "score")
