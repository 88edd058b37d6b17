"""Exact Jaccard set-similarity joins with prefix filtering.

The tokens of each group are ordered from rarest to most frequent. Two sets of n and m tokens with a
Jaccard similarity of at least ``t`` share at least o = t / (1 + t) * (n + m) tokens, rounded up. Their
first k shared tokens then lie among the first n - o + k tokens of the one and the first m - o + k of the
other. Sets are joined on these:

* Where either set has at most one token of its own, on the first four shared tokens together, separately
  for each two sizes. There are at most five ways to choose them.
* Elsewhere on the first shared token. A set is then sent once for each token that may be the first,
  whatever the sizes of the sets it meets.

Different sets of sizes that leave no room for a difference never meet. What meets is compared at
once, so that only similar pairs are shuffled. Nothing is sampled or capped: the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.session import cut_lineage, freeze


# Shared tokens on which sets that hardly differ are joined.
SHARED_TOKENS = 4


def _keyed(side: DataFrame, group: str) -> DataFrame:
    """The records that have tokens, with a short key of their token set."""
    tokens = F.array_sort("tokens")
    key = F.substring(F.unhex(F.sha2(F.to_json(tokens), 256)), 1, 16)
    return side.filter(F.size("tokens") > 0).select(group, "id", tokens.alias("tokens"), key.alias("key"))


def _by_rarity(sets: DataFrame, group: str) -> DataFrame:
    """The sets with their tokens as numbers that grow with a token's frequency, in order (``ordered``)."""
    marks = [c for c in sets.columns if c != "tokens"]
    tokens = sets.select(*marks, F.explode("tokens").alias("token"))
    counts = tokens.groupBy(group, "token").agg(F.count("*").alias("freq"))
    numbers = freeze(counts.orderBy("freq", group, "token").select(group, "token", F.monotonically_increasing_id().alias("number")))
    return tokens.join(numbers, [group, "token"]).groupBy(*marks).agg(F.array_sort(F.collect_list("number")).alias("ordered"))


def _least_shared(size: F.Column, other: F.Column, threshold: float) -> F.Column:
    return F.ceil(F.lit(threshold / (1 + threshold)) * (size + other) - 1e-9).cast("int")


def _signatures(sets: DataFrame, group: str, threshold: float, side: str, other: str, name: str = "key") -> DataFrame:
    """Each set once for every choice of tokens that it and a similar set may share first, with the place
    ``at`` of the first. ``bits`` marks its tokens."""
    size, bits = F.size("ordered"), F.expr("aggregate(ordered, 0L, (found, t) -> found | shiftleft(1L, CAST(pmod(xxhash64(t), 64) AS INT)))")
    sizes = F.sequence(F.ceil(F.lit(threshold) * size - 1e-9).cast("int"), F.floor(size / F.lit(threshold) + 1e-9).cast("int"))

    def shared(partner: F.Column) -> F.Column:
        return _least_shared(F.col("size"), partner, threshold)

    def close(partner: F.Column) -> F.Column:
        return F.greatest("size", partner) - shared(partner) <= 1

    sized = sets.select(group, F.col(name).alias("key"), "ordered", size.alias("size"), bits.alias("bits"), sizes.alias("partners"))
    possible = F.filter("partners", lambda m: shared(m) <= F.least("size", m) - (F.col("size") == m).cast("int"))
    sized = sized.withColumn("partners", possible)
    own = [group, *(F.col(c).alias(f"{c}_{side}") for c in ("key", "ordered", "size", "bits"))]

    # The smallest partner leaves the most tokens that may come before the first shared one.
    smallest = F.array_min(F.filter("partners", lambda m: ~close(m)))
    apart = sized.select(*own, F.posexplode(F.slice("ordered", 1, F.col("size") - shared(smallest) + 1)).alias(f"at_{side}", "choice"))

    near = sized.withColumn(f"size_{other}", F.explode(F.filter("partners", close)))
    needed = shared(F.col(f"size_{other}"))
    spare = F.col("size") - needed
    first = F.slice("ordered", 1, spare + F.least(F.lit(SHARED_TOKENS), needed))
    without_one = F.transform(F.sequence(F.lit(0), F.size(first) - 1), lambda i: F.filter(first, lambda _, at: at != i))
    choices = F.explode(F.when(spare == 0, F.array(first)).otherwise(without_one))
    near = near.select(*own, F.lit(0).alias(f"at_{side}"), f"size_{other}", choices.alias("choice"))
    return apart.unionByName(near.withColumn("choice", F.xxhash64("choice", "size_a", "size_b")).drop(f"size_{other}"))


def _similar_sets(sets: DataFrame, group: str, threshold: float, itself: bool, name_b: str = "key") -> DataFrame:
    """Similar pairs of different sets, ``(group, key_a, key_b, sim)``, some of them repeatedly. Those of a
    self-join come in one order only."""
    ordered = freeze(_by_rarity(sets, group))
    one = _signatures(ordered.filter("in_a"), group, threshold, "a", "b")
    two = _signatures(ordered.filter("in_b"), group, threshold, "b", "a", name_b)
    least = _least_shared(F.col("size_a"), F.col("size_b"), threshold)
    shared = F.size(F.array_intersect("ordered_a", "ordered_b"))
    # Places and marks rule out most pairs before their tokens are compared.
    hopeful = F.least(F.expr("size_a - at_a"), F.expr("size_b - at_b"), F.expr("size_a - bit_count(bits_a & ~bits_b)"), F.expr("size_b - bit_count(bits_b & ~bits_a)")) >= least
    once = F.expr("size_a < size_b OR size_a = size_b AND key_a < key_b") if itself else (F.col("size_a") != F.col("size_b")) | (shared < F.col("size_a"))
    # Either side has far more rows than the table of sets that the planner judges it by.
    met = one.join(two.hint("merge"), [group, "choice"]).filter(hopeful & once & (shared >= least))
    return met.select(group, "key_a", "key_b", (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("sim"))


def _check(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")


def similar_pairs(
    left: DataFrame, right: DataFrame | None, threshold: float, group: str = "g"
) -> DataFrame:
    """Pairs of records whose token sets have Jaccard similarity >= ``threshold``.

    ``left`` (and ``right`` for a join of two sides) hold ``(group, id, tokens)`` with
    ``tokens`` a non-empty array of distinct strings. With ``right`` None the join is a
    self-join returning pairs with ``id_a < id_b``; otherwise pairs are (left, right).
    Output: ``(group, id_a, id_b, sim)``.

    Records with the same tokens are compared as one set and told apart only in the output."""
    _check(threshold)
    a, b = (_keyed(side, group) for side in (left, left if right is None else right))
    both = a.withColumn("in_a", F.lit(True)).unionByName(b.withColumn("in_b", F.lit(True)), allowMissingColumns=True)
    sets = cut_lineage(both.groupBy(group, "key").agg(
        F.first("tokens").alias("tokens"), F.count("in_a").cast("boolean").alias("in_a"), F.count("in_b").cast("boolean").alias("in_b")
    ))
    scored = _similar_sets(sets, group, threshold, right is None).distinct()
    if right is None:
        scored = scored.unionByName(scored.select(group, F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"), "sim"))
    equal = sets.filter("in_a AND in_b").select(group, F.col("key").alias("key_a"), F.col("key").alias("key_b"), F.lit(1.0).alias("sim"))
    ids_a, ids_b = (side.select(group, F.col("key").alias(f"key_{s}"), F.col("id").alias(f"id_{s}")) for s, side in (("a", a), ("b", b)))
    pairs = scored.unionByName(equal).join(ids_a, [group, "key_a"]).join(ids_b, [group, "key_b"])
    return (pairs.filter("id_a < id_b") if right is None else pairs).select(group, "id_a", "id_b", "sim")


def most_similar(left: DataFrame, right: DataFrame, threshold: float, group: str = "g") -> DataFrame:
    """For each record of ``left`` the record of ``right`` with the most similar tokens, of equals the one
    with the least id, if their similarity is at least ``threshold``: ``(group, id_a, id_b, sim)``.

    Takes the same input as ``similar_pairs``. Each task keeps only the best match of a set, so the
    similar pairs, which may be many times the records, are never shuffled."""
    _check(threshold)
    a, b = (_keyed(side, group) for side in (left, right))
    both = a.drop("id").withColumn("in_a", F.lit(True)).unionByName(b.withColumn("in_b", F.lit(True)), allowMissingColumns=True)
    sets = cut_lineage(both.groupBy(group, "key").agg(
        F.first("tokens").alias("tokens"), F.count("in_a").cast("boolean").alias("in_a"), F.count("in_b").cast("boolean").alias("in_b"), F.min("id").alias("least")
    ))
    equal = sets.filter("in_a AND in_b").select(group, F.col("key").alias("key_a"), F.col("least").alias("key_b"), F.lit(1.0).alias("sim"))
    pairs = _similar_sets(sets, group, threshold, False, "least").unionByName(equal)
    best = pairs.groupBy(group, "key_a").agg(F.min(F.struct((-F.col("sim")).alias("less"), F.col("key_b").alias("id_b"))).alias("best"))
    matched = a.select(group, F.col("key").alias("key_a"), F.col("id").alias("id_a")).join(best, [group, "key_a"])
    return matched.select(group, "id_a", "best.id_b", (-F.col("best.less")).alias("sim"))
