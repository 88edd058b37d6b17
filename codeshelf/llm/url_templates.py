"""Accept or reject URLs by rules and, where none fits, by their host's path templates.

Rules such as ``example.org/es/`` hold for a host and its subdomains and for paths that start as
they do; the longest fitting rule decides. All other URLs are judged by a tree of templates per host:

1. From the host downwards, a path segment becomes the wildcard ``*`` if it looks like an identifier (it
   holds a digit) or if few of the URLs of its own parent branch have it. A branch therefore has at
   most about ``1 / rare`` children. Segments below ``DEPTH`` levels don't part branches.
2. URLs that rules or the caller have labelled count as good or bad examples of the branches they are
   in. Sibling branches are merged as long as their shares of good examples don't differ significantly.
3. A branch's purity is its merged share of good examples, smoothed towards its parent's purity; that of
   a host is smoothed towards all labelled URLs. Branches without examples have their parent's.
4. A URL is rejected when the purity of its last branch is low.

URLs are first counted by host and shape, so that even a host with a third of all URLs takes few rows
into the tree. Null URLs and those without ``://`` have an empty host and path.
Without labels everything is allowed that no rule blocks.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.joins import look_up
from codeshelf.session import freeze

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILDCARD = "*"
DEPTH = 4  # levels of the tree below the host


class Rule(NamedTuple):
    """``prefix`` is a host followed by the start of a path, such as ``example.org/es/``."""

    verdict: str
    prefix: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit("")) for n in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def fits(host: Column, path: Column, rule: Rule) -> Column:
    name, slash, rest = rule.prefix.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct, or null."""
    by_length = sorted(rules, key=lambda r: -len(r.prefix))
    found = [F.when(fits(host, path, r), F.struct(F.lit(r.prefix).alias("prefix"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    return F.coalesce(*found, F.lit(None).cast("struct<prefix: string, verdict: string>"))


def shape(path: Column) -> Column:
    """The path's segments with identifiers as wildcards."""
    return F.transform(F.split(path, "/"), lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))


def template_tree(urls: DataFrame, rare: float) -> DataFrame:
    """Each ``host`` and ``shape`` of ``urls`` ``(host, shape, good)`` with its examples (``good, labelled``)
    and its ``branches``: the templates from the host down to its own."""
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("urls"), F.count_if("good").alias("good"), F.count("good").alias("labelled"))
    tree = freeze(shapes.withColumn("branches", F.array(F.lit(""))))
    for level in range(1, DEPTH + 1):
        placed = tree.select("*", F.element_at("branches", -1).alias("parent"), F.get("shape", F.lit(level)).alias("segment"))
        below = placed.filter("segment IS NOT NULL")
        values = below.groupBy("host", "parent", "segment").agg(F.sum("urls").alias("n"))
        totals = values.groupBy("host", "parent").agg(F.sum("n").alias("total"))
        common = look_up(values, totals, ["host", "parent"], ["segment"]).filter(F.col("n") >= rare * F.col("total")).select("host", "parent", "segment", F.col("segment").alias("kept"))
        named = F.concat("parent", F.lit("/"), F.coalesce("kept", F.lit(WILDCARD)))
        grown = F.when(F.col("segment").isNull(), F.col("branches")).otherwise(F.concat("branches", F.array(named)))
        tree = freeze(placed.join(common, ["host", "parent", "segment"], "left").select("host", "shape", "urls", "good", "labelled", grown.alias("branches")))
    return tree


def merged_siblings(z: float) -> Column:
    """Merge the array ``siblings`` of ``(share, branch, good, labelled)``, sorted by share: each joins the
    group before it unless their shares differ by more than ``z`` standard errors."""
    return F.expr(f"""aggregate(siblings, CAST(array() AS array<struct<good: bigint, labelled: bigint, branches: array<string>>>), (groups, s) ->
        CASE WHEN size(groups) > 0 AND s.share - groups[size(groups) - 1].good / groups[size(groups) - 1].labelled <= {z} * sqrt(
            (groups[size(groups) - 1].good + s.good) / (groups[size(groups) - 1].labelled + s.labelled)
            * (1 - (groups[size(groups) - 1].good + s.good) / (groups[size(groups) - 1].labelled + s.labelled))
            * (1 / groups[size(groups) - 1].labelled + 1 / s.labelled))
        THEN concat(slice(groups, 1, size(groups) - 1), array(named_struct('good', groups[size(groups) - 1].good + s.good,
            'labelled', groups[size(groups) - 1].labelled + s.labelled, 'branches', concat(groups[size(groups) - 1].branches, array(s.branch)))))
        ELSE concat(groups, array(named_struct('good', s.good, 'labelled', s.labelled, 'branches', array(s.branch)))) END)""")


def template_purity(urls: DataFrame, rare: float = 0.01, strength: float = 5.0, z: float = 1.96) -> DataFrame:
    """Purity of each ``host`` and ``shape`` of ``urls`` ``(host, shape, good)``, where ``good`` is
    true, false, or null if not labelled. Returns ``host, shape, template, purity``. ``strength`` is how
    many examples the parent's purity weighs as much as."""
    tree = template_tree(urls, rare)
    branches = tree.select("host", "good", "labelled", F.posexplode("branches").alias("level", "branch"), "branches")
    parent = F.when(F.col("level") > 0, F.get("branches", F.col("level") - 1))
    nodes = freeze(branches.groupBy("level", "host", parent.alias("parent"), "branch").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")))

    hosts = nodes.filter("level = 0")
    prior = hosts.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("labelled")), F.lit(1.0)).alias("prior")).first().prior
    judged = [freeze(hosts.select("host", "branch", ((F.col("good") + strength * prior) / (F.col("labelled") + strength)).alias("purity")))]
    for level in range(1, DEPTH + 1):
        above = judged[-1].select("host", F.col("branch").alias("parent"), F.col("purity").alias("above"))
        here = nodes.filter(F.col("level") == level).join(above, ["host", "parent"])
        sibling = F.struct((F.col("good") / F.col("labelled")).alias("share"), "branch", "good", "labelled")
        families = here.filter("labelled > 0").groupBy("host", "parent", "above").agg(F.array_sort(F.collect_list(sibling)).alias("siblings"))
        groups = families.select("host", "above", F.inline(merged_siblings(z)))
        purity = (F.col("good") + strength * F.col("above")) / (F.col("labelled") + strength)
        known = groups.select("host", purity.alias("purity"), F.explode("branches").alias("branch"))
        unknown = here.filter("labelled = 0").select("host", F.col("above").alias("purity"), "branch")
        judged.append(freeze(known.union(unknown).select("host", "branch", "purity")))
    last = tree.select("host", "shape", F.element_at("branches", -1).alias("branch"))
    return last.join(reduce(DataFrame.union, judged), ["host", "branch"]).select("host", "shape", F.col("branch").alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: list[Rule], least_purity: float = 0.25, good: Column | None = None) -> DataFrame:
    """Add ``host, path, rule, verdict, template`` and ``purity`` to ``page_id`` and ``url``.

    ``good`` labels URLs (true, false or null); by default the verdicts of ``rules`` do."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"), *([good.alias("label")] if good is not None else []))
    ruled = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", shape(F.col("path")))
    label = F.col("label") if good is not None else F.col("found.verdict") == "allow"
    purity = template_purity(ruled.select("host", "shape", label.alias("good")))
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") < least_purity, "block").otherwise("allow"))
    judged = ruled.join(purity, ["host", "shape"], "left")
    return judged.select("page_id", "url", "host", "path", F.col("found.prefix").alias("rule"), verdict.alias("verdict"), "template", "purity")
