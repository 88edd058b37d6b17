"""Connected components of grouped undirected graphs, and the ends of chains of links.

Components are found by repeated graph contraction. Each level hooks every vertex that still has edges onto the neighbour (or itself) with the
smallest pseudo-random priority -- a hash of its id and the level -- found by a ``min``
aggregation that combines map-side, so a hub vertex with millions of edges is not one task's
work. Edges are then rewritten between the hooked-onto vertices, self-loops and repeats dropped.
With fresh random priorities at every level a constant share of the vertices disappears per level
in expectation, so the edge set shrinks geometrically and the total work stays close to one
pass over the edges. At least the vertex with the largest priority of every component is
absorbed at each level, so the levels end. A vertex's label is the end of its chain of hooks, which
is followed from the last and smallest level back to the first.

Every level's hooks and edges are written to the shared folder and read back. A lost executor then
costs at most one level, and the planner knows their true size: estimates carried from level to
level would multiply until planning takes longer than the work itself. Once few edges are left, one task
joins their ends, as many more levels would cost time but hardly any work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.session import freeze

# Edges (each in both directions) that one task joins at the end.
FEW_EDGES = 10_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(v, p)``: every end of the edges ``(a, b)`` with one vertex of its component."""
    above: dict[int, int] = {}

    def root(v: int) -> int:
        while above.setdefault(v, v) != v:
            above[v] = v = above[above[v]]
        return v

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            above[root(a)] = root(b)
    yield pa.RecordBatch.from_arrays([pa.array(above, pa.int64()), pa.array(map(root, list(above)), pa.int64())], ["v", "p"])


def label_components(edges: DataFrame) -> DataFrame:
    """``(v, label)`` with one label per component, for edges ``(a, b)`` between long ids. The
    label is the id of one vertex of the component. Vertices only in self-loops are left out."""
    apart = edges.filter("a != b")
    both = apart.select("a", "b").union(apart.select("b", "a"))
    edges = freeze(both.distinct())
    levels: list[DataFrame] = []
    while left := edges.count():
        if left <= FEW_EDGES:
            levels.append(freeze(edges.coalesce(1).mapInArrow(_joined, "v long, p long")))
            break
        level = F.lit(len(levels))

        def priority(c: str, level: F.Column = level) -> F.Column:
            return F.struct(F.xxhash64(F.col(c), level).alias("h"), F.col(c).alias("id"))

        best = edges.groupBy("a").agg(F.min(priority("b")).alias("m"))
        hooks = freeze(best.select(F.col("a").alias("v"), F.least(priority("a"), F.col("m")).getField("id").alias("p")))
        levels.append(hooks)
        to_a = hooks.select(F.col("v").alias("a"), F.col("p").alias("pa"))
        to_b = hooks.select(F.col("v").alias("b"), F.col("p").alias("pb"))
        edges = freeze(
            edges.join(to_a, "a").join(to_b, "b")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct()
        )
    if not levels:
        return edges.select(F.col("a").alias("v"), F.col("b").alias("label"))
    labels = levels.pop().withColumnRenamed("p", "label")
    for hooks in reversed(levels):
        ends = labels.select(F.col("v").alias("p"), "label")
        labels = freeze(hooks.join(ends, "p", "left").select("v", F.coalesce("label", "p").alias("label")))
    return labels


def connected_components(edges: DataFrame, group_cols: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of every group's graph with the least vertex of its component.

    ``edges`` holds ``(*group_cols, src, dst)``. A null end names no vertex: the other end is still
    one. Returns ``(*group_cols, vertex, component)``."""
    g = group_cols
    # A pair of codes often repeats; every further step works on distinct pairs.
    e = freeze(edges.select(*g, F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    names = e.select(*g, F.col("a").alias("name")).unionByName(e.select(*g, F.col("b").alias("name")))
    # Unique 64-bit numbers keep every later shuffle down to pairs of longs, and since edges never
    # cross groups the iteration needs no group columns. The written table fixes the numbering.
    vertices = freeze(names.filter("name IS NOT NULL").distinct().withColumn("v", F.monotonically_increasing_id()))
    ids_a = vertices.select(*g, F.col("name").alias("a"), F.col("v").alias("va"))
    ids_b = vertices.select(*g, F.col("name").alias("b"), F.col("v").alias("vb"))
    pairs = e.join(ids_a, [*g, "a"]).join(ids_b, [*g, "b"])
    labels = label_components(pairs.select(F.col("va").alias("a"), F.col("vb").alias("b")))
    named = vertices.join(labels, "v", "left").withColumn("label", F.coalesce("label", "v"))
    least = named.groupBy("label").agg(F.min("name").alias("component"))
    return named.join(least, "label").select(*g, F.col("name").alias("vertex"), "component")


def follow_links(links: DataFrame) -> DataFrame:
    """Where the links ``(v, next)``, at most one per ``v``, end: ``(v, last, steps)``. A column ``steps``
    of ``links`` says what a link adds to the steps, by default 1.

    In each round every vertex takes over what its target has reached (pointer doubling), so a chain
    of n links takes about log2(n) rounds. Fails if links form a cycle, as they then end nowhere."""
    step = F.col("steps") if "steps" in links.columns else F.lit(1)
    ends = freeze(links.select("v", F.col("next").alias("last"), step.cast("long").alias("steps")))
    for _ in range(ends.count().bit_length() + 1):
        reached = ends.select(F.col("v").alias("last"), F.col("last").alias("further"), F.col("steps").alias("more"))
        ends = freeze(
            ends.join(reached, "last", "left").select(
                "v", F.coalesce("further", "last").alias("last"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.col("further").isNotNull().alias("moved"),
            )
        )
        if ends.filter("moved").isEmpty():
            return ends.drop("moved")
    raise ValueError("the links form a cycle")
