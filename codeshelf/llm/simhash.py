"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it set. Documents are linked when their fingerprints differ in few bits, and linked
documents form groups.

Distinct fingerprints are searched with BK-trees: a node's children are keyed by their Hamming
distance to it, and a search follows only edges within the radius of its own distance. The trees
are shards. Cutting 64 bits into ``blocks`` blocks, two fingerprints at most ``radius`` bits
apart agree in at least ``blocks - radius`` whole blocks, so a tree per value of every choice of
that many blocks misses no link, and a fingerprint visits only those few trees. A shard beyond
``tree_size`` is split into several trees, each sent to all of the shard's fingerprints. Raise
``blocks`` for corpora of many billions of documents: shards then shrink by powers of two.

Within a tree only links that join two groups are given out, so a dense cluster yields as many
links as it has members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.rows import drop_rejected
from codeshelf.llm.tokens import utf8
from codeshelf.operators.graph import label_components
from codeshelf.session import cut_lineage

TREE_SIZE = 20_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: ASCII letters lower-cased, words between ASCII white
    space, shingles hashed by XXH64 with seed 42, repeats counted. Fewer words make one shingle;
    no words give zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts[:count], starts[width:], strict=True)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, count // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """SimHash (long) of each whole text; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return hashed(text)


class BKTree:
    """Fingerprints by Hamming distance, with the groups that their links form."""

    def __init__(self, radius: int):
        self.radius, self.values, self.children, self.group = radius, [], [], []

    def near(self, value: int) -> list[int]:
        """Nodes within the radius."""
        found, todo, radius = [], [0] if self.values else [], self.radius
        while todo:
            at = todo.pop()
            far = (self.values[at] ^ value).bit_count()
            if far <= radius:
                found.append(at)
            for edge, child in self.children[at].items():
                if -radius <= edge - far <= radius:
                    todo.append(child)
        return found

    def root(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = node = self.group[self.group[node]]
        return node

    def groups_near(self, value: int) -> list[int]:
        """One node of every group that has a member within the radius."""
        return list({self.root(node) for node in self.near(value)})

    def add(self, value: int) -> list[int]:
        """Insert a value; returns one node of each group that it joins."""
        joined, new = self.groups_near(value), len(self.values)
        self.values.append(value)
        self.children.append({})
        self.group.append(new)
        for node in joined:
            self.group[node] = new
        at = 0
        while new:
            edge = (self.values[at] ^ value).bit_count()
            child = self.children[at].setdefault(edge, new)
            if child == new:
                break
            at = child
        return joined


def _masks(radius: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` blocks."""
    cuts = [64 * b // blocks for b in range(blocks + 1)]
    spans = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(spans, blocks - radius)]


def near_fingerprints(distinct: DataFrame, radius: int = 3, blocks: int = 4, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within ``radius``
    bits of each other, directly or through others."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _masks(radius, blocks)]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    keyed = distinct.select("fingerprint", shards.alias("s")).select("fingerprint", "s.*")
    large = keyed.groupBy("choice", "bits").count().filter(F.col("count") > tree_size)
    large = large.select("choice", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    # Each large shard has over tree_size members, so there are few of them.
    keyed = keyed.join(F.broadcast(large), ["choice", "bits"], "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    sent = keyed.withColumn("own", own).withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    sent = sent.select("choice", "bits", "tree", (F.col("own") != F.col("tree")).alias("visits"), "fingerprint")
    order = ["choice", "bits", "tree"]
    dealt = sent.repartition(*order).sortWithinPartitions(*order, "visits", "fingerprint")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, key = BKTree(radius), None
        for batch in batches:
            links = []
            for *now, visits, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key:
                    tree, key = BKTree(radius), now
                value &= (1 << 64) - 1
                links += [(value, tree.values[n]) for n in (tree.groups_near(value) if visits else tree.add(value))]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return dealt.mapInArrow(searched, "a bigint, b bigint")


def content_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def _linked(docs: DataFrame, shingle_words: int, radius: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint, text_md5`` of each document, and for each distinct ``fingerprint`` its
    ``least`` doc_id and the ``label`` of its group."""
    marked = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint"), content_key(F.col("text")).alias("text_md5")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = label_components(near_fingerprints(distinct, radius, blocks))
    return marked, distinct.join(groups, distinct["fingerprint"] == groups["v"], "left").select("fingerprint", "least", F.coalesce("label", "fingerprint").alias("label"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, blocks: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, its own included; ``text_md5`` identifies the text.

    Null and empty texts have fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` take part; their ``component_id`` is null only if no linked row has an id."""
    marked, named = _linked(docs, shingle_words, radius, blocks)
    smallest = named.groupBy("label").agg(F.min("least").alias("component_id"))
    component = named.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_md5")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``, with all its columns.
    Rows without a ``doc_id`` go if a linked row has one; else that with the smallest MD5 stays."""
    marked, named = _linked(docs, shingle_words, radius, blocks=4)
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_md5")
    first = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).join(named, "fingerprint")
    kept = first.groupBy("label").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_md5").alias("kept_md5"))
    rejected = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_md5") == F.col("kept_md5")), "left_anti")
    return drop_rejected(docs, content_key(F.col("text")), rejected.select("doc_id", F.col("text_md5").alias("content")))
