"""Find benchmark items inside training documents by size-partitioned MinHash containment.

An item leaks into a document that contains at least ``containment`` of the item's shingles (five
words, lower-cased). Items are short and documents long, so plain MinHash, which estimates
the overlap's share of the *union*, would miss them. Therefore:

* a document's shingles are first restricted to those that occur in any item, which changes no
  containment and leaves nothing of most documents;
* documents are partitioned by the size of what is left. Each partition's largest size and the
  sizes of the items bound from below the union share that a leak must have, and so fixes how many hash functions are needed
  to miss a leak with a probability under ``MISS``;
* an item that agrees with a document in one hash function's minimum is a candidate, and
  candidates are verified by exact containment of shingles.

Texts are read once for a benchmark of any size: a table of bits, one per shingle hash, tells which of
their shingles may be an item's. Only those are kept, and the items are then searched for in what is kept, in
blocks of bounded size. A shingle that the table lets through by chance matches no item.

An item with fewer than five words is one shingle of its own length. Null or empty items and
documents match nothing, and so does an empty table. Items and documents that repeat are each
reported, and other columns are of no account.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from codeshelf.session import freeze

MISS = 1e-9
MOST_FUNCTIONS = 2_048

# Characters of item text per block: with its hash minima, some 100 MB in a task.
BLOCK_CHARS = 4_000_000


# The bit table has this many 64-bit words (16 MB); a hash's first bits choose the word.
WORD_BITS = 21


def spelled(text: str, words: int) -> Iterator[str]:
    """Every shingle of ``words`` lower-cased words, joined by spaces."""
    parts = text.lower().split()
    joined, starts, at = " ".join(parts), [0], 0
    for part in parts:
        at += len(part) + 1
        starts.append(at)
    return (joined[a : b - 1] for a, b in zip(starts, starts[words:], strict=False))


def item_shingles(text: str, words: int) -> set[str]:
    """Shingles of an item, which may be shorter than ``words``."""
    width = min(words, len(text.split()))
    return set(spelled(text, width)) if width else set()


def hashes(found: list[str] | set[str]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def listed_shingles(text: str, widths: list[int], bits: np.ndarray) -> set[str]:
    """The text's shingles whose bit is set. They are spelled in slices, so a long text needs little memory."""
    found: set[str] = set()
    for width in widths:
        rest = spelled(text, width)
        while part := list(islice(rest, 50_000)):
            h = hashes(part)
            hit = bits[h >> np.uint64(64 - WORD_BITS)] >> (h & np.uint64(63)) & np.uint64(1)
            found.update(part[n] for n in np.flatnonzero(hit))
    return found


def minima(hashes: np.ndarray, functions: int) -> np.ndarray:
    """Least value of a set of 64-bit hashes under each of many random permutations."""
    rng = np.random.default_rng(7)
    factors, shifts = rng.integers(0, 1 << 64, (2, functions), np.uint64)
    out = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(hashes, len(hashes) // 1024 + 1):
        if len(part):
            mixed = part[:, None] * (factors | np.uint64(1)) + shifts
            mixed ^= mixed >> np.uint64(32)
            out = np.minimum(out, (mixed * np.uint64(0x9E3779B97F4A7C15)).min(axis=0))
    return out


class Items:
    """A block of benchmark items with their shingles and hash minima."""

    def __init__(self, texts: tuple[str, ...], words: int, containment: float):
        self.containment = containment
        self.sets = [item_shingles(t, words) for t in texts]
        self.known = frozenset().union(*self.sets)
        self.sizes = {len(s) for s in self.sets if s}
        self.needed: dict[int, int] = {}
        self.minima: dict[int, np.ndarray] = {}

    def functions(self, size: int) -> int:
        """Hash functions for documents of the size partition that ``size`` falls into."""
        most = 1 << (size - 1).bit_length()
        if most not in self.needed:
            # The fewest shingles that count, for each size of item; rounding must not add one.
            shared = [(n, max(1, math.ceil(self.containment * n - 1e-9))) for n in self.sizes]
            least_share = min((k / (n + most - k) for n, k in shared if k <= most), default=1)
            self.needed[most] = 1 if least_share >= 1 else math.ceil(math.log(MISS) / math.log1p(-least_share))
        return self.needed[most]

    def candidates(self, found: set[str]) -> list[int]:
        """Items that agree with the shingles in a minimum. A document so full of benchmark text
        that this would take over ``MOST_FUNCTIONS`` has every item as a candidate."""
        functions = self.functions(len(found))
        if functions > MOST_FUNCTIONS:
            return list(range(len(self.sets)))
        if functions not in self.minima:
            self.minima[functions] = np.array([minima(hashes(s), functions) for s in self.sets])
        return np.flatnonzero((self.minima[functions] == minima(hashes(found), functions)).any(axis=1)).tolist()

    def leaks(self, shingles: set[str]) -> list[tuple[int, float]]:
        """Position and containment of every item that a document with these shingles contains."""
        found = self.known & shingles
        if not found:
            return []
        out = []
        for n in self.candidates(found):
            if self.sets[n] and (share := len(self.sets[n] & found) / len(self.sets[n])) >= self.containment:
                out.append((n, share))
        return out


@lru_cache(maxsize=2)
def _items(texts: tuple[str, ...], words: int, containment: float) -> Items:
    return Items(texts, words, containment)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Items ``(item_id, text)`` in blocks of at most ``BLOCK_CHARS``, or one longer item."""
    block, size = [], 0
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def leaked_items(shingles: str, texts: tuple[str, ...], words: int, containment: float) -> Column:
    """Array of ``(item, containment)``, where ``item`` is a position in ``texts``."""

    @F.arrow_udf("array<struct<item: int, containment: double>>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _items(texts, words, containment)
        kind = pa.list_(pa.struct([("item", pa.int32()), ("containment", pa.float64())]))
        for column in batches:
            yield pa.array([[{"item": n, "containment": c} for n, c in items.leaks(set(s.as_py()))] for s in column], kind)

    return searched(F.col(shingles))


def bit_table(benchmark: DataFrame, words: int) -> tuple[np.ndarray, list[int]]:
    """Bits of all items' shingles, and the lengths in words that these have."""

    @F.arrow_udf("struct<width: int, hashes: array<bigint>>")
    def hashed(column: pa.Array) -> pa.Array:
        texts = [t.as_py() or "" for t in column]
        rows = [{"width": min(words, len(t.split())), "hashes": hashes(item_shingles(t, words)).view(np.int64)} for t in texts]
        return pa.array(rows, pa.struct([("width", pa.int32()), ("hashes", pa.list_(pa.int64()))]))

    each = benchmark.select(hashed("text").alias("item")).select("item.width", F.explode("item.hashes").alias("hash"))
    bit = F.expr("shiftleft(1L, cast(hash & 63 AS int))")
    merged = each.groupBy(F.shiftrightunsigned("hash", 64 - WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits"), F.collect_set("width").alias("widths"))
    found = merged.toArrow()  # at most one row per word of the table
    bits = np.zeros(1 << WORD_BITS, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits, sorted(set(found["widths"].combine_chunks().flatten().to_pylist()))


def _with_listed_shingles(docs: DataFrame, key: Column, benchmark: DataFrame, words: int) -> DataFrame:
    """``(key, shingles)`` of the documents that share a shingle with the benchmark."""
    bits, widths = bit_table(benchmark, words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(listed_shingles(t.as_py() or "", widths, bits)) for t in batch.column(1)]
            shares = pa.array([bool(f) for f in found], pa.bool_())
            columns = [batch.column(0).filter(shares), pa.array([f for f in found if f], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "shingles"])

    rows = docs.select(key.alias("key"), "text")
    return freeze(rows.mapInArrow(search, T.StructType([rows.schema["key"], T.StructField("shingles", T.ArrayType(T.StringType()))])))


def _leaks(docs: DataFrame, key: Column, benchmark: DataFrame, words: int, containment: float) -> DataFrame:
    """``(key, item_id, containment)``. Each block's leaks are written before the next block is fetched, so the
    driver holds one block."""
    spark, id_type = docs.sparkSession, benchmark.schema["item_id"].dataType.simpleString()
    shared, found = _with_listed_shingles(docs, key, benchmark, words), []
    for block in _blocks(benchmark):
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"item int, item_id {id_type}")
        hits = shared.select("key", F.explode(leaked_items("shingles", tuple(t for _, t in block), words, containment)).alias("hit"))
        found.append(freeze(hits.select("key", "hit.*").join(F.broadcast(names), "item").select("key", "item_id", "containment")))
    return reduce(DataFrame.unionByName, found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id, item_id, containment``."""
    return _leaks(docs, F.col("doc_id"), benchmark, words, containment).withColumnRenamed("key", "doc_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    digest = F.sha2("text", 256)
    leaked = freeze(_leaks(docs, digest, benchmark, words, containment).select("key").distinct())
    return docs.join(leaked, F.sha2(docs["text"], 256) == leaked["key"], "left_anti")
