"""Exact copies by sorting contents.

Texts are equal when they are identical once every run of ASCII white space is one space. All
texts are sorted across the cluster: splitters sampled from short keys (first characters, hash,
id) deal them into ranges, each range is sorted on disk if need be, and equal texts end up next
to each other, where whole texts are compared neighbour by neighbour. The id is part of the
key, so a text with very many copies spreads over several ranges. Only the first and last
runs of a range can continue in another one; these few are joined by their SHA-256.

Null counts as the empty text. Of equal texts the smallest ``doc_id`` stays; a row without one
stays only if no copy has one. Of repeated rows one stays. An empty table gives no rows. Other
columns are neither read nor changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.rows import drop_rejected
from codeshelf.session import cut_lineage

# Characters of a text that the sampled splitters see; whole texts would fill the Spark driver.
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group the sorted rows ``(doc_id, hash, text)`` of one range into runs of equal texts."""
    first = hash_now = text = None
    ids: list = []
    waiting: list = []  # finished runs whose hash may still turn out to be the range's last

    def rows(runs: list, edge: bool) -> pa.RecordBatch:
        out = []
        for digest, members in runs:
            out += [(i, digest, members[0], len(members), n == 0, edge) for n, i in enumerate(members)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    ready: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        doc_ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        texts = batch.column(2)
        same = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_pylist()
        for n, doc_id in enumerate(doc_ids):
            if n == 0 and texts[0].as_py() == text or n and same[n - 1]:
                ids.append(doc_id)
                continue
            if text is not None:
                waiting.append((hashlib.sha256(text.encode()).digest(), ids))
                if hashes[n] != hash_now:
                    if hash_now == first:
                        yield rows(waiting, True)
                    else:
                        ready += waiting
                    waiting = []
            first = hashes[n] if text is None else first
            text, hash_now, ids = texts[n].as_py(), hashes[n], [doc_id]
        if ready:
            yield rows(ready, False)
            ready = []
    if text is not None:
        yield rows([*waiting, (hashlib.sha256(text.encode()).digest(), ids)], True)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("hash"), "text", F.left("text", F.lit(SPLITTER_CHARS)).alias("head"))
    by_id = F.col("doc_id").asc_nulls_last()
    ranges = rows.repartitionByRange("head", "hash", by_id).sortWithinPartitions("head", "hash", "text", by_id).drop("head")

    layout = f"doc_id {id_type}, digest binary, keep_id {id_type}, group_size bigint, first boolean, edge boolean"
    arrow_id = pa.string() if id_type == "string" else {"int": pa.int32(), "bigint": pa.int64()}[id_type]
    schema = pa.schema([("doc_id", arrow_id), ("digest", pa.binary()), ("keep_id", arrow_id), ("group_size", pa.int64()), ("first", pa.bool_()), ("edge", pa.bool_())])
    runs = cut_lineage(ranges.mapInArrow(lambda batches: _runs(batches, schema), layout))

    # At most a few runs per range, so this stays small at any size.
    across = runs.filter("edge AND first").groupBy("digest").agg(F.min("keep_id").alias("least"), F.sum("group_size").alias("total"))
    merged = runs.join(F.broadcast(across), "digest", "left")
    keep_id = F.when(F.col("edge"), F.col("least")).otherwise(F.col("keep_id"))
    return merged.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(F.col("edge"), F.col("total")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    found = exact_copies(docs).withColumnRenamed("text_sha256", "content")
    gone = found.groupBy("doc_id", "content").agg(F.max("kept").alias("stays")).filter("NOT stays")
    return drop_rejected(docs, F.sha2(normalised(F.col("text")), 256), gone)
