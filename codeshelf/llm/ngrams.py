"""Hashed character n-gram features of whole texts, and their statistics over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.operators.ranking import first_rows

Features = Callable[[str], np.ndarray]


def gram_counts(text: str, size: int, longest: int = 3) -> np.ndarray:
    """Counts of all character 1- to ``longest``-grams, hashed to ``size`` (a power of two)."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts, grams, shift = np.zeros(size), chars + np.uint32(1), np.uint32(32 - size.bit_length() + 1)
    for n in range(1, longest + 1):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
        if len(grams):
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> shift, minlength=size)
    return counts


def document_frequencies(docs: DataFrame, features: Features, size: int) -> tuple[np.ndarray, int]:
    """In how many of all documents each feature occurs, and how many documents there are."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[:size] += features(text.as_py() or "") > 0
            rows += batch.num_rows
        seen[size] = rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "documents"])

    out = np.zeros(size + 1, np.int64)
    parts = docs.select("text").mapInArrow(counted, "feature bigint, documents bigint")
    for feature, n in parts.groupBy("feature").agg(F.sum("documents")).collect():  # at most size + 1 rows
        out[feature] = n
    return out[:size], int(out[size])


def rarity(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed inverse document frequency."""
    return np.log((1 + documents) / (1 + frequencies)).astype(np.float32) + np.float32(0.1)


def weighted(counts: np.ndarray, idf: np.ndarray, dampen: Callable = np.log1p) -> np.ndarray:
    """TF-IDF vectors of unit length (zero for texts without features), from rows of counts."""
    out = dampen(counts).astype(np.float32) * idf
    return out / np.maximum(np.linalg.norm(out, axis=-1, keepdims=True), 1e-12)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most: int, features: Features) -> tuple[np.ndarray, list]:
    """Feature counts and labels of a bounded sample of ``labels`` ``(doc_id, label)``.

    Up to ``per_label`` documents of each label, ``most`` in all, are chosen by a hash of their id,
    taking turns between labels. Only their ids are broadcast and only their fixed-size
    feature counts reach the Spark driver, never their texts."""
    usable = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    ranked = first_rows(usable, ["label"], [F.xxhash64("doc_id"), F.asc("doc_id")], per_label, "turn")
    chosen = ranked.orderBy("turn", "label").limit(most).select("doc_id", "label")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.minimum(features(t.as_py() or ""), 60_000).astype(np.uint16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "counts"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    layout = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("doc_id", "label"))
    got = sorted(rows.mapInArrow(counted, f"{layout}, counts binary").collect())
    if not got:
        return np.zeros((0, 0), np.uint16), []
    return np.array([np.frombuffer(r.counts, np.uint16) for r in got]), [r.label for r in got]
