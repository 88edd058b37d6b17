"""Pack documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, which is what attention within documents costs). A piece goes only where it fits
under all three. Among those places ``rule="norm"`` takes the one with the least weighted norm of
what would be left over, and ``rule="dot"`` the one whose leftovers point most in the
piece's direction (largest weighted dot product).

Texts are tokenized once, next to their scan. Only piece descriptions (a few dozen bytes) are
shuffled, and each task packs its own share in groups of ``GROUP`` pieces, longest first, so
memory stays bounded at any size. A task leaves at most a few sequences part-filled.

Null and empty texts hold the end token alone. Repeated rows are packed as often as they occur.
An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.tokens import utf8, word_ids

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"

# Pieces sorted and placed together, and part-filled sequences carried to the next group.
GROUP = 16_384
CARRIED = 1_024


def token_pieces(text: Column, definition: str, max_tokens: int, end_id: int) -> Column:
    """Tokenize, append ``end_id``, and cut only documents longer than ``max_tokens``."""

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, end = word_ids(definition), np.array([end_id], "<u4").tobytes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for texts in batches:
            rows = []
            for t in utf8(texts):
                ids = words.encode(t) + end
                parts = [(a, ids[4 * a : 4 * (a + max_tokens)]) for a in range(0, len(ids) // 4, max_tokens)]
                rows.append([{"start": a, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for a, p in parts])
            yield pa.array(rows, kind)

    return cut(text)


class Sequences:
    """Open sequences with what is left of each capacity."""

    def __init__(self, capacities: tuple[int, int, int], weights: tuple[float, float, float], rule: str):
        self.capacities = np.array(capacities, float)
        self.scale = np.array(weights) / self.capacities**2
        self.by_norm = rule == "norm"
        self.left = np.empty((3, 0))
        self.number = np.empty(0, np.int64)
        self.opened = 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each piece; ``lengths`` in falling order."""
        most, n = int(self.capacities[0]), self.number.size
        left = np.hstack([self.left, np.empty((3, lengths.size))])
        number = np.concatenate([self.number, np.empty(lengths.size, np.int64)])
        chosen, offsets = np.empty(lengths.size, np.int64), np.empty(lengths.size, np.int64)
        for i, length in enumerate(lengths.tolist()):
            need = np.array((length, 1.0, float(length) ** 2))
            if (need > self.capacities).any():
                raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
            at = -1
            if length < most and n:
                room = left[:, :n]
                fits = np.flatnonzero((room[0] >= length) & (room[1] >= 1) & (room[2] >= need[2]))
                if fits.size:
                    if self.by_norm:
                        worth = -(self.scale @ (room[:, fits] - need[:, None]) ** 2)
                    else:
                        worth = (self.scale * need) @ room[:, fits]
                    at = int(fits[worth.argmax()])
            if at < 0:
                at, n = n, n + 1
                left[:, at], number[at] = self.capacities, self.opened
                self.opened += 1
            chosen[i], offsets[i] = number[at], most - left[0, at]
            left[:, at] -= need
            if left[:, at].min() < 1:  # full: the last open sequence takes its place
                n -= 1
                left[:, at], number[at] = left[:, n], number[n]
        emptiest = np.argsort(-left[0, :n], kind="stable")[:CARRIED]
        self.left, self.number = left[:, emptiest].copy(), number[emptiest].copy()
        return chosen, offsets


def pack(
    pieces: DataFrame,
    max_tokens: int,
    max_documents: int,
    max_attention: int,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` and a ``doc_id``.

    Columns of those two names are replaced. Ids are unique but not consecutive."""
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule {rule!r}")
    pieces = pieces.drop("sequence_id", "offset")
    order = F.xxhash64("doc_id", "start")
    dealt = pieces.repartition(order).sortWithinPartitions(order, "doc_id", "start")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = Sequences((max_tokens, max_documents, max_attention), weights, rule), TaskContext.get().partitionId() << 40
        for group in grouped(batches):
            lengths = group.column("length").to_numpy()
            falling = np.argsort(-lengths, kind="stable")
            number, offset = np.empty((2, lengths.size), np.int64)
            number[falling], offset[falling] = sequences.place(lengths[falling])
            group = group.append_column("sequence_id", pa.array(number + first)).append_column("offset", pa.array(offset))
            yield from group.to_batches()

    return dealt.mapInArrow(placed, _with(pieces, "sequence_id bigint, offset bigint"))


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows again, in groups of ``GROUP``."""
    held, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= GROUP:
            held.append(batch.slice(0, GROUP - rows))
            yield pa.Table.from_batches(held).combine_chunks()
            batch, held, rows = batch.slice(held[-1].num_rows), [], 0
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _with(df: DataFrame, more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + [more])


def pack_documents(docs: DataFrame, definition: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut and pack whole documents into sequences of at most ``max_tokens``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Document
    count and attention cost get capacities that token count alone already respects."""
    pieces = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), definition, max_tokens, end_id)).alias("piece", "p"))
    return pack(pieces.select("doc_id", "piece", "p.*"), max_tokens, max_tokens, max_tokens**2)
