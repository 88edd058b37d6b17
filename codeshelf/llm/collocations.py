"""Collocations: phrases whose words occur together far more often than apart.

Counting every phrase of a corpus exactly would shuffle them all, though nearly all are rare. So
whole texts are read twice:

1. Every run of one to three words is hashed. Its hash belongs to a partition, and each partition is
   summarised by mergeable Misra-Gries counters. A partition's capacity exceeds half its mass (the runs
   it receives). Merging and pruning then lower a counter by one at most, so that counters tell the
   frequent runs from nearly all others.
2. The hashes of frequent runs form a bit filter that grows with the text, up to a bound. The runs that it
   lets through are counted exactly, by their text. A rare run that slips through costs a row and is
   dropped by its count.

All counts are per language; a null language counts as ``und`` and null texts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeshelf.llm.tokens import utf8
from codeshelf.operators.ranking import first_rows
from codeshelf.session import freeze

LONGEST = 3  # words of a phrase; three word numbers of 21 bits fit 64
WORD_BITS = 21
PIECE_ENDS = b".,;:!?\n\v\f\r"
UNIFIED = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))

# Least and greatest size of the filter, as powers of two: 2 MB and 128 MB. Between them it has a bit or two
# for each eight bytes of text. A larger one only lets fewer rare runs through.
FILTER_BITS = 24, 30
# Text per hash partition of the first pass, and runs a task gathers before it hands them on.
PARTITION_BYTES = 1 << 22
GATHERED_RUNS = 1 << 21
# Runs turned back into text at a time.
SPELLED_RUNS = 1 << 16
# Text gathered before it is cut into words, and words looked at together: half of a vocabulary.
CHUNK_BYTES = 1 << 20
WINDOW_WORDS = 1 << WORD_BITS - 1


class Vocabulary(dict):
    """Numbers for the words a task meets, with their hashes. Number 0 is the end of a piece."""

    def __init__(self):
        super().__init__()
        self.words: list[bytes] = []
        self.hashes = np.zeros(1 << WORD_BITS, np.uint64)
        self[b"."]

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        number = len(self.words)
        self.words.append(word)
        self.hashes[number] = xxh64_intdigest(word, 7)
        self[word] = number
        return number

    def is_full(self) -> bool:
        """No longer sure to hold the words of another window."""
        return len(self.words) + WINDOW_WORDS + LONGEST > len(self.hashes)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _runs(numbers: np.ndarray, hashes: np.ndarray, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of one word, two words ... that start within a window: their length, their starts and
    their hashes."""
    starts, state = np.flatnonzero(numbers[:WINDOW_WORDS]), np.full(len(numbers), seed, np.uint64)
    for length in range(1, LONGEST + 1):
        starts = starts[starts <= len(numbers) - length]
        starts = starts[numbers[starts + length - 1] > 0]
        state[starts] = (state[starts] ^ hashes[numbers[starts + length - 1]]) * np.uint64(0x9E3779B97F4A7C15)
        state[starts] ^= state[starts] >> np.uint64(29)
        yield length, starts, state[starts] * np.uint64(0xBF58476D1CE4E5B9)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each language, A-Z lower-cased, with a dot after each piece. Each window repeats the
    words that runs starting in the one before it may reach."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def cut(lang: str) -> Iterator[tuple[str, list[bytes]]]:
        words = b".".join(waiting.pop(lang)).lower().translate(UNIFIED).replace(b".", b" . ").split()
        for start in range(0, len(words), WINDOW_WORDS):
            yield lang, words[start : start + WINDOW_WORDS + LONGEST - 1]

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > CHUNK_BYTES:
                sizes[lang] = 0
                yield from cut(lang)
    for lang in list(waiting):
        yield from cut(lang)


def _seed(lang: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(lang.encode(), 3)


def merged(hashes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge Misra-Gries counters (repeated hashes add up) and prune them to ``capacity``: all are
    lowered by the greatest count that has to go."""
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    hashes, counts = hashes[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(hashes) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        hashes, counts = hashes[counts > 0], counts[counts > 0]
    return hashes, counts


def _counted(gathered: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of the arrays, in order, and their counts. Empties the list and sorts in place,
    as several tasks share an executor's memory."""
    values = np.concatenate(gathered)
    gathered.clear()
    values.sort()
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(first, append=len(values))


def filter_bits(text_bytes: int) -> int:
    """How many bits of a hash the filter for so much text looks at."""
    fewest, most = FILTER_BITS
    return min(max(text_bytes.bit_length() - 3, fewest), most)


def frequent_runs(docs: DataFrame, least: int, text_bytes: int) -> np.ndarray:
    """Bit filter over the first ``filter_bits`` bits of the hashes of runs ``(lang, text)``: set for
    every run that occurs ``least`` times or more in its language, and for few others."""
    looked_at = filter_bits(text_bytes)
    lowered = min(least - 1, 1)  # by how much pruning may lower a counter
    bits = min(max((text_bytes // PARTITION_BYTES).bit_length(), 4), 20)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, gathered, size = Vocabulary(), [], 0

        def handed_on() -> pa.RecordBatch:
            hashes, counts = _counted(gathered)
            part = (hashes >> np.uint64(64 - bits)).astype(np.int32)
            rest = (hashes >> np.uint64(32 - bits)).astype(np.uint32)  # the 32 bits after the partition's
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            once, more, mass = [], [], []
            for a, b in zip(cuts, cuts[1:], strict=False):
                single = counts[a:b] == 1
                once.append(rest[a:b][single].tobytes())
                more.append(np.stack([rest[a:b][~single], counts[a:b][~single].astype(np.uint32)]).tobytes())
                mass.append(int(counts[a:b].sum()))
            return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(mass, pa.int64()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], ["part", "mass", "once", "more"])

        for lang, words in _windows(batches):
            if vocabulary.is_full():
                vocabulary = Vocabulary()
            for _, _, hashes in _runs(vocabulary.numbers(words), vocabulary.hashes, _seed(lang)):
                gathered.append(hashes)
                size += len(hashes)
            if size > GATHERED_RUNS:
                yield handed_on()
                gathered, size = [], 0
        if size:
            yield handed_on()

    def surviving(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One slice of the filter for each partition."""
        now, capacity, waiting, size = None, 0, [], 0
        hashes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def merge() -> None:
            nonlocal hashes, counts, waiting, size
            both = [(hashes, counts), *waiting]
            hashes, counts = merged(np.concatenate([h for h, _ in both]), np.concatenate([c for _, c in both]), capacity)
            waiting, size = [], 0

        def finished() -> pa.RecordBatch:
            merge()
            slots = np.zeros(1 << (looked_at - bits), bool)
            slots[hashes[counts >= least - lowered] >> np.uint32(32 - looked_at + bits)] = True
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(slots).tobytes()], pa.binary())], ["part", "slots"])

        for batch in batches:
            for part, mass, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    if now is not None:
                        yield finished()
                    now, capacity = part, mass // (lowered + 1) + 1
                    hashes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
                single, several = np.frombuffer(once, np.uint32), np.frombuffer(more, np.uint32).reshape(2, -1)
                waiting += [(single, np.ones(len(single), np.int64)), (several[0], several[1].astype(np.int64))]
                size += len(single) + several.shape[1]
                if size > 2 * capacity:
                    merge()
        if now is not None:
            yield finished()

    parts = docs.mapInArrow(hashed, "part int, mass long, once binary, more binary")
    weighed = parts.withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
    # The window has dealt and sorted the rows by partition.
    slices = weighed.mapInArrow(surviving, "part int, slots binary").collect()  # 2 ** looked_at bits in all
    slots = np.zeros((1 << bits, 1 << (looked_at - bits - 3)), np.uint8)
    for part, found in slices:
        slots[part] = np.frombuffer(found, np.uint8)
    return slots.reshape(-1)


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """``(lang, phrase, words, n)``: runs of one to three words that occur at least ``least`` times in
    their language, with exact counts. The row with 0 ``words`` counts all words of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slots = docs.sparkSession.sparkContext.broadcast(frequent_runs(texts, least, text_bytes))
    unseen = np.uint64(64 - filter_bits(text_bytes))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, gathered, size = Vocabulary(), {}, 0

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, length), found in gathered.items():
                keys, counts = _counted(found)
                for start in range(0, len(keys), SPELLED_RUNS):
                    some = keys[start : start + SPELLED_RUNS]
                    columns = [map(vocabulary.words.__getitem__, (some >> WORD_BITS * (length - 1 - i) & (1 << WORD_BITS) - 1).tolist()) for i in range(length)]
                    phrases = pa.array(map(b" ".join, zip(*columns, strict=True)), pa.binary()).cast(pa.string())
                    yield rows(lang, phrases, length, counts[start : start + SPELLED_RUNS])

        def rows(lang: str, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
            n = len(phrases)
            return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), phrases, pa.array(np.full(n, length, np.int32)), pa.array(counts, pa.int64())], ["lang", "phrase", "words", "n"])

        for lang, words in _windows(batches):
            if size > GATHERED_RUNS or vocabulary.is_full():
                yield from handed_on()
                gathered, size = {}, 0
                vocabulary = Vocabulary() if vocabulary.is_full() else vocabulary
            numbers = vocabulary.numbers(words)
            for length, starts, hashes in _runs(numbers, vocabulary.hashes, _seed(lang)):
                if length == 1:
                    yield rows(lang, pa.array([""]), 0, np.array([len(starts)]))
                at = hashes >> unseen
                starts = starts[slots.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 > 0]
                keys = np.zeros(len(starts), np.int64)
                for i in range(length):
                    keys = keys << WORD_BITS | numbers[starts + i]
                gathered.setdefault((lang, length), []).append(keys)
                size += len(keys)
        yield from handed_on()

    found = texts.mapInArrow(counted, "lang string, phrase string, words int, n bigint")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language in ``docs`` ``(lang, text)``:
    ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times, and its score is
    a * a / (l * r) in millionths, rounded down; the cut with the lowest score counts, of equals the
    first. ``n`` counts the language's words. A phrase is left out if a longer one with at least
    ``inside_percent`` per cent of its occurrences contains it. Repeated rows count each time."""
    counts = freeze(phrase_counts(docs, least))
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    inner = phrases.filter(F.col("words") == LONGEST).select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), F.col("a").alias("longer"))
    within = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(within, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    parted = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    # Exact for any count below 10 ** 15.
    score = F.expr("(1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    weakest = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    scored = weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    best = first_rows(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    totals = counts.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
