"""Spelling variants of a corpus's words, grouped by letter-multiset signatures (PartEnum).

Words are near each other if one inserted, deleted or replaced letter turns one into the other.
Written as a binary vector with one position for each letter's first, second, third ... occurrence,
near words differ in at most two positions: in one if their lengths differ, in two at equal length.

So the positions are dealt to ``parts`` parts. Two vectors that differ in d positions agree in all
parts but some d of them. Every word therefore gives a signature for each choice of parts to leave
out, words that share one are joined, and the few survivors among them are compared letter by
letter. No near pair is missed. Lengths are part of the signatures, which keeps groups small; more
``parts`` make them smaller still, for vocabularies of many millions of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.tokens import utf8
from codeshelf.operators.graph import follow_links
from codeshelf.session import freeze

# Letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")

# Words a task counts before it hands on what it has: about 100 MB.
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: runs of letters in the whole texts, A-Z lower-cased, and how often they occur.

    Words with fewer letters or occurrences are left out. Null and empty texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array(seen.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(LETTERS.findall(text.lower()))
                if len(seen) > COUNTED_WORDS:
                    yield handed_on()
                    seen.clear()
        yield handed_on()

    parts = docs.select("text").mapInArrow(counted, "word string, n bigint").filter(F.length("word") >= least_letters)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that their sums hardly ever coincide (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(words: list[str], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its signatures without two parts (for words of its own length), and those
    without one part (for words one letter longer or shorter; lengths not yet included)."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    at = np.arange(len(letters))
    first = np.ones(len(letters), bool)
    first[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    copy = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    sums = np.zeros((len(words), parts), np.uint64)
    part = ((letters * np.uint64(31) + copy * np.uint64(17)) % np.uint64(parts)).astype(np.int64)
    np.add.at(sums, (owner, part), _mixed((letters << np.uint64(32)) + copy + np.uint64(1)))
    whole = sums.sum(axis=1, dtype=np.uint64)
    salts = _mixed(np.arange(1, parts * parts + 1, dtype=np.uint64)).reshape(parts, parts)
    one = np.stack([whole - sums[:, a] + salts[a, a] for a in range(parts)], axis=1)
    two = np.stack([whole - sums[:, a] - sums[:, b] + salts[a, b] for a, b in combinations(range(parts), 2)], axis=1)
    return two ^ _mixed(sizes.astype(np.uint64) + np.uint64(1 << 32))[:, None], one


def near_words(words: DataFrame, parts: int = 6) -> DataFrame:
    """Pairs ``(word, near, near_n)`` of the distinct words of ``(word, n)``, each in both directions."""

    def keyed(longer: bool):
        """Signatures under which a word meets those of its length and, as the longer or the shorter
        one, those whose length differs by one."""

        @F.pandas_udf("array<bigint>")
        def keys(column: pd.Series) -> pd.Series:
            texts = column.tolist()
            same, one = signatures(texts, parts)
            length = np.array([len(t) for t in texts], np.uint64) + np.uint64(not longer)
            return pd.Series(list(np.concatenate([same, one ^ _mixed(length + np.uint64(1 << 40))[:, None]], axis=1).view(np.int64)))

        return F.explode(keys("word")).alias("signature")

    a = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), keyed(longer=True))
    b = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), keyed(longer=False))
    found = (a["signature"] == b["signature"]) & ((F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    # A word has so many signatures that a small table of words is no small side of a join.
    pairs = a.join(b.hint("merge"), found).select("a", "a_n", "b", "b_n").distinct()
    ways = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways)))


def spelling_variants(words: DataFrame, times: int = 2, parts: int = 6) -> DataFrame:
    """For each of the distinct words of ``(word, n)``, the form it is probably a variant of.

    ``form`` is the near word that occurs most often (of equals the first in code-point order), if it
    occurs at least ``times`` as often as the word, else null; ``form_n`` is how often it does.
    ``n_near`` counts the near words. ``root`` is where the forms lead, from one to the next: the word
    itself if it has none. Without words the result is empty."""
    words = freeze(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, parts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    likely = -F.col("best.less") >= times * F.col("n")
    formed = freeze(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
        )
    )
    # A form occurs more often than its variants, so the links cannot form a cycle.
    roots = follow_links(formed.filter("form IS NOT NULL").select(F.col("word").alias("v"), F.col("form").alias("next")))
    ends = roots.select(F.col("v").alias("word"), F.col("last").alias("end"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")
