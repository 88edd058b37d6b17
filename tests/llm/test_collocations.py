import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from codeshelf.llm import collocations as c


def counted(rows):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang or "und"] += len(words)
            for m in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i : i + m])) for i in range(len(words) - m + 1))
    return counts, totals


def expected(rows, least, most):
    counts, totals = counted(rows)
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    out = []
    for (lang, words), a in found.items():
        inside = any(k[0] == lang and len(k[1]) > len(words) and words in (k[1][:2], k[1][1:]) and 100 * n >= 50 * a for k, n in found.items())
        if not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked = {}
    for lang, score, a, phrase, left, right in sorted(out):
        ranked.setdefault(lang, []).append((lang, len(ranked.get(lang, [])) + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(r for rows in ranked.values() for r in rows[:most])


def corpus(rng, texts):
    words = [*"abcdefgh", "É", "é", " x", "日本", "New", "york"]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice("     \t.\n,") for _ in range(rng.randint(0, 60)))) for _ in range(texts)]
    return rows + [("en", "New York City! new  york city"), ("en", None), ("fr", ""), (None, " . "), ("und", "a b"), ("en", "x y " * 30_000)] * 3


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = corpus(random.Random(4), 250)
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, n int").repartition(4)
    for most in (12, 2000):
        got = sorted(tuple(r) for r in c.collocations(docs, most=most).collect())
        assert got == expected(rows, 10, most)
    assert c.collocations(docs.limit(0)).count() == 0


def test_windows_and_full_vocabularies_lose_no_run():
    words = [b"w%d" % (n * n % 37) if n % 11 else b"." for n in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([b" ".join(words[:250]), b" ".join(words[250:])])], ["lang", "text"])
    plain = Counter(tuple(words[i : i + m]) for m in (1, 2, 3) for i in range(len(words)) if len(words[i : i + m]) == m and b"." not in words[i : i + m] and not i < 250 < i + m)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(c, "WINDOW_WORDS", 16)
        got = Counter()
        for lang, window in c._windows(iter([batch])):
            vocabulary = c.Vocabulary()
            for length, starts, hashes in c._runs(vocabulary.numbers(window), vocabulary.hashes, 5):
                assert len(starts) == len(hashes)
                got.update(tuple(window[s : s + length]) for s in starts)
    assert got == plain


def test_every_frequent_run_survives_pruning():
    rng = np.random.default_rng(1)
    stream = np.concatenate([rng.integers(1000, 10**6, 40_000), np.repeat(np.arange(200), 10)]).astype(np.uint32)
    rng.shuffle(stream)
    capacity, hashes, counts = len(stream) // 10 + 1, np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for part in np.array_split(stream, 7):
        hashes, counts = c.merged(np.r_[hashes, part], np.r_[counts, np.ones(len(part), np.int64)], capacity)
        assert len(hashes) <= capacity
    assert set(range(200)) <= set(hashes.tolist())


def test_large_counts_are_scored_exactly(spark, monkeypatch):
    # Products of these made-up counts exceed 64 bits.
    counts = [("en", "a", 1, 10**14 + 7), ("en", "b", 1, 10**14 + 9), ("en", "a b", 2, 10**14 - 1), ("en", "", 0, 3 * 10**14)]
    monkeypatch.setattr(c, "phrase_counts", lambda docs, least: spark.createDataFrame(counts, "lang string, phrase string, words int, n long"))
    a, left, right = 10**14 - 1, 10**14 + 7, 10**14 + 9
    assert [r.score for r in c.collocations(None).collect()] == [10**6 * a * a // (left * right)]


def test_gathered_runs_are_let_go_once_counted():
    gathered = [np.array([5, 2, 5], np.uint64), np.array([2, 9], np.uint64)]
    values, counts = c._counted(gathered)
    assert (values.tolist(), counts.tolist(), gathered) == ([2, 5, 9], [2, 2, 1], [])
    assert [len(a) for a in c._counted([np.zeros(0, np.uint64)])] == [0, 0]


def test_filter_holds_few_runs_besides_the_frequent_ones(spark):
    # Made up: 20,000 words seen once, 100 seen eight times and 100 seen ten times, each a piece of its own.
    words = [f"rare{n}" for n in range(20_000)] + [f"often{n}" for n in range(100)] * 10 + [f"nearly{n}" for n in range(100)] * 8
    random.Random(2).shuffle(words)
    docs = spark.createDataFrame([("en", ". ".join(words[i::50])) for i in range(50)], "lang string, text string").repartition(3)
    size = sum(len(w) + 2 for w in words)
    found = int(np.unpackbits(c.frequent_runs(docs, 10, size)).sum())
    assert 99 <= found <= 110
    assert 19_900 <= int(np.unpackbits(c.frequent_runs(docs, 1, size)).sum()) <= 20_200
    assert [c.filter_bits(n) for n in (0, 10**9, 10**12)] == [24, 27, 30]
