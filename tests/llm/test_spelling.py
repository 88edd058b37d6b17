import random
import re
from collections import Counter

from codeshelf.llm.spelling import near_words, spelling_variants, word_counts


def edits(word, letters):
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (out | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}) - {word}


def expected(counts, times=2):
    letters = set("".join(counts))
    near = {w: sorted((v for v in edits(w, letters) if v in counts), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= times * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    # Few letters, so that words have many near words, anagrams and repeated letters.
    words = {"".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7))) for _ in range(900)}
    words |= {"aaaa", "aaaaa", "aaaaaa", "listen", "silent", "tinsel", "x" * 3000, "x" * 3001, "ÿ"}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 100]) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    for parts in (4, 6):
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, parts=parts).collect()}
        assert got == expected(counts)
    assert spelling_variants(table.limit(0)).count() == near_words(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello HELLO hello, ÉTUDE Étude étude", None, "", "x1hello", "word " * 50_000 + "lastword", "lastword lastword", "four", "日本 a-b"]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts * 2)], "doc_id long, text string, n int").repartition(5)
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts * 2)
    plain = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    got = {r.word: r.n for r in word_counts(docs, least_letters=4, least_count=3).collect()}
    assert got == {w: n for w, n in plain.items() if len(w) >= 4 and n >= 3}
    assert word_counts(docs.limit(0)).count() == 0


def test_signatures_are_never_sent_whole_to_every_task(spark, tmp_path, capsys):
    spark.createDataFrame([("listen", 3), ("listens", 9)], "word string, n long").write.parquet(str(tmp_path / "words"))
    pairs = near_words(spark.read.parquet(str(tmp_path / "words")))
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in pairs.collect()} == {("listen", "listens", 9), ("listens", "listen", 3)}
