import random

from pyspark.sql import functions as F

from codeshelf.llm import decontaminate


def grams(text, width):
    words = (text or "").lower().split()
    return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        for item_id, item in items:
            width = min(5, len((item or "").split()))
            wanted = grams(item, width) if width else set()
            if wanted and len(wanted & grams(text, width)) / len(wanted) >= 0.8:
                out.append((doc_id, item_id))
    return sorted(out)


def made_up():
    draw = random.Random(4)
    word = lambda: draw.choice(["the", "of", "and", "in"]) if draw.random() < 0.5 else f"w{draw.randrange(400)}"
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(n, text(draw.randint(12, 60))) for n in range(50)] + [(50, "only three words"), (51, None), (52, ""), (53, "one")]
    items.append((54, items[0][1]))
    docs = [(0, None), (1, ""), (2, "ONLY three\nwords here"), (3, "one")]
    for n in range(4, 200):
        parts = [text(draw.randint(0, 400))]
        for _ in range(draw.choice([0, 1, 1, 2, 30])):
            words = draw.choice(items[:50])[1].split()
            if draw.random() < 0.5:
                words[draw.randrange(len(words))] = "changed"
            parts += [" ".join(words[draw.choice([0, 0, 3]) :]).upper(), text(draw.randint(0, 50))]
        docs.append((n, " ".join(parts)))
    return docs, items


def test_leaks_equal_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = expected(docs, items)
    assert len(want) > 100
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()) == want
    clean = sorted({d for d, _ in docs} - {d for d, _ in want})
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(frame, benchmark).collect()) == clean
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 4000)
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_leaks(docs, items).count() == 0
    assert decontaminate.drop_leaks(docs, items).count() == 1
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "a made up question of nine words for tests"
    rows = [(1, text, "x"), (1, text, "x"), (None, f"before {text} after", "y"), (None, "clean text", "z"), (2, None, "z"), (2, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").withColumns({"item_id": F.lit(0), "shingles": F.lit("s"), "item": F.lit(1)})
    items = spark.createDataFrame([("q", text, 1), ("q", text, 2)], "item_id string, text string, doc_id int")
    found = decontaminate.find_leaks(docs, items)
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in found.collect()) == [(0, "q", 1.0)] * 2 + [(1, "q", 1.0)] * 4
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean text"), (2, ""), (2, "")]


def test_documents_are_read_once_for_many_blocks(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", counted("text").alias("text"))
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 1000)
    decontaminate.find_leaks(frame, spark.createDataFrame(items, "item_id int, text string")).count()
    assert read.value == len(docs)


def test_documents_with_just_enough_of_the_smallest_items_are_found():
    for n in range(300):
        words = [f"w{n}x{m}" for m in range(14)]
        # Items of 10 and 9 shingles; the document has 8 of the first.
        items = decontaminate.Items((" ".join(words), " ".join(f"other{m}" for m in range(13))), 5, 0.8)
        assert items.leaks(decontaminate.item_shingles(" ".join(words[:12]), 5)) == [(0, 0.8)]
