import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codeshelf.llm import packing, tokens

DEFINITION = tokens.tokenizer_json()
LIBRARY = Tokenizer.from_str(DEFINITION)
WORDS = tokens.WordIds(DEFINITION)
COUNTS = tokens.WordCounts(DEFINITION, tokens.single_token_words(DEFINITION))

# Made-up texts with signs, accents, special strings and odd white space.
ODD = [
    None, "", " \t\n ", "Hello, World.", "don't we'll I'M", "ÉCOLE Straße naïve É", "İstanbul ΣΑΣ ας", "a<|endoftext|>b <|ENDOFTEXT|>",
    "x\x1cy\u00a0z\u2003q", "...!!! ,, ., a., b.,", "12345 1a2b", "漢字かな交じり文", "👩‍👩‍👧 ok", "é́ ́a", "\x00null\x00", "word " * 5000, "z" * 3000,
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD)
def test_ids_and_counts_equal_the_library(text):
    data = (text or "").encode()
    assert np.frombuffer(WORDS.encode(data), "<u4").tolist() == library_ids(text)
    assert sum(COUNTS[w] for w in data.split()) == len(library_ids(text))


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aeéñÜß,.' \n!1")), max_size=40))
def test_any_text_has_the_library_ids(text):
    assert np.frombuffer(WORDS.encode(text.encode()), "<u4").tolist() == library_ids(text)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    words, counts = tokens.WordIds(DEFINITION), tokens.WordCounts(DEFINITION, frozenset([b"the"]))
    text = "the cat saw thblewh and erinthst and the cat"
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == library_ids(text)
    assert sum(counts[w] for w in text.encode().split()) == len(library_ids(text))


def test_packing_keeps_every_token_in_place(spark):
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(ODD)] + [(3, ODD[3], 0)], "doc_id long, text string, offset long")
    rows = packing.pack_documents(docs, DEFINITION, max_tokens=700).collect()
    for n, text in enumerate(ODD):
        ids = np.array([*library_ids(text), 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.piece)[:: 2 if n == 3 else 1]
        assert [r.start for r in pieces] == list(range(0, len(ids), 700))
        assert [r.length for r in pieces] == [len(ids[a : a + 700]) for a in range(0, len(ids), 700)]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[a : a + 700].tobytes()) for a in range(0, len(ids), 700)]
    check_sequences(rows, 700)


def check_sequences(rows, most):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= most
    return by_sequence


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(spark, rule):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), (F.xxhash64("id") % 50 + 50).alias("length"))
    rows = packing.pack(pieces, max_tokens=400, max_documents=6, max_attention=40_000, rule=rule).collect()
    assert len(rows) == 3000
    for parts in check_sequences(rows, 400).values():
        assert len(parts) <= 6
        assert sum(length**2 for _, length in parts) <= 40_000


def test_sequences_are_nearly_full(spark):
    pieces = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), (F.abs(F.xxhash64("id")) % 900 + 1).alias("length")).coalesce(1)
    rows = packing.pack(pieces, 4096, 4096, 4096**2).collect()
    least = -(-sum(r.length for r in rows) // 4096)
    assert len(check_sequences(rows, 4096)) <= 1.01 * least + 8


def test_empty_table_and_oversized_piece(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, DEFINITION).count() == 0
    with pytest.raises(ValueError, match="exceeds"):
        packing.Sequences((10, 5, 100), (1, 1, 1), "norm").place(np.array([11]))
