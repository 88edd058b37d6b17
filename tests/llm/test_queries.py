"""The corpus queries over small tables with odd, made-up rows, against plain Python."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from codeshelf.llm import queries, tokens

LIBRARY = Tokenizer.from_str(tokens.tokenizer_json())
TEXTS = [None, "", " \t ", "Hello, World.", "É漢字 don't", "a<|endoftext|>b", "word " * 2048, "word " * 2049, "one two " * 5000, "Hello, World."]


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/empty/documents.parquet")
    return path


def test_token_counts(spark, folder):
    got = queries.token_counts(spark, folder)
    assert got.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    want = [(n, len((t or "").encode()), len(ids(t)), len(ids(t)) > 2048) for n, t in enumerate(TEXTS)]
    assert sorted(map(tuple, got.collect())) == want
    assert {w[3] for w in want} == {True, False}
    assert queries.token_counts(spark, f"{folder}/empty").count() == 0


def test_packed_pieces_hold_every_token(spark, folder):
    pieces, sequences = {}, {}
    for r in queries.best_fit_packing(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for n, text in enumerate(TEXTS):
        whole = np.array([*ids(text), 1], "<u4")
        cuts = range(0, len(whole), 4096)
        assert sorted(pieces[n]) == [(i, at, len(whole[at : at + 4096]), zlib.crc32(whole[at : at + 4096].tobytes())) for i, at in enumerate(cuts)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_archived_pages_and_url_verdicts(spark, folder):
    long, short = "<p>made up</p>" * 9, "<p>short</p>"
    pages = [(5, "http://A.example.org/es/x?q", long), (2, "https://example.org/en/12", long), (7, "x.com/fr/", short), (8, "http://b.com/de/", short), (9, None, None), (1, "http://c.net/" + "y/" * 3000, long + "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    payload = {n: (html or "").encode() for n, _, html in pages}
    want = {n: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if n == 5 else "response", 2 if n == 5 else None) for n, b in payload.items()}
    assert {r.page_id: tuple(r)[1:5] for r in queries.archived_pages(spark, folder).collect()} == want
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert got[5] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[8] == ("b.com", "/de/", "com/de/", "block")
    assert got[7][:3] == got[9][:3] == ("", "", None)
    assert got[1][:3] == ("c.net", "/" + "y/" * 3000, None)
