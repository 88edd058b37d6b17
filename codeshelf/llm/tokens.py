"""Exact token ids and counts of long texts, one white-space-delimited word at a time.

A tokenizer that splits at white space and lets no merge cross it gives the same ids for a
text as for its words one after another. Most words of a corpus repeat, so each worker
remembers the ids of words it has met and leaves only new ones to the library.

Before any text is read, ``single_token_words`` proves which vocabulary strings encode alone
as one token; ``count_tokens`` counts those directly and merges only the rest.

Null and empty texts have no tokens. Texts are never cut, however long; a single word of any
length goes to the library whole. Special strings such as ``<|endoftext|>`` inside a text are
treated as the library treats them by default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words a worker remembers before it starts afresh: about 200 MB. A word longer than
# LONGEST_KEPT bytes hardly repeats and is not remembered.
REMEMBERED_WORDS = 800_000
LONGEST_KEPT = 64

# Lower-case Latin-1 letters: one pre-token each word, with no normalisation left to do.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")

# Byte-level vocabularies write bytes without a printable Latin-1 form as letters from U+0100.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
LETTER_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read on the Spark driver and shipped with the tasks.
    ``path`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Token ids by word (UTF-8 bytes without white space), as little-endian 32-bit ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.marks = {mark: self._library_ids(mark) for mark in ",."}

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, word: bytes) -> list[int]:
        """The library's ids; a plain word skips its normaliser and splitter."""
        text = word.decode()
        plain, mark = text.lower(), []
        if plain[-1] in self.marks:
            plain, mark = plain[:-1], self.marks[plain[-1]]
        if PLAIN_WORD.fullmatch(plain):
            spelled = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_LETTERS)
            return [t.id for t in self.tokenizer.model.tokenize(spelled)] + mark
        return self._library_ids(text)

    def __missing__(self, word: bytes) -> bytes:
        packed = np.array(self.ids(word), "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """All ids of a text, packed."""
        return b"".join(map(self.__getitem__, text.split()))


class WordCounts(dict):
    """Number of tokens by word; words proven to be single tokens are there from the start."""

    def __init__(self, definition: str, single: frozenset[bytes]):
        super().__init__(dict.fromkeys(single, 1))
        self.single = single
        self.words = WordIds(definition)

    def __missing__(self, word: bytes) -> int:
        n = len(self.words.ids(word))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self.update(dict.fromkeys(self.single, 1))
            self[word] = n
        return n


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One memory of words per worker process, kept from task to task."""
    return WordIds(definition)


@lru_cache(maxsize=2)
def word_counts(definition: str, single: frozenset[bytes]) -> WordCounts:
    """As ``word_ids``, for counts."""
    return WordCounts(definition, single)


@lru_cache(maxsize=2)
def single_token_words(definition: str) -> frozenset[bytes]:
    """Vocabulary strings that the library, given nothing else, encodes as one token.

    Being in the vocabulary is no proof: merges may reach a string by no path, and lower-casing
    or splitting may change it. So every candidate is encoded once, before any text is read."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    words = set()
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            word = token.removesuffix("</w>").translate(LETTER_BYTES).encode("latin-1").decode()
        except UnicodeError:
            continue  # part of a character
        if word and len(word.split()) == 1:
            words.add(word)
    ordered = sorted(words)
    encoded = tokenizer.encode_batch_fast(ordered, add_special_tokens=False)
    return frozenset(w.encode() for w, e in zip(ordered, encoded, strict=True) if len(e.ids) == 1 and len(w.encode().split()) == 1)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, null as empty, one at a time."""
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.large_binary()))


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens (long) of each whole text."""
    single = single_token_words(definition)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = word_counts(definition, single)
        for texts in batches:
            yield pa.array([sum(map(counts.__getitem__, t.split())) for t in utf8(texts)], pa.int64())

    return counted(text)
