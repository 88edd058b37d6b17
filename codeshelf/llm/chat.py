"""Conversations as token ids for training, with a loss mask aligned to the text by offsets.

A conversation is rendered whole, encoded once with the offsets of its tokens, and its turns' spans
are then found among the tokens by binary search. Control strings mark where turns and their texts
begin and end; each is a token of its own, so no token reaches across a span's edge.

Where a role or text contains a control string, a backslash is put after the string's first
character (one more if there are some already), and taken out again on reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.tokens import LETTER_BYTES

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Escaped as well, since common tokenizers and chat templates give these a meaning.
FOREIGN = ["<s>", "</s>", "[INST]", "[/INST]", "<|startoftext|>", "<|endoftext|>"]
CONTROLS = [TURN, TEXT, END, *FOREIGN]

# The first character of a control string occurs nowhere else in one, so matches never overlap.
_PLAIN, _ESCAPED = (re.compile("|".join(f"{re.escape(c[0])}{slashes}{re.escape(c[1:])}" for c in CONTROLS)) for slashes in (r"\\*", r"\\+"))


def escape(text: str) -> str:
    """The text without any control string."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where each turn's text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = [turn.removesuffix(END).split(TEXT) for turn in rendered.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


@lru_cache(maxsize=2)
def chat_tokenizer(definition: str):
    """A byte-level tokenizer to which the control strings are added as tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> dict[int, bytes]:
    """What each token of the vocabulary stands for."""
    vocabulary = chat_tokenizer(definition).get_vocab(with_added_tokens=False)
    return {number: token.translate(LETTER_BYTES).encode("latin-1") for token, number in vocabulary.items()}


def token_spans(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """For sorted spans of characters, the spans of the tokens that begin in them."""
    return np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))


def format_conversations(rows: DataFrame, definition: str, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` ``(conv_id, turn, role, text)``: ``conv_id, formatted`` (the
    rendered text), ``token_ids``, and ``loss_from`` and ``loss_to``, the token spans to learn from.
    These cover the texts of ``learned_role`` and nothing else.

    ``definition`` is the JSON of a byte-level tokenizer. Rows are ordered by ``turn``, then role and
    text; repeated rows are turns of their own. Null roles and texts count as empty. A conversation is
    one training example and is handled by one task."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition)
        for batch in batches:
            texts, ids, begins, ends = [], [], [], []
            for turns in batch.column(1):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                text, spans = render(turns)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
                found = token_spans(starts, [s for s, (role, _) in zip(spans, turns, strict=True) if role == learned_role])
                texts.append(text)
                ids.append(encoded.ids)
                begins.append(found[:, 0])
                ends.append(found[:, 1])
            numbers = pa.list_(pa.int32())
            columns = [batch.column(0), pa.array(texts, pa.string()), *(pa.array(c, numbers) for c in (ids, begins, ends))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "token_ids", "loss_from", "loss_to"])

    key = rows.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(formatted, f"conv_id {key}, formatted string, token_ids array<int>, loss_from array<int>, loss_to array<int>")


def read_conversations(formatted: DataFrame, definition: str) -> DataFrame:
    """Read the output of ``format_conversations`` back: ``conv_id``, its ``turns`` ``(role, text)`` from
    the formatted text, its ``length`` in characters, and ``learned``, the texts under the loss mask one
    after another, decoded from the token ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = token_bytes(definition)
        layout = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            learned = []
            for ids, begins, ends in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                spans = (b"".join(map(spelled.__getitem__, ids[a:b])).decode() for a, b in zip(begins, ends, strict=True))
                learned.append("".join(map(unescape, spans)))
            columns = [batch.column(0), pa.array(turns, layout), pa.array(map(len, texts), pa.int64()), pa.array(learned, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "length", "learned"])

    columns = formatted.select("conv_id", "formatted", "token_ids", "loss_from", "loss_to")
    key = formatted.schema["conv_id"].dataType.simpleString()
    return columns.mapInArrow(read, f"conv_id {key}, turns array<struct<role: string, text: string>>, length bigint, learned string")
