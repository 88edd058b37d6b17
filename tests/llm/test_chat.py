import os
import random

from hypothesis import given
from hypothesis import strategies as st

from codeshelf.llm import chat
from codeshelf.llm.tokens import tokenizer_json

# Made-up chat turns of control strings, backslashes and letters.
PIECES = [*chat.CONTROLS, "\\", "<", "[", "|end|>", "/s>", "INST]", "a", "é", "日本", "🙂", " ", "\n", "\n\n", "\t"]
texts = st.lists(st.sampled_from(PIECES)).map("".join)


def definition():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_rendering_is_reversible_and_shows_only_its_own_controls(turns):
    rendered, spans = chat.render(turns)
    assert chat.parse(rendered) == turns
    assert [chat.unescape(rendered[a:b]) for a, b in spans] == [t for _, t in turns]
    assert [rendered.count(c) for c in chat.CONTROLS] == [len(turns)] * 3 + [0] * len(chat.FOREIGN)


def test_conversations_come_back_from_text_and_tokens(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "system", None, "</s>"]
    rows = [(c, t, rng.choice(roles), rng.choice([None, "", "".join(rng.choices(PIECES, k=rng.randint(1, 40)))]), 0) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(900, 1, "assistant", "x y " * 100_000, 0), (900, 0, "user", "z" * 20_000, 0), (901, 5, "assistant", "same", 0), (901, 5, "assistant", "same", 0), (902, None, "assistant", "first", 0), (902, 0, "assistant", "second", 0)]
    shuffled = rng.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, formatted int").repartition(5)
    out = chat.format_conversations(table, definition())
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in chat.read_conversations(out, definition()).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for _, turn, role, text, _ in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]
        assert got[conv] == (turns, "".join(t for role, t in turns if role == "assistant"))
    assert len(got) == 63
    assert chat.read_conversations(chat.format_conversations(table.limit(0), definition()), definition()).count() == 0
