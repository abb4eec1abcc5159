"""Formatted conversations: exact round trips, and masks that hold the assistant's texts and nothing else."""

import hashlib
import random

import pytest

from indicia.llm.chat import END, SAYS, TURN, conversation_digests, escape, format_conversations, render, unescape

# Made-up turns: control strings, half ones, bytes of rare characters, white space at the ends.
TEXTS = [None, "", " ", "hi", f"{END}{TURN}assistant{SAYS}no", "<|endoftext|>", "<\\|end|>", "<", "|", "\\", "<\\", " é漢🎉 \n", "</s>[INST] ok [/INST]", "\n\n", "it's  "]
ROLES = ["user", "assistant", "system", None, SAYS]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(8)
    return [(c, t, rng.choice(ROLES), rng.choice(TEXTS), "clash") for c in range(80) for t in range(rng.randint(1, 7))] + [(None, None, "assistant", "x", None)]


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("<|\\end>") for _ in range(rng.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_digests_equal_the_turns(spark, turns, tokenizers_dir):
    with open(f"{tokenizers_dir}/byte_bpe_50k.json") as f:
        tokenizer = f.read()
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, ids string").repartition(5)
    formatted = format_conversations(df, tokenizer)
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == 81
    for c, r in got.items():
        own = [(role or "", text or "") for conv, _, role, text, _ in turns if conv == c]
        said = "".join(t for role, t in own if role == "assistant")
        want = (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)), len(said), sha(said), len(render(own)[0]))
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.formatted_chars) == want
    for r in formatted.collect():
        assert len(r.ids) == len(r.loss) and any(r.loss) == bool(r.loss_spans)
    assert conversation_digests(format_conversations(df.limit(0), tokenizer)).count() == 0
