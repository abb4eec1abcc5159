"""Alignments against a plain comparison of all token pairs, with the libraries' own tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from indicia.llm import alignment
from indicia.llm.alignment import align, align_tokens, group_links, link_statistics

# Made-up texts: control strings, byte fallback, runs of spaces, the model's own space sign.
ODD = [None, "", " ", "a", "\n\n a", "<s> x </s><unk><|endoftext|>", "▁▁ a▁b", "漢字かな交じり文", "\t\x00\x01é́", "🎉🎉 a" * 5, " " * 77 + "x" + " " * 40, "km² x². ß\r\n  z"]


def texts():
    rng = random.Random(4)
    words = ["the", "license", "año", "2024", "über", "x", "漢", ",", "\n", "  ", "'s", "tokenization"]
    return ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())] + [(0, "the license", None), (None, "the license", None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)


@pytest.fixture(scope="module")
def vocabularies(tokenizers_dir, piece_model):
    with open(f"{tokenizers_dir}/byte_bpe_50k.tiktoken", "rb") as f:
        return f.read(), piece_model


@pytest.fixture(scope="module")
def plain(docs, tokenizers_dir, piece_model):
    """Per row: its id, text, both lists of ids, its links and its groups."""
    first = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    byte_of = {chr(b): b for b in signs} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in signs)}
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)

    def spans(tokens):
        ends = np.cumsum([0, *map(len, tokens)]).tolist()
        return list(zip(ends, ends[1:]))

    def read(row):
        text = " " + (row.text or "")
        a, b = first.encode(text, add_special_tokens=False).ids, second.encode(row.text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not row.text or b"".join(a_bytes) != text.encode() or b"".join(b_bytes) != text.encode():
            return row.doc_id, [], [], [], []
        x, y = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in enumerate(x) for j, (t, f) in enumerate(y) if s < f and t < e]
        cuts = sorted({e for _, e in x} & {f for _, f in y})
        groups = [([k for k, (_, e) in zip(a, x) if low < e <= high], [k for k, (_, f) in zip(b, y) if low < f <= high]) for low, high in zip([0, *cuts], cuts)]
        return row.doc_id, a, b, links, groups

    return [read(r) for r in docs.collect()]


@pytest.mark.parametrize("chars", [1 << 20, 300])
def test_statistics_equal_the_plain_reading(docs, vocabularies, plain, monkeypatch, chars):
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", chars)
    count = Counter((a[i], b[j]) for _, a, b, links, _ in plain for i, j in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for key, a, b, links, groups in plain:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        counts = [(count[a[i], b[j]], b[j]) for i, j in links]
        want.append((key, len(a), len(b), len(groups), len(links), sum(n == highest[k] for n, k in counts), sum(n for n, _ in counts), written and hashlib.sha256(written.encode()).hexdigest()))
    assert sorted(map(tuple, link_statistics(docs, *vocabularies).collect()), key=str) == sorted(want, key=str)


def test_tokens_links_and_groups(docs, vocabularies, plain):
    got = [(r.doc_id, r.a_ids, r.b_ids, list(zip(r.link_a, r.link_b))) for r in align_tokens(docs, *vocabularies).collect()]
    assert sorted(got, key=str) == sorted((p[:4] for p in plain), key=str)


@pytest.mark.parametrize("size", [1 << 17, 5])
def test_blocks_of_a_long_text(monkeypatch, size):
    monkeypatch.setattr(alignment, "MATRIX_BYTES", size)
    a, b = np.array([3, 1, 1, 4, 2, 2, 9, 1]), np.array([1, 2, 2, 1, 3, 4, 8, 2])
    x, y = np.repeat(range(8), a), np.repeat(range(8), b)
    found = align(a, b)
    assert list(zip(found.link_a, found.link_b)) == sorted(set(zip(x.tolist(), y.tolist())))
    assert list(zip(*group_links(found.group_a, found.group_b))) == [(i, j) for i in range(8) for j in range(8) if found.group_a[i] == found.group_b[j]]


def test_empty_table(docs, vocabularies):
    assert link_statistics(docs.limit(0), *vocabularies).count() == 0
