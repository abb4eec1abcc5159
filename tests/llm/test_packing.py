"""Packing: ids equal to the tokenizers library, nothing lost, gapless sequences, near the least number of them."""

import math
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from indicia.llm.packing import cut_documents, pack_lengths, pack_pieces, packed_documents, sequences

# Made-up texts, among them a control string, long runs and signs of many scripts.
TEXTS = [None, "", "a", "x <|endoftext|> y", "word " * 300, "a" * 5000, " " * 5000, "naïve 漢字 🎉 don't\u0085᠎　 ²½ ٣", "\r\n\t \n\n z", "ab1 2c " * 40, "x" + " " * 150_000 + "y"]


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    with open(f"{tokenizers_dir}/byte_bpe_50k.tiktoken", "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [Row(doc_id=i % 10, text=t, length="clash") for i, t in enumerate(TEXTS)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def test_pieces_hold_the_ids_of_the_library(docs, ranks, tokenizers_dir):
    library = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    capacity = 64
    want = sorted((i % 10, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in enumerate(TEXTS) for _ in range(2))
    placed = pack_pieces(cut_documents(docs, ranks, capacity), capacity)
    rows = placed.collect()
    by_place = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    whole = {r.sequence_id: r for r in sequences(placed).collect()} if placed.count() == len(rows) else {}
    for number, group in groupby(by_place, key=lambda r: r.sequence_id):
        end, ids = 0, b""
        for r in group:
            assert r.offset == end and len(r.ids) == 4 * r.length
            end, ids = end + r.length, ids + bytes(r.ids)
        assert end <= capacity
    assert sum(r.length for r in whole.values()) == sum(len(x) for _, x in want)
    assert all(len(r.ids) == 4 * r.length for r in whole.values())
    counts = sorted((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows if r.piece == 0 and r.length < capacity)
    assert counts == sorted((d, x[: len(x) % capacity]) for d, x in want if len(x) % capacity)
    assert all(r.length == capacity for r in rows if r.piece)


def test_query_columns_and_empty_table(docs, ranks):
    rows = packed_documents(docs, ranks, 2048).collect()
    assert {r.ids_crc32 for r in rows if r.length == 1} == {zlib.crc32(b"\0" * 4)}
    assert packed_documents(docs.limit(0), ranks, 2048).count() == 0


@pytest.mark.parametrize("kind", ["any", "large", "small", "ties"])
def test_few_sequences(kind):
    rng = np.random.default_rng(5)
    low, high = {"any": (1, 2049), "large": (700, 1400), "small": (1, 300), "ties": (683, 684)}[kind]
    lengths = rng.integers(low, high, 3000)
    sequence, offset = pack_lengths(lengths, 2048)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 2048 and (offset + lengths).max() <= 2048
    large = np.sort(lengths[lengths > 2048 / 3])
    least = max(math.ceil(lengths.sum() / 2048), math.ceil(len(large) / 2), int((lengths > 1024).sum()))
    assert len(used) <= least * (1.07 if kind == "large" else 1.015) + 1
