"""Token counts and SentencePiece ids against the library itself and as round trips."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import Row

from indicia.llm.piece_codec import decode_pieces, encode_pieces
from indicia.llm.piece_paths import Chunk, borders, paths_of, times
from indicia.llm.pieces import spaced
from indicia.llm.token_counts import count_tokens

# Made-up texts: control strings, byte fallback, runs of spaces, a giant word, signs between letters.
ODD = [None, "", " ", "\n\n a", "a\n b  c\n", "<s> x </s><unk><0x0A>", "▁▁ a▁b", "漢字かな交じり文", "\t\x00\x01é́", "🎉🎉 a" * 5,
       "a" * 3000, " " * 77 + "x" + " " * 40, "km² x². ß\r\n  z", "It's 3.14, isn't it?"]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab \n▁éß漢the <s>12²._") for _ in range(rng.randint(0, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [Row(doc_id=i, text=t, n_tokens="clash", ids=1) for i, t in enumerate(texts())] + [Row(doc_id=0, text="a b", n_tokens=None, ids=None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int").repartition(3)


def test_counts_equal_the_library(docs, piece_model):
    sp = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, piece_model, 30).collect())
    want = sorted((r.doc_id, len((r.text or "").encode()), n := len(sp.encode(r.text or "")), n > 30) for r in docs.collect())
    assert got == want
    assert count_tokens(docs.limit(0), piece_model, 30).count() == 0


@pytest.mark.parametrize("chunk", [65_536, 17])
def test_ids_equal_the_library_and_give_back_the_text(docs, piece_model, chunk):
    """With chunks of 17 characters almost every text is cut."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    rows = decode_pieces(encode_pieces(docs, piece_model, chunk), piece_model).collect()
    got = sorted((r.doc_id, r.ids, r.text) for r in rows)
    assert got == sorted((r.doc_id, sp.encode(r.text or ""), (r.text or "").replace("▁", " ")) for r in docs.collect())


@pytest.mark.parametrize("size", [1, 3, 17, 64])
def test_chunks_of_any_size_give_the_library_s_ids(piece_model, size):
    """Every chunk is scored by itself; the matrices may be multiplied in any order."""
    paths = paths_of(piece_model)
    for text in ["a" * 700, "ab" * 200, " " * 300 + "x", "漢字é🎉" * 30, *texts()[len(ODD) :: 3]]:
        whole = spaced(text)
        chunks = [Chunk(whole[max(0, a - 16) : a], whole[a : a + size + 16], min(size, len(whole) - a), paths) for a in range(0, len(whole), size)]
        matrices = [c.matrix() for c in chunks]
        if not text:
            continue
        ends = borders(matrices)
        ids = b"".join(c.ids(a, b) for c, a, b in zip(chunks, ends, ends[1:]))
        assert np.frombuffer(ids, "<i4").tolist() == paths.model.library.encode(text)
        if len(matrices) > 2:
            a, b, c = matrices[:3]
            assert times(times(a, b), c) == times(a, times(b, c))
