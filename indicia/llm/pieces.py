"""The vocabulary of a SentencePiece model with byte fallback, and where its pieces can be cut apart."""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece

SPACE = "▁"
#: A run of spaces (if any) with the letters and digits behind it, or with the other characters; or one line break.
WORD = re.compile(f"{SPACE}*[^\\W_²]+|{SPACE}*(?:(?![{SPACE}\n])[\\W_²])+|{SPACE}+|\n")


class PieceModel:
    """Scores and ids of the ordinary pieces, the pairs of letters inside them, the ids of the 256 byte pieces, and the library's own encoder.

    No piece reaches beyond one match of WORD, so a text falls apart into
    these words, and each is segmented by itself. Models for which that does
    not hold are refused.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        self.byte_ids = {sp.id_to_piece(i): i for i in range(n) if sp.is_byte(i)}
        self.byte_ids = [self.byte_ids[f"<0x{b:02X}>"] for b in range(256)] if self.byte_ids else []
        ordinary = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in ordinary}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.pairs = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.library = sp
        if not self.byte_ids or any(not WORD.fullmatch(p) for p in self.ids):
            raise ValueError("the model needs byte fallback and pieces that do not join words with spaces or signs behind them")
        if sp.normalize("a  b\tﬁ ") != f"{SPACE}a{SPACE * 2}b\tﬁ{SPACE}":
            raise ValueError("the model must keep texts as they are, but for a space before them")


@lru_cache(2)
def load(model: bytes) -> PieceModel:
    """One model for each worker process, whatever number of tasks it runs."""
    return PieceModel(model)


def spaced(text: str) -> str:
    """The text as the model sees it: spaces made visible and one put before it; an empty text stays empty."""
    return SPACE + text.replace(" ", SPACE) if text else ""
