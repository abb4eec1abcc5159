"""A text's pieces as the best path through all pieces that it could be cut into.

A path scores 0 where two neighbouring pieces stay apart when their letters
are merged by themselves, and minus infinity elsewhere. One path scores 0: the
pieces that byte-pair merging gives. As scores add up along a path, chunks of
a giant text can be scanned independently. Each gives a matrix of the best
scores from every piece that may reach into the chunk to every piece that may
reach out of it. These matrices multiply in the (max, +) sense, which fixes the
pieces at all chunk borders, and every chunk then finds its own part of the
path. A matrix is kept as the pairs that score 0.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from indicia.llm.pieces import WORD, PieceModel, load

#: Words whose ids, and pairs of pieces whose score, a worker process remembers; it then starts afresh.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 400_000, 1_000_000

#: A piece and how many letters of it lie behind a chunk's border.
State = tuple[str, int]
#: For each piece that reaches out of a chunk, those reaching into it from which a path scores 0.
Matrix = dict[State, list[State]]


class Paths:
    """Scores of neighbouring pieces, and the ids of the words met so far."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.ids))
        self.begins = {p[:n] for p in model.ids for n in range(1, len(p) + 1)}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, np.ndarray] = {}

    def merged(self, text: str) -> list[str]:
        """The few letters of ``text`` merged, the pair that ranks first (the leftmost, if several do) at a time."""
        parts, scores = list(text), self.model.scores
        while len(parts) > 1:
            rank, i = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == -np.inf:
                break
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def neighbours(self, a: str, b: str) -> bool:
        """Whether b may follow a, or begin a word if a is empty."""
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        known = self.apart[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def pieces_at(self, text: str, at: int) -> list[str]:
        """The pieces that ``text`` could go on with; a letter without a piece stands for itself."""
        ids, begins, found = self.model.ids, self.begins, [text[at : at + 1]]
        for end in range(at + 2, len(text) + 1):
            piece = text[at:end]
            if piece not in begins:
                break
            if piece in ids:
                found.append(piece)
        return found

    def scan(self, text: str, size: int, begins: list[State]) -> list[dict[str, tuple[int, str]]]:
        """Best paths over the first ``size`` letters: for each place and piece that ends there, the ``begins`` that
        reach it, as bits, and the piece before it."""
        ends: list[dict[str, tuple[int, str]]] = [{} for _ in range(size + self.longest + 1)]
        for bit, (piece, at) in enumerate(begins):
            ends[at][piece] = (1 << bit, "")
        known = self.apart.get
        for at in range(size):
            if ends[at]:
                for piece in self.pieces_at(text, at):
                    bits, last = 0, ""
                    for before, (reached, _) in ends[at].items():
                        apart = known((before, piece))
                        if apart or apart is None and self.neighbours(before, piece):
                            bits, last = bits | reached, before
                    if bits:
                        ends[at + len(piece)][piece] = (bits, last)
        return ends

    @staticmethod
    def trace(ends: list[dict[str, tuple[int, str]]], piece: str, at: int, begin: State) -> list[str]:
        """The pieces of the path that ends with ``piece`` at ``at``, back to ``begin`` and without it."""
        found = []
        while (piece, at) != begin:
            found.append(piece)
            piece, at = ends[at][piece][1], at - len(piece)
        return found[::-1]

    def ids_of(self, pieces: list[str]) -> list[int]:
        ids, byte_ids = self.model.ids, self.model.byte_ids
        return [i for p in pieces for i in ((ids[p],) if p in ids else (byte_ids[b] for b in p.encode()))]

    def word_ids(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            ends = self.scan(word, len(word), [("", 0)])
            (last,) = ends[len(word)]
            known = self.words[word] = np.array(self.ids_of(self.trace(ends, last, len(word), ("", 0))), "<i4")
        return known

    def text_ids(self, text: str) -> bytes:
        """Ids of a spaced text, as little-endian 32-bit numbers. No piece joins two words, so these are scanned one by one."""
        return b"".join([self.word_ids(w).tobytes() for w in WORD.findall(text)])


class Chunk:
    """A part of a spaced text: ``size`` letters, and as many before and behind them as a piece can reach."""

    def __init__(self, before: str, text: str, size: int, paths: Paths):
        self.paths, self.text, self.size = paths, text, size
        # Paths differ by what reaches into the chunk only up to the end of its first word, and by what reaches out only from the last word's begin.
        cuts = [m.end() for m in WORD.finditer(text) if m.end() < size]
        self.head, self.tail = (cuts[0], cuts[-1]) if cuts else (size, size)
        whole, at = before + text, len(before)
        self.enters = [(whole[a:b], b - at) for a in range(max(0, at - paths.longest), at) for b in range(at, min(len(whole), a + paths.longest) + 1)
                       if (b == a + 1 or whole[a:b] in paths.model.ids) and paths.neighbours("", whole[a:b])] if before else [("", 0)]

    def _out(self, ends: list[dict], size: int) -> dict[State, int]:
        return {(piece, at - size): bits for at in range(size, min(len(ends), size + self.paths.longest)) for piece, (bits, _) in ends[at].items()}

    def matrix(self) -> Matrix:
        ends = self.paths.scan(self.text, self.head, self.enters)
        if self.head == self.size:
            out = self._out(ends, self.size)
        else:
            through = 0
            for bits, _ in ends[self.head].values():
                through |= bits
            last = self.paths.scan(self.text[self.tail :], self.size - self.tail, [("", 0)])
            out = dict.fromkeys(self._out(last, self.size - self.tail), through)
        return {state: [x for k, x in enumerate(self.enters) if bits >> k & 1] for state, bits in out.items()}

    def ids(self, begin: State, end: State) -> bytes:
        """Ids of the path from ``begin`` to ``end``, the latter included."""
        p, (piece, beyond) = self.paths, end
        ends = p.scan(self.text, self.head, [begin])
        if self.head == self.size:
            return np.array(p.ids_of(p.trace(ends, piece, self.size + beyond, begin)), "<i4").tobytes()
        (first,) = ends[self.head]
        size = self.size - self.tail
        last = p.scan(self.text[self.tail :], size, [("", 0)])
        middle = p.text_ids(self.text[self.head : self.tail])
        return b"".join([np.array(p.ids_of(p.trace(ends, first, self.head, begin)), "<i4").tobytes(), middle,
                         np.array(p.ids_of(p.trace(last, piece, size + beyond, ("", 0))), "<i4").tobytes()])


def times(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two neighbouring stretches of text. The operation is associative."""
    return {end: sorted({begin for middle in middles for begin in a.get(middle, ())}) for end, middles in b.items()}


def borders(matrices: list[Matrix]) -> list[State]:
    """The pieces at all chunk borders, the text's begin and end included, on the path that scores 0."""
    reached = [matrices[0]]
    for m in matrices[1:]:
        reached.append(times(reached[-1], m))
    (end,) = (state for state, begins in reached[-1].items() if begins and state[1] == 0)
    path = [end]
    for m, before in zip(matrices[:0:-1], reached[-2::-1]):
        (border,) = (state for state in m[path[-1]] if before.get(state))
        path.append(border)
    return [("", 0), *path[::-1]]


@lru_cache(2)
def paths_of(model: bytes) -> Paths:
    return Paths(load(model))
