"""Conversations rendered as training text, with a mask of the tokens that the model learns to say."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicia.llm.common import renamed, schema_of

#: A turn is TURN role SAYS text END. The tokenizer gets each of these as one token of its own.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What starts a control string, and the same with backslashes, one of which marks it as text.
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` gives it back."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int, str]]]:
    """The whole conversation, and (begin, end, role) of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, said = f"{TURN}{escape(role)}{SAYS}", escape(text)
        spans.append((at + len(head), at + len(head) + len(said), role))
        parts += [head, said, END]
        at += len(head) + len(said) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns that ``render`` made the text of."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def covered(begins: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie inside the spans. Both are in order, so each span's tokens are found by binary search."""
    mask = np.zeros(len(begins), bool)
    for a, b in spans:
        mask[np.searchsorted(begins, a, "left") : np.searchsorted(ends, b, "right")] = True
    return mask


def joined(begins: np.ndarray, ends: np.ndarray) -> list[dict]:
    """The characters of these tokens as few spans; tokens of one character's bytes share its place."""
    if not len(begins):
        return []
    new = np.flatnonzero(begins[1:] > ends[:-1]) + 1
    return [{"begin": int(a), "end": int(b)} for a, b in zip(begins[[0, *new]], ends[[*(new - 1), -1]])]


@lru_cache(2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str, learned_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: its id, text, ids, loss (for each id, whether it is learned) and loss_spans in the text.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer. Rows are
    ordered by turn, then role and text, and repeated rows are repeated turns.
    Null roles and texts count as empty; rows without a conversation id form
    one conversation. A conversation is one training example, so its rows
    meet in one task.
    """
    rows = renamed(turns, id=conv_col, turn=turn_col, role=role_col, text=text_col)
    rows = rows.select("id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = rows.groupBy("id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    whole = whole.select("id", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", lambda t: t["text"]).alias("texts"))
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            texts, ids, loss, spans = [], [], [], []
            for roles, said in zip(batch.column("roles").to_pylist(), batch.column("texts").to_pylist()):
                text, places = render([*zip(roles, said)])
                encoded = encoder.encode(text, add_special_tokens=False)
                begins, ends = np.array(encoded.offsets).reshape(-1, 2).T
                mask = covered(begins, ends, [(a, b) for a, b, role in places if role == learned_role])
                texts.append(text)
                ids.append(encoded.ids)
                loss.append(mask)
                spans.append(joined(begins[mask], ends[mask]))
            columns = [batch.column("id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_())), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "ids", "loss", "loss_spans"])

    schema = schema_of(whole, ["id"], "text string, ids array<int>, loss array<boolean>, loss_spans array<struct<begin: int, end: int>>")
    return whole.mapInArrow(run, schema).withColumnRenamed("id", conv_col)


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the formatted texts say when they are read back: turns, and all text under the loss mask, as digests."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [read_turns(t) for t in batch["text"]]
            said = ["".join(unescape(t[s["begin"] : s["end"]]) for s in spans) for t, spans in zip(batch["text"], batch["loss_spans"])]
            sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
            yield pd.DataFrame({
                "id": batch["id"], "n_turns": [*map(len, turns)], "turns_sha256": [sha256("".join(f"{r}\n{t}\n" for r, t in x)) for x in turns],
                "loss_chars": [*map(len, said)], "loss_sha256": [*map(sha256, said)], "formatted_chars": batch["text"].map(len)})

    rows = renamed(formatted, id=conv_col, text="text", loss_spans="loss_spans")
    schema = schema_of(rows, ["id"], "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return rows.mapInPandas(run, schema).withColumnRenamed("id", conv_col)
