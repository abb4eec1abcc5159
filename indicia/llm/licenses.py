"""Licence notices inside whole texts, found by their rarest words and the places where these stand."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import renamed, schema_of, texts_of
from indicia.sources.tables import read_table


@dataclass(frozen=True)
class Notice:
    """A notice's words, and the key phrase in them that must stand word for word."""

    label: str
    text: str
    key: str


#: Notices whose key phrase alone proves the licence.
BASE = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
#: Notices that also need most of their other words in place.
MORE = (
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
LEAST_SHARE = 0.7

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _finder(words: set[str]) -> re.Pattern[bytes]:
    """Finds the words as whole ones in lower-case UTF-8."""
    letter = rb"[0-9a-z\x80-\xff]"
    return re.compile(rb"(?<!" + letter + rb")(?:" + b"|".join(re.escape(w.encode()) for w in sorted(words)) + rb")(?!" + letter + rb")")


def word_rarity(texts: DataFrame, words: set[str]) -> dict[str, float]:
    """Inverse document frequency of each word over all rows of the column ``text``."""
    find = _finder(words).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[""] += batch.num_rows
            for text in texts_of(batch):
                seen.update(set(find(text.encode(errors="replace").lower())))
        words = [w.decode() if w else "" for w in seen]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    found = {r["word"]: r["n"] for r in texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) for w in words}


class NoticeIndex:
    """For each notice the rarest word of its key phrase, with the notices and the places in them where it stands."""

    def __init__(self, rarity: dict[str, float]):
        self.postings: dict[bytes, list[tuple[Notice, list[bytes], list[bytes], int, int]]] = defaultdict(list)
        for notice in BASE + MORE:
            words, key = notice.text.encode().split(), notice.key.encode().split()
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            rarest = max(range(len(key)), key=lambda i: rarity[key[i].decode()])
            self.postings[key[rarest]].append((notice, words, key, rarest, at))
        self.find = _finder({w.decode() for w in self.postings}).finditer

    def scan(self, text: str) -> tuple[int, list[int], set[str], set[str], float]:
        """(words, places of base phrases, base labels, all labels, best share of a notice's words in place)."""
        data = text.encode(errors="replace").lower()
        inside = _WORD_BYTES[np.frombuffer(data, np.uint8)]
        edge = np.diff(inside, prepend=False, append=False)
        hits = list(self.find(data))
        if not hits:
            return int(edge.sum()) // 2, [], set(), set(), 0.0
        edges = np.flatnonzero(edge)
        begins, ends = edges[::2], edges[1::2]

        def word(i: int) -> bytes:
            return data[begins[i] : ends[i]] if 0 <= i < len(begins) else b""

        places, base, labels, best = [], set(), set(), 0.0
        for hit, number in zip(hits, np.searchsorted(begins, [h.start() for h in hits]).tolist()):
            for notice, words, key, rarest, at in self.postings[hit[0]]:
                start = number - rarest
                if any(word(start + i) != k for i, k in enumerate(key)):
                    continue
                share = sum(word(start - at + i) == w for i, w in enumerate(words)) / len(words)
                if notice in BASE:
                    places.append(start)
                    base.add(notice.label)
                elif share < LEAST_SHARE:
                    continue
                labels.add(notice.label)
                best = max(best, share)
        return len(begins), places, base, base | labels, best


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    Words are runs of digits, letters a to z (capitals count as small) and
    characters beyond ASCII. n_base counts the places of base key phrases;
    first_word and last_word are the smallest and largest word number, from 0,
    at which one starts, else null. Labels are distinct, in order and joined
    by commas; ``score`` is the share of the best notice's words that stand in
    place, 0 without a notice. A null text counts as empty. Repeated rows and
    ids each give their own row; other columns are not read.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    rarity = word_rarity(rows, {w for n in BASE + MORE for w in n.key.split()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(rarity)
        for batch in batches:
            found = [index.scan(t) for t in texts_of(batch)]
            columns = {
                "id": batch.column("id"), "n_words": pa.array([f[0] for f in found], pa.int64()), "n_base": pa.array([len(f[1]) for f in found], pa.int64()),
                "first_word": pa.array([min(f[1], default=None) for f in found], pa.int64()), "last_word": pa.array([max(f[1], default=None) for f in found], pa.int64()),
                "base_labels": pa.array([",".join(sorted(f[2])) for f in found], pa.string()), "labels": pa.array([",".join(sorted(f[3])) for f in found], pa.string()),
                "score": pa.array([f[4] for f in found], pa.float64())}
            yield pa.RecordBatch.from_pydict(columns)

    added = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(run, schema_of(rows, ["id"], added)).withColumnRenamed("id", id_col)


def license_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
