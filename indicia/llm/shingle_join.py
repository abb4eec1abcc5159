"""Documents whose sets of word shingles overlap almost wholly, joined and grouped."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicia.llm.common import map_groups, renamed, schema_of, texts_of, written
from indicia.llm.components import connected_components
from indicia.sources.tables import read_table

#: Min-hashes that one band joins, and the chance that no band catches a pair just at the threshold.
ROWS_A_BAND = 6
MISSED = 1e-8
#: Shingles in a block of candidates; a task holds two blocks.
SHINGLES_A_BLOCK = 2_000_000
LEAF = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's runs of ``words`` words; of all its words, if it has fewer.

    Words are what white space (space, tab to carriage return) separates, A-Z in lower case.
    """
    found = text.encode(errors="replace").lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))] if found else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    mixed = hashes[:n]
    for k in range(1, words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + hashes[k : k + n]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * _MIX)


def set_key(shingles: np.ndarray) -> bytes | None:
    """One key for equal sets, null for the empty one."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def bands_for(percent: int) -> int:
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS_A_BAND)))) if percent < 100 else 1


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Keys of which two sets share at least one with a chance that grows steeply with their overlap."""
    rng = np.random.default_rng(7)
    n = bands * ROWS_A_BAND
    flip, factor = rng.integers(0, 2**63, (2, n, 1), np.uint64)
    least = np.full(n, 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[a : a + 1024] ^ flip) * (factor | np.uint64(1))).min(1), out=least)
    rows = least.reshape(bands, ROWS_A_BAND)
    key = np.arange(bands, dtype=np.uint64)
    for k in range(ROWS_A_BAND):
        key = (key ^ (key >> np.uint64(31))) * _MIX + rows[:, k]
    return key.view(np.int64)


class SignatureTree:
    """Sets in order, halved again and again; every node has its sets' joint bitmap and size range.

    A shingle that two sets share sets a bit in both nodes' bitmaps. A set may
    hold more shingles than bits, by its ``excess``; so no pair of sets below
    two nodes shares more than their common bits plus the smaller excess.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bits = min(1 << 15, max(64, 1 << int(2 * self.sizes.max()).bit_length()))
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(self.maps, sets):
            at = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        self.excess = self.sizes - np.bitwise_count(self.maps).sum(1)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        """(joint bitmap, smallest size, largest size, largest excess) of the sets from a up to b."""
        if (a, b) not in self.nodes:
            own = self.sizes[a:b]
            joint = np.bitwise_or.reduce(self.maps[a:b]) if b - a <= LEAF else self.node(a, (a + b) // 2)[0] | self.node((a + b) // 2, b)[0]
            self.nodes[a, b] = joint, int(own.min()), int(own.max()), int(self.excess[a:b].max())
        return self.nodes[a, b]


def linked(common: int | np.ndarray, sizes: int | np.ndarray, percent: int) -> bool | np.ndarray:
    """Whether ``common`` shingles suffice for two sets of so many together."""
    return 100 * common >= percent * (sizes - common)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that all links of at least ``percent`` connect.

    Walks pairs of tree nodes, from the whole against itself, and leaves out
    those that cannot hold a link or are already connected throughout.
    """
    tree, group, found = SignatureTree(sets), np.arange(len(sets)), []

    def visit(a: int, b: int, c: int, d: int) -> None:
        if group[a] == group[c] and (group[a:b] == group[a]).all() and (group[c:d] == group[c]).all():
            return
        if (a, b) != (c, d):
            x, y = tree.node(a, b), tree.node(c, d)
            if 100 * x[2] < percent * y[1] or 100 * y[2] < percent * x[1]:
                return
            if not linked(int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[3], y[3]), x[1] + y[1], percent):
                return
        if max(b - a, d - c) > LEAF:
            m, n = (a + b) // 2, (c + d) // 2
            for pair in ((a, m, a, m), (m, b, m, b), (a, m, m, b)) if (a, b) == (c, d) else ((a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)):
                visit(*pair)
            return
        common = np.bitwise_count(tree.maps[a:b, None] & tree.maps[None, c:d]).sum(2) + np.minimum(tree.excess[a:b, None], tree.excess[None, c:d])
        common = np.minimum(common, np.minimum(tree.sizes[a:b, None], tree.sizes[None, c:d]))
        for i, j in np.argwhere(linked(common, tree.sizes[a:b, None] + tree.sizes[None, c:d], percent)):
            i, j = a + i, c + j
            if group[i] != group[j] and linked(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), len(sets[i]) + len(sets[j]), percent):
                found.append((i, j))
                group[group == group[j]] = group[i]

    visit(0, len(sets), 0, len(sets))
    return found


def _candidates(sets: DataFrame) -> DataFrame:
    """(group, set_key, row_key) of the sets that bands connect with others, one row for each set."""
    classes = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    classes = written(classes, "shingle-classes")
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).where("a < z")
    groups = connected_components(banded.join(shared, "band").select("a", F.col("set_key").alias("b")))
    return groups.select(F.col("node").alias("set_key"), F.col("component").alias("group")).join(classes.drop("bands"), "set_key")


def _links(rows: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Spanning links (a, b) between set keys; large groups are cut into blocks, and every two of them meet."""
    blocks = candidates.groupBy("group").agg(F.ceil(F.sum("n") / SHINGLES_A_BLOCK).cast("int").alias("blocks"))
    placed = candidates.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    met = placed.withColumn("other", F.explode(others)).select(
        "group", "set_key", "row_key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in group["text"]]
        # A row whose key is another row's by chance has another set; repeated rows count once.
        real = {k: s for k, s in zip(group["set_key"], sets) if set_key(s) == k}
        keys = sorted(real, key=lambda k: real[k][:2].tolist())
        pairs = spanning_links([real[k] for k in keys], percent) if len(keys) > 1 else []
        return pd.DataFrame({"a": [keys[i] for i, _ in pairs], "b": [keys[j] for _, j in pairs]}, dtype=object)

    texts = rows.select("row_key", "text").join(met, "row_key").select(F.hex("group").alias("group"), "low", "high", "set_key", "text")
    return map_groups(texts, ["group", "low", "high"], [], link, "a binary, b binary")


def group_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, row_key, n_shingles, component_id and kept.

    Two rows link when their sets of ``words``-word shingles share at least
    ``percent`` of their union. component_id is the smallest id reachable by
    links, its own included; ``kept`` marks one text of each component, the
    first by id. Texts that are null or without words link with nothing.
    Equal sets are compared once, however many rows have them. A pair just at
    the threshold is missed with a chance of one in a hundred million.
    row_key is the hash of id and text by which the row can be found again.
    """
    rows = renamed(docs, id=id_col, text=text_col).withColumn("row_key", F.xxhash64("id", "text"))
    bands = bands_for(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in texts_of(batch)]
            columns = [batch.column("id"), batch.column("row_key"), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.binary()),
                       pa.array([band_keys(s, bands) if len(s) else None for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row_key", "n_shingles", "set_key", "bands"])

    sets = written(rows.mapInArrow(describe, schema_of(rows, ["id", "row_key"], "n_shingles long, set_key binary, bands array<long>")), "shingle-sets")
    groups = connected_components(_links(rows, _candidates(sets), words, percent)).withColumnRenamed("node", "set_key")
    alone = F.concat(F.lit(b"row"), F.encode(F.col("row_key").cast("string"), "UTF-8"), F.encode(F.coalesce(F.col("id").cast("string"), F.lit("")), "UTF-8"))
    placed = sets.drop("bands").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key", alone)).drop("set_key")
    first = placed.groupBy("component").agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"))
    return placed.join(first, "component").select(
        F.col("id").alias(id_col), "row_key", "n_shingles", "component_id", (F.col("row_key") == F.col("first.row_key")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, but one text only of each component; of repeated rows one stays."""
    kept = group_documents(docs, words, percent, id_col, text_col).where("kept").select("row_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def shingle_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of which at least nine tenths of the three-word shingles agree."""
    return group_documents(read_table(spark, data_dir, "documents"), 3, 90).select("doc_id", "n_shingles", "component_id", "kept")
