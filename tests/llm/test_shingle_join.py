"""Near copies: components equal to a comparison of all pairs, in one block and in many."""

import random
import re

import pytest
from pyspark.sql import Row

from indicia.llm import shingle_join
from indicia.llm.components import connected_components
from indicia.llm.shingle_join import drop_near_copies, group_documents, shingle_set, spanning_links


def smallest(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def plain_sets(texts, words):
    out = []
    for t in texts:
        w = [x for x in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        out.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    return out


def near_copies(seed, n=260):
    """Made-up texts: copies, near copies on both sides of the threshold, chains of them, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "One", "one", "one two", "a b c", "A\tb c", "É x y", "é x y"]
    while len(texts) < n:
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([4, 30, 120, 400]))]
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(base))
            if rng.random() < 0.8:
                base[rng.randrange(len(base))] = "new"
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    texts = near_copies(words)
    sets = plain_sets(texts, words)
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([Row(doc_id=i, text=t, row_key="clash") for i, t in enumerate(texts)], "doc_id long, text string, row_key string").repartition(4)
    got = {r.doc_id: r for r in group_documents(docs, words, percent).collect()}
    assert len(got) == len(texts)
    assert [got[i].component_id for i in range(len(texts))] == smallest(len(texts), pairs)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert {i for i, r in got.items() if r.kept} == set(smallest(len(texts), pairs))


def test_blocks_meet(spark, monkeypatch):
    """A group far beyond one block gives the same components."""
    texts = near_copies(9, 120) + [" ".join(f"x{i}" for i in range(60) if i != k) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(group_documents(docs).collect())
    monkeypatch.setattr(shingle_join, "SHINGLES_A_BLOCK", 300)
    assert sorted(group_documents(docs).collect()) == whole


def test_repeated_rows_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (2, "z"), (2, "z"), (1, None), (1, None)], "doc_id long, text string")
    rows = group_documents(docs).collect()
    assert len(rows) == 7 and all(r.component_id == 2 for r in rows if r.n_shingles)
    assert [r.component_id for r in rows if not r.n_shingles] == [1, 1]
    assert group_documents(docs.limit(0)).count() == 0


def test_one_text_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text, 1), (1, text + " more", 2), (1, text + " more", 2), (2, "other", 3), (4, None, 4)], "doc_id long, text string, row_key int")
    assert sorted(map(tuple, drop_near_copies(docs).collect())) == [(1, text + " more", 2), (2, "other", 3), (4, None, 4)]


def test_tree_links_connect_what_all_pairs_connect():
    rng = random.Random(4)
    texts = [t for t in near_copies(5, 300) if t]
    rng.shuffle(texts)
    sets = [s for s in (shingle_set(t, 3) for t in texts) if len(s)]
    plain = [set(s.tolist()) for s in sets]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(plain[i] & plain[j]) >= 90 * len(plain[i] | plain[j])]
    found = spanning_links(sets, 90)
    assert smallest(len(sets), found) == smallest(len(sets), pairs) and len(found) < len(sets)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
