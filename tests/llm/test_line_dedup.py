"""Repeated line runs against a plain search of all runs."""

import random

import pytest

from indicia.llm.line_dedup import delete_repeated_lines


def plain(docs, least):
    """Delete every line inside a run of at least ``least`` words that starts earlier elsewhere."""
    seen, out = {}, []
    for number, (doc_id, text) in enumerate(docs):
        lines = (text or "").split("\n")
        at = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for s in range(len(at)):
            for e in range(s, len(at)):
                run = tuple(lines[i] for i in at[s : e + 1])
                if seen.setdefault(run, (number, s)) != (number, s) and sum(len(x.split()) for x in run) >= least:
                    gone |= set(range(s, e + 1))
        drop = {i for s in gone for i in range(at[s], (at[s + 1] if s + 1 in gone else at[s]) + (s + 1 not in gone))}
        out.append((doc_id, None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in drop)))
    return out


def made_up(seed):
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.choice([0, 1, 2, 5, 9])))
    passages = [[line() for _ in range(rng.randint(1, 9))] for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [line() + str(rng.random())] for _ in range(rng.randint(1, 5))]
        docs.append((i, "\n".join(x for p in parts for x in p[: rng.choice([2, 9])])))
    return docs + [(60, None), (61, ""), (62, "\n\n"), (63, docs[5][1]), (64, "a b c d e f g h\n" * 40)]


@pytest.mark.parametrize(("seed", "least"), [(1, 12), (2, 7), (3, 25)])
def test_deletes_what_a_plain_search_deletes(spark, seed, least):
    docs = made_up(seed)
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, row_key string, cuts int").repartition(4)
    got = delete_repeated_lines(df, least)
    assert got.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == plain(docs, least)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, f"x\n{passage}"), (1, f"x\n{passage}"), (None, f"{passage}\ny"), (2, f"{passage}\ny")], "doc_id long, text string")
    got = sorted(map(tuple, delete_repeated_lines(df).collect()), key=str)
    assert got == [(1, "x"), (1, "x"), (2, ""), (None, f"{passage}\ny")]
    assert delete_repeated_lines(df.limit(0)).count() == 0


def test_letters_of_scripts_without_spaces_count_as_words(spark):
    # Made-up lines: 52 Chinese, 54 Japanese and 55 Thai letters; the last two lines hold 48 letters and 49 words.
    long = ["春夏秋冬山川草木日月星辰。" * 4 + "东西南北", "さくらのはなが、カキクケコ" * 4 + "あいうえおか", "ภาษาไทยดีมาก" * 5]
    short = ["春夏秋冬山川草木日月星辰。" * 4, "a-b, " * 49]
    rows = [(i, f"{i}\n{x}") for x in long + short for i in (1, 2)]
    df = spark.createDataFrame([(10 * k + i, t) for k, (i, t) in enumerate(rows)], "doc_id long, text string")
    got = [r.text for r in delete_repeated_lines(df).orderBy("doc_id").collect()]
    assert got == [t if i == 1 or t[2:] in short else "2" for i, t in rows]
