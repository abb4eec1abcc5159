"""The pipeline keeps clean documents, removes copies and packs what is left."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    word = lambda i, k: "".join("etaoinshr"[int(c)] for c in str((i * 7919 + k * 104729) % 59049 + 10000) if c < "9")
    clean = [" ".join(f"the {word(i, k)} and" for k in range(60)) for i in range(40)]
    passage = " ".join(f"this {word(99, k)}" for k in range(40))
    rows = [(i, t + (f"\n{passage}" if i % 4 == 0 else ""), "en", None, 1) for i, t in enumerate(clean)]
    rows += [(100 + i, clean[i] + " end", "en", "s", 1) for i in range(1, 11)] + [(200, clean[3], None, None, None), (201, "12 !!", "en", "s", 5), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    assert set(left[0]) == {r[0] for r in rows} - {201, 202}
    assert sum(passage in r.text for r in left[1].values()) == 1 and 200 not in left[1]
    assert all(left[1][i].text == t for i, t in enumerate(clean) if i) and all(r.n_chars == len(r.text) for r in left[1].values())
    assert set(left[2]) == set(range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40))


def test_language_stage_keeps_mixed_and_unlabelled_texts(spark, tmp_path):
    # Made-up texts, the last but two in equal parts of three languages.
    parts = {"en": "the sea and the wind " * 900, "el": "η θάλασσα και ο άνεμος " * 900, "ru": "море и ветер над водой " * 900}
    rows = [*((i, text, lang) for i, (lang, text) in enumerate(parts.items())), (3, "".join(parts.values()), None), (4, "12 !!", "en"), (5, None, None), (6, "ok", None)]
    noise = (7, "Xkq9 zzvq wjjxb vvbqz xjxw kkqzj QWxz " * 9, None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for labelled in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        learned = labelled is docs
        kept = corpus_pipeline.identify_language(spark, labelled.union(spark.createDataFrame([noise], docs.schema)), str(tmp_path)).collect()
        assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3, 6] + [7] * (not learned)
        assert {r.doc_id: r.lang in parts for r in kept} == dict.fromkeys([r.doc_id for r in kept], learned)
