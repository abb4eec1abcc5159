"""Language identification: best paths against brute force, mixed texts, and accuracy on documents kept from learning."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row

from indicia.llm.language import best_labels, identify, language_query, learn

# Made-up training sentences.
SAMPLES = {
    "en": "the cat sat on the mat and they were with this thing that would not stop there",
    "de": "der hund und die katze sind nicht im haus und das ist ein schöner tag für uns",
    "ru": "это простой текст на русском языке и он нужен только для проверки",
}


def brute_force(scores, penalty):
    best = max(product(range(scores.shape[1]), repeat=len(scores)),
               key=lambda p: sum(scores[i, x] for i, x in enumerate(p)) - penalty * sum(a != b for a, b in zip(p, p[1:])))
    return sum(scores[i, x] for i, x in enumerate(best)) - penalty * sum(a != b for a, b in zip(best, best[1:]))


@pytest.mark.parametrize("penalty", [0.5, 2.0, 6.0])
def test_paths_are_the_best(penalty):
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(0, 2, (rng.integers(1, 8), 3))
        path = best_labels(scores, penalty)
        value = scores[range(len(path)), path].sum() - penalty * (np.diff(path) != 0).sum()
        assert value == pytest.approx(brute_force(scores, penalty))


@pytest.fixture(scope="module")
def model(spark):
    rows = [Row(doc_id=i, text=t, lang=lang) for i in range(30) for lang, t in SAMPLES.items()]
    return learn(spark.createDataFrame([*rows, Row(doc_id=None, text=None, lang="en"), Row(doc_id=1, text="x", lang=None)], "doc_id long, text string, lang string"))


def test_spans_and_odd_texts(spark, model):
    mixed = f"{SAMPLES['en']}. {SAMPLES['ru']}! {SAMPLES['de']}."
    texts = [None, "", "12 ² _ !!", SAMPLES["de"], mixed, "the " * 50_000, "и"]
    docs = spark.createDataFrame([Row(doc_id=i % 5, text=t, score="clash", lang="en") for i, t in enumerate(texts)], "doc_id long, text string, score string, lang string")
    by_text = [identify(docs.where(docs.text.eqNullSafe(t)), model).collect()[0] for t in texts]
    assert [r.lang_pred for r in by_text[:4]] == ["und", "und", "und", "de"]
    assert [r.score for r in by_text[:4]] == [0, 0, 0, 1]
    assert [s.lang for s in by_text[4].spans] == ["en", "ru", "de"]
    assert mixed[by_text[4].spans[1].begin :].startswith("это") and by_text[4].spans[2].end == len(mixed)
    assert (by_text[5].lang_pred, by_text[6].lang_pred) == ("en", "ru")
    assert identify(docs, model).count() == len(texts)
    assert identify(docs, learn(docs.limit(0))).where("lang_pred = 'und' AND score = 0").count() == len(texts)


def test_accuracy_on_documents_kept_from_learning(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL")
    found = language_query(spark, f"{data_root}/sf0.01").where("held_out AND lang_pred <> 'und'").join(docs.select("doc_id", "lang"), "doc_id")
    right = [r.lang_pred == r.lang for r in found.collect()]
    assert len(right) > 100 and np.mean(right) > 0.97
