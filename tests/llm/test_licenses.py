"""Licence scans against a plain reading of every word."""

import random
import re

from indicia.llm.licenses import BASE, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for notice in BASE:
        key = notice.key.split()
        for i in range(len(words)):
            if words[i : i + len(key)] == key:
                places.append(i)
                labels.add(notice.label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_results_equal_a_plain_reading(spark):
    rng = random.Random(6)
    bits = ["under", "the", "MIT", "license", "License,", "apache", "Version", "2.0", "CC", "BY-NC", "4", "cc", "\n", "é", "mité", "x", "under the mit-license", "Apache License, Version 2", "CC BY NC"]
    texts = [None, "", "MIT", "under the mit license", "cc by nc" * 3, "Under the MIT\x00License!", "w " * 40_000 + "CC BY-NC 4.0"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(t), t
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_further_notices(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "it is in source and binary forms", "CC-BY-SA 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.labels, r.base_labels) for r in sorted(scan_licenses(docs).collect())] == [("mit", ""), ("", ""), ("cc-by-sa", "")]
