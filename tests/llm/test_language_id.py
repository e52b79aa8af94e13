"""Languages of made-up texts: held-out accuracy, mixed texts, scripts and the Viterbi path."""

import itertools
import random

import numpy as np
from corpora import frame

from ratingrift.llm.language_id import best_path, identify, train, with_known_language

SYLLABLES = {"aa": "ka lo mi tu ren sol", "bb": "sch wert ung zuf bin ach", "cc": "ñez ción llo que dar és", "ru": "да не ков ска ший ло"}


def text(lang, rng, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.choice([1, 2, 3]))) for _ in range(n))


def labelled(spark, n=200, seed=1):
    rng = random.Random(seed)
    rows = [(i, lang, text(lang, rng)) for i in range(n) for lang in [list(SYLLABLES)[i % 4]]]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_held_out_texts_and_spans(spark):
    model = train(labelled(spark))
    found = identify(labelled(spark, 100, seed=2), model).collect()
    assert sum(r.document.lang == r.language.lang for r in found) >= 99
    rng = random.Random(3)
    mixed = " ".join(text(lang, rng, 15) for lang in ("aa", "bb", "ru"))
    row = identify(frame(spark, [mixed]), model).first().language
    assert [(s.lang, s.n) for s in row.spans] == [("aa", 15), ("bb", 15), ("ru", 15)]


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(5)
    bounds = np.array([0, 4, 4, 5, 10])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    path = best_path(scores, bounds, 1.0)
    for a, b in zip(bounds[:-1], bounds[1:]):
        value = lambda p: sum(scores[a + i, s] for i, s in enumerate(p)) - sum(x != y for x, y in zip(p, p[1:]))
        if b > a:
            assert np.isclose(value(path[a:b]), max(map(value, itertools.product(range(3), repeat=int(b - a)))), atol=1e-4)


def test_odd_rows(spark):
    rows = [None, "", "12 34 -- …", "ka lo mi", "ka lo mi"]
    docs = frame(spark, rows, ids=[1, 2, 3, None, None]).selectExpr("*", "1 as language")
    model = train(labelled(spark))
    got = sorted((r.document.doc_id or 0, r.language.lang, r.language.score) for r in identify(docs, model).collect())
    assert got == [(0, "aa", 1.0), (0, "aa", 1.0), (1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    nothing = train(labelled(spark).limit(0))
    assert {r.language.lang for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), model).count() == 0
    kept = with_known_language(labelled(spark).selectExpr("*", "2 as document"))
    assert kept.count() == 200 and kept.columns == ["doc_id", "lang", "text", "document"]
