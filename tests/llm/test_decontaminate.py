"""Overlap with a test set against a version that compares every window with every place."""

import random
import re

import numpy as np
import pytest
from corpora import frame, texts

from ratingrift.llm.decontaminate import benchmark_overlap, contaminated, suffix_array, without_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        n = min(window, len(other))
        for at in range(len(other) - n + 1 if n else 0):
            for place in range(len(own) - n + 1):
                if own[place: place + n] == other[at: at + n]:
                    hit |= set(range(place, place + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_finds_every_occurrence(spark, part_bytes):
    rows = texts(6)
    rng = random.Random(7)
    cut = [(rows[i] or "").split()[3: 3 + rng.choice([2, 13, 20])] for i in range(0, 60, 4)]
    items = [(i, re.sub("[a-z]", lambda m: m[0].upper(), "-".join(c))) for i, c in enumerate(cut)] + [(98, None), (99, "...")]
    docs = frame(spark, rows, ids=list(range(len(rows))))
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    got = {r.document.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found.collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(rows)}
    assert any(n for _, n, _ in got.values())


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [passage, passage + " x" * 247, passage + " x" * 248, "clean", None]
    docs = frame(spark, rows, ids=[5, 6, 7, None, 8]).selectExpr("*", "1 as overlap", "2 as document")
    items = spark.createDataFrame([(1, passage), (1, passage)], "item_id long, text string")
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 7, 8]
    assert without_contaminated(docs, items.limit(0)).count() == 5
    assert without_contaminated(docs.limit(0), items).count() == 0
    assert benchmark_overlap(docs, items).where(contaminated()).count() == 2


def test_suffixes_are_sorted():
    codes = np.random.default_rng(1).integers(0, 3, 200)
    order = suffix_array(codes, 40)
    keys = [tuple(codes[i: i + 40]) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(200))
