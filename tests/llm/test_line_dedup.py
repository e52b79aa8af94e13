"""Removal of frequent lines against a version in plain Python."""

import random
from collections import Counter

import pytest
from corpora import frame

from ratingrift.llm.line_dedup import with_other_lines, without_frequent_lines


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows, least):
    count = Counter(k for t in rows for k in {key(x) for x in (t or "").split("\n")})
    return [[x for x in (t or "").split("\n") if not key(x) or count[key(x)] < least] for t in rows]


@pytest.mark.parametrize("least", [10, 3])
def test_frequent_lines_go(spark, least):
    rng = random.Random(least)
    lines = ["", " ", "All rights RESERVED", "  all rights reserved\t", "É", "é", "x\x1f"] + [f"line {i}" for i in range(30)]
    rows = ["\n".join(rng.choices(lines, k=rng.choice([1, 3, 150]))) for _ in range(60)] + [None, "", "\n\n"]
    docs = frame(spark, rows, ids=list(range(len(rows))))
    got = {r.document.doc_id: (r.n_lines, r.n_dropped, r.text) for r in without_frequent_lines(docs, least).collect()}
    kept = expected(rows, least)
    assert got == {i: ((t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(k), "\n".join(k))
                   for i, (t, k) in enumerate(zip(rows, kept))}
    assert any(n for _, n, _ in got.values())


def test_shared_and_null_ids(spark):
    # Rows with one id but different texts lose their own lines only; equal rows are one document.
    rows = ["a\nb"] * 3 + ["b\na\nc", "b"]
    docs = frame(spark, rows, ids=[1, 1, 1, 1, None]).selectExpr("*", "1 as lines", "2 as dropped")
    got = sorted(r.text for r in without_frequent_lines(docs, 3).collect())
    assert got == ["", "a", "a", "a", "a\nc"]
    kept = with_other_lines(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert without_frequent_lines(docs.limit(0)).count() == 0
