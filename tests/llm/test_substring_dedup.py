"""Passage removal against a version that looks every window up in a dictionary."""

import re

import numpy as np
import pytest
from corpora import frame, texts

from ratingrift.llm.substring_dedup import remove_repeats, sort_windows


def expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at: at + window]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at: at + window])] < i
                for k in range(window)}
        out[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return out


@pytest.mark.parametrize("window,partitions", [(13, 5), (13, 1), (2, 3)])
def test_keeps_what_no_earlier_document_holds(spark, window, partitions):
    docs = frame(spark, texts(), partitions=partitions)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs, window=window).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], window)


def test_repeated_ids_null_ids_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = frame(spark, [passage, passage, passage, passage + " z"], ids=[4, 4, None, 5])
    got = sorted((r.doc_id or -1, r.text) for r in remove_repeats(docs).collect())
    assert got == [(-1, ""), (4, passage), (4, passage), (5, "z")]
    assert remove_repeats(docs.where("doc_id > 9")).count() == 0


def test_different_windows_with_one_hash_are_told_apart(monkeypatch):
    from ratingrift.llm import substring_dedup
    codes, starts = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3]), np.array([0, 3, 6])
    monkeypatch.setattr(substring_dedup, "mixed", lambda keys: keys * np.uint64(0))
    order, new = sort_windows(codes, starts, 3)
    assert sorted(order[:2]) == [0, 2] and new.tolist() == [True, False, True]
