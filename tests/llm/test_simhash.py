"""Fingerprints and groups against a version that compares all pairs."""

import itertools
import re

import pytest
import xxhash
from corpora import frame, texts
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingrift.llm.simhash import links, masks, near_duplicates, signed, without_near_duplicates


def fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=2):
    """The least key of each key's component, for fingerprints by key."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= distance and least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_groups_are_those_of_all_pairs(spark):
    rows = texts(2, 150)
    rows += [" ".join((t or "").split()[:-1]) for t in rows[:80]]
    docs = frame(spark, rows, ids=list(range(len(rows))))
    prints = {i: fingerprint(t) for i, t in enumerate(rows)}
    least = groups(prints)
    assert len(set(least.values())) < len(set(prints.values()))
    got = {r.doc_id: (r["print"], r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (signed(prints[i]), least[i]) for i in prints}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


@given(st.sets(st.integers(0, 63), max_size=2))
def test_some_table_leaves_out_any_two_bits(bits):
    assert any(not any(m >> b & 1 for b in bits) for m in masks(2))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sets(st.integers(0, 63), max_size=3)), max_size=25))
def test_links_join_what_is_near(spark, changes):
    prints = {sum(1 << b for b in bits) ^ centre * 0x123456789ABCDEF1 % 2**64 for centre, bits in changes}
    found = links(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in found)
    least = {signed(p): signed(p) for p in prints}
    for _ in prints:
        for r in found:
            least[r.a] = least[r.b] = min(least[r.a], least[r.b])
    assert least == groups({signed(p): p for p in prints})


def test_odd_rows(spark):
    docs = frame(spark, [None, "", "same text here now", "same text here now", "other words stand here"], ids=[3, 1, 5, 5, None])
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect()) == [(0, None), (1, 1), (3, 1), (5, 5), (5, 5)]
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(docs).collect()) == [0, 1, 5]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    copy, own, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = frame(spark, [copy, copy, own, own, other], ids=[1, 5, 5, 5, 5])
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect()) == [(1, copy), (5, own), (5, other)]
