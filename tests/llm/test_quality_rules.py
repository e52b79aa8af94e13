"""Measurements against plain Python; policies and ablations by hand."""

import random
import re
from collections import Counter

from corpora import frame, texts

from ratingrift.llm.quality_rules import POLICIES, RULES, ablation, ledger, mask, passes


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}))


def test_measurements(spark):
    rng = random.Random(8)
    rows = texts(9) + ["\n".join(rng.choices(["a b", "c # d", "", " ", "é <x>"], k=k)) for k in (1, 5, 40) for _ in range(9)]
    docs = frame(spark, rows, ids=list(range(len(rows)))).selectExpr("*", "1 as words", "2 as failures")
    got = {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(rows)}
    assert ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation(spark):
    few, symbols = mask(["few_words"]), mask(["symbols"])
    rows = spark.createDataFrame([(0,), (few,), (few,), (symbols,), (few | symbols,)], "failures long")
    assert rows.where(passes(1)).count() == 2 and rows.where(passes(2)).count() == 1
    got = {r.rule: (r.failed, r.alone) for r in ablation(rows, 2).collect()}
    assert got == {name: {"few_words": (3, 2), "symbols": (2, 1)}.get(name, (0, 0)) for name in RULES}
    assert set(POLICIES[1]) < set(POLICIES[2])
