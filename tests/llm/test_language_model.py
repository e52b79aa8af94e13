"""The automaton's scores against the stated formula, evaluated token by token over plain counts."""

import math
import re
import zlib
from collections import Counter

import pytest
from corpora import frame, texts

from ratingrift.llm.language_model import GROWTH, fitted_strength, questions, score_texts


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def expected(rows):
    train = [t for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1]
    one = Counter(w for t in train for w in tokens(t))
    two = Counter(p for t in train for p in zip(["<start>", *tokens(t)], tokens(t)))
    three = Counter(p for t in train for p in zip(["<start>", *tokens(t)], tokens(t), tokens(t)[1:]))
    total, before = sum(one.values()), one | Counter({"<start>": len(train)})

    def strength(longer, states):
        by_bits = [0] * 64
        for c in states:
            by_bits[c.bit_length()] += c
        return fitted_strength(sum(c == 1 for c in longer.values()), by_bits)

    first, second = strength(two, one.values()), strength(three, [c for (_, w), c in two.items() if w is not None])
    share = lambda w: (one[w] + 0.5) / (total + 0.5 * (len(one) + 1))
    out = {}
    for i, text in rows:
        own = tokens(text)
        p = 0.0
        for g, h, w in zip([None, "<start>", *own], ["<start>", *own], own):
            s = first * before[h] ** GROWTH
            q = (two[h, w] + s * share(w)) / (before[h] + s) if before[h] else share(w)
            if h != "<start>" and two[g, h]:
                s = second * two[g, h] ** GROWTH
                q = (three[g, h, w] + s * q) / (two[g, h] + s)
            p += math.log10(q)
        out[i] = (zlib.crc32(str(i).encode()) % 5 == 1, len(own), sum(one[w] > 0 for w in own), total,
                  pytest.approx(sum(math.log10(share(w)) for w in own)), pytest.approx(p))
    return out


@pytest.mark.parametrize("partitions", [1, 6])
def test_scores_follow_the_formula(spark, partitions):
    docs = frame(spark, texts(3), partitions=partitions)
    got = {r[0]: tuple(r[1:]) for r in score_texts(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_copies_score_better_than_single_words_tell(spark):
    rows = texts(5, 200)
    copies = [t for t in rows if t and len(t.split()) > 30] * 4
    got = score_texts(frame(spark, copies, ids=list(range(len(copies))))).where("held_out").collect()
    assert len(got) > 10 and sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)


def test_the_word_before_the_last_counts(spark):
    train = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 != 1][:40]
    docs = frame(spark, ["a x b", "c x d"] * 20 + ["a x b", "a x d"], ids=[*train, 1003, 1006])
    score = {r.doc_id: r.score for r in score_texts(docs).where("held_out").collect()}
    assert score[1003] > score[1006] + 0.5


def test_empty_tables_and_null_ids(spark):
    docs = frame(spark, ["a b", None], ids=[None, None])
    assert [r.n_tokens for r in score_texts(docs).orderBy("n_tokens").collect()] == [1, 3]
    assert score_texts(docs.limit(0)).count() == 0


def test_questions_leave_no_files_behind(spark):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def shuffled() -> int:
        files = env.blockManager().diskBlockManager().getAllFiles()
        return sum(f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_"))

    docs = frame(spark, [" ".join(f"w{i * j % 9973}" for j in range(2000)) for i in range(1, 60)])
    table = docs.toArrow()
    sent = sum(len(message) for _, message in questions(table, 8, 5, 1))
    before = shuffled()
    score_texts(docs)
    assert shuffled() - before < sent / 2
