import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpora import DOCUMENTS
from ratingrift.llm.phrases import collocations


def expected(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = lambda short, long: any(long[i: i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = []
    for (lang, *words), a in found.items():
        if any(p[0] == lang and len(p) - 1 > len(words) and 100 * b >= 80 * a and inside(words, list(p[1:])) for p, b in found.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])], k) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
        out.append((lang, " ".join(words), a, l, r, total[lang], score))
    out.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    ranked, last = [], Counter()
    for lang, *rest in out:
        last[lang] += 1
        ranked.append((lang, last[lang], *rest))
    return [row for row in ranked if row[1] <= top]


def corpus(seed: int) -> list[tuple[str | None, str | None]]:
    """Made-up texts in which some words go together, one pair is very frequent, and languages share words."""
    rng = random.Random(seed)
    words = [c + s for c in "abé🙂xyz" for s in ("", "o", "Ü", "'s", "-")]
    fixed = [rng.choices(words, k=rng.choice([2, 3, 4, 6])) for _ in range(12)]
    rows = []
    for _ in range(150):
        text = ""
        for _ in range(rng.choice([0, 1, 5, 40])):
            text += rng.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", " ", " ", " "])
            text += " ".join(rng.choice([["of", "The"], rng.choice(fixed), [rng.choice(words)], [rng.choice(words)]]))
        rows.append((rng.choice(["en", "de", "de", None, "a language \"x\""]), text))
    return [*rows, ("en", None), ("fr", ""), ("fr", " .. "), (None, "a " * 500)]


@pytest.mark.parametrize("least, top", [(5, 2000), (12, 7)])
def test_equals_counting_all_phrases(spark, least, top):
    rows = corpus(least)
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, (lang, text) in enumerate(rows)], DOCUMENTS).repartition(5)
    docs = docs.withColumns({c: F.lit("x") for c in ("phrase", "words", "n", "score", "rank")})
    found = sorted(tuple(row) for row in collocations(docs, least=least, top=top).collect())
    assert found == sorted(expected(rows, least, top)) and len(found) > 10


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)).count() == 0
