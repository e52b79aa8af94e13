import random
import re

import numpy as np
import pytest

from corpora import DOCUMENTS, frame, texts
from ratingrift.llm.minhash import near_duplicates, signatures


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows: dict[int, str | None], size: int = 2, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, size) for i, text in rows.items()}
    group = {i: i for i in rows}
    for i in sorted(rows):
        for j in rows:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in rows}


def near_copies(seed: int) -> list[str]:
    """Made-up texts: an original with near copies that are less alike among each other, copies of copies, and single ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(500))
    out = []
    for _ in range(12):
        original = [word() for _ in range(rng.choice([3, 11, 40, 300]))]
        for edits in rng.choices([0, 1, 2, 4, 9, 20], k=8):
            copy = list(original)
            for _ in range(min(edits, len(copy) // 8)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
            if rng.random() < 0.3:
                original = copy
    return out


@pytest.mark.parametrize("unit_shingles", [100, 1 << 20])
def test_equals_the_comparison_of_all_pairs(spark, unit_shingles):
    rows = near_copies(3) + texts(5, 40)
    ids = random.Random(1).sample(range(10_000), len(rows))
    found = near_duplicates(frame(spark, rows, ids), unit_shingles=unit_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(dict(zip(ids, rows)))
    assert len(found) == len(rows)


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    from pyspark.sql import functions as F
    rows = [(4, "a b c"), (4, "a b c"), (4, "other words"), (None, "A b  c"), (9, "other words"), (None, "alone here"), (2, None), (1, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
    docs = docs.withColumns({c: F.lit("x") for c in ("shingles", "digest", "cluster", "bands", "code", "least")})
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 2, 4), (4, 2, 4), (4, 1, 4), (None, 2, 4), (9, 1, 4), (None, 1, None), (2, 0, 2), (1, 0, 1)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_equal_coordinates_estimate_the_similarity():
    keys = np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64)
    first, second = keys[:1000], keys[500:]
    values = signatures(np.concatenate([first, second]), np.array([0, 1000, 2000]), 4000)
    assert abs((values[0::1, 0] == values[:, 1]).mean() - 1 / 3) < 0.03
