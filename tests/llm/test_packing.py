"""Token ids against the tokenizer's own, exact round trips, and plans against the best possible."""

import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from corpora import frame, texts
from tokenizers import Tokenizer

from ratingrift.llm.packing import TOKENIZER, pack, plan

FILES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER)


def fewest(sizes, capacity):
    """The least number of sequences, by trying everything."""
    @cache
    def rest(left, room):
        if not left:
            return 0
        return min((rest(left[:i] + left[i + 1:], room - s) if s <= room else 1 + rest(left[:i] + left[i + 1:], capacity - s))
                   for i, s in enumerate(left) if not i or left[i - 1] != s)
    return rest(tuple(sorted(sizes)), 0)


def test_plans_hold_all_pieces_in_few_sequences():
    rng, over = np.random.default_rng(0), 0
    for _ in range(60):
        capacity = int(rng.integers(4, 30))
        sizes = rng.integers(1, capacity + 1, rng.integers(0, 9))
        counts = np.bincount(sizes, minlength=capacity + 1)
        found = plan(counts)
        assert all(sum(s * n for s, n in pattern) <= capacity for pattern, _ in found)
        held = np.zeros_like(counts)
        for pattern, copies in found:
            for s, n in pattern:
                held[s] += n * copies
        assert (held == counts).all()
        over += sum(copies for _, copies in found) - fewest(sizes.tolist(), capacity)
    assert over <= 1


@pytest.mark.parametrize("capacity", [2048, 16])
def test_sequences_hold_every_id_once(spark, capacity):
    rows = texts(11) + ["a <|endoftext|> b", "\u00a0 x\n\n y", "word " * 3000, "a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    docs = frame(spark, rows, ids=list(range(len(rows))))
    got = pack(docs, FILES, capacity).toPandas()
    tokenizer = Tokenizer.from_file(FILES + ".json")
    for i, text in enumerate(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // capacity)))
        assert (own.length.iloc[1:] == capacity).all() and own.length.sum() == len(ids)
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, held in got.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= capacity
    assert got.sequence_id.nunique() <= got.length.sum() / capacity * 1.02 + 2


def test_repeated_rows_and_empty_tables(spark):
    docs = frame(spark, [None, None, "a"], ids=[3, 3, None])
    got = pack(docs, FILES).toPandas().sort_values("offset")
    assert got.length.tolist() in ([1, 1, 2], [2, 1, 1], [1, 2, 1]) and got.sequence_id.nunique() == 1
    assert pack(docs.limit(0), FILES).count() == 0
