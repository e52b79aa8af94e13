"""Removal of documents that hold passages of a test set.

Each few megabytes of documents get a suffix array: the order in which the texts from each word on would be
sorted. All occurrences of a passage then lie side by side, and a binary search finds them. Every word of the
test set that begins a window of 13 words is looked up in every array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import slices
from ratingrift.llm.words import PUNCTUATION, Words, coded, ranges
from ratingrift.sources.tables import table_path

WINDOW = 13
SLICE_BYTES = 4 << 20
#: A test set is sent to the executors in parts of at most so many bytes (or one item), each searched in turn.
PART_BYTES = 8 << 20
#: A document is contaminated if so many hundredths of its words lie in test passages.
PERCENT = 5

OVERLAP = "struct<n_words long, n_hit long, longest long, items array<string>, hit binary>"


class Passages:
    """The distinct windows of a part of the test set, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), lower=True, gaps=PUNCTUATION)
        keys = words.keys
        codes, first = coded(keys)
        self.vocabulary = keys[first]
        counts = words.counts
        size = np.minimum(counts, window)
        n = np.where(counts > 0, counts - size + 1, 0)
        starts = ranges(words.bounds[:-1], n)
        sizes = np.repeat(size, n)
        at = np.minimum(starts[:, None] + np.arange(window), max(len(codes) - 1, 0))
        # Places behind a short item's end hold -1.
        rows = np.where(np.arange(window) < sizes[:, None], codes[at] if len(codes) else 0, -1)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, starts)
        self.sizes = (self.rows >= 0).sum(1)
        order = np.argsort(which, kind="stable")
        self.items = np.array([i for i, _ in items], object)[np.repeat(np.arange(len(items)), n)[order]]
        self.of = np.searchsorted(which[order], np.arange(len(self.rows) + 1))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` codes (at least 0) that begin there; the rest counts as -1."""
    bits = int(codes.max(initial=0) + 1).bit_length()
    step = 63 // bits
    padded = np.append(codes + 1, np.zeros(depth + step, np.int64))
    key = np.zeros(len(codes) + depth, np.int64)
    for i in range(step):
        key = key << bits | padded[i: i + len(key)]
    order = np.argsort(key[: len(codes)], kind="stable")
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    for done in range(step, depth, step):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        group, later = np.cumsum(new)[tied], key[order[tied] + done]
        sort = np.lexsort([later, group])
        order[tied] = order[tied][sort]
        later = later[sort]
        new[tied[1:]] |= later[1:] != later[:-1]
    return order


def search(codes: np.ndarray, order: np.ndarray, rows: np.ndarray, after: bool) -> np.ndarray:
    """For each row of codes, how many suffixes sort before it (after: or begin with it)."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(order))
    padded = np.append(codes, np.full(rows.shape[1], -1))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        sign = np.zeros(len(rows), np.int64)
        for i in range(rows.shape[1]):
            sign = np.where((sign == 0) & (rows[:, i] >= 0), np.sign(padded[at + i] - rows[:, i]), sign)
        less = (sign < 0) | (after & (sign == 0))
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def overlap(texts: pa.ChunkedArray, passages: Passages, earlier: list[dict | None]) -> list[dict]:
    """For each text what OVERLAP says, with what earlier parts of the test set have found."""
    words = Words(texts, lower=True, gaps=PUNCTUATION)
    keys = words.keys
    codes, first_place = coded(keys)
    hit, items, longest = np.zeros(len(words), bool), {}, np.zeros(len(texts), np.int64)
    # Each text ends with a code of its own, so no passage reaches into the next text.
    own = np.insert(codes + 1, words.bounds[1:], 0)
    shift = lambda at: at - (np.searchsorted(words.bounds[1:] + np.arange(len(texts)), at, "left"))
    known = pd.Index(keys[first_place]).get_indexer(passages.vocabulary)
    known = np.where(known < 0, -1, known + 1)
    rows = np.where(passages.rows >= 0, np.append(known, -1)[passages.rows], -2)
    possible = np.flatnonzero((rows != -1).all(1))
    if len(possible) and len(codes):
        order = suffix_array(own, rows.shape[1])
        rows = rows[possible]
        first, last = (search(own, order, rows, after) for after in (False, True))
        place = order[ranges(first, last - first)]
        at, which = shift(place), np.repeat(possible, last - first)
        hit[ranges(at, passages.sizes[which])] = True
        text = np.searchsorted(words.bounds, at, "right") - 1
        for t, w in set(zip(text.tolist(), which.tolist())):
            items.setdefault(t, set()).update(passages.items[passages.of[w]: passages.of[w + 1]].tolist())
    out = []
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        own_hit, found = hit[a:b], items.get(i, set())
        if earlier[i] and earlier[i]["items"]:
            own_hit = own_hit | np.unpackbits(np.frombuffer(earlier[i]["hit"], np.uint8), count=b - a).astype(bool)
            found |= set(earlier[i]["items"])
        change = np.flatnonzero(np.diff(np.concatenate([[0], own_hit.view(np.int8), [0]]))) if found else np.zeros(0, int)
        out.append({"n_words": int(b - a), "n_hit": int(own_hit.sum()) if found else 0,
                    "longest": int((change[1::2] - change[::2]).max(initial=0)), "items": sorted(found),
                    "hit": np.packbits(own_hit).tobytes() if found else b""})
    return out


def parts(benchmark: DataFrame, item_col: str, text_col: str, most: int) -> Iterator[list[tuple[str, str | None]]]:
    """The test set's items in lists of at most ``most`` characters, or one item; one empty list if it has none."""
    held, size, any_sent = [], 0, False
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        n = len(row[1] or "")
        if held and size + n > most:
            yield held
            held, size, any_sent = [], 0, True
        held.append((row[0] or "", row[1]))
        size += n
    if held or not any_sent:
        yield held


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """One row for each row of ``docs``: document (its columns ``keep``, or all) and overlap, what it shares with the test set.

    overlap has n_words; n_hit, the words inside an occurrence of a test window; longest, the longest run of them;
    items, the sorted ids of the items with such windows; hit, a bitmap of the words. A window is ``window``
    consecutive words of an item, or all of a shorter item. Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Null and empty texts and items have no words. A null item id is "". With an
    empty test set nothing is hit.
    """
    context = docs.sparkSession.sparkContext
    out = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.col(text_col).cast("string").alias("text"),
                      F.lit(None).cast(OVERLAP).alias("overlap"))

    def searching(part, last: bool):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in slices(batches, "text", SLICE_BYTES):
                found = overlap(table.column("text"), part.value, table.column("overlap").to_pylist())
                yield from table.set_column(2, table.schema.field(2), pa.array(found, table.schema.field(2).type)).set_column(
                    1, table.schema.field(1), pa.nulls(len(found), pa.string()) if last else table.column(1)).combine_chunks().to_batches()
        return searched

    ahead = parts(benchmark, item_col, item_text_col, part_bytes)
    items = next(ahead)
    while items is not None:
        after = next(ahead, None)
        part = context.broadcast(Passages(items, window))
        out = out.mapInArrow(searching(part, after is None), out.schema)
        items = after
    return out.select("document", "overlap")


def contaminated(percent: int = PERCENT):
    """Whether at least ``percent`` hundredths of the words, and at least one, lie in test passages."""
    return F.coalesce((F.col("overlap.n_hit") > 0) & (100 * F.col("overlap.n_hit") >= percent * F.col("overlap.n_words")),
                      F.lit(False))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, that are not contaminated by the test set."""
    return benchmark_overlap(docs, benchmark).where(~contaminated(percent)).select("document.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's overlap with the benchmark: words, words hit, items found and whether it is contaminated."""
    found = benchmark_overlap(spark.read.parquet(table_path(root, "documents")),
                              spark.read.parquet(table_path(root, "benchmark")), keep=["doc_id"])
    return found.select("document.doc_id", "overlap.n_words", "overlap.n_hit",
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), F.col("overlap.longest").alias("longest_hit"))
