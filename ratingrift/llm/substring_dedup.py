"""Removal of passages that an earlier document already holds.

A window of 13 words is a repeat if the same words also stand in a document with a smaller id. Windows
are counted by super-k-mers: each window has a minimiser, the least hash among its word triples, and
consecutive windows with the same minimiser travel as one packed string to the minimiser's bucket.
Equal windows share their minimiser, so they meet in one bucket, where sorting brings them together.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import QUESTION, ask, blocks, bucket_count, settle
from ratingrift.llm.words import MIX, Words, binary_array, hashed, mixed, ranges
from ratingrift.sources.tables import table_path

WINDOW = 13
GRAM = 3
NEVER = np.iinfo(np.int64).max


def sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each ``width`` neighbours, by doubling; the last joint may overlap."""
    done = 1
    while 2 * done <= width:
        values = join(values[:-done], values[done:])
        done *= 2
    return join(values[: len(values) - width + done], values[width - done:]) if width > done else values


class SuperKmers:
    """The distinct super-k-mers of a block, ordered by bucket, and where they occur."""

    def __init__(self, words: Words, window: int, buckets: int):
        gram = min(GRAM, window)
        starts = np.flatnonzero(words.left() >= window)
        if not len(starts):
            self.first = self.windows = self.which = self.bucket = self.size = self.base = np.zeros(0, np.int64)
            self.packed = binary_array(np.zeros(0, np.uint8), np.zeros(1, np.int64))
            return
        word = words.keys
        grams = word[: len(word) - gram + 1].copy()
        for i in range(1, gram):
            grams = grams * MIX + word[i: len(word) - gram + 1 + i]
        least = sliding(mixed(grams), window - gram + 1, np.minimum)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) != 1)
        run = np.flatnonzero(new)
        self.first = starts[run]
        self.windows = np.diff(np.append(run, len(starts)))
        begin = words.starts[self.first]
        length = words.starts[self.first + self.windows + window - 1] - begin
        ends = np.cumsum(length)
        data = words.data[ranges(begin.astype(np.int64), length)]
        data[ends - 1] = 0x0A
        coded = binary_array(data, np.append(0, ends)).dictionary_encode()
        which = coded.indices.to_numpy()
        sample = np.zeros(len(coded.dictionary), np.int64)
        sample[which] = np.arange(len(which))
        bucket = (least[run][sample] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.which = place[which]
        self.bucket, self.size = bucket[order], self.windows[sample][order]
        self.base = np.cumsum(self.size) - self.size
        self.packed = coded.dictionary.take(pa.array(order))


def questions(table: pa.Table, window: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """For each bucket: the block's super-k-mers, with the least and the largest id that holds each."""
    words = Words(table.column("text"))
    kmers = SuperKmers(words, window, buckets)
    n = len(kmers.bucket)
    owner = ids(table)[np.searchsorted(words.bounds, kmers.first, "right") - 1]
    low, high = np.full(n, NEVER), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, kmers.which, owner)
    np.maximum.at(high, kmers.which, owner)
    cuts = np.flatnonzero(np.diff(kmers.bucket, prepend=-1, append=-1)) if n else []
    pack = zstandard.ZstdCompressor(level=3).compress
    offsets = np.frombuffer(kmers.packed.buffers()[1], np.int64)
    data = memoryview(kmers.packed.buffers()[2] or b"")
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(kmers.bucket[a]), pack(b"".join([struct.pack("<q", b - a), low[a:b].tobytes(),
                                                   (high[a:b] - low[a:b]).tobytes(),
                                                   data[offsets[a]: offsets[b]]]))


def ids(table: pa.Table) -> np.ndarray:
    """The documents' ids; a null id counts as larger than any other."""
    return table.column("doc_id").fill_null(int(NEVER)).to_numpy()


def answers(messages: list[bytes], window: int) -> list[bytes]:
    """For each block's message: the windows that a smaller id holds than the block's largest holder, and that id."""
    lows, highs, texts, sizes = [], [], [], []
    unpack = zstandard.ZstdDecompressor().decompress
    for message in map(unpack, messages):
        n = struct.unpack_from("<q", message)[0]
        lows.append(np.frombuffer(message, np.int64, n, 8))
        highs.append(np.frombuffer(message, np.int64, n, 8 + 8 * n) + lows[-1])
        texts.append(np.frombuffer(message, np.uint8, offset=8 + 16 * n))
        sizes.append(n)
    data = np.concatenate(texts)
    texts.clear()
    ends = np.flatnonzero((data == 0x20) | (data == 0x0A)) + 1
    last = np.flatnonzero(data[ends - 1] == 0x0A)
    keys = hashed(data, np.append(0, ends[:-1]), np.diff(ends, prepend=0) - 1)
    del data, ends
    count = np.diff(last, prepend=-1) - window + 1
    starts = ranges(last + 2 - window - count, count)
    low, high = np.repeat(np.concatenate(lows), count), np.repeat(np.concatenate(highs), count)
    order, new = sort_windows(keys, starts, window)
    least = np.minimum.reduceat(low[order], np.flatnonzero(new))
    earliest = np.empty_like(low)
    earliest[order] = least[np.cumsum(new) - 1]
    found = np.flatnonzero(earliest < high)
    cuts = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(sizes))]
    pack = zstandard.ZstdCompressor(level=3).compress
    out = []
    for a, b, c in zip(cuts[:-1], cuts[1:], np.split(found, np.searchsorted(found, cuts[1:-1]))):
        out.append(pack(np.diff(c - a, prepend=0).astype(np.int64).tobytes() + earliest[c].tobytes()) if len(c) else b"")
    return out


def sort_windows(keys: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal windows side by side, and where in it a new window begins.

    Windows are sorted by a hash of their words' keys, and neighbours then compared word by word. Should two different
    windows share a hash, all are sorted by their words instead.
    """
    key = sliding(keys, window, lambda a, b: mixed(a * MIX + b))[starts]
    order = np.argsort(key)
    key = key[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    new = np.ones(len(order), bool)
    new[same + 1] = False
    a, b = starts[order[same]], starts[order[same + 1]]
    if any((keys[a + i] != keys[b + i]).any() for i in range(window)):
        order = np.lexsort([keys[starts + i] for i in reversed(range(window))])
        at = starts[order]
        new[1:] = np.any([keys[at[1:] + i] != keys[at[:-1] + i] for i in range(window)], axis=0)
    return order, new


def finish(table: pa.Table, got: dict[int, bytes], window: int, buckets: int) -> pa.Table:
    """The block's documents without the words of repeated windows."""
    words = Words(table.column("text"))
    kmers = SuperKmers(words, window, buckets)
    owner = ids(table)
    earliest = np.full(int(kmers.size.sum()), NEVER)
    unpack = zstandard.ZstdDecompressor().decompress
    for bucket, message in got.items():
        if message:
            at, value = np.frombuffer(unpack(message), np.int64).reshape(2, -1)
            earliest[kmers.base[np.searchsorted(kmers.bucket, bucket)] + np.cumsum(at)] = value
    windows = ranges(kmers.first, kmers.windows)
    least = earliest[ranges(kmers.base[kmers.which], kmers.windows)]
    repeated = windows[least < owner[np.searchsorted(words.bounds, windows, "right") - 1]]
    change = np.zeros(len(words) + window + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + window, -1)
    kept = np.cumsum(change)[: len(words)] <= 0
    before = np.append(0, np.cumsum(kept))
    lengths = np.diff(words.starts)
    kept_text = words.data[np.repeat(kept, lengths)]
    offsets = np.append(0, np.cumsum(lengths[kept]))[before[words.bounds]]
    glue = np.ones(len(kept_text), bool)
    glue[offsets[1:][np.diff(offsets) > 0] - 1] = False
    offsets = offsets - np.append(0, np.cumsum(np.diff(offsets) > 0))
    n_kept = np.diff(before[words.bounds])
    return pa.table({"doc_id": table.column("doc_id"), "text": binary_array(kept_text[glue], offsets).cast(pa.binary()).cast(pa.string()),
                     "n_words": words.counts, "n_removed": words.counts - n_kept})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row for each document: doc_id, text (its kept words, joined by one space), n_words, n_removed.

    A word goes if it lies in a window of ``window`` words that also stands in a document with a smaller
    id. Repeats within one document stay, and so do rows that share an id. Null texts and texts without a
    word give an empty text. A null id counts as larger than any other. Other columns are not read.
    """
    held = blocks(docs, id_col, text_col)
    buckets = bucket_count(docs)
    asked = ask(held, lambda table: questions(table, window, buckets))

    def answer(group: pa.Table) -> pa.Table:
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "message": pa.array(answers(group.column("message").to_pylist(), window), pa.binary())})

    answered = asked.groupBy("bucket").applyInArrow(answer, QUESTION).where(F.length("message") > 0)
    return settle(held, answered, lambda table, got: finish(table, got, window, buckets),
                  "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages that an earlier one holds: doc_id, n_words, n_removed, kept_sha256."""
    kept = remove_repeats(spark.read.parquet(table_path(root, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
