"""Phrases of several words that occur together more often than their parts would let expect, by language.

Counts of word sequences are kept in weighted acyclic automata. Each shard of the texts sorts the sequences that begin at its
words and builds its automaton step by step: a sequence adds arcs only for the words that it doesn't share with the one before it. The
shards' automata are cut into ranges of prefixes. For each range they are united, and weights of equal sequences are summed. As each
occurrence of a phrase begins at some word, the weight below a phrase's state is its count. The parts of a phrase are then looked up
in the same weights. Words are ordered by a hash, so that ranges of equal size can be found from the texts' own quantiles, and
a frequent word or pair is spread over several ranges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingrift.llm.blocks import bucket_count, slices
from ratingrift.llm.words import LOWER, MIX, as_bytes, binary_array, hashed, mixed, ranges
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one holds it in so many hundredths of its occurrences.
PERCENT = 80
TOP = 2000
SCALE = 2_000_000
UNKNOWN = "und"

SLICE_BYTES = 4 << 20
#: One of so many sequences of a shard, in their order, stands for its neighbours when ranges are chosen.
STRIDE = 4096
#: Bits of an order key for each of a sequence's first three words.
BITS = 21

#: Bytes that end a piece of text; phrases don't reach over them.
CUTS = np.zeros(256, bool)
CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = CUTS.copy()
GAPS[[0x20, 0x09]] = True

COUNT = "lang string, phrase string, words int, n long"


def order_keys(language: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Sortable keys of sequences, from the keys of their language and first three words (0: none).

    Sequences that begin alike have keys that begin alike.
    """
    out = mixed(language * MIX + words[0]) >> np.uint64(64 - BITS)
    for word in words[1:3]:
        out = out << np.uint64(BITS) | np.where(word > 0, mixed(word) >> np.uint64(64 - BITS), np.uint64(0))
    return out


class Sequences:
    """The sequences of up to ``longest`` words that begin at each word of a table's texts and end with their piece."""

    def __init__(self, table: pa.Table, longest: int):
        data, offsets = as_bytes(table.column("text"))
        self.data = LOWER[data]
        gap = GAPS[self.data]
        self.starts = np.flatnonzero(~gap & np.append(True, gap[:-1])[: len(gap)])
        self.lengths = np.flatnonzero(gap & np.append(False, ~gap[:-1])[: len(gap)]) - self.starts
        piece = np.cumsum(CUTS[self.data])[self.starts]
        languages = table.column("lang").combine_chunks().dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = languages.indices.to_numpy()[np.searchsorted(offsets, self.starts, "right") - 1].astype(np.int64)
        self.language_key = name_keys(self.languages)[self.language]
        keys = hashed(self.data, self.starts, self.lengths)
        n = len(keys)
        #: How many words a sequence has, and the keys of its first, second, ... word.
        self.size, self.keys = np.zeros(n, np.int64), []
        for i in range(longest):
            there = np.zeros(n, bool)
            there[: max(0, n - i)] = piece[i:] == piece[: max(0, n - i)]
            self.size += there
            self.keys.append(np.where(there, np.append(keys[i:], np.zeros(min(i, n), np.uint64)), np.uint64(0)))
        self.order = order_keys(self.language_key, self.keys)


def automaton(table: pa.Table, longest: int, edges: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """A shard's automaton, cut at the order keys ``edges``.

    A piece names, for every sequence in order, its language, how often it occurs, how many words it has and how many of these it
    shares with the one before; then the words that its new arcs carry.
    """
    own = Sequences(table, longest)
    if not len(own.size):
        return
    whole = own.language_key
    for keys in own.keys:
        whole = mixed(whole * MIX + keys)
    rank = np.lexsort([whole, own.order])
    new = np.flatnonzero(np.append(True, (whole[rank[1:]] != whole[rank[:-1]]) | (own.order[rank[1:]] != own.order[rank[:-1]])))
    count, at = np.diff(np.append(new, len(rank))), rank[new]
    cuts = np.concatenate([[0], np.searchsorted(own.order[at], edges), [len(at)]])
    shared, same = np.zeros(len(at), np.int64), own.language[at[1:]] == own.language[at[:-1]]
    for keys in own.keys:
        same = same & (keys[at[1:]] == keys[at[:-1]]) & (keys[at[1:]] > 0)
        shared[1:] += same
    shared[cuts[:-1][np.diff(cuts) > 0]] = 0
    arcs = own.size[at] - shared
    word = ranges(at + shared, arcs)
    ends = np.cumsum(own.lengths[word] + 1)
    text = own.data[ranges(own.starts[word], own.lengths[word] + 1)]
    text[ends - 1] = 0x20
    first, ends = np.append(0, np.cumsum(arcs)), np.append(0, ends)
    pack, names = zstandard.ZstdCompressor(level=3).compress, json.dumps(own.languages).encode()
    for bucket, (a, b) in enumerate(pairwise(cuts.tolist())):
        if a < b:
            yield bucket, pack(b"".join([np.array([len(names), b - a], "<u4").tobytes(), names,
                                         own.language[at[a:b]].astype("<u4").tobytes(), count[a:b].astype("<u4").tobytes(),
                                         own.size[at[a:b]].astype(np.uint8).tobytes(), shared[a:b].astype(np.uint8).tobytes(),
                                         text[ends[first[a]]: ends[first[b]]].tobytes()]))


class Union:
    """The sequences of several automata: language (a place in ``languages``), count, and for each of their words the place
    of its text in ``data`` (-1: none)."""

    def __init__(self, messages: list[bytes], longest: int):
        unpack = zstandard.ZstdDecompressor().decompress
        place: dict[str, int] = {}
        texts, language, count, words, total = [], [], [], [[] for _ in range(longest)], 0
        for message in map(unpack, messages):
            n_names, n = np.frombuffer(message, "<u4", 2).tolist()
            # Shards number their languages each in its own way.
            names = np.array([place.setdefault(name, len(place)) for name in json.loads(message[8: 8 + n_names])])
            numbers = np.frombuffer(message, "<u4", 2 * n, 8 + n_names).reshape(2, n)
            language.append(names[numbers[0]])
            count.append(numbers[1].astype(np.int64))
            size, shared = np.frombuffer(message, np.uint8, 2 * n, 8 + n_names + 8 * n).reshape(2, n).astype(np.int64)
            texts.append(np.frombuffer(message, np.uint8, offset=8 + n_names + 10 * n))
            first = np.cumsum(size - shared) - (size - shared) + total
            for level, arcs in enumerate(words):
                # The arc is the sequence's own, or that of the last sequence before it that has one here.
                last = np.maximum.accumulate(np.where((shared <= level) & (level < size), np.arange(n), 0))
                arcs.append(np.where(level < size, first[last] + level - shared[last], -1))
            total += int((size - shared).sum())
        self.languages, self.data = list(place), np.concatenate(texts)
        self.language, self.count = np.concatenate(language), np.concatenate(count)
        self.words = [np.concatenate(arcs) for arcs in words]
        self.ends = np.flatnonzero(self.data == 0x20)
        self.starts = np.append(0, self.ends[:-1] + 1)

    def texts_of(self, words: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Phrases of so many of the ``words`` each, joined by one space."""
        length = self.ends[words] - self.starts[words] + 1
        length[(np.cumsum(sizes) - 1)[sizes > 0]] -= 1
        offsets = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(sizes))]
        return binary_array(self.data[ranges(self.starts[words], length)], offsets).cast(pa.binary()).cast(pa.string())


def name_keys(names: list[str]) -> np.ndarray:
    data, offsets = as_bytes(pa.array(names, pa.string()))
    return hashed(data, offsets[:-1], np.diff(offsets))


def united(messages: list[bytes], longest: int, least: int, low: int, high: int) -> pa.Table:
    """The counts of all phrases in the union of some automata that cover the order keys from ``low`` up to ``high``.

    Phrases that may go on in other ranges are given with what this range adds, others only if they occur ``least`` times.
    """
    own = Union(messages, longest)
    word = hashed(own.data, own.starts, own.ends - own.starts)
    codes = pd.factorize(word)[0].astype(np.int64)
    order = order_keys(name_keys(own.languages)[own.language], [np.where(w >= 0, word[w], np.uint64(0)) for w in own.words])
    every = np.arange(len(own.languages))
    found = [(np.zeros(len(every), np.int64), every, np.bincount(own.language, own.count, len(every)).astype(np.int64), every[:0])]
    at, state = np.arange(len(order)), own.language
    for depth, words in enumerate(own.words, 1):
        # The states after ``depth`` words: one for each state before and word behind it.
        live = words[at] >= 0
        at, state = at[live], state[live]
        state, distinct = pd.factorize(state * len(word) + codes[words[at]])
        weight, sample = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        np.add.at(weight, state, own.count[at])
        sample[state] = at
        rest = np.uint64((1 << BITS * max(0, 3 - depth)) - 1)
        kept = np.flatnonzero((weight >= least) | (order[sample] & ~rest < np.uint64(low)) | (order[sample] | rest >= np.uint64(high)))
        sample = sample[kept]
        found.append((np.full(len(kept), depth), own.language[sample], weight[kept],
                      np.stack([w[sample] for w in own.words[:depth]], 1).ravel()))
    size, language, weight, words = map(np.concatenate, zip(*found))
    return pa.table({"lang": pa.array(own.languages, pa.string()).take(pa.array(language)), "phrase": own.texts_of(words, size),
                     "words": pa.array(size, pa.int32()), "n": weight})


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """lang, phrase, words (its number of words) and n, for all phrases of up to ``longest`` words that occur ``least`` times
    or more in the texts of a language. The empty phrase has 0 words and counts all words of the language."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    buckets = bucket_count(docs)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text", SLICE_BYTES):
            keys = np.sort(Sequences(table, 3).order)[::STRIDE]
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys.astype(np.int64))})

    shares = [i / buckets for i in range(1, buckets)]
    edges = np.unique(np.array(rows.mapInArrow(sampled, "key long").agg(
        F.percentile_approx("key", shares, 20 * buckets)).first()[0] or [], np.uint64))
    bounds = [0, *edges.tolist(), 1 << 3 * BITS]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text", SLICE_BYTES):
            if sent := list(automaton(table, longest, edges)):
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in sent], pa.int32()), pa.array([m for _, m in sent], pa.binary())],
                                                 ["bucket", "message"])

    def unite(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket")[0].as_py()
        return united(group.column("message").to_pylist(), longest, least, bounds[bucket], bounds[bucket + 1])

    parts = rows.mapInArrow(cut, "bucket int, message binary").groupBy("bucket").applyInArrow(unite, COUNT)
    return (parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def exact(column: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 percent: int = PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r (its parts' counts), n (all words), score.

    A phrase has 2 to ``longest`` words of one piece of text; pieces end at punctuation and line breaks, and A-Z count as lower case. It
    occurs ``least`` times or more. Its score is 2,000,000 * a / (l + r), rounded down, for the cut into two parts that
    gives the lowest one (of several the earliest). A phrase that a longer one holds in ``percent`` hundredths
    of its occurrences is left out. Ties go by count, then by the phrase's bytes. A null language counts as "und", a null text
    as empty. Repeated rows count each. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, text_col, lang_col, longest, least).checkpoint()
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("double", exact("a") * SCALE).withColumn("both", exact("l") + exact("r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("double div both").alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda first: part(first, n)))))
    held = phrases.where("words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(exact("longer") * 100 < exact("a") * percent, F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of the documents in each language whose words belong together most."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
