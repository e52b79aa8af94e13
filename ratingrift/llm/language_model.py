"""Scores of texts under a word-triple language model of the corpus.

The model is a backoff automaton. Reading a word leads to the state of the last two words, or of the last one if
the training texts never go on after these two. A state has an arc for each word that followed it in the training
texts, and a failure arc: from two words to the last of them, and from one word to the root, which knows every
word. With c(h) occurrences of a state's words h, c(h, w) of those with w behind them, and P(w | h') the probability
of w in the state to which h fails, an arc carries

    log10 of (c(h, w) + s(h) * P(w | h')) / (c(h) + s(h)),    s(h) = strength * c(h) ** GROWTH,

the failure arc log10 of s(h) / (c(h) + s(h)), and the root log10 of P(w), the smoothed share of the word
among all. So each state's probabilities add up to one. One strength for single words and one for pairs are fitted
to the counts: with them the model expects as many unseen pairs and triples as Good and Turing's estimate, the
share of those that occur once.

The counts grow with the corpus, so no task holds the whole model: blocks of documents ask hash buckets
for the counts of the words, pairs and triples that they hold, and build that part of the automaton.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import QUESTION, ask, blocks, bucket_count, settle
from ratingrift.llm.words import MIX, Words, coded, mixed
from ratingrift.session import SHUFFLE_CLEANUP, setting
from ratingrift.sources.tables import table_path

GROWTH = 0.9
FOLDS = 5
HELD_OUT = 1
UNSEEN = 0.5
START, END = np.uint64(0x5354), np.uint64(0x454E)
BINS = 64
#: Keys are sent sorted, as steps between them, so each bit less saves one for every distinct triple of a block. Of ten billion different
#: triples, one in some two million then shares its key with another.
KEY_BITS = 56
#: What a key counts, in its last two bits. A pair with a text's end in it is no state, since nothing follows it.
WORD, PAIR, TRIPLE, LAST_PAIR = range(4)
KIND = np.uint64(3)


def shortened(hashes: np.ndarray) -> np.ndarray:
    """The first bits of 64-bit hashes as keys without their kind."""
    return hashes >> np.uint64(64 - KEY_BITS) & ~KIND


class Grams:
    """Tokens of a block's texts (words, then one end each), and its distinct words, pairs and triples."""

    def __init__(self, table: pa.Table):
        words = Words(table.column("text"), lower=True)
        keys = words.keys
        codes, first = coded(keys)
        self.n = len(first)
        texts = table.num_rows
        ends = words.bounds[1:] + np.arange(texts)
        self.bounds = np.append(0, ends + 1)
        self.tokens = np.full(len(codes) + texts, self.n)
        inner = np.ones(len(self.tokens), bool)
        inner[ends] = False
        self.tokens[inner] = codes
        before = np.append(self.n + 1, self.tokens[:-1])[: len(self.tokens)]
        before[self.bounds[:-1]] = self.n + 1
        size = self.n + 2
        self.pairs, self.pair_of = np.unique(before * size + self.tokens, return_inverse=True)
        # A text's first token ends no triple.
        self.later = np.ones(len(self.tokens), bool)
        self.later[self.bounds[:-1]] = False
        self.later = np.flatnonzero(self.later)
        self.triples, at, self.triple_of = np.unique(self.pair_of[self.later - 1] * size + self.tokens[self.later],
                                                     return_index=True, return_inverse=True)
        #: The pairs that each triple begins and ends with.
        self.head, self.tail = self.pair_of[self.later[at] - 1], self.pair_of[self.later[at]]
        word = mixed(np.concatenate([keys[first], [END, START]]))
        left, right = np.divmod(self.pairs, size)
        pair = mixed(word[left] * MIX + word[right])
        triple = mixed(pair[self.head] * MIX + word[self.triples % size])
        kinds = [np.full(size, WORD), np.where(right == self.n, LAST_PAIR, PAIR), np.full(len(triple), TRIPLE)]
        keys = shortened(np.concatenate([word, pair, triple])) | np.concatenate(kinds).astype(np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def trained(self, held_out: np.ndarray) -> np.ndarray:
        """How often each key occurs in training texts; START counts those texts."""
        weight = np.repeat(~held_out, np.diff(self.bounds))
        count = np.concatenate([np.bincount(self.tokens[weight], minlength=self.n + 2),
                                np.bincount(self.pair_of[weight], minlength=len(self.pairs)),
                                np.bincount(self.triple_of[weight[self.later]], minlength=len(self.triples))])
        count[self.n + 1] = (~held_out).sum()
        return count[self.order]

    def cuts(self, buckets: int) -> np.ndarray:
        """Where each bucket's keys begin: buckets are equal ranges of keys."""
        edges = np.array([(b << KEY_BITS) // buckets for b in range(1, buckets)], np.uint64)
        return np.concatenate([[0], np.searchsorted(self.keys, edges), [len(self.keys)]])


def planes(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side, which compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unplanes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def held_out(table: pa.Table, folds: int, fold: int) -> np.ndarray:
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % folds == fold
                     for i in table.column("doc_id").to_pylist()], bool)


def questions(table: pa.Table, buckets: int, folds: int, fold: int) -> Iterator[tuple[int, bytes]]:
    """For each bucket: the block's keys, as steps between them, and their training counts."""
    own = Grams(table)
    count = own.trained(held_out(table, folds, fold)).astype(np.uint32)
    cuts = own.cuts(buckets)
    pack = zstandard.ZstdCompressor(level=1).compress
    for bucket in np.flatnonzero(np.diff(cuts)):
        at = slice(cuts[bucket], cuts[bucket + 1])
        yield int(bucket), pack(planes(np.diff(own.keys[at], prepend=np.uint64(0))) + planes(count[at]))


def answers(messages: list[bytes]) -> tuple[list[bytes], list[int]]:
    """Each message's counts over all blocks; and statistics of the bucket: how many pairs and how many triples occur
    once, how many different words there are, then the tokens by the size (in bits) of their word's count, and
    the pairs that go on by that of their count."""
    unpack = zstandard.ZstdDecompressor().decompress
    keys, counts = [], []
    for message in map(unpack, messages):
        n = len(message) // 12
        keys.append(np.cumsum(unplanes(message[: 8 * n], np.uint64), dtype=np.uint64))
        counts.append(unplanes(message[8 * n:], np.uint32).astype(np.int64))
    sizes = np.array(list(map(len, keys)))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    total = np.add.reduceat(counts[order], np.flatnonzero(new))
    kind = keys[new] & KIND
    start = keys[new] == shortened(mixed(np.array([START])))
    found = np.empty_like(counts)
    found[order] = total[np.cumsum(new) - 1]
    words = total[(kind == WORD) & ~start & (total > 0)]
    by_bits = lambda n: np.bincount(np.frexp(n.astype(float))[1], weights=n, minlength=BINS).astype(np.int64).tolist()
    once = kind[total == 1]
    pack = zstandard.ZstdCompressor(level=3).compress
    return ([pack(planes(x.astype(np.uint64))) for x in np.split(found, np.cumsum(sizes)[:-1])],
            [int(((once == PAIR) | (once == LAST_PAIR)).sum()), int((once == TRIPLE).sum()), len(words),
             *by_bits(words), *by_bits(total[kind == PAIR])])


def fitted_strength(once: int, by_bits: list[int]) -> float:
    """The strength at which failure arcs take as large a share of the tokens as sequences that occur once.

    ``by_bits`` has the tokens by the size (in bits) of the count of the state before them.
    """
    tokens = np.array(by_bits, float)
    size = 0.75 * 2.0 ** np.arange(len(tokens))
    total = max(1.0, tokens.sum())
    target = min(max(once / total, 1e-3), 0.999)
    low, high = -6.0, 6.0
    for _ in range(60):
        middle = (low + high) / 2
        spread = 10**middle * size**GROWTH
        low, high = (middle, high) if (tokens * spread / (size + spread)).sum() / total < target else (low, middle)
    return 10**low


def weights(followed: np.ndarray, state: np.ndarray, strength: float, lower: np.ndarray) -> np.ndarray:
    """log10 probabilities of words in states of counts ``state`` that they follow ``followed`` times.

    A word without an arc takes the failure arc, then its way from there, of weight ``lower``. Training texts lack
    states of count 0: the automaton is already where they would fail to.
    """
    spread = strength * state**GROWTH
    with np.errstate(invalid="ignore", divide="ignore"):
        arc = np.log10((followed + spread * 10**lower) / (state + spread))
        failure = np.where(state > 0, np.log10(spread / (state + spread)), 0.0)
    return np.where(followed > 0, arc, failure + lower)


def score(table: pa.Table, got: dict[int, bytes], buckets: int, folds: int, fold: int,
          tokens: int, types: int, strengths: tuple[float, float]) -> pa.Table:
    """The block's texts read by the automaton, all tokens together."""
    own = Grams(table)
    cuts = own.cuts(buckets)
    unpack = zstandard.ZstdDecompressor().decompress
    counts = np.zeros(len(own.keys))
    for bucket, message in got.items():
        counts[own.order[cuts[bucket]: cuts[bucket + 1]]] = unplanes(unpack(message), np.uint64)
    size = own.n + 2
    word, pair, triple = np.split(counts, [size, size + len(own.pairs)])
    log_root = np.log10((word + UNSEEN) / (tokens + UNSEEN * (types + 1)))
    left, right = np.divmod(own.pairs, size)
    after_one = weights(pair, word[left], strengths[0], log_root[right])
    after_two = weights(triple, pair[own.head], strengths[1], after_one[own.tail])
    read = after_one[own.pair_of]
    read[own.later] = after_two[own.triple_of]
    texts = np.repeat(np.arange(table.num_rows), np.diff(own.bounds))
    sums = lambda values: np.bincount(texts, weights=values, minlength=table.num_rows)
    n = np.diff(own.bounds)
    return pa.table({"doc_id": table.column("doc_id"), "held_out": held_out(table, folds, fold), "n_tokens": n,
                     "n_known": sums(word[own.tokens] > 0).astype(np.int64), "train_tokens": np.full(len(n), tokens),
                     "base_score": sums(log_root[own.tokens]), "score": sums(read)})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = FOLDS,
                fold: int = HELD_OUT) -> DataFrame:
    """One row for each document with its log10 probability (score) and that of single words (base_score).

    Documents whose crc32(id as text) leaves ``fold`` when divided by ``folds`` are held out: they are scored
    but not learned from. Letters A-Z count as lower case. A null or empty text is scored as its end alone. A
    null id counts as an empty string. Repeated rows are learned from and scored one by one. Without any
    training text every token has the same probability. Other columns are not read.
    """
    held = blocks(docs, id_col, text_col)
    buckets = bucket_count(docs)

    def answer(group: pa.Table) -> pa.Table:
        messages, statistics = answers(group.column("message").to_pylist())
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "message": pa.array(messages, pa.binary()),
                         "statistics": pa.array([statistics] + [None] * (len(messages) - 1), pa.list_(pa.int64()))})

    # The questions are several times as large as the answers, and of no use once these are written.
    with setting(docs.sparkSession, SHUFFLE_CLEANUP, "true"):
        answered = (ask(held, lambda table: questions(table, buckets, folds, fold)).groupBy("bucket")
                    .applyInArrow(answer, QUESTION + ", statistics array<long>").checkpoint())
    totals = dict(answered.select(F.posexplode("statistics").alias("i", "n")).groupBy("i").agg(F.sum("n")).collect())
    pairs_once, triples_once, types, *by_bits = (totals.get(i, 0) for i in range(3 + 2 * BINS))
    tokens = sum(by_bits[:BINS])
    strengths = fitted_strength(pairs_once, by_bits[:BINS]), fitted_strength(triples_once, by_bits[BINS:])
    return settle(held, answered,
                  lambda table, got: score(table, got, buckets, folds, fold, tokens, types, strengths),
                  "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of the documents."""
    return score_texts(spark.read.parquet(table_path(root, "documents")))
