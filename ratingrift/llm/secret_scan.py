"""Secrets in texts: known shapes, and values next to a credential's name that are hard to guess.

A value after a name such as ``password:`` may be a secret or a word of the sentence. Its guess cost tells: the
least log10 number of guesses over all ways to split it into common parts of passwords, frequent words of the corpus,
dates, repeats, keyboard walks and brute-force characters, found by dynamic programming.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "strong")

#: A credential's name, maybe with further parts (secret_key, tokenValue), a separator and a value.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
                     r"""(?:(?:[_-]|key|(?-i:(?<=[a-z])[A-Z]))[a-z0-9_-]{0,64}+)?+"""
                     r"""["']?\x20*(?:[:=]|=>|\x20is\x20)\x20*["']?([^\s"'<>,;]{6,})""", re.I | re.A)
NAMES = ("pass", "pwd", "secret", "token", "credential", "key")

#: log10 of the guesses from which on a value counts as hard to guess.
HARD = 10.0

#: Common parts of passwords, the most frequent first.
COMMON = ("password", "admin", "welcome", "letmein", "dragon", "monkey", "master", "login", "secret", "test", "user",
          "guest", "root", "default", "change", "changeme", "example", "sample", "demo", "token", "key", "love", "god",
          "summer", "winter", "spring", "autumn", "football", "baseball", "princess", "sunshine", "shadow", "hello",
          "freedom", "whatever", "ninja", "hunter", "super", "pass", "word", "server", "system", "access", "public",
          "private", "data", "home", "house", "dog", "cat", "the", "and", "you", "for", "my", "me", "is", "none", "null",
          "true", "false", "value", "string", "your", "here", "insert", "placeholder", "dummy", "foo", "bar", "xxx")
RANK = {word: i + 1 for i, word in enumerate(COMMON)}

#: At most so many words of the corpus, the most frequent, count as guessable, if at least LEAST documents hold them.
MOST_WORDS = 100_000
LEAST = 2
WORD_LETTERS = 4, 32
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
NEXT = {a + b for row in WALKS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])(?:(?:19|20)?\d\d)", re.A)
MOST_RUN = 64
LONG_VALUE = 4096


def character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def ranks(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """The place of every guessable word: common parts of passwords, then the documents' most frequent words.

    Values next to a credential's name don't count, so a secret does not become a word by being copied.
    """
    rest = F.regexp_replace(F.col(text_col).cast("string"), f"(?i){CONTEXT.pattern}", " ")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(rest), r"\P{L}+"))).alias("word"))
    ensure_checkpoint_dir(docs.sparkSession)
    counts = (words.where(F.length("word").between(*WORD_LETTERS)).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= LEAST).checkpoint())
    # The least count is found first, so that only the words of the list reach the driver.
    least, total = None, 0
    for n, alike in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += alike
        if total > MOST_WORDS:
            break
        least = n
    frequent = sorted(counts.where(F.col("n") >= least).collect(), key=lambda row: (-row.n, row.word)) if least else []
    return {row.word: i for i, row in enumerate(frequent, len(COMMON) + 1)} | RANK


def guess_cost(value: str, rank_of: dict[str, int] = RANK, enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs, or a lower number of at least ``enough``.

    A run of more than 64 characters counts as several, so no part is longer. Of a long value, the rest is read only if its beginning
    doesn't cost enough.
    """
    if len(value) > LONG_VALUE and enough < math.inf:
        cost, all_read = cheapest(value[:LONG_VALUE], rank_of, enough)
        if not all_read:
            return cost
    return cheapest(value, rank_of, enough)[0]


def cheapest(value: str, rank_of: dict[str, int], enough: float) -> tuple[float, bool]:
    """The least cost, and whether all of ``value`` was read. Costs only grow: once all places that a part may still begin at
    cost ``enough``, the rest isn't."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    best = [0.0] + [math.inf] * len(value)
    for i in range(len(value)):
        at = best[i]
        if at >= enough and i + MOST_RUN < len(value) and (least := min(best[i: i + MOST_RUN])) >= enough:
            return least, False

        def offer(end: int, cost: float) -> None:
            best[end] = min(best[end], at + cost)

        offer(i + 1, character_cost(value[i]) + 0.3 * (value[i] != low[i]))
        for end in range(i + 2, min(i + WORD_LETTERS[1], len(value)) + 1):
            if rank := rank_of.get(low[i:end]):
                offer(end, 1 + math.log10(rank) + 0.3 * (value[i:end] != low[i:end]))
        for end in (i + 4, i + 6, i + 8):
            if end <= len(value) and DATE.fullmatch(value, i, end):
                offer(end, math.log10(120 if end == i + 4 else 36_500))
        same = walk = True
        for end in range(i + 1, min(i + MOST_RUN, len(value))):
            same &= low[end] == low[i]
            walk &= low[end - 1: end + 1] in NEXT
            if not (same or walk):
                break
            length = end + 1 - i
            if same and length > 2:
                offer(end + 1, character_cost(value[i]) + math.log10(length))
            if walk and length > 2:
                offer(end + 1, math.log10(94 * length))
    return best[-1], True


def spans(text: str | None, hard: float = HARD, rank_of: dict[str, int] = RANK) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, in order."""
    if not text:
        return []
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], rank_of, hard) >= hard]
    return sorted(found)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hard: float = HARD) -> DataFrame:
    """One row for each document: doc_id and found, an array of (kind, start, end) by start.

    Offsets count code points; ends are exclusive. Kinds: assign (a value assigned to a credential's name), access (an
    access key id), hex (24 or more hexadecimal digits), strong (a value near a credential's name that takes at
    least 10 ** ``hard`` guesses, with the documents' frequent words as guesses). Null and empty texts have none. Repeated rows each have a row. Other columns
    are not read.
    """
    guessable = docs.sparkSession.sparkContext.broadcast(ranks(docs, text_col))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(text.as_py(), hard, guessable.value)]
                    for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scanned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                    "found array<struct<kind string, start long, end long>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: counts by kind, all spans as text, and a digest of those with a known shape."""
    found = scan(spark.read.parquet(table_path(root, "documents")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("found", lambda x: x["kind"] != "strong")), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), count("strong"))
