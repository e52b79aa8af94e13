"""Packing of tokenised documents into sequences of a fixed length, as few as possible.

Only documents that are longer than a sequence are cut. What is left to pack is a bin-packing problem in which only the
number of pieces of each length matters, so it is solved on those counts, which are as many as a sequence has tokens, however
large the corpus. First, Martello and Toth's reduction fixes sets of pieces that dominate every other way to fill a sequence around a
piece. Best fit, longest first, packs the rest. The plan says which lengths share a sequence and how many such sequences
there are. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingrift.llm.blocks import bucket_count
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k"
END = 0

#: The tokenizer's rule for splitting texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: tiktoken's splitter fails on white space of about a million characters; texts with so much in a row go through tokenizers.
LONG_GAP = re.compile(r"\s{10000}")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """The ids that a byte-level BPE tokenizer gives; ``definition`` is its file for the tokenizers library.

    tiktoken gives the same ids in a quarter of the time, but for texts that name a special token or have very long white space; those
    go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        byte = byte_characters()
        ranks = {bytes(map(byte.get, token)): rank for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special) or LONG_GAP.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' pieces: doc_id, piece (from 0), start (ids before it), length and ids_crc32 (of little-endian unsigned ids).

    ``tokenizer`` is the path of its json file, without the ending.
    """
    with open(f"{tokenizer}.json", encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or ""), END], "<u4")
                # The first piece takes what whole sequences leave over.
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if name == "piece" else pa.int64())
                                              for name, c in zip(NAMES, columns)], NAMES)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE)


Pattern = tuple[tuple[int, int], ...]


def reduce(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Fixes what dominates (Martello and Toth 1990), and takes it from ``counts``, the number of pieces by length.

    Around the longest piece s, with ``room`` left beside it, {s} dominates if nothing else fits; {s, t}, t being the longest that fits,
    if t fills the room, if no two pieces fit, or if no three fit and t is at least as long as the best two.
    """
    capacity, out = len(counts) - 1, []
    for s in range(capacity, 0, -1):
        while counts[s]:
            counts[s] -= 1
            room = capacity - s
            there = np.flatnonzero(counts[: room + 1])
            counts[s] += 1
            if not len(there):
                out.append((((s, 1),), int(counts[s])))
                counts[s] = 0
                break
            t = int(there[-1])
            least = np.repeat(there[:3], np.minimum(counts[there[:3]] - (there[:3] == s), 3))[:3]
            if t < room and least[:2].sum() <= room and len(least) > 1:
                if len(least) > 2 and least.sum() <= room or t < best_two(counts, there, s, room):
                    break
            copies = int(counts[s] // 2 if s == t else min(counts[s], counts[t]))
            out.append((((s, 2),) if s == t else ((s, 1), (t, 1)), copies))
            counts[s] -= copies
            counts[t] -= copies
    return out


def best_two(counts: np.ndarray, there: np.ndarray, s: int, room: int) -> int:
    """The largest sum, at most ``room``, of two pieces beside one of length s."""
    partner = there[np.searchsorted(there, room - there, "right") - 1]
    alone = (partner == there) & (counts[there] - (there == s) < 2)
    partner = np.where(alone, np.append(0, there)[np.searchsorted(there, there)], partner)
    fits = (there + partner <= room) & (partner > 0)
    return int((there + partner)[fits].max(initial=0))


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Each piece, longest first, into the fullest sequence that has room; sequences that are alike are handled together."""
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[Pattern, int]]] = {capacity: []}
    rooms: list[int] = []
    for s in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[s])
        while left:
            at = bisect_left(rooms, s)
            room = rooms[at] if at < len(rooms) else capacity
            fit = room // s
            pattern, copies = open_[room].pop() if at < len(rooms) else ((), -(-left // fit))
            if at < len(rooms) and not open_[room]:
                rooms.pop(at)
            full = min(copies, left // fit)
            for each, n in ((fit, full), (left - full * fit if full < copies and full * fit + fit > left else 0, 1), (0, copies - full - 1)):
                if full == copies and each != fit:
                    continue
                if n <= 0:
                    continue
                left -= each * n
                rest = room - each * s
                if not open_.setdefault(rest, []):
                    insort(rooms, rest)
                open_[rest].append((pattern + ((s, each),) if each else pattern, n))
    return [x for group in open_.values() for x in group if x[0]]


def plan(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Which lengths share a sequence, as ((length, how many), ...), and how many such sequences there are."""
    counts = counts.copy()
    return reduce(counts) + best_fit(counts)


class Places:
    """Where the pieces of each length go: runs of ranks, each with its first sequence and offset."""

    def __init__(self, patterns: list[tuple[Pattern, int]], capacity: int):
        rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
        for pattern, copies in patterns:
            offset = 0
            for size, each in pattern:
                rows.append((size, used[size], each, sequence, offset))
                used[size] += each * copies
                offset += size * each
            sequence += copies
        self.size, self.rank, self.each, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.most = int(used.max()) + 1

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.size * self.most + self.rank, size * self.most + rank, "right") - 1
        copy, place = np.divmod(rank - self.rank[at], self.each[at])
        return self.sequence[at] + copy, self.offset[at] + place * size


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents (see ``pieces``) with sequence_id and offset, their place in the packed sequences.

    A document's ids end with one END, so a null or empty text is one token. Documents of more than ``capacity`` ids are cut into pieces of
    that length, of which the first may be shorter. Pieces of a sequence follow each other without gaps. Repeated rows are packed one by one.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    own = (pieces(docs, tokenizer, capacity, id_col, text_col)
           .withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(bucket_count(docs))).cast("int")).checkpoint())
    # Pieces of one length are ranked in shares, so that a frequent length isn't sorted in one place.
    shares = own.groupBy("length", "share").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in shares.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(Places(plan(counts), capacity))
    before = shares.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start", "ids_crc32")) - 1
    ranked = own.withColumn("rank", rank).join(before, ["length", "share"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(*(batch.column(c).to_numpy() for c in ("length", "rank")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(placed, PIECE + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; the folder with the tokenizer's file is in TOKENIZER_DIR."""
    return pack(spark.read.parquet(table_path(root, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
