"""Near-duplicates by SimHash fingerprints, found with covering locality-sensitive hashing.

A fingerprint has 64 bits, one for each majority among the hashes of a text's shingles. Two texts are
linked if their fingerprints differ in at most ``distance`` bits. To find all such pairs without comparing
all, every bit position gets a non-zero vector of distance + 1 bits, and for each non-zero vector v there is a
table that keeps the positions whose vector has an odd product with v. Any ``distance`` positions have a
vector v that is orthogonal to all of theirs, so two fingerprints that differ only there agree in table v.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import slices
from ratingrift.llm.components import components
from ratingrift.llm.words import Words
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

SHINGLE = 3
DISTANCE = 2
SEED = 42
SLICE_BYTES = 4 << 20


def fingerprints_of(texts: pa.ChunkedArray, shingle: int) -> np.ndarray:
    """The texts' fingerprints as unsigned integers; zero for texts without a word."""
    words = Words(texts, lower=True)
    data, starts = words.data.tobytes(), words.starts.tolist()
    out = np.zeros(len(texts), np.uint64)
    for i, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if last == first:
            continue
        size = min(shingle, last - first)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a: b - 1], SEED)
                              for a, b in zip(starts[first: last - size + 1], starts[first + size: last + 1])), np.uint64)
        bits = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            bits += np.unpackbits(hashes[part: part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def masks(distance: int) -> list[int]:
    """The bit masks of the covering tables."""
    width = (1 << distance + 1) - 1
    return [sum(1 << i for i in range(64) if (v & (i % width + 1)).bit_count() % 2) for v in range(1, width + 1)]


def signed(value: int) -> int:
    """The same 64 bits as a signed integer, as Spark holds them."""
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """doc_id; print, the text's fingerprint as a signed integer; and digest, a hash that tells the texts of one id apart."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks(),
                                              pa.array(fingerprints_of(table.column("text"), shingle).view(np.int64)),
                                              table.column("digest").combine_chunks()],
                                             ["doc_id", "print", "digest"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    return rows.mapInArrow(printed, "doc_id long, print long, digest long")


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links a, b between different fingerprints (column print) that join all within ``distance`` bits of each other.

    Fingerprints that agree in a covering table are compared through the points near them: each names the
    fingerprints that one gets by changing up to distance / 2 of the bits that the table leaves out. Two
    fingerprints share such a point exactly if they are near enough. All that share a point are linked to
    the least of them. A point has few fingerprints around it, however many share the table's key.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    tables = [F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("key"))
              for i, m in enumerate(masks(distance))]
    keyed = prints.select("print").distinct().select("print", F.explode(F.array(*tables)).alias("t")).select("print", "t.*")
    shared = keyed.groupBy("table", "key").agg(F.min("print").alias("x"), F.max("print").alias("y")).where("x < y")
    near = keyed.join(shared.select("table", "key"), ["table", "key"]).select("table", "print", F.col("print").alias("point"))
    left_out = F.array(*(F.array(F.lit(0), *(F.lit(signed(1 << i)) for i in range(64) if not m >> i & 1))
                         for m in masks(distance)))
    for _ in range(distance // 2):
        near = near.select("table", "print", F.explode(F.transform(
            left_out[F.col("table")], lambda bit: F.col("point").bitwiseXOR(bit))).alias("point"))
    return (near.groupBy("table", "point").agg(F.collect_set("print").alias("around")).where(F.size("around") > 1)
            .select(F.explode("around").alias("a"), F.array_min("around").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """One row for each document: doc_id, print, digest, component (the least fingerprint of its group of
    near-duplicates) and component_id, the group's least id.

    Groups are closed under links, so their members can differ by more than ``distance`` bits. A shorter text
    than a shingle is one shingle; null texts and texts without a word have the fingerprint 0. Rows that share
    an id each have a row. A null id is never a component_id, unless all of the group have none. Other columns
    are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    groups = components(links(prints, distance))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    grouped = first.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("print", "component", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "digest", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group (with all its columns): that with the least doc_id, and of several the least fingerprint.

    Different texts that share a doc_id are judged one by one. Rows without a doc_id stay, since no decision can name them.
    """
    found = near_duplicates(docs, shingle=shingle, distance=distance)
    kept = (found.where("doc_id = component_id").groupBy("component").agg(F.min(F.struct("doc_id", "print", "digest")).alias("k"))
            .select(F.col("k.doc_id").alias("kept_id"), F.col("k.digest").alias("kept_digest")))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("digest"))
    named = (rows.join(kept, (F.col("id") == F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
             .dropDuplicates(["id", "digest"]).select("document.*"))
    return named.unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the least doc_id of its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
