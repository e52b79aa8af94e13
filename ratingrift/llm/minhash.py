"""Near-duplicates by the overlap of their word shingles, found with circulant MinHash.

A signature has one value for each coordinate: the least place that a permutation gives to the text's shingles. Two
permutations make all coordinates (Li and Li 2022): the first scatters the shingles over a ring, the second is turned by one
more step for each coordinate. The share of equal coordinates estimates the Jaccard similarity of two shingle sets. Sets that
agree in all coordinates of some band become candidates, and clusters of candidates are compared on their full sets.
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
from ratingrift.llm.words import MIX, Words, mixed, ranges
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

SHINGLE = 2
PERCENT = 80
#: With 36 bands of 5 coordinates, a pair of similarity 0.8 misses all bands once in 1.6 million times.
BANDS, BAND_ROWS = 36, 5
SLICE_BYTES = 4 << 20
#: Candidates are compared in units of about so many shingles. A larger cluster is dealt into several parts, of which every two meet.
UNIT_SHINGLES = 1 << 20

SKETCH = "doc_id long, digest long, n_shingles long, shingles binary, bands array<long>"


def shingle_keys(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each shingle of the texts, repeats included, and each text's first one.

    A text with fewer words than a shingle has one of all its words; a text without words has none.
    """
    keys, counts = words.keys, words.counts
    size = np.minimum(counts, shingle)
    n = np.where(counts > 0, counts - size + 1, 0)
    starts = ranges(words.bounds[:-1], n)
    left = np.repeat(size, n)
    out = left.astype(np.uint64)
    for i in range(shingle):
        there = slice(None) if (left > i).all() else np.flatnonzero(left > i)
        out[there] = mixed(out[there] * MIX + keys[starts[there] + i])
    return out, np.append(0, np.cumsum(n))


def turned(places: np.ndarray, step: int) -> np.ndarray:
    """The second permutation of the ring's 2 ** 32 places, turned by ``step``."""
    places = places + np.uint32(step)
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x7FEB352D)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x846CA68B)
    return places ^ (places >> np.uint32(16))


def signatures(keys: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """One row for each coordinate, with a value for each text. Every text has a shingle."""
    places = (mixed(keys) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(bounds) - 1), np.uint32)
    first = 0
    while first < len(bounds) - 1:
        # As many texts at a time as the processor's cache holds.
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + (1 << 15), "right")) - 1)
        own, starts = places[bounds[first]: bounds[last]], bounds[first:last] - bounds[first]
        for k in range(coordinates):
            out[k, first:last] = np.minimum.reduceat(turned(own, k), starts)
        first = last
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One row for each text, with a key for each band of ``rows`` coordinates."""
    bands = signature.reshape(-1, rows, signature.shape[1]).astype(np.uint64)
    keys = np.repeat(np.arange(len(bands), dtype=np.uint64)[:, None], signature.shape[1], axis=1)
    for i in range(rows):
        keys = mixed(keys * MIX + bands[:, i])
    return keys.T


def sketched(docs: DataFrame, id_col: str, text_col: str, shingle: int, bands: int, rows: int) -> DataFrame:
    """For each document its number of distinct shingles, a digest of their set (null: it has none) and its band keys.

    ``digest`` is a hash of the text that tells the texts of one id apart.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text", SLICE_BYTES):
            keys, bounds = shingle_keys(Words(table.column("text"), lower=True), shingle)
            some = np.flatnonzero(np.diff(bounds))
            found = np.zeros((len(table), bands), np.uint64)
            if len(some):
                found[some] = band_keys(signatures(keys, np.append(bounds[some], bounds[-1]), bands * rows), rows)
            counts, sets = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.unique(keys[a:b])
                counts.append(len(own))
                sets.append(xxhash.xxh3_128_digest(own) if len(own) else None)
            ends = np.append(0, np.cumsum(np.diff(bounds) > 0) * bands)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), table.column("digest").combine_chunks(), pa.array(counts, pa.int64()),
                pa.array(sets, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[some].view(np.int64).ravel()))],
                ["doc_id", "digest", "n_shingles", "shingles", "bands"])

    text = F.col(text_col).cast("string")
    rows_ = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    return rows_.mapInArrow(sketch, SKETCH)


def candidates(sketches: DataFrame) -> DataFrame:
    """The clusters of sets that share a band key, directly or through others: code (a hash of the set's digest) and cluster."""
    keyed = sketches.select(F.xxhash64("shingles").alias("code"), F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least < most")
    stars = components(keyed.distinct().join(shared, "band").select(F.col("code").alias("a"), F.col("least").alias("b")))
    return stars.union(stars.select("component", "component").distinct()).toDF("code", "cluster")


def linked(sets: list[np.ndarray], unit: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of one unit whose similarity is at least ``percent`` hundredths, directly or through others.

    ``unit`` is ascending. A set that is reached is compared with those that aren't yet, so near copies of one text cost one comparison each.
    """
    size = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), size)
    shingles, codes = np.unique(mixed(np.concatenate(sets) + mixed(unit.astype(np.uint64))[owner]), return_inverse=True)
    holders = owner[np.argsort(codes, kind="stable")]
    count = np.bincount(codes, minlength=len(shingles))
    start, own = np.cumsum(count) - count, np.append(0, np.cumsum(size))
    out = []
    for first, last in zip(*(np.searchsorted(unit, np.unique(unit), side) for side in ("left", "right"))):
        waiting = np.ones(last - first, bool)
        for seed in range(last - first):
            reached = [seed] if waiting[seed] else []
            waiting[seed] = False
            while reached and waiting.any():
                at = first + reached.pop()
                mine = codes[own[at]: own[at + 1]]
                both = np.bincount(holders[ranges(start[mine], count[mine])] - first, minlength=last - first)
                near = np.flatnonzero(waiting & (100 * both >= percent * (size[at] + size[first:last] - both)))
                waiting[near] = False
                reached += near.tolist()
                out += [(at, first + int(i)) for i in near]
            if not waiting.any():
                break
    return out


def confirmed(docs: DataFrame, sketches: DataFrame, clusters: DataFrame, id_col: str, text_col: str, shingle: int, percent: int,
              unit_shingles: int) -> DataFrame:
    """Links a, b between digests of sets that are similar enough. They join all such sets of a cluster."""
    one = (sketches.withColumn("code", F.xxhash64("shingles")).join(clusters, "code").groupBy("shingles", "cluster")
           .agg(F.min(F.struct("doc_id", "digest", "n_shingles")).alias("d")).select("shingles", "cluster", "d.*"))
    parts = one.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / unit_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("shingles", F.lit(1)), F.col("parts")).cast("int")
    units = (one.join(parts, "cluster").withColumn("part", part)
             .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .select("doc_id", "digest", "shingles", "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sets, unit, held, last, number = [], [], [], 0, None, 0

        def links() -> pa.RecordBatch:
            pairs = linked(sets, np.array(unit), percent) if sets else []
            out = pa.RecordBatch.from_pydict({"a": pa.array([names[i] for i, _ in pairs], pa.binary()),
                                              "b": pa.array([names[i] for _, i in pairs], pa.binary())})
            for each in (names, sets, unit):
                each.clear()
            return out

        for table in slices(batches, "text", SLICE_BYTES):
            keys, bounds = shingle_keys(Words(table.column("text"), lower=True), shingle)
            where = zip(*(table.column(c).to_pylist() for c in ("cluster", "low", "high")))
            for name, at, a, b in zip(table.column("shingles").to_pylist(), where, bounds[:-1], bounds[1:]):
                if at != last:
                    last, number = at, number + 1
                    if held > unit_shingles:
                        yield links()
                        held = 0
                names.append(name)
                sets.append(np.unique(keys[a:b]))
                unit.append(number)
                held += len(sets[-1])
        yield links()

    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    chosen = one.select("doc_id", "digest").distinct()
    return (texts.join(chosen, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
            .join(units, ["doc_id", "digest"]).repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
            .select("shingles", "cluster", "low", "high", "text").mapInArrow(compared, "a binary, b binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
                    bands: int = BANDS, band_rows: int = BAND_ROWS, unit_shingles: int = UNIT_SHINGLES) -> DataFrame:
    """One row for each document: doc_id, n_shingles (distinct ones) and component_id, the least id of its group of near-duplicates.

    Two documents are linked if their sets of ``shingle``-word shingles share at least ``percent`` hundredths of their union; groups are closed
    under links. Letters A-Z count as lower case. A shorter text than a shingle has one, of all its words. Null texts and texts
    without a word have none and form no group. Rows that share an id each have a row. Rows without an id have no component_id
    unless others of their group have an id. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketched(docs, id_col, text_col, shingle, bands, band_rows).checkpoint()
    some = sketches.where("n_shingles > 0")
    groups = components(confirmed(docs, some, candidates(some), id_col, text_col, shingle, percent, unit_shingles))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("shingles", "component")
    # Texts with equal sets are one class; its least id stands for all of them.
    classes = some.groupBy("shingles").agg(F.min("doc_id").alias("first"))
    joined = groups.join(classes, "shingles")
    least = joined.groupBy("component").agg(F.min("first").alias("least"))
    named = classes.join(joined.join(least, "component").select("shingles", "least"), "shingles", "left").select(
        "shingles", F.coalesce("least", "first").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(named, "shingles").select("doc_id", "n_shingles", "component_id").union(alone)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep of its group."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
