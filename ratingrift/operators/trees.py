"""Random forests on histograms, for all folds at once.

Features are binned once, and the binned rows are packed into blocks. Each task takes one block and a share of the trees. Sums of the targets
by node, feature and bin give a level's best splits. Tables of a few blocks are dealt to the tasks by trees rather than by rows, since the
sums of hundreds of deep trees are larger than the rows. A task that has all rows grows its trees at one go, and sums only the smaller side of
each split. Only if there are several blocks do sums travel, level by level; the driver gets no more than the splits. Rows are drawn by a
hash of their key and targets are summed as integers, so neither the partitions nor the order of rows change a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.operators.boosting import BINS, NO_FOLD, Columns, Settings, design_cuts, positions, scattered, went_right
from ratingrift.session import ensure_checkpoint_dir

# Forest: 500 trees of depth at most 8, at least 3 rows per leaf, bootstrap rows and every feature considered at each split.
FOREST_PARAMS = dict(numTrees=500, maxDepth=8, minInstancesPerNode=3, seed=42)
# Boosting: 400 rounds at rate 0.05, depth at most 4; see ``boosting.Settings`` for the rest.
BOOSTING_PARAMS = dict(maxIter=400, stepSize=0.05, maxDepth=4, seed=42)

BLOCK_ROWS = 500_000
#: How often a bootstrap sample holds a row, by 16 bits of chance: the Poisson distribution of mean 1.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
#: A double's 53 bits hold a sum of targets below and their number above, so that one pass gives both. Splits are judged on targets of
#: ``SPLIT_BITS``, leaves get means of ``LEAF_BITS``; at most 2 ** ``ROW_BITS`` drawn rows are summed at once.
ROW_BITS, SPLIT_BITS, LEAF_BITS = 19, 15, 34
COUNT = float(1 << ROW_BITS + SPLIT_BITS)
SUMS = "tree int, model int, sums binary"


@dataclass(frozen=True)
class Forest:
    """Settings of a random forest."""

    numTrees: int
    maxDepth: int
    minInstancesPerNode: int
    seed: int


def forest(**overrides) -> Forest:
    return Forest(**{**FOREST_PARAMS, **overrides})


def boosted(**overrides) -> Settings:
    params = {**BOOSTING_PARAMS, **overrides}
    return Settings(rounds=params["maxIter"], rate=params["stepSize"], depth=params["maxDepth"], seed=params["seed"])


@dataclass
class Trees:
    """Full binary trees by (model, tree): for each node the feature and the last bin that goes left, for each leaf the mean target and the
    number of drawn rows. A node that isn't split sends all rows left. ``low`` and ``span`` are the least target that a model may know, and
    the range of all."""

    feature: np.ndarray
    last: np.ndarray
    value: np.ndarray
    count: np.ndarray
    low: np.ndarray
    span: np.ndarray

    def share(self, y: np.ndarray, model: int) -> np.ndarray:
        """Where targets lie in the range of those that a model may know."""
        return np.clip((y - self.low[model]) / (self.span[model] or 1.0), 0, 1)


@dataclass
class Block:
    """Some rows: a hash of the key, fold, target, and bins by (feature, row)."""

    hash: np.ndarray
    fold: np.ndarray
    y: np.ndarray
    bins: np.ndarray


def drawn(block: Block, tree: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a tree's bootstrap sample, and how often it holds them."""
    salt = scattered(np.array([seed << 32 | tree], np.uint64))
    times = DRAWS[scattered(block.hash ^ salt) >> np.uint64(48)]
    rows = np.flatnonzero(times)
    return rows, times[rows].astype(float)


def level_sums(block: Block, trees: Trees, tree: int, held: list[int], level: int, s: Forest) -> Iterator[tuple[int, np.ndarray]]:
    """For each model, sums over a tree's rows by (feature, node, bin): ``COUNT`` for each row plus its target."""
    rows, times = drawn(block, tree, s.seed)
    for part in np.array_split(np.arange(len(rows)), 1 + (int(times.sum()) >> ROW_BITS)):
        own, weight = rows[part], times[part]
        bins, folds, y = block.bins.take(own, 1), block.fold[own], block.y[own]
        cell, out = np.empty(len(own), np.int64), np.empty((len(held), len(bins), BINS << level))
        for k, fold in enumerate(held):
            values = weight * (folds != fold) * (COUNT + np.rint(trees.share(y, k) * ((1 << SPLIT_BITS) - 1)))
            node = positions(bins, trees.feature[k, tree], trees.last[k, tree], level) * BINS
            for j, column in enumerate(bins):
                out[k, j] = np.bincount(np.add(node, column, out=cell), values, BINS << level)
        yield from enumerate(out)


def leaf_sums(block: Block, trees: Trees, tree: int, held: list[int], s: Forest) -> Iterator[tuple[int, np.ndarray]]:
    """For each model, the number of a tree's rows and the sum of their targets, by leaf."""
    rows, times = drawn(block, tree, s.seed)
    for part in np.array_split(np.arange(len(rows)), 1 + (int(times.sum()) >> ROW_BITS)):
        own = rows[part]
        bins = block.bins.take(own, 1)
        for k, fold in enumerate(held):
            weight = np.where(block.fold[own] != fold, times[part], 0.0)
            at = positions(bins, trees.feature[k, tree], trees.last[k, tree], s.maxDepth)
            yield k, np.stack([np.bincount(at, w, 1 << s.maxDepth) for w in (weight, weight * np.rint(trees.share(block.y[own], k) * (1 << LEAF_BITS)))])


def best_of(n: np.ndarray, y: np.ndarray, all_n: np.ndarray, all_y: np.ndarray, s: Forest) -> tuple[np.ndarray, np.ndarray]:
    """For each node the split by which the squared error falls most, and whether it falls. The rows and sums of targets on the left are
    given by (node, split), those of whole nodes by node."""
    all_n, all_y = all_n[:, None], all_y[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = y**2 / n + (all_y - y) ** 2 / (all_n - n) - all_y**2 / all_n
    gain[(n < s.minInstancesPerNode) | (all_n - n < s.minInstancesPerNode)] = 0
    # Less than this is the rounding of doubles.
    return gain.argmax(1), gain.max(1) > 1e-12 * (all_y[:, 0] ** 2 / np.maximum(all_n[:, 0], 1)) + 1e-6


def best_splits(parts: list[bytes], level: int, s: Forest) -> bytes:
    """For each node the feature and the last bin that goes left, where the squared error falls most."""
    sums = sum(unpacked(np.frombuffer(part)) for part in parts).reshape(2, -1, 1 << level, BINS).cumsum(-1).astype(float)
    n, y = sums.transpose(0, 2, 1, 3).reshape(2, 1 << level, -1)
    best, found = best_of(n, y, *sums[:, 0, :, -1], s)
    return np.stack([np.where(found, best // BINS, 0), np.where(found, best % BINS, BINS)]).astype(np.int32).tobytes()


def unpacked(sums: np.ndarray) -> np.ndarray:
    """Numbers of rows and sums of their targets."""
    packed = sums.astype(np.int64)
    return np.stack([packed >> ROW_BITS + SPLIT_BITS, packed & int(COUNT) - 1])


def grown(block: Block, columns: Columns, packed: np.ndarray, trees: Trees, tree: int, held: list[int], s: Forest) -> Iterator[tuple[int, bytes, bytes]]:
    """For each model a whole tree, if all rows are at hand: its splits, and the rows and sums of targets of its leaves."""
    sampled, times = drawn(block, tree, s.seed)
    starts = np.cumsum([0, *columns.sizes])
    feature = np.repeat(np.arange(len(columns.sizes)), columns.sizes)
    every = set(range(len(columns.sizes)))

    def sums(rows: np.ndarray, values: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
        """Rows and sums of targets by (node, bin), with the bins of all features side by side."""
        out = np.empty((nodes, starts[-1]))
        for j, _, found in columns.sums(packed.take(rows, 1), node, nodes, (values,), every):
            out[:, starts[j]: starts[j + 1]] = found
        return unpacked(out)

    for k, fold in enumerate(held):
        known = np.flatnonzero(block.fold.take(sampled) != fold)
        rows, weight = sampled.take(known), times.take(known)
        share = trees.share(block.y.take(rows), k)
        values = weight * (COUNT + np.rint(share * ((1 << SPLIT_BITS) - 1)))
        parts = np.array_split(np.arange(len(rows)), 1 + (int(weight.sum()) >> ROW_BITS))
        at, splits = np.zeros(len(rows), np.int64), np.empty((2, (1 << s.maxDepth) - 1), np.int32)
        here = sum(sums(rows[p], values[p], at[p], 1) for p in parts)
        for level in range(s.maxDepth):
            # A node's bins follow one another feature by feature, and each feature's add up to the whole node.
            whole = here[..., :starts[1]].sum(-1)
            left = here.cumsum(-1) - whole[..., None] * feature
            best, found = best_of(*left.astype(float), *whole.astype(float), s)
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            splits[:, nodes] = np.where(found, feature[best], 0), np.where(found, best - starts[feature[best]], BINS)
            at = 2 * at + went_right(block.bins, *splits[:, nodes], at, rows)
            if level + 1 < s.maxDepth:
                # Only the side with fewer rows is summed. The other one has the rest of their node's sums.
                right = np.where(found, whole[0] - left[0, np.arange(1 << level), best], 0)
                fewer = (2 * right < whole[0]).astype(np.int64)
                few = [p[(at[p] & 1) == fewer.take(at[p] >> 1)] for p in parts]
                less = sum(sums(rows[p], values[p], at[p] >> 1, 1 << level) for p in few)
                sides, parents = np.empty((2, 2 << level, starts[-1]), np.int64), np.arange(1 << level)
                sides[:, 2 * parents + fewer], sides[:, 2 * parents + 1 - fewer] = less, here - less
                here = sides
        totals = weight * np.rint(share * (1 << LEAF_BITS))
        leaves = sum(np.stack([np.bincount(at[p], w[p], 1 << s.maxDepth) for w in (weight, totals)]).astype(np.int64) for p in parts)
        yield k, splits.tobytes(), leaves.tobytes()


def blocks_of(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[Block, int, int]]:
    """Blocks that were dealt to a task, each with its share of the trees and the number of shares."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield Block(np.frombuffer(row["hash"], np.uint64), np.frombuffer(row["fold"], np.int32), np.frombuffer(row["y"]),
                    np.frombuffer(row["bins"], np.uint8).reshape(features, -1)), row["share"], row["shares"]


def added(parts: list[bytes]) -> bytes:
    return sum(np.frombuffer(part).astype(np.int64) for part in parts).tobytes()


class ForestModel:
    """Forests trained on all rows but those of one fold each (``held``)."""

    def __init__(self, design: DataFrame, x_cols: list[str], y: str, held: list[int], settings: Forest, key: str = "ticker",
                 cuts: list[np.ndarray] | None = None):
        spark = design.sparkSession
        ensure_checkpoint_dir(spark)
        self.settings, self.held, self.x_cols = settings, held, x_cols
        fold = F.col("fold") if "fold" in design.columns else F.lit(NO_FOLD - 1)
        known = design.where(F.col(y).isNotNull()).select(F.xxhash64(key).alias("hash"), fold.cast("int").alias("fold"), F.col(y).cast("double").alias("y"),
                                                          *(F.col(c).cast("double") for c in x_cols))
        about = known.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("low"), F.max("y").alias("high")).collect()
        n = sum(row["n"] for row in about)
        self.cuts = design_cuts(design, x_cols, y) if cuts is None else cuts
        # A model's range of targets depends on those that it may know only.
        ranges = [[row for row in about if row["fold"] != f] for f in held]
        low = np.array([min((row["low"] for row in rows), default=0.0) for rows in ranges])
        span = np.array([max((row["high"] for row in rows), default=0.0) for rows in ranges]) - low
        self.blocks = max(1, -(-n // BLOCK_ROWS))
        self.shares = min(settings.numTrees, max(1, -(-2 * spark.sparkContext.defaultParallelism // self.blocks)))
        models, nodes, leaves = (len(held), settings.numTrees), (1 << settings.maxDepth) - 1, 1 << settings.maxDepth
        self.trees = Trees(np.zeros((*models, nodes), np.int16), np.full((*models, nodes), BINS, np.uint8), np.zeros((*models, leaves)),
                           np.zeros((*models, leaves), np.int64), low, span)
        if n:
            dealt = self._dealt(known)
            self._grow_in_tasks(dealt) if self.blocks == 1 else self._grow(dealt)

    def _dealt(self, known: DataFrame) -> DataFrame:
        """Each block of rows once for each share of the trees."""
        cuts = self.cuts

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(parts) for parts in zip(*([c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches))]
            if columns:
                bins = np.stack([np.searchsorted(cut, x).astype(np.uint8) for cut, x in zip(cuts, columns[3:])])
                yield pa.RecordBatch.from_pydict({name: pa.array([a.tobytes()], pa.binary()) for name, a in
                                                  zip(["hash", "fold", "y", "bins"], [*columns[:3], bins])})

        packed = known.repartition(self.blocks).mapInArrow(pack, "hash binary, fold binary, y binary, bins binary").withColumn("block", F.spark_partition_id())
        dealt = packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(self.shares - 1)))).withColumn("shares", F.lit(self.shares))
        return dealt.repartitionByRange(self.blocks * self.shares, "share", "block").checkpoint()

    def _grow_in_tasks(self, dealt: DataFrame) -> None:
        """Each tree in one go by a task that has all rows."""
        s, held, columns, trees = self.settings, self.held, Columns(self.cuts), self.trees
        known = dealt.sparkSession.sparkContext.broadcast(replace(trees, feature=None, last=None, value=None, count=None))
        features = len(self.x_cols)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, share, shares in blocks_of(batches, features):
                packed = columns.packed(block.bins)
                for tree in range(share, s.numTrees, shares):
                    for k, splits, leaves in grown(block, columns, packed, known.value, tree, held, s):
                        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "model": pa.array([k], pa.int32()),
                                                          "splits": pa.array([splits], pa.binary()), "leaves": pa.array([leaves], pa.binary())})

        for tree, k, splits, leaves in dealt.mapInArrow(run, "tree int, model int, splits binary, leaves binary").collect():
            trees.feature[k, tree], trees.last[k, tree] = np.frombuffer(splits, np.int32).reshape(2, -1)
            self._set_leaves(tree, k, leaves)
        known.unpersist()

    def _set_leaves(self, tree: int, k: int, sums: bytes) -> None:
        trees, (count, total) = self.trees, np.frombuffer(sums, np.int64).reshape(2, -1)
        trees.count[k, tree] = count
        trees.value[k, tree] = trees.low[k] + trees.span[k] * (total / np.maximum(count, 1) / (1 << LEAF_BITS))

    def _grow(self, dealt: DataFrame) -> None:
        """All trees level by level, with sums over all blocks."""
        s, trees, held = self.settings, self.trees, self.held
        for level in range(s.maxDepth):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            for tree, k, found in self._summed(dealt, lambda b, trees, t: level_sums(b, trees, t, held, level, s), lambda parts: best_splits(parts, level, s)):
                trees.feature[k, tree, nodes], trees.last[k, tree, nodes] = np.frombuffer(found, np.int32).reshape(2, -1)
        for tree, k, found in self._summed(dealt, lambda b, trees, t: leaf_sums(b, trees, t, held, s), added):
            self._set_leaves(tree, k, found)

    def _summed(self, dealt: DataFrame, sums: Callable, finish: Callable) -> list:
        """tree, model and what ``finish`` makes of its sums over all blocks."""
        count, features = self.settings.numTrees, len(self.x_cols)
        known = dealt.sparkSession.sparkContext.broadcast(self.trees)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, share, shares in blocks_of(batches, features):
                for tree in range(share, count, shares):
                    for k, part in sums(block, known.value, tree):
                        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "model": pa.array([k], pa.int32()), "sums": pa.array([part.tobytes()], pa.binary())})

        found = dealt.mapInArrow(run, SUMS).groupBy("tree", "model").applyInArrow(
            lambda rows: pa.table({"tree": rows["tree"][:1], "model": rows["model"][:1], "sums": pa.array([finish(rows["sums"].to_pylist())], pa.binary())}), SUMS)
        rows = found.collect()
        known.unpersist()
        return rows

    def transform(self, rows: DataFrame) -> DataFrame:
        """Assembled rows with ``_pred``: the mean of the trees of the model that doesn't know the row's fold, or else of the first one."""
        held, cuts, depth = self.held, self.cuts, self.settings.maxDepth
        known = rows.sparkSession.sparkContext.broadcast(self.trees)

        def predict(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
            trees = known.value
            for fold, x in batches:
                bins = np.stack([np.searchsorted(cut, x.iloc[:, j].to_numpy(float)).astype(np.uint8) for j, cut in enumerate(cuts)])
                model = np.array([held.index(f) if f in held else 0 for f in fold.tolist()])
                out = np.zeros(len(x))
                for k in np.unique(model):
                    own = np.flatnonzero(model == k)
                    part = np.ascontiguousarray(bins[:, own])
                    for feature, last, value in zip(trees.feature[k], trees.last[k], trees.value[k]):
                        out[own] += value.take(positions(part, feature, last, depth))
                yield pd.Series(out / trees.value.shape[1])

        fold = F.col("fold") if "fold" in rows.columns else F.lit(NO_FOLD)
        return rows.withColumn("_pred", F.pandas_udf(predict, "double")(fold.cast("int"), "_features"))

    def tree_arrays(self) -> list[dict]:
        """The first model's trees as node arrays (see ``explain.tree_arrays``)."""
        out, depth = [], self.settings.maxDepth
        for feature, last, value, count in zip(*(a[0] for a in (self.trees.feature, self.trees.last, self.trees.value, self.trees.count))):
            nodes: list[list] = []

            def visit(level: int, at: int) -> int:
                here, place, width = len(nodes), (1 << level) - 1 + at, 1 << depth - level
                nodes.append([-1, 0.0, -1, -1, float(value[at * width]), float(count[at * width: (at + 1) * width].sum())])
                if level < depth and last[place] < BINS:
                    nodes[here][:2] = int(feature[place]), float(self.cuts[feature[place]][last[place]])
                    nodes[here][2:4] = visit(level + 1, 2 * at), visit(level + 1, 2 * at + 1)
                return here

            visit(0, 0)
            out.append({name: np.array(column) for name, column in zip(["feature", "threshold", "left", "right", "value", "cover"], zip(*nodes))}
                       | {"weight": 1 / len(self.trees.value[0])})
        return out


def assemble(df: DataFrame, x_cols: list[str], y: str | None) -> DataFrame:
    out = df.withColumn("_features", F.struct(*(F.col(c).cast("double") for c in x_cols)))
    return out.withColumn("_label", F.col(y).cast("double")) if y else out


def out_of_fold(design: DataFrame, x_cols: list[str], y: str, estimator_factory: Callable[[], Forest], pred_col: str,
                folds: list[int], key: str = "ticker", cuts: list[np.ndarray] | None = None) -> DataFrame:
    """Per outer fold: fit on the other folds, predict the fold; one row per firm."""
    model = ForestModel(design, x_cols, y, folds, estimator_factory(), key, cuts)
    rows = assemble(design.where(F.col("fold").isin(folds)).select(key, "fold", *x_cols), x_cols, None)
    return model.transform(rows).select(key, "fold", F.col("_pred").alias(pred_col))


def refit(design: DataFrame, x_cols: list[str], y: str, estimator_factory: Callable[[], Forest], key: str = "ticker",
          cuts: list[np.ndarray] | None = None) -> ForestModel:
    """The ensemble trained on every firm."""
    return ForestModel(design, x_cols, y, [NO_FOLD], estimator_factory(), key, cuts)
