"""Gradient-boosted trees on histograms, for all folds at once, with penalties on leaf values.

Features are binned once. For each level of a tree, sums over the rows give every model's gradients by node, feature and bin, and the best
splits follow from these few numbers. Gradients are summed as integers and rows are sampled by a hash of their key, so neither the
partitions nor the order of rows change a tree.

A tree needs those before it, so each level waits for the last one. Up to ``MODEL_ROWS`` binned rows, which take some 30 MB, go to one task for each
model, and the models grow side by side in a single Spark job. More rows stay where they are: each level is then a distributed sum
for all models at once. That makes thousands of small passes that keep each row's predictions; hence the blocks of rows are an RDD of
arrays, written to the checkpoint folder from time to time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.operators.positions import prefix_sums
from ratingrift.session import ensure_checkpoint_dir

BINS = 64
BLOCK_ROWS = 1 << 16
#: Fewer rows than this are not worth a task of their own.
TASK_ROWS = 1 << 16
#: With more rows than this, a model grows by distributed passes instead of in one task.
MODEL_ROWS = 1 << 19
#: After so many rounds, the rows' predictions are stored anew; until then, each pass adds what the last trees say. Every fifth time
#: they are written to the checkpoint folder.
STORE_ROUNDS, CHECKPOINT_STORES = 3, 5
#: Stands for no fold: a model that holds out none is trained on all rows.
NO_FOLD = -1


@dataclass(frozen=True)
class Settings:
    """400 rounds at rate 0.05, depth at most 4, 80% of rows and features in each, L1 penalty 0.1 and L2 penalty 1 on leaf values."""

    rounds: int = 400
    rate: float = 0.05
    depth: int = 4
    rows: float = 0.8
    features: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42


@dataclass
class Block:
    """Some rows: key, a hash of it, fold, target, bins by (feature, row) and predictions by (model, row)."""

    key: np.ndarray
    hash: np.ndarray
    fold: np.ndarray
    y: np.ndarray
    bins: np.ndarray
    predicted: np.ndarray


@dataclass
class Round:
    """One tree for each model, as full binary trees: by (model, node) the feature and the last bin that goes left, and by
    (model, leaf) what is added. A node that isn't split sends all rows left. ``count`` has the training rows by (model, node, leaves behind)."""

    feature: np.ndarray
    last: np.ndarray
    value: np.ndarray
    count: np.ndarray


def scattered(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, the same for the same values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def went_right(bins: np.ndarray, feature: np.ndarray, last: np.ndarray, at: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Whether each row, or each of ``rows``, goes right from its node ``at`` of a level with these splits."""
    n = bins.shape[1]
    return bins.ravel().take((feature.astype(np.int64) * n).take(at) + (np.arange(n) if rows is None else rows)) > last.take(at)


def positions(bins: np.ndarray, feature: np.ndarray, last: np.ndarray, levels: int) -> np.ndarray:
    """The node of that level that each row reaches in one tree."""
    at = np.zeros(bins.shape[1], np.int64)
    for level in range(levels):
        nodes = slice((1 << level) - 1, (2 << level) - 1)
        at = 2 * at + went_right(bins, feature[nodes], last[nodes], at)
    return at


def advanced(block: Block, rounds: list[Round]) -> Block:
    """The rows with what ``rounds`` add to their predictions."""
    predicted = block.predicted
    for trees in rounds:
        predicted = predicted + np.stack([value.take(positions(block.bins, feature, last, trees.count.shape[1]))
                                          for feature, last, value in zip(trees.feature, trees.last, trees.value)])
    return replace(block, predicted=predicted)


def known_rows(block: Block, model: int, fold: int, number: int, s: Settings, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows that a model samples for a tree, and their gradients."""
    salt = scattered(np.array([s.seed << 32 | number], np.uint64))
    own = np.flatnonzero((scattered(block.hash ^ salt) < np.uint64(min(s.rows * 2.0**64, 2.0**64 - 2048))) & (block.fold != fold))
    return own, np.rint((block.y[own] - block.predicted[model].take(own)) * scale)


class Columns:
    """Features in columns that one pass each can count: those with few bins share one, which holds every combination of their bins."""

    def __init__(self, cuts: list[np.ndarray]):
        self.sizes = [len(cut) + 1 for cut in cuts]
        self.features: list[list[int]] = []
        combinations = BINS + 1
        for j in sorted(range(len(cuts)), key=self.sizes.__getitem__):
            combinations *= self.sizes[j]
            if combinations > BINS:
                self.features.append([])
                combinations = self.sizes[j]
            self.features[-1].append(j)
        #: For each column whether a combination has a bin, by (combination, bin of each feature in turn).
        self.parts = [np.hstack([np.eye(self.sizes[j])[codes] for j, codes in zip(own, self._bins_of(own))]) for own in self.features]

    def _bins_of(self, own: list[int]) -> list[np.ndarray]:
        shape = [self.sizes[j] for j in own]
        return list(np.unravel_index(np.arange(np.prod(shape)), shape))

    def packed(self, bins: np.ndarray) -> np.ndarray:
        """The columns of rows with bins by (feature, row)."""
        out = np.zeros((len(self.features), bins.shape[1]), np.uint8)
        for column, own in zip(out, self.features):
            for j in own:
                column *= np.uint8(self.sizes[j])
                column += bins[j]
        return out

    def sums(self, columns: np.ndarray, node: np.ndarray, nodes: int, values: tuple[np.ndarray | None, ...], chosen: set[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each chosen feature and each of ``values`` its number and the sums by (node, bin); None counts rows."""
        first, cell = node * BINS, np.empty(len(node), np.int64)
        for column, own, parts in zip(columns, self.features, self.parts):
            if chosen.isdisjoint(own):
                continue
            np.add(first, column, out=cell)
            for i, value in enumerate(values):
                found = np.bincount(cell, value, BINS * nodes).reshape(nodes, BINS)[:, :len(parts)]
                if len(own) > 1:
                    found = found @ parts
                at = 0
                for j in own:
                    if j in chosen:
                        yield j, i, found[:, at: at + self.sizes[j]]
                    at += self.sizes[j]


def sums_by_bin(columns: Columns, packed: np.ndarray, gradient: np.ndarray, node: np.ndarray, nodes: int, chosen: np.ndarray) -> np.ndarray:
    """Sums by (gradient or count, node, chosen feature, bin)."""
    out, place = np.zeros((2, nodes, len(chosen), BINS), np.int64), {j: at for at, j in enumerate(chosen.tolist())}
    for j, i, found in columns.sums(packed, node, nodes, (gradient, None), set(place)):
        out[i, :, place[j], :found.shape[1]] = found
    return out


def gradients(block: Block, columns: Columns, trees: Round, level: int, held: np.ndarray, chosen: np.ndarray, number: int, s: Settings,
              scale: np.ndarray) -> np.ndarray:
    """Sums over the sampled training rows by (gradient or count, model, node, chosen feature, bin)."""
    found = []
    for k, fold in enumerate(held):
        own, gradient = known_rows(block, k, fold, number, s, scale[k])
        bins = block.bins.take(own, 1)
        found.append(sums_by_bin(columns, columns.packed(bins), gradient, positions(bins, trees.feature[k], trees.last[k], level), 1 << level, chosen))
    return np.stack(found, 1)


def chosen_features(number: int, features: int, s: Settings) -> np.ndarray:
    order = np.random.default_rng([s.seed, number]).permutation(features)
    return np.sort(order[: max(1, round(s.features * features))])


def shrunk(gradient: np.ndarray, s: Settings) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - s.l1, 0)


def best_splits(sums: np.ndarray, chosen: np.ndarray, s: Settings, scale: np.ndarray) -> np.ndarray:
    """By (model, node) the best split: its feature, the last bin that goes left, and the gradients and rows of the left and the right side."""
    gradient, count = sums[0] / scale[:, None, None, None], sums[1]
    left, n_left = gradient.cumsum(-1), count.cumsum(-1)
    whole, n = left[..., :1, -1:], n_left[..., :1, -1:]
    quality = lambda g, h: shrunk(g, s) ** 2 / (h + s.l2)
    gain = quality(left, n_left) + quality(whole - left, n - n_left) - quality(whole, n)
    gain[(n_left == 0) | (n_left == n)] = 0
    models, nodes = gain.shape[:2]
    gain = gain.reshape(models, nodes, -1)
    best = gain.argmax(-1)
    found = np.take_along_axis(gain, best[..., None], -1)[..., 0] > 1e-9
    pick = lambda sums, all_: np.where(found, np.take_along_axis(sums.reshape(models, nodes, -1), best[..., None], -1)[..., 0], all_[..., 0, 0])
    g, h = pick(left, whole), pick(n_left, n)
    return np.stack([np.where(found, chosen[best // BINS], 0), np.where(found, best % BINS, BINS), g, h, whole[..., 0, 0] - g, n[..., 0, 0] - h], -1)


def split(trees: Round, level: int, found: np.ndarray, s: Settings) -> None:
    """Fills in the level's best splits, and the values and counts that the leaves behind them would have."""
    first, nodes = (1 << level) - 1, found.shape[1]
    trees.feature[:, first: first + nodes], trees.last[:, first: first + nodes] = found[..., 0], found[..., 1]
    span = trees.value.shape[1] >> level
    for node in range(nodes):
        a, middle, b = node * span, node * span + span // 2, (node + 1) * span
        for at, (g, h) in ((slice(a, middle), found[:, node, 2:4].T), (slice(middle, b), found[:, node, 4:].T)):
            trees.value[:, at] = (s.rate * shrunk(g, s) / (h + s.l2))[:, None]
            trees.count[:, level, at] = h[:, None]


def no_trees(models: int, depth: int) -> Round:
    nodes, leaves = (1 << depth) - 1, 1 << depth
    return Round(np.zeros((models, nodes), np.int64), np.full((models, nodes), BINS), np.zeros((models, leaves)), np.zeros((models, depth, leaves), np.int64))


def without(block: Block, fold: int) -> Block:
    """The rows of the other folds."""
    own = np.flatnonzero(block.fold != fold)
    return Block(None, block.hash[own], block.fold[own], block.y[own], block.bins.take(own, 1), block.predicted.take(own, 1))


def grown(blocks: list[Block], columns: Columns, fold: int, s: Settings, scale: float) -> np.ndarray:
    """The best splits of one model's trees, by (tree, node), if all rows are at hand."""
    out = np.zeros((s.rounds, (1 << s.depth) - 1, 6))
    blocks = [without(block, fold) for block in blocks]
    packed = [columns.packed(block.bins) for block in blocks]
    for number in range(s.rounds):
        chosen, trees = chosen_features(number, len(columns.sizes), s), no_trees(1, s.depth)
        rows = [known_rows(block, 0, fold, number, s, scale) for block in blocks]
        at = [np.zeros(len(block.y), np.int64) for block in blocks]
        sums = sum(sums_by_bin(columns, part.take(own, 1), gradient, node.take(own), 1, chosen) for part, (own, gradient), node in zip(packed, rows, at))
        for level in range(s.depth):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            found = best_splits(sums[:, None], chosen, s, np.array([scale]))
            out[number, nodes] = found[0]
            split(trees, level, found, s)
            at = [2 * node + went_right(block.bins, trees.feature[0, nodes], trees.last[0, nodes], node) for block, node in zip(blocks, at)]
            if level + 1 < s.depth:
                # Only the side with fewer rows is summed. The other one has the rest of their node's sums.
                fewer = (found[0, :, 5] < found[0, :, 3]).astype(np.int64)
                less = 0
                for part, (own, gradient), node in zip(packed, rows, at):
                    node = node.take(own)
                    few = np.flatnonzero((node & 1) == fewer.take(node >> 1))
                    less = less + sums_by_bin(columns, part.take(own.take(few), 1), gradient.take(few), node.take(few) >> 1, 1 << level, chosen)
                sides = np.empty((2, 2 << level, *sums.shape[2:]), np.int64)
                parents = np.arange(1 << level)
                sides[:, 2 * parents + fewer], sides[:, 2 * parents + 1 - fewer] = less, sums - less
                sums = sides
        for block, node in zip(blocks, at):
            block.predicted += trees.value[0].take(node)
    return out


def feature_cuts(known: DataFrame, x_cols: list[str], n: int) -> list[np.ndarray]:
    """For each feature the last value of each bin but the last one: its least value, and those at which the share of rows passes the
    next of ``BINS`` - 1 equal parts."""
    items = F.array(*(F.struct(F.lit(j).alias("feature"), F.col(c).alias("v")) for j, c in enumerate(x_cols)))
    counts = known.select(F.inline(items)).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("c"))
    placed = prefix_sums(counts, ["feature"], ["v"], "c", "before")
    part = lambda rows: F.floor(rows * (BINS - 1) / n)
    after = F.col("before") + F.col("c")
    cut = (F.col("before") == 0) | (part(after) > part(F.col("before"))) & (after < n)
    found: dict[int, list[float]] = {}
    for row in placed.where(cut).select("feature", "v").collect():
        found.setdefault(row["feature"], []).append(row["v"])
    return [np.sort(found.get(j, [0.0])) for j in range(len(x_cols))]


def design_cuts(design: DataFrame, x_cols: list[str], y: str) -> list[np.ndarray]:
    """The ``feature_cuts`` of the rows with a target. They suit every ensemble over the same design, whatever folds it holds out."""
    known = design.where(F.col(y).isNotNull()).select(*(F.col(c).cast("double") for c in x_cols))
    return feature_cuts(known, x_cols, known.count())


class Boosted:
    """Models trained on all rows but those of one fold each (``held``), with every row's predictions."""

    def __init__(self, design: DataFrame, x_cols: list[str], y: str, held: list[int], settings: Settings = Settings(), key: str = "ticker",
                 cuts: list[np.ndarray] | None = None):
        spark = design.sparkSession
        ensure_checkpoint_dir(spark)
        self.spark, self.settings, self.held = spark, settings, np.array(held)
        known = design.where(F.col(y).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(key).alias("hash"), "fold",
                                                          F.col(y).cast("double").alias("y"), *(F.col(c).cast("double") for c in x_cols))
        about = known.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("y")).alias("most")).collect()
        n, models = sum(row["n"] for row in about), len(held)
        self.cuts = cuts = design_cuts(design, x_cols, y) if cuts is None else cuts
        self.columns = Columns(cuts)
        # For each model the largest power of two with which neither a block's sums leave a double's digits nor all sums 63 bits. It depends
        # on the targets that the model may know only.
        most = np.array([max((row["most"] for row in about if row["fold"] != fold), default=1.0) for fold in held])
        self.scale = scale = 2.0 ** (min(52 - np.log2(BLOCK_ROWS), 62 - np.log2(n + 1)) // 1 - np.ceil(np.log2(4 * most + 1)))

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[Block]:
            waiting, size = [], 0
            for rows in frames:
                waiting.append(rows)
                size += len(rows)
                if size >= BLOCK_ROWS:
                    yield block(pd.concat(waiting))
                    waiting, size = [], 0
            if size:
                yield block(pd.concat(waiting))

        def block(rows: pd.DataFrame) -> Block:
            x = rows.iloc[:, 4:].to_numpy(float)
            bins = np.stack([np.searchsorted(cut, x[:, j]) for j, cut in enumerate(cuts)]).astype(np.uint8)
            return Block(rows["key"].to_numpy(), rows["hash"].to_numpy(np.int64).view(np.uint64), rows["fold"].to_numpy(), rows["y"].to_numpy(), bins,
                         np.zeros((models, len(rows))))

        names = known.columns
        # No more tasks than run at once, since each sends sums.
        self.tasks = max(1, min(n // TASK_ROWS, spark.sparkContext.defaultParallelism))
        blocks = (known.repartition(self.tasks).rdd.mapPartitions(
            lambda rows: pack(pd.DataFrame(part, columns=names) for part in chunks(rows))).persist(StorageLevel.MEMORY_AND_DISK))
        folds = self.held
        total, count = blocks.map(lambda b: np.array([[np.rint(b.y[b.fold != f] * k).sum(), (b.fold != f).sum()] for f, k in zip(folds, scale)], np.int64).T
                                  ).fold(np.zeros((2, models), np.int64), np.add)
        self.start, self.n = total / scale / np.maximum(count, 1), count
        start = self.start
        self.rounds: list[Round] = []
        self.blocks, self.stores, self.recent = blocks, 0, []
        self._store(lambda b: replace(b, predicted=b.predicted + start[:, None]))
        if n > MODEL_ROWS:
            for number in range(settings.rounds):
                self._grow(number, len(x_cols))
        elif n:
            self._grow_in_tasks()
        recent = self.recent
        self._store(lambda b: advanced(b, recent))

    def _store(self, step) -> None:
        before, self.blocks = self.blocks, self.blocks.map(step).persist(StorageLevel.MEMORY_AND_DISK)
        self.stores += 1
        if self.stores % CHECKPOINT_STORES == 0:
            self.blocks.checkpoint()
        self.blocks.count()
        before.unpersist()
        self.recent = []

    def _grow_in_tasks(self) -> None:
        """Each model in a task of its own, which sends back its splits."""
        s, held, scale, models, columns = self.settings, self.held, self.scale, len(self.held), self.columns

        def run(dealt: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, np.ndarray]]:
            own = list(dealt)
            for k in {k for k, _ in own}:
                yield k, grown([block for model, block in own if model == k], columns, held[k], s, scale[k])

        dealt = self.blocks.flatMap(lambda b: ((k, replace(b, key=None, predicted=b.predicted[k: k + 1])) for k in range(models)))
        found = np.stack([splits for _, splits in sorted(dealt.partitionBy(models, int).mapPartitions(run).collect(), key=lambda row: row[0])])
        for number in range(s.rounds):
            trees = no_trees(models, s.depth)
            for level in range(s.depth):
                split(trees, level, found[:, number, (1 << level) - 1: (2 << level) - 1], s)
            self.rounds.append(trees)
        self.recent = self.rounds

    def _grow(self, number: int, features: int) -> None:
        s, held, scale, recent, columns = self.settings, self.held, self.scale, self.recent, self.columns
        chosen, trees = chosen_features(number, features, s), no_trees(len(held), s.depth)
        for level in range(s.depth):
            split(trees, level, self._best(lambda b: gradients(advanced(b, recent), columns, trees, level, held, chosen, number, s, scale), chosen), s)
        self.rounds.append(trees)
        self.recent = recent + [trees]
        if len(self.recent) == STORE_ROUNDS:
            recent = self.recent
            self._store(lambda b: advanced(b, recent))

    def _best(self, sums: Callable[[Block], np.ndarray], chosen: np.ndarray) -> np.ndarray:
        """The best splits by the sums over all blocks. Tasks find them, so the driver gets no sums, which are hundreds of times larger."""
        s, scale = self.settings, self.scale

        def added(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            parts = map(sums, blocks)
            for first in parts:
                yield sum(parts, first)

        parts = self.blocks.mapPartitions(added)
        if self.tasks > 1:
            parts = parts.map(lambda part: (0, part)).reduceByKey(np.add, 1).values()
        return parts.map(lambda part: best_splits(part, chosen, s, scale)).collect()[0]

    def predictions(self, name: str) -> DataFrame:
        """ticker, fold and each row's prediction by the model that doesn't know its fold."""
        held = self.held.tolist()

        def rows(block: Block) -> Iterator[tuple[str, int, float]]:
            model = np.array([held.index(f) if f in held else 0 for f in block.fold.tolist()])
            return zip(block.key.tolist(), block.fold.tolist(), block.predicted[model, np.arange(len(model))].tolist())

        return self.spark.createDataFrame(self.blocks.flatMap(rows), f"ticker string, fold int, {name} double")

    def tree_arrays(self, model: int = 0) -> list[dict]:
        """A model's trees as node arrays (see ``explain.tree_arrays``); the first one is the mean target."""
        out = [{"feature": np.array([-1]), "threshold": np.zeros(1), "left": np.array([-1]), "right": np.array([-1]),
                "value": self.start[model: model + 1], "cover": np.array([float(self.n[model])]), "weight": 1.0}]
        for trees in self.rounds:
            nodes: list[list] = []

            def visit(level: int, at: int, cover: float) -> int:
                here, span = len(nodes), trees.value.shape[1] >> level
                place = (1 << level) - 1 + at
                last = level == self.settings.depth or trees.last[model, place] == BINS
                nodes.append([-1, 0.0, -1, -1, float(trees.value[model, at * span]), cover])
                if not last:
                    feature = int(trees.feature[model, place])
                    counts = trees.count[model, level]
                    nodes[here][:2] = feature, float(self.cuts[feature][trees.last[model, place]])
                    nodes[here][2] = visit(level + 1, 2 * at, float(counts[at * span]))
                    nodes[here][3] = visit(level + 1, 2 * at + 1, float(counts[at * span + span // 2]))
                return here

            visit(0, 0, float(trees.count[model, 0, [0, -1]].sum()))
            out.append({name: np.array(column) for name, column in zip(["feature", "threshold", "left", "right", "value", "cover"], zip(*nodes))} | {"weight": 1.0})
        return out


def chunks(rows: Iterator, size: int = 10_000) -> Iterator[list]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part
