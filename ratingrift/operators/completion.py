"""Missing numbers of a table estimated from similar rows.

Values become ranks within their column, since columns such as revenue span many powers of ten. A row's missing rank is what its known ranks and its group
suggest, given how the columns move together within groups. Every cell belongs to one of a few parts, and the estimates for a part are
learned without the part's own cells. So known cells have honest estimates too, and their error shows what those of missing cells are worth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.functions import keyed_uniform
from ratingrift.operators.positions import prefix_sums
from ratingrift.operators.prepare import category_levels
from ratingrift.operators.quantiles import exact_quantiles

PARTS = 5
#: Shares of a column's values at which its ranks are fixed; ranks between them are interpolated.
SHARES = [i / 40 for i in range(41)]
#: A group's mean counts as much as the mean of all groups when it has this many values.
GROUP_WEIGHT = 10.0
#: Part of a rank's variance that other columns can't explain; keeps the estimates finite if columns are copies of each other.
NOISE = 0.05
#: Variance given to an unknown rank, so that it has no say.
UNKNOWN = 1e9


def with_cell_parts(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """key, group, the columns as doubles (``v0``, ...) and each cell's part (``p0``, ...)."""
    return df.select(F.col(key).alias("key"), F.col("group"), *(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)),
                     *(F.floor(PARTS * keyed_uniform(f"cell:{c}", F.col(key))).cast("int").alias(f"p{i}") for i, c in enumerate(columns)))


def _rank_grids(cells: DataFrame, columns: int) -> np.ndarray:
    """[part, column, share]: the column's quantiles without the part's cells; NaN if no cell is left."""
    long = cells.select(F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(f"p{i}").alias("p"), F.col(f"v{i}").alias("v")) for i in range(columns)))).alias("c"))
    others = long.where("c.v IS NOT NULL").select("c.*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")).where("part != p")
    grids = np.full((PARTS, columns, len(SHARES)), np.nan)
    for r in exact_quantiles(others, ["part", "i"], "v", SHARES).collect():
        grids[r["part"], r["i"]] = [r[f"q_{j}"] for j in range(len(SHARES))]
    return grids


def _ranks(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Shares of the grid below each value; equal ones count half."""
    upper = np.interp(values, grid, SHARES)
    lower = 1 - np.interp(-values, -grid[::-1], SHARES)
    return (upper + lower) / 2


def _known_ranks(values: np.ndarray, parts: np.ndarray, part: int, grids: np.ndarray) -> np.ndarray:
    """Ranks of the cells outside ``part``; NaN for missing cells and those of the part."""
    ranks = np.stack([_ranks(values[:, i], grids[part, i]) for i in range(values.shape[1])], axis=1)
    return np.where((parts == part) | np.isnan(values), np.nan, ranks)


def _matrix(batch: pa.RecordBatch, name: str, columns: int) -> np.ndarray:
    return np.stack([batch.column(f"{name}{i}").to_numpy(zero_copy_only=False).astype("float64") for i in range(columns)], axis=1)


def _moments(cells: DataFrame, columns: int, grids: np.ndarray) -> dict[tuple[int, str | None], np.ndarray]:
    """For each part and group, over the rows that know both of two columns: their number, the sum of the first and the sum of products."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, str | None], np.ndarray] = {}
        for batch in batches:
            values, parts = _matrix(batch, "v", columns), _matrix(batch, "p", columns)
            groups = np.array(batch.column("group").to_pylist(), dtype=object)
            for part in range(PARTS):
                ranks = _known_ranks(values, parts, part, grids)
                known, filled = (~np.isnan(ranks)).astype(float), np.nan_to_num(ranks)
                for group in set(groups.tolist()):
                    rows = np.array([g == group for g in groups])
                    k, x = known[rows], filled[rows]
                    sums[part, group] = sums.get((part, group), 0.0) + np.stack([k.T @ k, x.T @ k, x.T @ x])
        for (part, group), m in sums.items():
            flat = m.reshape(-1)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part] * flat.size, pa.int32()), "group": pa.array([group] * flat.size, pa.string()),
                                              "place": pa.array(range(flat.size), pa.int32()), "x": flat})

    sums = cells.mapInArrow(partial, "part int, group string, place int, x double").groupBy("part", "group", "place").agg(F.sum("x").alias("x"))
    table, size = sums.orderBy("part", "group", "place").toArrow(), 3 * columns * columns
    keys = zip(table["part"].to_pylist()[::size], table["group"].to_pylist()[::size])
    return dict(zip(keys, table["x"].to_numpy().reshape(-1, 3, columns, columns)))


def _model(moments: dict[tuple[int, str | None], np.ndarray], part: int, columns: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """Mean ranks by group, those of all rows, and the covariance of ranks within groups."""
    own = {group: m for (p, group), m in moments.items() if p == part}
    total = reduce(np.add, own.values(), np.zeros((3, columns, columns)))
    overall = np.where(np.diag(total[0]) > 0, np.diag(total[1]) / np.maximum(np.diag(total[0]), 1), 0.5)
    means = {g: (np.diag(m[1]) + GROUP_WEIGHT * overall) / (np.diag(m[0]) + GROUP_WEIGHT) for g, m in own.items() if g is not None}
    products = np.zeros((columns, columns))
    for group, (n, s, xx) in own.items():
        mean = means.get(group, overall)
        products += xx - s * mean[None, :] - s.T * mean[:, None] + n * np.outer(mean, mean)
    # Pairs that few rows know say little.
    cov = products / (total[0] + GROUP_WEIGHT)
    # Pairs come from different rows, so their table may not be a covariance: its negative directions are dropped.
    size, direction = np.linalg.eigh((cov + cov.T) / 2)
    return means, overall, (direction * np.clip(size, 0, None)) @ direction.T


def complete(learned_from: DataFrame, wanted: DataFrame, key: str, group: str, columns: list[str]) -> DataFrame:
    """key, feature, observed, estimate and value (observed, else estimate) for each row of ``wanted`` and each of ``columns``.

    Both tables have the key, the group and the columns. An estimate is null only if its column has no known cell in another part.
    The driver holds one small table for each part and group, whatever the number of rows; too many groups are refused.
    """
    n = len(columns)
    category_levels(learned_from, group)
    cells = with_cell_parts(learned_from.withColumn("group", F.col(group)), key, columns)
    grids = _rank_grids(cells, n)
    moments = _moments(cells, n, grids)
    models = [_model(moments, part, n) for part in range(PARTS)]

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, parts = _matrix(batch, "v", n), _matrix(batch, "p", n)
            groups, found = batch.column("group").to_pylist(), np.full(values.shape, np.nan)
            for part, (means, overall, cov) in enumerate(models):
                mean = np.stack([means.get(g, overall) for g in groups])
                gap = _known_ranks(values, parts, part, grids) - mean
                noise = np.where(np.isnan(gap), UNKNOWN, NOISE * np.diag(cov) + 1e-6)
                weights = np.linalg.solve(cov + noise[:, :, None] * np.eye(n), np.nan_to_num(gap)[:, :, None])
                ranks = np.clip(mean + (cov @ weights)[:, :, 0], 0, 1)
                back = np.stack([np.interp(ranks[:, i], SHARES, grids[part, i]) for i in range(n)], axis=1)
                found = np.where(parts == part, back, found)
            flat, seen = found.reshape(-1), values.reshape(-1)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(np.repeat(np.array(batch.column("key").to_pylist(), dtype=object), n), pa.string()),
                "feature": pa.array(columns * len(groups), pa.string()),
                "observed": pa.array(seen, pa.float64(), mask=np.isnan(seen)), "estimate": pa.array(flat, pa.float64(), mask=np.isnan(flat))})

    out = with_cell_parts(wanted.withColumn("group", F.col(group)), key, columns).mapInArrow(
        estimate, "key string, feature string, observed double, estimate double")
    return out.select(F.col("key").alias(key), "feature", "observed", "estimate", F.coalesce("observed", "estimate").alias("value"))


def rank_errors(cells: DataFrame) -> DataFrame:
    """Per feature, over its known cells: n, the mean distance in rank between value and estimate, and the same for the column's median."""
    known = cells.where(F.col("observed").isNotNull())
    medians = exact_quantiles(known, ["feature"], "observed", [0.5]).select("feature", F.col("n").alias("total"), F.col("q_0").alias("median"))
    both = known.join(medians, "feature")
    # Estimates take a place among the known values without counting as one.
    kinds = F.array(*(F.struct(F.lit(w).alias("w"), F.col(c).alias("v")) for c, w in (("observed", 1), ("estimate", 0), ("median", 0))))
    counts = both.select("feature", "total", F.explode(kinds).alias("c")).where("c.v IS NOT NULL").groupBy("feature", "total", F.col("c.v").alias("v")).agg(
        F.sum("c.w").alias("w"))
    places = prefix_sums(counts, ["feature"], ["v"], "w", "below").select("feature", "v", ((F.col("below") + F.col("w") / 2) / F.col("total")).alias("rank"))
    for c in ("observed", "estimate", "median"):
        both = both.join(places.select("feature", F.col("v").alias(c), F.col("rank").alias(f"{c}_rank")), ["feature", c], "left")
    return both.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("observed_rank") - F.col("estimate_rank"))).alias("error"),
                                       F.avg(F.abs(F.col("observed_rank") - F.col("median_rank"))).alias("median_error"))
