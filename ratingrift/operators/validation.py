"""Out-of-fold metrics and the permutation test of cross-validated ridge.

The permutation test reruns the whole nested cross-validation on shuffled targets.
Features and folds do not change, so each replicate only needs, per (fold, inner
fold) cell, the sums that involve y: sum y, sum y^2 and sum x_j y. One grouped
aggregate over (replicate, fold, inner fold) yields them for all replicates at once;
the penalty search and refits then run on (p + 2)^2 matrices per cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.functions import keyed_uniform
from ratingrift.operators import linear
from ratingrift.operators.positions import global_positions


def regression_metrics(preds: DataFrame, y: str, pred: str, model: str) -> DataFrame:
    """Pooled R2 = 1 - SSE/SST, RMSE and MAE over all rows (not averaged by fold)."""
    rows = preds.where(F.col(y).isNotNull() & F.col(pred).isNotNull())
    err = F.col(y) - F.col(pred)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                   F.avg(F.abs(err)).alias("mae"), F.var_pop(y).alias("vy"))
    return agg.select(F.lit(model).alias("model"), F.col("n").cast("bigint"),
                      F.when(F.col("vy") > 0, 1.0 - F.col("sse") / (F.col("vy") * F.col("n"))).alias("r2"),
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae")


def pooled_oof_r2(cells: dict, results: list[linear.FoldResult], p: int) -> float:
    """Pooled out-of-fold R2 of per-fold fits, from the held-out cells' moments."""
    sse = 0.0
    total = sum(cells.values())
    for r in results:
        m_test = sum(m for k, m in cells.items() if k[0] == r.fold)
        if r.n_train == 0:
            return float("nan")
        g = np.concatenate([[-r.intercept], -r.beta, [1.0]])
        sse += float(g @ m_test @ g)
    n = total[0, 0]
    sst = total[p + 1, p + 1] - total[0, p + 1] ** 2 / n
    return 1.0 - sse / sst if sst > 0 else float("nan")


def permuted_targets(design: DataFrame, reps: int, key: str = "ticker", y: str = "esg_total",
                     tag: str = "perm") -> DataFrame:
    """(rep, i, y_src): for replicate r, the target that the firm at key position i receives.

    Firms are ordered by key once (positions 1..n) and, per replicate, by a keyed
    uniform of ('perm' || r, key); the i-th firm by key takes the target of the i-th
    by the uniform. Both orders are distributed row positions.
    """
    reps_col = F.explode(F.sequence(F.lit(1), F.lit(int(reps)))).alias("rep")
    draws = design.select(key, F.col(y).alias("y_src"), reps_col)
    draws = draws.withColumn("u", keyed_uniform(F.concat(F.lit(tag), F.col("rep").cast("string")), F.col(key)))
    ranked = global_positions(draws, ["rep"], ["u", key], "i")
    return ranked.select("rep", "i", "y_src")


def permutation_cells(design: DataFrame, xs_scaled: list, reps: int, key: str = "ticker",
                      y: str = "esg_total") -> dict[int, dict[tuple, tuple]]:
    """Per replicate and (fold, inner_fold) cell: (sum y, sum y^2, [sum x_j y])."""
    by_key = global_positions(design.select(key, "fold", "inner_fold", *[x.alias(f"_s{j}")
                                                                         for j, x in enumerate(xs_scaled)]),
                              [], [key], "i")
    targets = permuted_targets(design, reps, key, y)
    joined = targets.join(by_key, "i", "inner")
    p = len(xs_scaled)
    aggs = [F.sum("y_src").alias("sy"), F.sum(F.col("y_src") * F.col("y_src")).alias("syy")]
    aggs += [F.sum(F.col(f"_s{j}") * F.col("y_src")).alias(f"sxy{j}") for j in range(p)]
    rows = joined.groupBy("rep", "fold", "inner_fold").agg(*aggs).collect()
    out: dict[int, dict[tuple, tuple]] = {}
    for r in rows:
        out.setdefault(int(r["rep"]), {})[(r["fold"], r["inner_fold"])] = (
            r["sy"], r["syy"], np.array([r[f"sxy{j}"] for j in range(p)], dtype=float))
    return out


def with_target_sums(cells: dict, sums: dict, p: int) -> dict:
    """Copies of the cell matrices with the y row and column replaced."""
    out = {}
    for k, m in cells.items():
        mm = m.copy()
        if k in sums:
            sy, syy, sxy = sums[k]
            mm[0, p + 1] = mm[p + 1, 0] = sy
            mm[1:p + 1, p + 1] = mm[p + 1, 1:p + 1] = sxy
            mm[p + 1, p + 1] = syy
        out[k] = mm
    return out


def permutation_r2(cells: dict, perm: dict[int, dict], p: int,
                   alphas: list[float] = linear.RIDGE_ALPHAS) -> dict[int, float]:
    """Pooled out-of-fold R2 of the full nested ridge cross-validation per replicate."""
    out = {}
    for rep, sums in sorted(perm.items()):
        cells_r = with_target_sums(cells, sums, p)
        res = linear.ridge_cv(cells_r, p, alphas)
        out[rep] = pooled_oof_r2(cells_r, res, p)
    return out
