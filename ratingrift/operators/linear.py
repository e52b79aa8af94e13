"""Linear models from moment matrices.

Every pass over rows is one distributed sum that returns, per cell of a grouping
(for example outer fold x inner fold), the augmented moment matrix
M = sum over rows of v v' with v = [1, x_1..x_p, y]. Sums over any union of cells are
sums of their matrices, so a whole nested cross-validation, every penalty candidate
and every refit come from one aggregate of (cells x (p + 2)^2) numbers; only those
reach the driver. Columns are shifted and scaled by rough global statistics inside
the aggregate, which keeps the sums well conditioned; standardised ridge is invariant
to that affine change, and OLS results are mapped back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Ridge penalty candidates 10^(-3 + k/4), k = 0..24: 25 log-spaced values from 1e-3 to 1e3.
RIDGE_ALPHAS = [10.0 ** (-3 + k / 4.0) for k in range(25)]

# Variances below this (on the pre-scaled columns, whose variance is about 1) count as zero.
_ZERO_VARIANCE = 1e-12


@dataclass
class Affine:
    """Per-column shift and scale applied inside the moment aggregate."""

    shift: np.ndarray
    scale: np.ndarray

    def column(self, name: str, j: int) -> Column:
        return (F.col(name).cast("double") - F.lit(float(self.shift[j]))) / F.lit(float(self.scale[j]))


def rough_affine(df: DataFrame, cols: list[str]) -> Affine:
    """Mean and population sd of each column (one aggregate); a zero sd scales by 1."""
    if not cols:
        return Affine(np.zeros(0), np.ones(0))
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x), F.stddev_pop(x)]
    row = df.agg(*aggs).collect()[0]
    shift = np.array([row[2 * j] if row[2 * j] is not None else 0.0 for j in range(len(cols))])
    scale = np.array([row[2 * j + 1] if row[2 * j + 1] else 1.0 for j in range(len(cols))])
    scale[~np.isfinite(scale) | (scale <= 0)] = 1.0
    return Affine(shift, scale)


def cell_moments(df: DataFrame, cell_cols: list[str], xs: list[Column],
                 y: Column | None) -> dict[tuple, np.ndarray]:
    """The augmented moment matrix of every cell of ``cell_cols``; nulls add nothing.

    Each task multiplies its rows as matrices, so only one small matrix per task and cell is shuffled.
    """
    v = xs + ([y] if y is not None else [])
    q, k = 1 + len(v), len(cell_cols)
    upper = np.triu_indices(q)
    values = df.select(*cell_cols, *(x.cast("double").alias(f"_v{i}") for i, x in enumerate(v)))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            number: dict[tuple, int] = {}
            keys = zip(*(c.to_pylist() for c in batch.columns[:k])) if k else [()] * batch.num_rows
            cell = np.array([number.setdefault(key, len(number)) for key in keys])
            rows = np.stack([np.ones(batch.num_rows), *(c.fill_null(0.0).to_numpy() for c in batch.columns[k:])])
            for key, i in number.items():
                own = rows[:, cell == i]
                found[key] = found.get(key, 0.0) + own @ own.T
        if found:
            columns = [pa.array(c, field.type) for c, field in zip(zip(*found), batch.schema)]
            sums = pa.array([m[upper] for m in found.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*columns, sums], [*cell_cols, "_sums"])

    schema = StructType([*values.select(*cell_cols).schema, StructField("_sums", ArrayType(DoubleType()))])
    parts = values.mapInArrow(multiplied, schema).select(*cell_cols, F.posexplode("_sums").alias("_at", "_sum"))
    out = {} if k else {(): np.zeros((q, q))}
    for row in parts.groupBy(*cell_cols, "_at").agg(F.sum("_sum").alias("_sum")).collect():
        m = out.setdefault(tuple(row[:k]), np.zeros((q, q)))
        i, j = upper[0][row["_at"]], upper[1][row["_at"]]
        m[i, j] = m[j, i] = row["_sum"]
    return out


def _split(m: np.ndarray, p: int):
    n = m[0, 0]
    sx = m[0, 1:p + 1]
    sy = m[0, p + 1]
    sxx = m[1:p + 1, 1:p + 1]
    sxy = m[1:p + 1, p + 1]
    syy = m[p + 1, p + 1]
    return n, sx, sy, sxx, sxy, syy


def centered(m: np.ndarray, p: int):
    """Means and centred scatter (about the set's own means) from an augmented matrix."""
    n, sx, sy, sxx, sxy, syy = _split(m, p)
    mx = sx / n
    my = sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    cyy = syy - n * my * my
    return n, mx, my, cxx, cxy, cyy


def pop_scale(m: np.ndarray, p: int) -> np.ndarray:
    """Population sd of each column over the set; zero variance gives 1 (divide by 1)."""
    n, _, _, cxx, _, _ = centered(m, p)
    var = np.diag(cxx) / n
    sd = np.sqrt(np.clip(var, 0.0, None))
    sd[var <= _ZERO_VARIANCE] = 1.0
    return sd


@dataclass
class RidgeFit:
    intercept: float
    beta: np.ndarray  # on the columns as aggregated (pre-scaled)
    coef_std: np.ndarray  # on the standardised scale of the fitting set's scaling


def ridge_path(m_fit: np.ndarray, p: int, alphas: list[float], sd: np.ndarray):
    """Ridge fits on a set for all penalties at once (one eigendecomposition).

    Columns are standardised by ``sd`` and centred on the set's means; the intercept
    passes through the means. Returns (intercepts [K], betas [p, K], coef_std [p, K]).
    """
    n, mx, my, cxx, cxy, _ = centered(m_fit, p)
    a = cxx / np.outer(sd, sd)
    r = cxy / sd
    lam, vec = np.linalg.eigh((a + a.T) / 2.0)
    lam = np.clip(lam, 0.0, None)
    proj = vec.T @ r
    al = np.asarray(alphas, dtype=float)
    coef_std = vec @ (proj[:, None] / (lam[:, None] + al[None, :]))
    betas = coef_std / sd[:, None]
    intercepts = my - mx @ betas
    return intercepts, betas, coef_std


def target_spread(m: np.ndarray, p: int) -> float:
    """Squared deviations of the target from its mean, summed; 0 if all targets are the same."""
    total = m[p + 1, p + 1]
    sst = total - m[0, p + 1] ** 2 / m[0, 0]
    return float(sst) if sst > 1e-12 * max(1.0, abs(total)) else 0.0


def held_out_r2(m_test: np.ndarray, p: int, intercepts: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """R2 on a held-out set for each fit; SST about the held-out mean.

    A held-out set with no spread scores 1 when predicted exactly and 0 otherwise.
    """
    k = betas.shape[1]
    g = np.vstack([-intercepts[None, :], -betas, np.ones((1, k))])
    sse = np.einsum("ik,ij,jk->k", g, m_test, g)
    sst = target_spread(m_test, p)
    sse = np.clip(sse, 0.0, None)
    if sst == 0.0:
        return np.where(sse <= 1e-12, 1.0, 0.0)
    return 1.0 - sse / sst


@dataclass
class FoldResult:
    fold: int
    n_train: int
    n_test: int
    alpha: float
    inner_r2: float
    intercept: float
    beta: np.ndarray
    coef_std: np.ndarray
    sd: np.ndarray


def _sum(cells: dict, keys) -> np.ndarray | None:
    mats = [cells[k] for k in keys if k in cells]
    return sum(mats) if mats else None


def select_alpha(cells: dict, train_keys: list, p: int, alphas: list[float], sd: np.ndarray,
                 inner_of) -> tuple[int, float]:
    """Index of the best penalty by mean inner R2 (ties to the smaller) and its score.

    Inner folds without two distinct targets say nothing about a penalty and are left out.
    """
    inner_ids = sorted({inner_of(k) for k in train_keys})
    scores = []
    for j in inner_ids:
        test_keys = [k for k in train_keys if inner_of(k) == j]
        fit_keys = [k for k in train_keys if inner_of(k) != j]
        m_test = _sum(cells, test_keys)
        m_fit = _sum(cells, fit_keys)
        if m_test is None or m_fit is None or m_test[0, 0] < 1 or m_fit[0, 0] < 1 or not target_spread(m_test, p):
            continue
        c, b, _ = ridge_path(m_fit, p, alphas, sd)
        scores.append(held_out_r2(m_test, p, c, b))
    if not scores:
        return 0, float("nan")
    mean = np.mean(np.vstack(scores), axis=0)
    best = int(np.argmax(np.where(np.isnan(mean), -np.inf, mean)))
    return best, float(mean[best])


def ridge_cv(cells: dict[tuple, np.ndarray], p: int, alphas: list[float] = RIDGE_ALPHAS,
             folds: list[int] | None = None) -> list[FoldResult]:
    """Nested cross-validated ridge from (fold, inner_fold) cell moments.

    For each outer fold: scale by the training rows' population sd, choose the penalty
    by mean inner R2 over the training rows' inner folds, then refit on all training rows.
    """
    keys = list(cells)
    folds = sorted({k[0] for k in keys}) if folds is None else folds
    results = []
    for f in folds:
        train_keys = [k for k in keys if k[0] != f]
        test_keys = [k for k in keys if k[0] == f]
        m_train = _sum(cells, train_keys)
        m_test = _sum(cells, test_keys)
        if m_test is None:
            continue
        if m_train is None or m_train[0, 0] < 1:
            results.append(FoldResult(f, 0, int(m_test[0, 0]), float("nan"), float("nan"),
                                      float("nan"), np.full(p, np.nan), np.full(p, np.nan),
                                      np.ones(p)))
            continue
        sd = pop_scale(m_train, p)
        best, score = select_alpha(cells, train_keys, p, alphas, sd, lambda k: k[1])
        c, b, cs = ridge_path(m_train, p, [alphas[best]], sd)
        results.append(FoldResult(f, int(round(m_train[0, 0])), int(round(m_test[0, 0])),
                                  alphas[best], score, float(c[0]), b[:, 0], cs[:, 0], sd))
    return results


def ridge_full(cells: dict[tuple, np.ndarray], p: int,
               alphas: list[float] = RIDGE_ALPHAS) -> FoldResult:
    """Ridge on all rows: penalty chosen over inner folds, then refit on everything."""
    keys = list(cells)
    m_all = _sum(cells, keys)
    sd = pop_scale(m_all, p)
    best, score = select_alpha(cells, keys, p, alphas, sd, lambda k: k[1])
    c, b, cs = ridge_path(m_all, p, [alphas[best]], sd)
    return FoldResult(-1, int(round(m_all[0, 0])), 0, alphas[best], score, float(c[0]),
                      b[:, 0], cs[:, 0], sd)


def linear_prediction(intercept: float, beta: np.ndarray, xs: list[Column]) -> Column:
    """intercept + sum beta_j x_j as one Column expression."""
    out = F.lit(float(intercept))
    for b, x in zip(beta, xs):
        out = out + F.lit(float(b)) * x
    return out


def per_fold_prediction(results: list[FoldResult], fold_col: str, xs: list[Column]) -> Column:
    """A CASE over folds picking each fold's own model: no join, stays in codegen."""
    expr = None
    for r in results:
        pred = linear_prediction(r.intercept, r.beta, xs)
        cond = F.col(fold_col) == F.lit(r.fold)
        expr = F.when(cond, pred) if expr is None else expr.when(cond, pred)
    return expr if expr is not None else F.lit(None).cast("double")


def ols_from_moments(m: np.ndarray, k: int):
    """OLS with a leading constant from an augmented matrix over v = [1, x..., y].

    Returns b (length k, constant first), the (pseudo-)inverse of X'X and X'X.
    """
    xtx = m[:k, :k]
    xty = m[:k, k]
    inv = np.linalg.pinv(xtx)
    b = inv @ xty
    return b, inv, xtx
