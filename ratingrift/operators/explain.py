"""Attributions of fitted models.

Linear attributions are column arithmetic on standardised inputs. Tree attributions are
path-dependent Shapley values over the fitted trees, which are small and fixed by the model's
parameters; rows stream through ``mapInPandas`` in Arrow batches, and each leaf is worked out
once for a whole batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_shap(df: DataFrame, key: str, x_cols: list[str], names: list[str], coef_std: np.ndarray,
                mean: np.ndarray, sd: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """shap_j = coef_j * (z_j - mean z_j), z standardised by the all-row mean and population sd.

    With the all-row mean the background mean of z is zero, so shap_j = coef_j * z_j.
    """
    entries = []
    for j, (c, name) in enumerate(zip(x_cols, names)):
        z = (F.col(c) - F.lit(float(mean[j]))) / F.lit(float(sd[j]))
        entries.append(F.struct(F.lit(name).alias("feature"), (F.lit(float(coef_std[j])) * z).alias("shap")))
    kept = [key, *(keep or [])]
    return df.select(*kept, F.explode(F.array(*entries)).alias("e")).select(*kept, "e.feature", "e.shap")


def mean_abs_importance(attr: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, largest first (ties by feature)."""
    return (attr.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
            .orderBy(F.desc("mean_abs_shap"), "feature"))


def top_k(importance: DataFrame, k: int = 15) -> DataFrame:
    """The first k features by importance with rank 1..k (a top-k, not a full sort)."""
    from pyspark.sql import Window
    top = importance.orderBy(F.desc("mean_abs_shap"), "feature").limit(k)
    w = Window.orderBy(F.desc("mean_abs_shap"), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap")


# ---- tree attributions ------------------------------------------------------------


def tree_arrays(model) -> list[dict]:
    """Node arrays of every tree of a fitted ensemble, with its weight in the prediction.

    For each node: feature, threshold (values up to it go left), children (-1 for a leaf), value and training rows (cover). The size is bounded by
    the number of trees and their depth, not by the data.
    """
    return model.tree_arrays()


def _leaf_table(value: float, shares: list[float]) -> np.ndarray:
    """Shapley values of a leaf's features for each pattern of them that can hold, by (feature, pattern).

    With the features of S known, a leaf adds its value times, for each feature on its path, 1 or 0 (known: the row
    meets all its splits or not) or the share of training rows that went the leaf's way (unknown). A feature's Shapley
    value is then an integral over 0..1 of the others' product, each a mix of both cases. The product is a polynomial,
    so a few Gauss-Legendre points give the integral exactly.
    """
    d = len(shares)
    nodes, weights = np.polynomial.legendre.leggauss(d // 2 + 1)
    known = (nodes + 1) / 2
    holds = (np.arange(1 << d) >> np.arange(d)[:, None] & 1).astype(float)
    share = np.array(shares)[:, None]
    mix = known[:, None, None] * holds + (1 - known)[:, None, None] * share
    others = np.einsum("q,qp,qip->ip", weights / 2, mix.prod(1), 1 / mix)
    return value * (holds - share) * others


def tree_shap(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Path-dependent Shapley values by (feature, row) of an ensemble's predictions for the rows of ``x``.

    Each leaf is visited once for all rows. On the way there, bit i of a row's pattern tells whether it meets all the
    splits on the path's i-th feature, and the pattern picks the row's values from the leaf's table. A table has two to
    the power of the path's features entries, so trees should be at most some 15 splits deep.
    """
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape)
    for tree in trees:
        todo = [(0, [], [], np.zeros(x.shape[0], np.int64))]
        while todo:
            node, features, shares, pattern = todo.pop()
            if tree["left"][node] < 0:
                if features:
                    for f, values in zip(features, _leaf_table(tree["weight"] * tree["value"][node], shares)):
                        phi[f] += values.take(pattern)
                continue
            feature = int(tree["feature"][node])
            goes_left = columns[feature] <= tree["threshold"][node]
            for child, met in ((tree["left"][node], goes_left), (tree["right"][node], ~goes_left)):
                share = tree["cover"][child] / tree["cover"][node]
                if feature in features:
                    i = features.index(feature)
                    after = shares[:i] + [shares[i] * share] + shares[i + 1:]
                    todo.append((child, features, after, np.where(met, pattern, pattern & ~(1 << i))))
                else:
                    todo.append((child, features + [feature], shares + [share], pattern | met.astype(np.int64) << len(features)))
    return phi


def base_value(trees: list[dict]) -> float:
    """The ensemble's prediction when no feature is known: its leaves' mean, weighted by training rows."""
    leaves = [t["left"] < 0 for t in trees]
    return float(sum(t["weight"] * np.average(t["value"][at], weights=t["cover"][at]) for t, at in zip(trees, leaves)))


def tree_shap_frame(df: DataFrame, key: str, x_cols: list[str], names: list[str], trees: list[dict],
                    prediction: str | None = None) -> DataFrame:
    """Per row and feature: the feature's Shapley value in the ensemble's prediction (key, feature, shap), as long rows.

    A column that holds the prediction is handed through.
    """
    bc = df.sparkSession.sparkContext.broadcast(trees)
    kept = [key] + ([prediction] if prediction else [])

    def run(batches):
        for pdf in batches:
            phi = tree_shap(pdf[x_cols].to_numpy(dtype=float), bc.value)
            rows = {c: np.repeat(pdf[c].to_numpy(), len(names)) for c in kept}
            yield pd.DataFrame({**rows, "feature": names * len(pdf), "shap": phi.T.ravel()})

    schema = f"{key} string, " + (f"{prediction} double, " if prediction else "") + "feature string, shap double"
    return df.select(*kept, *x_cols).mapInPandas(run, schema)
