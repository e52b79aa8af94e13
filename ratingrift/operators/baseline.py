"""The in-sample baseline: standardised ridge of the rating on a few fundamentals and
sector dummies, whose residual is the inconsistency proxy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.operators import linear
from ratingrift.operators.prepare import (
    BASELINE_FEATURES,
    category_levels,
    column_medians,
    dummy_columns,
    dummy_names,
    keep_or_first,
    sample_guard,
    varying_columns,
)


@dataclass
class Baseline:
    guard: dict
    scores: DataFrame


def baseline_ridge(master: DataFrame, target: str = "esg_total", features: list[str] = BASELINE_FEATURES,
                   group: str = "sector", alpha: float = 1.0) -> Baseline:
    """Median-impute the features, drop constant ones, add group dummies, guard the sample
    size, standardise everything by mean and population sd and fit ridge on all rows.

    Rows are read by four aggregates (medians in two passes, a min/max check, moments);
    the prediction is a Column expression over the master table.
    """
    med = column_medians(master, features)
    exprs = {c: F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in features}
    kept = keep_or_first(varying_columns(master, exprs), features)
    levels = category_levels(master, group)
    n = master.count()
    p = len(kept) + len(dummy_names(levels))
    min_rows, allowed = sample_guard(n, p)
    guard = {"n": n, "p": p, "min_rows": min_rows, "allowed": allowed, "kept": kept}
    xs = [exprs[c] for c in kept] + dummy_columns(group, levels)
    pred = F.lit(None).cast("double")
    if allowed:
        named = master.select(*[x.alias(f"_b{i}") for i, x in enumerate(xs)],
                              F.col(target).cast("double").alias("_y"))
        cols = [f"_b{i}" for i in range(len(xs))]
        aff = linear.rough_affine(named, cols)
        m = linear.cell_moments(named, [], [aff.column(c, j) for j, c in enumerate(cols)], F.col("_y"))[()]
        sd = linear.pop_scale(m, len(cols))
        c, b, _ = linear.ridge_path(m, len(cols), [alpha], sd)
        beta = b[:, 0] / aff.scale
        intercept = float(c[0] - np.dot(b[:, 0], aff.shift / aff.scale))
        pred = linear.linear_prediction(intercept, beta, xs)
    scores = master.select("ticker", F.col(target), pred.alias("esg_predicted_ols"),
                           (F.col(target) - pred).alias("inconsistency_proxy"), group, "company")
    return Baseline(guard, scores)


def fit_quality(scores: DataFrame, target: str = "esg_total") -> DataFrame:
    """n, r2 and residual_sd of the baseline's scores, in one row.

    r2 is null if all ratings are equal; both are null if the baseline wasn't fitted.
    """
    e = F.col("inconsistency_proxy")
    r2 = F.when(F.min(target) != F.max(target), 1 - F.sum(e * e) / (F.var_pop(target) * F.count(target)))
    return scores.agg(F.count(F.lit(1)).alias("n"), r2.alias("r2"), F.stddev_samp(e).alias("residual_sd"))
