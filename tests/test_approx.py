"""Sketched quantiles return real column values whose rank lies within 1% of the wanted rank."""

import math

import numpy as np
import pytest

from ratingrift.plans import exploratory
from ratingrift.plans.study import study


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    want = math.ceil(q * n)
    tol = max(1.0, 0.01 * n)
    hits = np.nonzero(v == got)[0]
    if len(hits) == 0:
        return False
    lo, hi = hits[0] + 1, hits[-1] + 1
    return lo - tol <= want <= hi + tol


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_sector_median_rank_error(spark, which, request):
    root = request.getfixturevalue(which)
    master = study(spark, root).master.select("sector", "esg_total").toPandas().dropna()
    for r in exploratory.approx_sector_median(spark, root).collect():
        vals = master.loc[master["sector"] == r["sector"], "esg_total"].to_numpy(dtype=float)
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median"], 0.5), r


def test_approx_describe_rank_error(spark, sf001):
    master = study(spark, sf001).master.toPandas()
    for r in exploratory.approx_describe(spark, sf001).collect():
        vals = master[r["column"]].dropna().to_numpy(dtype=float)
        assert r["count"] == len(vals)
        if len(vals) == 0:
            assert r["q50"] is None
            continue
        assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        for q, c in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert _rank_ok(vals, r[c], q), (r["column"], c)
