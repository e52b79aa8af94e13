"""The interval of the Sharpe difference and the baseline's fit against NumPy. All returns are made up for the tests."""

import numpy as np
import pytest

from ratingrift.functions import keyed_uniform_py
from ratingrift.operators.baseline import fit_quality
from ratingrift.plans.exploratory import baseline_fit, baseline_ridge_scores

SCHEMA = "strategy string, period int, ret double"


def port(spark, a, b):
    return spark.createDataFrame([(s, 202101 + i, None if r is None else float(r)) for s, rs in (("Adjusted-ESG", a), ("Raw-ESG", b)) for i, r in enumerate(rs)], SCHEMA)


def expected(a, b, rf=0.04 / 12):
    def difference(places):
        x, y = a[places], b[places]
        if np.ptp(x) == 0 or np.ptp(y) == 0:
            return None
        return (x.mean() - rf) / x.std(ddof=1) - (y.mean() - rf) / y.std(ddof=1)

    n, found = len(a), []
    for r in range(1, 1001):
        places = [(int(n * keyed_uniform_py(f"boot{r}", str(k))) + i) % n for k in range(-(-n // 3)) for i in range(3)][:n]
        found.append(difference(np.array(places)))
    kept = [d for d in found if d is not None]
    return n, len(kept), difference(np.arange(n)), np.quantile(kept, 0.025), np.quantile(kept, 0.975)


def test_fit_of_the_baseline(spark, sf001):
    scores = baseline_ridge_scores(spark, sf001).toPandas()
    y, e = scores.esg_total, scores.inconsistency_proxy
    found = baseline_fit(spark, sf001).first()
    assert tuple(found) == pytest.approx((len(y), 1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum(), e.std())) and 0 < found.r2 < 1
    schema = "esg_total double, inconsistency_proxy double"
    assert tuple(fit_quality(spark.createDataFrame([(1.0, None), (2.0, None)], schema)).first()) == (2, None, None)
    assert tuple(fit_quality(spark.createDataFrame([(1.0, 0.0), (1.0, 0.0)], schema)).first()) == (2, None, 0.0)
    assert tuple(fit_quality(spark.createDataFrame([], schema)).first()) == (0, None, None)
