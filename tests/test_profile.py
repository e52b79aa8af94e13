import math

import numpy as np
import pandas as pd
import pytest

import brute
from ratingrift.operators import profile
from ratingrift.plans import exploratory


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x), 7.0) for x in [0, 1, 2, 3, 4]] + [(None, 7.0)], "a double, b double")
    h = profile.histogram(df, [("a", 4), ("b", 2)]).collect()
    a = [r["count"] for r in h if r["column"] == "a"]
    b = [(r["lo"], r["hi"], r["count"]) for r in h if r["column"] == "b"]
    assert a == [1, 1, 1, 2]
    assert b == [(6.5, 7.0, 0), (7.0, 7.5, 6)]


def test_box_stats_fixture(spark):
    df = spark.createDataFrame([("g", float(x)) for x in [1, 2, 3, 4, 100]], "g string, v double")
    r = profile.box_stats(df, "g", "v").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_master_profiles_match_pandas(spark, sf001):
    m = brute.master(sf001)
    d = {r["column"]: r for r in exploratory.describe_columns(spark, sf001).collect()}
    for c in ["esg_total", "market_cap", "leverage", "roe", "controversy"]:
        v = m[c].astype(float).dropna()
        assert d[c]["count"] == len(v)
        assert d[c]["q25"] == pytest.approx(v.quantile(0.25)) and d[c]["q75"] == pytest.approx(v.quantile(0.75))
        assert d[c]["sd"] == pytest.approx(v.std(ddof=1))
    sp = {(r["col_a"], r["col_b"]): r["corr"] for r in exploratory.spearman_matrix(spark, sf001).collect()}
    pair = m[["esg_total", "pe_ratio"]].astype(float).dropna()
    assert sp[("esg_total", "pe_ratio")] == pytest.approx(pair.rank().corr().iloc[0, 1], rel=1e-9)
    med = {r["sector"]: r["median"] for r in exploratory.sector_median_scores(spark, sf001).collect()}
    assert med == pytest.approx(m.dropna(subset=["sector"]).groupby("sector")["esg_total"].median().to_dict())


def test_density_matches_numpy(spark, sf001):
    m = brute.master(sf001)
    rows = [r for r in exploratory.sector_density(spark, sf001).collect()
            if r["column"] == "esg_env" and r["sector"] == "Energy"]
    v = m.loc[m["sector"] == "Energy", "esg_env"].astype(float).dropna().to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    dens = np.exp(-((grid[:, None] - v[None, :]) / h) ** 2 / 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    rows.sort(key=lambda r: r["k"])
    assert [r["x"] for r in rows] == pytest.approx(list(grid), rel=1e-9)
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
