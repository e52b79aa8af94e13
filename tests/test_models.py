import numpy as np
import pandas as pd
import pytest

import brute
from ratingrift.plans import exploratory, model_jobs
from ratingrift.plans.study import Study, study


@pytest.fixture(scope="module")
def expected(sf001):
    m = brute.master(sf001)
    return m


def test_master_matches_brute_force(spark, sf001, expected):
    got = {r["ticker"]: r for r in study(spark, sf001).master.collect()}
    assert set(got) == set(expected.index)
    for t, e in expected.iterrows():
        for c in ["esg_total", "market_cap", "log_market_cap", "leverage", "profit_margin", "sector"]:
            ev, gv = e[c], got[t][c]
            if ev is None or (isinstance(ev, float) and np.isnan(ev)):
                assert gv is None
            elif isinstance(ev, str):
                assert gv == ev
            else:
                assert gv == pytest.approx(float(ev), rel=1e-12)


def test_baseline_matches_numpy(spark, sf001, expected):
    pred, (n, p, kept) = brute.baseline(expected)
    got = {r["ticker"]: r["esg_predicted_ols"] for r in exploratory.baseline_ridge_scores(spark, sf001).collect()}
    for t, v in pred.items():
        assert got[t] == pytest.approx(v, rel=1e-9, abs=1e-9)
    g = exploratory.fit_guard(spark, sf001).first()
    assert (g["n"], g["p"], g["kept"]) == (n, p, kept)


def test_nested_ridge_cv_matches_naive_loops(spark, sf001, expected):
    X, y, fold, inner = brute.design(expected)
    pred, info = brute.nested_cv(X, y, fold, inner)
    got = {r["ticker"]: r for r in model_jobs.ridge_cv_oof(spark, sf001).collect()}
    for t, pv, f in zip(X.index, pred, fold):
        assert got[t]["fold"] == f
        assert got[t]["pred_ridge"] == pytest.approx(pv, rel=1e-7, abs=1e-7)
    alphas = {r["fold"]: r for r in model_jobs.ridge_cv_alphas(spark, sf001).collect()}
    for f, (a, score, ntr, nte) in info.items():
        assert alphas[f]["alpha"] == pytest.approx(a)
        assert alphas[f]["inner_r2"] == pytest.approx(score, rel=1e-7)
        assert (alphas[f]["n_train"], alphas[f]["n_test"]) == (ntr, nte)


def test_ridge_metrics_match_numpy(spark, sf001, expected):
    X, y, fold, inner = brute.design(expected)
    pred, _ = brute.nested_cv(X, y, fold, inner)
    got = model_jobs.ridge_oof_metrics(spark, sf001).first()
    assert got["r2"] == pytest.approx(brute.r2(y, pred), rel=1e-7)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean((y - pred) ** 2)), rel=1e-7)
    assert got["mae"] == pytest.approx(np.mean(np.abs(y - pred)), rel=1e-7)


def test_extreme_residuals_match_numpy(spark, sf001, expected):
    pred, _ = brute.baseline(expected)
    gap = (expected["esg_total"].astype(float) - pred).rename("gap").rename_axis("ticker").reset_index()
    rows = exploratory.extreme_residuals(spark, sf001).collect()
    for side, rising in (("over", False), ("under", True)):
        want = gap.sort_values(["gap", "ticker"], ascending=[rising, True]).head(10)
        got = sorted((r["rank"], r["ticker"], r["inconsistency_proxy"]) for r in rows if r["side"] == side)
        assert [t for _, t, _ in got] == list(want["ticker"])
        assert [g for _, _, g in got] == pytest.approx(list(want["gap"]), rel=1e-8)


def test_unrated_firms_get_the_refitted_ridge(spark, sf001, expected):
    X, y, _, _ = brute.design(expected)
    alpha = model_jobs.ridge_coefficients(spark, sf001).first()["alpha"]
    mu, sd = X.mean(), X.std(ddof=0).replace(0, 1)
    c, b = brute.ridge_fit(((X - mu) / sd).to_numpy(), y, alpha)
    firms = brute.unrated(sf001)
    new = {n: firms[n].astype(float).fillna(brute.median0(expected[n])) for n in brute.MODEL}
    new |= {n: (firms["sector"] == n[4:]).astype(float) for n in X.columns if n.startswith("sec_")}
    want = dict(zip(firms.index, c + ((pd.DataFrame(new)[X.columns] - mu) / sd).to_numpy() @ b))
    got = {r["ticker"]: r["esg_predicted"] for r in model_jobs.unrated_firm_predictions(spark, sf001).collect()}
    assert want and got == pytest.approx(want, rel=1e-7)


@pytest.mark.parametrize("winner", ["ridge", "random_forest", "boosted_trees"])
def test_attributions_explain_the_winner(spark, sf001, monkeypatch, winner):
    from ratingrift.operators import trees
    monkeypatch.setitem(trees.FOREST_PARAMS, "numTrees", 5)
    monkeypatch.setitem(trees.BOOSTING_PARAMS, "maxIter", 5)
    s = Study(spark, sf001)
    s.best_model = winner, 0.5
    rows = s.attributions.toPandas()
    assert set(rows["model"]) == {winner} and rows["base_value"].nunique() == 1
    assert set(rows.groupby("ticker").size()) == {len(s.feature_names)}
    firms = rows.groupby("ticker").agg({"shap": "sum", "base_value": "first", "prediction": "first"})
    np.testing.assert_allclose(firms["shap"] + firms["base_value"], firms["prediction"], rtol=1e-6)
    assert firms["prediction"].nunique() > 5


def test_ensembles_share_their_bins(spark, sf001, monkeypatch):
    from ratingrift.operators import boosting, trees
    monkeypatch.setitem(trees.FOREST_PARAMS, "numTrees", 3)
    monkeypatch.setitem(trees.BOOSTING_PARAMS, "maxIter", 3)
    passes, sums = [], boosting.prefix_sums
    monkeypatch.setattr(boosting, "prefix_sums", lambda *args: passes.append(args) or sums(*args))
    s = Study(spark, sf001)
    assert s.forest_oof.count() == s.boosted_oof.count() == s.design.count()
    assert len(passes) == 1


def test_linear_shap_adds_up(spark, sf001, expected):
    X, y, fold, inner = brute.design(expected)
    coefs = {r["feature"]: r for r in model_jobs.ridge_coefficients(spark, sf001).collect()}
    alpha = coefs["(intercept)"]["alpha"]
    Xa = X.to_numpy(float)
    mu, sd = Xa.mean(0), Xa.std(0)
    sd[sd == 0] = 1
    Z = (Xa - mu) / sd
    c, b = brute.ridge_fit(Z, y, alpha)
    for j, name in enumerate(X.columns):
        assert coefs[name]["coef"] == pytest.approx(b[j], rel=1e-7, abs=1e-9)
    shap = {}
    for r in model_jobs.linear_shap(spark, sf001).collect():
        shap[r["ticker"]] = shap.get(r["ticker"], 0.0) + r["shap"]
    for i, t in enumerate(X.index):
        assert shap[t] + y.mean() == pytest.approx(c + Z[i] @ b, rel=1e-9)


def test_permutation_replicates_match_naive(spark, sf001, expected):
    from ratingrift.operators import validation
    s = study(spark, sf001)
    reps = 3
    perm = validation.permutation_cells(s.design, s.scaled_x(), reps)
    got = validation.permutation_r2(s.cv_cells, perm, len(s.x_cols))
    X, y, fold, inner = brute.design(expected)
    tickers = list(X.index)
    order_t = sorted(range(len(tickers)), key=lambda i: tickers[i])
    for r in range(1, reps + 1):
        u = [brute.uniform(f"perm{r}", t) for t in tickers]
        order_u = sorted(range(len(tickers)), key=lambda i: (u[i], tickers[i]))
        yp = np.empty_like(y)
        for pos in range(len(tickers)):
            yp[order_t[pos]] = y[order_u[pos]]
        assert sorted(yp) == sorted(y)
        pred, _ = brute.nested_cv(X, yp, fold, inner)
        assert got[r] == pytest.approx(brute.r2(yp, pred), rel=1e-7)
