"""Boosted trees against a search of all splits, and the laws of their predictions. All firms are made up for the tests."""

import numpy as np
import pytest

from ratingrift.operators import explain
from ratingrift.operators.boosting import BINS, NO_FOLD, Boosted, Columns, Settings, sums_by_bin

X = ["_x0", "_x1", "_x2", "_x3"]
FOLDS = [0, 1, 2, 3, 4]


def firms(spark, changed: dict[int, float] | None = None):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=(300, 2)), rng.integers(0, 4, 300), rng.random(300) < 0.02])
    y = 20 + 3 * x[:, 0] * (x[:, 2] > 1) - 2 * x[:, 1] + 5 * x[:, 3] + rng.normal(scale=0.5, size=300)
    for i, value in (changed or {}).items():
        y[i] = value
    rows = [(f"T{i:03d}", i % 5, float(y[i]), *map(float, x[i])) for i in range(300)]
    return spark.createDataFrame(rows, "ticker string, fold int, y double, _x0 double, _x1 double, _x2 double, _x3 double")


def predicted(design, settings=Settings(rounds=8)):
    return {r.ticker: r.p for r in Boosted(design, X, "y", FOLDS, settings).predictions("p").collect()}


def test_partitions_and_own_target_change_no_prediction(spark):
    one = predicted(firms(spark).repartition(1))
    assert one == predicted(firms(spark).orderBy("y").repartition(7))
    other = predicted(firms(spark, {3: 500.0}))
    assert one["T003"] == other["T003"] and one != other
    assert len(one) == 300 and np.isfinite(list(one.values())).all()


def test_only_splits_reach_the_driver(spark, monkeypatch):
    import pickle

    from pyspark import RDD

    from ratingrift.operators import boosting
    d, sizes, collect = firms(spark), [], RDD.collect
    whole = predicted(d, Settings(rounds=2))
    monkeypatch.setattr(boosting, "TASK_ROWS", 50)
    monkeypatch.setattr(RDD, "collect", lambda rdd: sizes.append(len(pickle.dumps(found := collect(rdd)))) or found)
    model = Boosted(d, X, "y", FOLDS, Settings(rounds=2))
    monkeypatch.undo()
    assert model.blocks.getNumPartitions() > 1 and max(sizes) < 10_000
    assert {r.ticker: r.p for r in model.predictions("p").collect()} == pytest.approx(whole, rel=1e-6)


def test_jobs_do_not_grow_with_the_rounds_and_distributed_passes_agree(spark, monkeypatch):
    from pyspark import RDD

    from ratingrift.operators import boosting
    d, jobs, collect = firms(spark), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(rdd) or collect(rdd))
    counts, found = [], {}
    for rounds in (1, 4):
        jobs.clear()
        found = predicted(d, Settings(rounds=rounds))
        counts.append(len(jobs))
    assert counts[0] == counts[1]
    monkeypatch.setattr(boosting, "MODEL_ROWS", 100)
    assert predicted(d, Settings(rounds=4)) == found


def test_one_split_is_the_best_of_all(spark):
    d = firms(spark)
    s = Settings(rounds=1, rate=1.0, depth=1, rows=1.0, features=1.0, l1=3.0, l2=10.0)
    found = Boosted(d, X, "y", [NO_FOLD], s)
    pdf = d.toPandas()
    g = pdf.y - pdf.y.mean()
    shrunk = lambda v: np.sign(v) * max(abs(v) - s.l1, 0)
    quality = lambda v: shrunk(v.sum()) ** 2 / (len(v) + s.l2)
    gain, value = max((quality(g[pdf[c] <= cut]) + quality(g[pdf[c] > cut]), [shrunk(v.sum()) / (len(v) + s.l2) for v in (g[pdf[c] <= cut], g[pdf[c] > cut])])
                      for c, cuts in zip(X, found.cuts) for cut in cuts if 0 < (pdf[c] <= cut).sum() < len(pdf))
    assert found.rounds[0].value[0] == pytest.approx(value, rel=1e-5)


def test_it_learns_and_attributions_add_up(spark):
    d = firms(spark)
    model = Boosted(d, X, "y", [NO_FOLD], Settings(rounds=60, rate=0.2, depth=3))
    both = model.predictions("p").join(d, "ticker").toPandas()
    assert ((both.p - both.y) ** 2).mean() < 0.1 * both.y.var()
    trees = model.tree_arrays()
    shap = explain.tree_shap(both[X].to_numpy(float), trees)
    np.testing.assert_allclose(shap.sum(0) + explain.base_value(trees), both.p, rtol=1e-9)


def test_features_with_few_bins_are_counted_together():
    rng, sizes = np.random.default_rng(3), [64, 2, 2, 5, 30, 2, 3]
    bins = np.stack([rng.integers(0, n, 2000) for n in sizes]).astype(np.uint8)
    gradient, node, chosen = np.rint(rng.normal(size=2000) * 1e6), rng.integers(0, 4, 2000), np.array([0, 1, 3, 5, 6])
    columns = Columns([np.arange(n - 1.0) for n in sizes])
    assert len(columns.features) < len(sizes) - 2 and sorted(sum(columns.features, [])) == list(range(len(sizes)))
    found = sums_by_bin(columns, columns.packed(bins), gradient, node, 4, chosen)
    want = [[[np.bincount(bins[j][node == k], w[node == k], BINS) for j in chosen] for k in range(4)] for w in (gradient, np.ones(2000))]
    np.testing.assert_array_equal(found, want)
